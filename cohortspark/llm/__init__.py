"""Operators for preparing text corpora: tokenising, filtering, de-duplicating, sharding and archiving.

Every operator takes and returns DataFrames or columns.  Nothing else in the
library depends on this subpackage.
"""
