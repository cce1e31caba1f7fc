"""Comparing two versions of one table row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schema import require_columns

BOTH = "both"


def compare_rows(
    one: DataFrame, other: DataFrame, columns: Sequence[str], names: tuple[str, str] = ("stored", "rebuilt")
) -> DataFrame:
    """Every distinct row of either table over ``columns``, with the ``side`` it is on: a name, or ``both``.

    Nulls equal each other and text is compared exactly.  Repeated rows count
    once.  Both tables are reduced to distinct rows before one shuffle, in which
    no row meets more than its equals.
    """
    for table, name in zip((one, other), names, strict=True):
        require_columns(table, list(columns), name)
    marked = one.select(*columns, F.lit(True).alias("_one")).unionByName(other.select(*columns, F.lit(False).alias("_one")))
    sides = marked.groupBy(*columns).agg(F.max("_one").alias("_in_one"), F.min("_one").alias("_only_one"))
    side = F.when(F.col("_only_one"), names[0]).when(~F.col("_in_one"), names[1]).otherwise(BOTH)
    return sides.select(*columns, side.alias("side"))


def side_counts(
    compared: DataFrame, by: Sequence[str], names: tuple[str, str] = ("stored", "rebuilt")
) -> DataFrame:
    """Rows per group of a comparison: ``n_both``, and ``n_only_`` for each side."""
    return compared.groupBy(*by).agg(
        F.count_if(F.col("side") == BOTH).alias("n_both"),
        *[F.count_if(F.col("side") == name).alias(f"n_only_{name}") for name in names],
    )
