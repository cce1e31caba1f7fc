"""cohortspark: multi-site COVID-19 and long-COVID (PASC) cohort analytics on Spark.

Composable DataFrame functions over clinical tables in a common data model:
indications and cohort selection, index events, new post-acute conditions,
Charlson comorbidity, demographic cleanup, crosstabs, site extraction and
streaming upkeep of the study tables.
"""

__version__ = "0.1.0"
