"""Distinct-patient crosstabs with totals ('All' margins).

``cube`` computes the per-value rows and the total row in one aggregation;
``grouping()`` tells the total row apart from a genuine null value, and
distinct counts stay exact (Spark plans them as a two-level aggregation, so
no single task sees all patients of a value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL = "All"


def status_crosstab(
    df: DataFrame,
    row: str,
    status: str = "pasc_yn",
    patient: str = "syn_pt_id",
    values=(0, 1),
    prefix: str = "n_pasc_",
    approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """Distinct patients per ``row`` value and ``status`` value, plus an 'All' row.

    Rows with a null ``row`` value are left out everywhere, totals included.
    ``n_all`` counts distinct patients whatever their status, so a patient
    under two values is counted once in the total row.
    """
    base = df.filter(F.col(row).isNotNull()).select(row, status, patient)

    def count(c):
        if approximate:
            return F.approx_count_distinct(c, rsd).cast("double")
        return F.count_distinct(c)

    aggs = [count(F.when(F.col(status) == v, F.col(patient))).alias(f"{prefix}{v}") for v in values]
    aggs.append(count(F.col(patient)).alias("n_all"))
    cubed = base.cube(row).agg(*aggs, F.grouping(row).alias("_total"))
    label = F.when(F.col("_total") == 1, F.lit(TOTAL)).otherwise(F.col(row))
    names = [f"{prefix}{v}" for v in values] + ["n_all"]
    return cubed.select(label.alias(row), *names)
