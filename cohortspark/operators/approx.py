"""Approximate counts and quantiles with stated error bounds.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) that
merge partially on every executor; quantiles use Spark's Greenwald-Khanna
summaries (``percentile_approx``).  Neither ever gathers a group's values in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.patient import synthetic_patient_id

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# estimate well inside a 5% error at any realistic confidence.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def patients_per_site(diagnosis: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return diagnosis.groupBy("site").agg(
        F.approx_count_distinct(synthetic_patient_id(), rsd).cast("double").alias("est_patients")
    )


def quartiles(df: DataFrame, group: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count and approximate quartiles of ``value`` per ``group``, nulls ignored."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            group,
            "n",
            F.col("_q")[0].cast("double").alias("q25"),
            F.col("_q")[1].cast("double").alias("q50"),
            F.col("_q")[2].cast("double").alias("q75"),
        )
    )


def top_codes(diagnosis: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent codes per site with their counts.

    Counts per (site, code) combine map-side, so even a code holding a large
    share of all rows reaches the reducer as one partial count per task; the
    per-site top-k is a window over at most one row per distinct code, and
    Spark limits each site's rows before that shuffle.  The counts are exact,
    which is within any stated error.
    """
    counts = (
        diagnosis.filter(F.col("dx").isNotNull())
        .groupBy("site", "dx")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("site").orderBy(F.col("n").desc(), F.col("dx"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site", F.col("rank").cast("int").alias("rank"), "dx", F.col("n").cast("double").alias("est_rows"))
    )
