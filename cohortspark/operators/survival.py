"""Time-to-onset estimates for patients whose follow-up ends at different times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.schema import require_columns


def cumulative_incidence(patients: DataFrame, first_day: int, last_day: int, by: Sequence[str] = ()) -> DataFrame:
    """Kaplan-Meier estimate of the share of patients with an onset by each day.

    ``patients`` has one row per patient: ``days_followed`` and ``onset_day``
    (null without an onset; onsets after the follow-up don't count).  The result
    has one row per day from ``first_day`` to ``last_day`` and group of ``by``:
    ``day, n_at_risk, n_onsets, cumulative_incidence, standard_error`` (by
    Greenwood's formula).  Those at risk on a day are still followed and had no
    onset before it; a day with nobody at risk changes nothing.

    Patients are only counted by the last day that they are observed, so what
    is shuffled and sorted is at most one row per day and group.
    """
    require_columns(patients, ["days_followed", "onset_day", *by], "patients")
    observed = F.least("days_followed", "onset_day")
    exits = (
        patients.filter(F.col("days_followed").isNotNull() & (observed >= first_day))
        .groupBy(*by, F.least(observed, F.lit(last_day + 1)).cast("int").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_leaving"),
            F.count_if((F.col("onset_day") <= F.col("days_followed")) & (F.col("onset_day") <= last_day)).alias("n_onsets"),
        )
    )
    groups = patients.select(*by).distinct() if by else patients.sparkSession.range(1).select()
    every_day = groups.select(
        *by, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
        F.lit(0).alias("n_leaving"), F.lit(0).alias("n_onsets"),
    )
    daily = exits.unionByName(every_day).groupBy(*by, "day").agg(
        F.sum("n_leaving").alias("n_leaving"), F.sum("n_onsets").alias("n_onsets")
    )
    later, earlier = Window.partitionBy(*by).orderBy(F.desc("day")), Window.partitionBy(*by).orderBy("day")
    at_risk = daily.withColumn("n_at_risk", F.sum("n_leaving").over(later))
    hazard = F.coalesce(F.try_divide("n_onsets", "n_at_risk"), F.lit(0.0))
    variance = F.coalesce(F.try_divide(hazard, F.col("n_at_risk") - F.col("n_onsets")), F.lit(0.0))
    free = F.product(1 - hazard).over(earlier)
    return at_risk.select(
        *by, "day", "n_at_risk", "n_onsets",
        (1 - free).alias("cumulative_incidence"),
        (free * F.sqrt(F.sum(variance).over(earlier))).alias("standard_error"),
    ).filter(F.col("day") <= last_day)
