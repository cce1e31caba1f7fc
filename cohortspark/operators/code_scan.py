"""Searching all codes for those that newly appear more often in cases than in their matched controls."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.patient import PATIENT_KEY
from ..sources.schema import require_columns
from .cohort import near_patients
from .pasc import PascWindow


def new_codes_in_pairs(events: DataFrame, members: DataFrame, window: PascWindow) -> DataFrame:
    """How many pairs have each code newly in both patients, in the case only, or in the control only.

    ``events`` has dated codes (``site, patid, kind, code, event_date``), ``members``
    the patients of all pairs with ``pair_id``, ``is_case`` and ``index_date``.  A code
    is new in a patient if, of the days that ``window`` keeps, its first is after
    the index date.
    """
    require_columns(events, [*PATIENT_KEY, "kind", "code", "event_date"], "events")
    require_columns(members, [*PATIENT_KEY, "pair_id", "is_case", "index_date"], "pair members")
    dated = near_patients(events, members).select(*PATIENT_KEY, "kind", "code", "event_date").distinct()
    d = F.datediff("event_date", "index_date")

    def newly(is_case: bool):
        return F.coalesce(F.min(F.when(F.col("is_case") == is_case, d)) > 0, F.lit(False))

    pairs = (
        dated.join(members.select(*PATIENT_KEY, "pair_id", "is_case", "index_date"), PATIENT_KEY)
        .filter(window.keeps(d))
        .groupBy("pair_id", "kind", "code")
        .agg(newly(True).alias("_case"), newly(False).alias("_control"))
        .filter(F.col("_case") | F.col("_control"))
    )
    return pairs.groupBy("kind", "code").agg(
        F.count_if(F.col("_case") & F.col("_control")).alias("n_both"),
        F.count_if(F.col("_case") & ~F.col("_control")).alias("n_case_only"),
        F.count_if(~F.col("_case") & F.col("_control")).alias("n_control_only"),
    )


# Coefficients of Stirling's series for ln n!, for 1/n, 1/n^3, 1/n^5 and 1/n^7.
_STIRLING = [1 / 12, -1 / 360, 1 / 1260, -1 / 1680]
_SHIFT = 12


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken ``_SHIFT`` places further up, where it is exact to about 13 decimals."""
    m = n.cast("double") + _SHIFT
    series = sum((F.lit(c) / F.pow(m, F.lit(2.0 * i + 1)) for i, c in enumerate(_STIRLING)), F.lit(0.0))
    steps = sum((F.ln(m - i) for i in range(_SHIFT)), F.lit(0.0))
    return m * F.ln(m) - m + F.ln(m * (2 * math.pi)) / 2 + series - steps


def even_odds_p_value(fewer: Column, trials: Column) -> Column:
    """Two-sided p-value of ``fewer`` successes, at most half, in ``trials`` with even odds: the exact sign test."""
    largest = F.exp(
        _log_factorial(trials) - _log_factorial(fewer) - _log_factorial(trials - fewer) - trials * math.log(2)
    )
    # Each chance is i / (trials - i + 1) of the one above it: beyond this many they add nothing to the sum.
    reach = (5 * F.sqrt(trials.cast("double"))).cast("long") + 50
    steps = F.when(fewer > 0, F.sequence(fewer, F.greatest(F.lit(1).cast("long"), fewer - reach), F.lit(-1).cast("long")))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * i / (trials - i + 1)
        return F.struct((state["total"] + term).alias("total"), term.alias("term"))

    start = F.struct(F.lit(1.0).alias("total"), F.lit(1.0).alias("term"))
    total = F.aggregate(F.coalesce(steps, F.array().cast("array<bigint>")), start, add)["total"]
    return F.least(F.lit(1.0), 2 * largest * total)


def with_p_values(counts: DataFrame) -> DataFrame:
    """Add ``p_value``, by the exact sign test on the pairs that differ, and ``q_value``, its false discovery rate.

    The rates (after Benjamini and Hochberg) need all p-values in order.  These
    depend on two counts only, so one row for each two counts is put in order, not
    one for each code.
    """
    fewer = F.least("n_case_only", "n_control_only")
    keyed = counts.withColumn("_fewer", fewer).withColumn("_trials", F.col("n_case_only") + F.col("n_control_only"))
    tested = (
        keyed.groupBy("_fewer", "_trials").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("p_value", even_odds_p_value(F.col("_fewer"), F.col("_trials")))
    )
    up, down, everything = Window.orderBy("p_value"), Window.orderBy(F.desc("p_value")), Window.partitionBy()
    rate = F.col("p_value") * F.sum("_n").over(everything) / F.sum("_n").over(up)
    adjusted = tested.withColumn("_rate", rate).withColumn("q_value", F.least(F.min("_rate").over(down), F.lit(1.0)))
    return keyed.join(adjusted.select("_fewer", "_trials", "p_value", "q_value"), ["_fewer", "_trials"]).drop(
        "_fewer", "_trials"
    )
