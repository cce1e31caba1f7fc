"""Which conditions appear together in the same patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.patient import PATIENT_KEY


def cooccurrence(onsets: DataFrame, n_patients: int) -> DataFrame:
    """Pairs of categories that a patient has both of, with their lift over chance among ``n_patients``.

    ``onsets`` has rows of patients and categories; repeats change nothing.  Each
    pair appears once, ``category_a`` before ``category_b`` in binary order.

    A patient has at most the definition's categories, so their pairs are formed
    in place from one short array, and only pair counts are shuffled.
    """
    held = onsets.groupBy(*PATIENT_KEY).agg(F.array_sort(F.collect_set("ccsr_category")).alias("held"))
    # every category also pairs with itself, which counts its patients
    pairs = F.flatten(
        F.transform(
            "held",
            lambda a, i: F.transform(
                F.slice("held", i + 1, F.size("held")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))
            ),
        )
    )
    counts = held.select(F.inline(pairs)).groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("n_both"))
    alone = F.max(F.when(F.col("category_a") == F.col("category_b"), F.col("n_both")))
    lift = F.col("n_both") * F.lit(float(n_patients)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        counts.withColumns({f"n_{x}": alone.over(Window.partitionBy(f"category_{x}")) for x in "ab"})
        .filter("category_a < category_b")
        .select("category_a", "category_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )
