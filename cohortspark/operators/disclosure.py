"""Keeping people unrecognisable in tables that are shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.schema import require_columns

HIDDEN = "*"


def hide_rare_traits(patients: DataFrame, traits: Sequence[str], hide: Sequence[str], at_least: int = 11) -> DataFrame:
    """Patients whose mix of ``traits`` at least ``at_least`` patients share, with traits hidden where needed.

    Those with a common mix stay as they are.  For the others the first trait of
    ``hide`` is replaced by ``*`` and the mixes are counted again among them alone,
    then the next trait is hidden as well, and so on.  Who is left at the end is
    withheld.  Null is a value like any other.

    The steps work on one row per mix, whose number depends on the traits and not
    on the patients.
    """
    require_columns(patients, [*traits, *hide], "patients")
    mixes = patients.groupBy(*traits).agg(F.count(F.lit(1)).alias("_n")).withColumn("_hidden", F.lit(None).cast("int"))
    for n_hidden in range(len(hide) + 1):
        shown = [t for t in traits if t not in hide[:n_hidden]]
        left = F.when(F.col("_hidden").isNull(), F.col("_n"))
        shared = F.sum(left).over(Window.partitionBy(*shown))
        mixes = mixes.withColumn("_shared", shared).withColumn(
            "_hidden", F.coalesce("_hidden", F.when(F.col("_shared") >= at_least, n_hidden))
        )
    released = mixes.filter(F.col("_hidden").isNotNull()).select(*[F.col(t).alias(f"_{t}") for t in traits], "_hidden")
    same = F.lit(True)
    for trait in traits:
        same = same & F.col(trait).eqNullSafe(F.col(f"_{trait}"))

    def shown_value(column: str):
        if column not in hide:
            return F.col(column)
        return F.when(F.col("_hidden") > hide.index(column), HIDDEN).otherwise(F.col(column)).alias(column)

    return patients.join(released, same).select(*[shown_value(c) for c in patients.columns])
