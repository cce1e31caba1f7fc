"""Matching cases with controls one to one, in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.schema import require_columns
from ..sources.storage import save_parquet

# ``monotonically_increasing_id`` counts a partition's rows in its lower 33 bits.
_PARTITION_BITS = 33


def numbered_in_groups(rows: DataFrame, groups: Sequence[str], order: Sequence[str], path: str) -> DataFrame:
    """Rows with ``number``: their place in their group, from 1, by ``order``.

    A window over the groups would sort each of them in one task.  Here rows are
    sorted across all partitions, so that a large group spreads over several, and
    numbered by their place in the partition plus the group's rows in earlier
    ones.  The sorted rows are saved under ``path``, which fixes the partitions
    for both steps.  ``order`` should leave no ties.
    """
    require_columns(rows, [*groups, *order], "rows to number")
    ranged = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    placed = save_parquet(ranged.withColumn("_place", F.monotonically_increasing_id()), path).withColumn(
        "_part", F.shiftright("_place", _PARTITION_BITS)
    )
    # one row per group and partition
    parts = placed.groupBy(*groups, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    for name in groups:  # null is a group like any other
        starts = starts.withColumnRenamed(name, f"_{name}")
    same = F.col("_part") == F.col("_of_part")
    for name in groups:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return placed.join(starts.withColumnRenamed("_part", "_of_part"), same).select(
        *rows.columns, (F.col("_place") - F.col("_first") + F.col("_before") + 1).alias("number")
    )


def matched_pairs(patients: DataFrame, alike: Sequence[str], path: str) -> DataFrame:
    """Pairs of a case and a control that agree in all columns of ``alike``, nobody in two pairs.

    ``patients`` has one row each, with ``patid``, ``syn_pt_id``, ``index_date`` and
    ``is_case``.  Among those alike, both sides are put in order of index date and
    id, and those with equal places form pairs; the rest of the larger side has
    none.  Nulls match nobody.
    """
    numbered = numbered_in_groups(
        patients.dropna(subset=[*alike]), [*alike, "is_case"], ["index_date", "syn_pt_id"], path
    )

    def side(is_case: bool, name: str) -> DataFrame:
        return numbered.filter(F.col("is_case") == is_case).select(
            *alike, "number",
            *[F.col(c).alias(f"{name}_{out}") for c, out in
              (("syn_pt_id", "id"), ("patid", "patid"), ("index_date", "index_date"))],
        )

    return side(True, "case").join(side(False, "control"), [*alike, "number"]).drop("number")
