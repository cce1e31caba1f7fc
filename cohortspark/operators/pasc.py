"""Post-acute sequelae of COVID-19 (PASC): new conditions after the index date.

Both study algorithms share one core: diagnoses of a condition code set,
joined to each patient's index date, minus a blackout around the index date
and everything after day 180, reduced to the first offset and date per
patient and category.  The algorithms differ only in the blackout
(``CURRENT_WINDOW`` excludes days -7..30 inclusive, ``LEGACY_WINDOW`` days
-6..29) and in how the first offset is read.

Plan shape: the code-set join is a broadcast hash join on the diagnosis scan,
the index join shuffles the (already small) coded diagnoses by patient, and
every later aggregation keyed by patient reuses that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import onset_interval, pasc_status, year_month
from ..functions.patient import PATIENT_KEY, as_date
from ..sources.schema import require_columns


@dataclass(frozen=True)
class PascWindow:
    """Days around the index date that neither count nor disqualify, and the horizon."""

    blackout_from: int
    blackout_to: int
    inclusive: bool
    horizon: int = 180

    def keeps(self, d: Column) -> Column:
        if self.inclusive:
            blackout = (d >= self.blackout_from) & (d <= self.blackout_to)
        else:
            blackout = (d > self.blackout_from) & (d < self.blackout_to)
        return ~blackout & (d <= self.horizon)


CURRENT_WINDOW = PascWindow(-7, 30, inclusive=True)
LEGACY_WINDOW = PascWindow(-7, 30, inclusive=False)

LONG_COLUMNS = ["site", "patid", "syn_pt_id", "ccsr_category", "min_days", "first_date"]


def definition_codes(definition: DataFrame, category: str = "ccsr_category") -> DataFrame:
    """Distinct (code, category) pairs of a loaded definition."""
    require_columns(definition, ["i10_code", category], "PASC definition")
    return definition.select("i10_code", F.col(category).alias("ccsr_category")).distinct()


def coded_diagnoses(diagnosis: DataFrame, definition: DataFrame, end=None, category: str = "ccsr_category",
                    dedupe: bool = True) -> DataFrame:
    """Dated diagnoses whose code exactly equals a definition code, one row per category.

    ``end`` cuts diagnoses after the study end; earlier history is kept.
    ``dedupe`` collapses repeats before any shuffle by patient (batch jobs);
    a stream leaves it off, since its keyed minimum already ignores repeats.
    """
    require_columns(diagnosis, ["site", "patid", "dx", "admit_date"], "diagnosis")
    dx = diagnosis.filter(F.col("patid").isNotNull() & F.col("admit_date").isNotNull())
    if end is not None:
        dx = dx.filter(F.col("admit_date") <= F.lit(as_date(end)))
    codes = definition_codes(definition, category)
    # Distinct before any shuffle by patient: repeats collapse map-side, and even
    # a patient holding a large share of all rows reaches the patient join as at
    # most (codes x days) rows, spread over tasks by code and date.
    coded = dx.join(codes, F.col("dx") == F.col("i10_code")).select(
        "site", "patid", "dx", "admit_date", "ccsr_category"
    )
    return coded.distinct() if dedupe else coded


def with_offsets(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Join rows to their patient's index date; ``days_from_index`` is positive after it."""
    idx = index.select(*PATIENT_KEY, "syn_pt_id", "index_date")
    return rows.join(idx, PATIENT_KEY).withColumn(
        "days_from_index", F.datediff("admit_date", "index_date").cast("int")
    )


def offsets_from(rows: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Signed day offsets from the index date, from an index table or a ready column.

    Give either ``index`` (joined by patient) or rows that already carry
    ``index_to_admit`` (positive before the index date), never both.
    """
    has_column = "index_to_admit" in rows.columns
    if (index is None) == (not has_column):
        raise ValueError("give either an index table or rows with index_to_admit, not both or neither")
    if index is not None:
        return with_offsets(rows, index)
    return rows.withColumn("days_from_index", (-F.col("index_to_admit")).cast("int"))


def windowed_diagnoses(offsets: DataFrame, window: PascWindow) -> DataFrame:
    return offsets.filter(window.keeps(F.col("days_from_index")))


def first_offsets(windowed: DataFrame) -> DataFrame:
    """Per patient and category: smallest offset and earliest date (the long matrix)."""
    return windowed.groupBy(*PATIENT_KEY, "syn_pt_id", "ccsr_category").agg(
        F.min("days_from_index").alias("min_days"),
        F.min("admit_date").alias("first_date"),
    )


def first_offsets_by_window(offsets: DataFrame, windows: dict[str, PascWindow]) -> DataFrame:
    """First offset and date per patient and category under several windows at once.

    One pass and one shuffle produce ``<name>_min_days`` and
    ``<name>_first_date`` for each named window (null when no diagnosis of
    the category remains under that window).
    """
    d = F.col("days_from_index")
    aggs = []
    for name, window in windows.items():
        keep = window.keeps(d)
        aggs.append(F.min(F.when(keep, d)).alias(f"{name}_min_days"))
        aggs.append(F.min(F.when(keep, F.col("admit_date"))).alias(f"{name}_first_date"))
    return offsets.filter(
        reduce(lambda a, b: a | b, [w.keeps(d) for w in windows.values()])
    ).groupBy(*PATIENT_KEY, "syn_pt_id", "ccsr_category").agg(*aggs)


def window_view(combined: DataFrame, name: str) -> DataFrame:
    """The long form of one window from ``first_offsets_by_window``."""
    return combined.filter(F.col(f"{name}_min_days").isNotNull()).select(
        *PATIENT_KEY, "syn_pt_id", "ccsr_category",
        F.col(f"{name}_min_days").alias("min_days"), F.col(f"{name}_first_date").alias("first_date"),
    )


def category_offsets(
    diagnosis: DataFrame, index: DataFrame, definition: DataFrame, window: PascWindow, end=None
) -> DataFrame:
    """The shared core: first offset and date per patient and category under ``window``."""
    rows = coded_diagnoses(diagnosis, definition, end)
    return first_offsets(windowed_diagnoses(with_offsets(rows, index), window)).select(*LONG_COLUMNS)


def new_conditions(long_form: DataFrame) -> DataFrame:
    """Current rules: keep a category only if its first remaining offset is not negative.

    One diagnosis before the blackout, however old, marks the category as
    pre-existing and hides any later onset.
    """
    year, month = year_month("first_date")
    return long_form.filter(F.col("min_days") >= 0).select(
        *PATIENT_KEY,
        "syn_pt_id",
        "ccsr_category",
        F.col("min_days").alias("days_incidence"),
        F.col("first_date").alias("date_incidence"),
        year.alias("year_incidence"),
        month.alias("month_incidence"),
    )


def category_status(long_form: DataFrame) -> DataFrame:
    """Legacy rules: status 1 new, -1 pre-existing, 0 neither, per patient and category."""
    return long_form.withColumn("status", pasc_status("min_days"))


def patient_summary(long_form: DataFrame) -> DataFrame:
    """Legacy rules, per patient: PASC flag and subphenotype (earliest new category).

    The subphenotype is the category with the smallest non-negative first
    offset; a tie goes to the first category name in binary order.
    """
    status = pasc_status("min_days")
    sub = F.when(F.col("min_days") >= 0, F.struct(F.col("min_days").alias("d"), F.col("ccsr_category").alias("c")))
    per_patient = long_form.groupBy(*PATIENT_KEY).agg(
        F.max(F.when(status == 1, 1).otherwise(0)).alias("pasc_yn"),
        F.min(sub).alias("_sub"),
    )
    return per_patient.select(
        *PATIENT_KEY,
        F.col("pasc_yn").cast("int").alias("pasc_yn"),
        F.col("_sub.c").alias("subphenotype_name"),
        F.col("_sub.d").cast("int").alias("subphenotype_days"),
    )


def pasc_patient_list(index: DataFrame, long_form: DataFrame) -> DataFrame:
    """Every index patient with ``pasc_yn`` (0 when nothing was seen) and subphenotype."""
    summary = patient_summary(long_form)
    return (
        index.select(*PATIENT_KEY, "syn_pt_id", "index_date")
        .join(summary, PATIENT_KEY, "left")
        .select(
            *PATIENT_KEY,
            "syn_pt_id",
            "index_date",
            F.coalesce(F.col("pasc_yn"), F.lit(0)).cast("int").alias("pasc_yn"),
            "subphenotype_name",
            "subphenotype_days",
            onset_interval("subphenotype_days").alias("subphenotype_interval"),
        )
    )


def first_category_date(long_form: DataFrame) -> DataFrame:
    """Per patient, the earliest first date over all categories and its category."""
    return long_form.groupBy(*PATIENT_KEY, "syn_pt_id").agg(
        F.min(F.struct(F.col("first_date").alias("d"), F.col("ccsr_category").alias("c"))).alias("_m")
    ).select(*PATIENT_KEY, "syn_pt_id", F.col("_m.d").alias("first_date"), F.col("_m.c").alias("ccsr_category"))


def definition_categories(definition: DataFrame) -> list[str]:
    """Sorted category names of a loaded definition (a small code table)."""
    rows = definition.select("ccsr_category").distinct().orderBy("ccsr_category").collect()
    return [r.ccsr_category for r in rows]


def wide_matrix(long_form: DataFrame, value: str, categories: list[str]) -> DataFrame:
    """Patient-by-category matrix of ``value`` with a stable, explicit column list.

    The explicit list spares Spark the extra job that discovers pivot values
    and keeps the schema fixed.
    """
    return long_form.groupBy("syn_pt_id").pivot("ccsr_category", categories).agg(F.min(value))


def crosswalk(onsets: DataFrame, systems: DataFrame) -> DataFrame:
    """Attach organ system and colour to each category; null when the category has none."""
    require_columns(systems, ["ccsr_category", "system", "color"], "pasc_systems")
    sys_small = systems.select("ccsr_category", "system", "color")
    return onsets.join(sys_small, "ccsr_category", "left")

