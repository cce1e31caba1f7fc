"""Charlson comorbidity index from diagnosis codes by prefix matching.

A code matches a mapping row when it starts with the row's dotted prefix.  A
``startswith`` join would plan as a nested loop; instead every prefix of a
code is generated (codes are a few characters long) and equi-joined to the
broadcast mapping, so matching is a hash probe on the map side.  The
earliest mapping line wins per code; each category counts once per patient
with the weight of its last mapping line.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import charlson_age_points, charlson_band
from ..functions.demographics import age_years
from ..functions.patient import PATIENT_KEY
from ..sources.schema import require_columns

log = logging.getLogger("cohortspark")

# Spreadsheet error value that replaced some prefixes in the shipped mapping.
SPREADSHEET_ERROR = "#VALUE!"

MAPPING_COLUMNS = ["priority", "category", "dx_type", "dx", "score", "dx_clean"]


def unusable_prefix(col="dx_clean"):
    c = F.col(col)
    return (c == SPREADSHEET_ERROR) | c.endswith(" ")


def load_mapping(raw: DataFrame, warn: bool = True) -> DataFrame:
    """The mapping as shipped, with ``priority`` = line number and an ``unusable`` flag."""
    require_columns(raw, ["line_no", "category", "dx_type", "dx", "score", "dx_clean"], "charlson_mapping")
    out = raw.select(
        F.col("line_no").cast("int").alias("priority"),
        "category",
        "dx_type",
        "dx",
        F.col("score").cast("int").alias("score"),
        "dx_clean",
        F.coalesce(unusable_prefix(), F.lit(False)).alias("unusable"),
    )
    if warn:
        warn_unusable(out)
    return out


def warn_unusable(mapping: DataFrame) -> None:
    """Log mapping rows whose prefix can never match a real code (a small code table)."""
    bad = mapping.filter("unusable").select("priority", "category", "dx_clean").orderBy("priority").collect()
    if bad:
        log.warning(
            "Charlson mapping: %d prefixes can never match (%s)",
            len(bad),
            ", ".join(f"line {r.priority} {r.category!r} {r.dx_clean!r}" for r in bad),
        )


def repaired_prefix(dx="dx", dx_type="dx_type"):
    """Rebuild a dotted prefix from the undotted code.

    Spaces are removed, a two-character ICD-9 code regains its leading zero
    ('42' -> '042'), and a code longer than three characters gets a dot after
    the third ('E112' -> 'E11.2').
    """
    code = F.regexp_replace(F.col(dx), " ", "")
    code = F.when((F.col(dx_type) == "I9") & (F.length(code) == 2), F.concat(F.lit("0"), code)).otherwise(code)
    return F.when(
        F.length(code) > 3, F.concat(F.substring(code, 1, 3), F.lit("."), F.substring(code, 4, 1 << 20))
    ).otherwise(code)


def load_mapping_repaired(raw: DataFrame) -> DataFrame:
    """The mapping with every ``dx_clean`` rebuilt from ``dx``; other values as shipped."""
    m = load_mapping(raw, warn=False)
    return m.select(*[repaired_prefix().alias("dx_clean") if c == "dx_clean" else F.col(c) for c in MAPPING_COLUMNS])


def category_weights(mapping: DataFrame) -> DataFrame:
    """Weight of each category: the score on its highest mapping line."""
    return mapping.groupBy("category").agg(F.max_by("score", "priority").alias("score"))


def _prefixes(codes: DataFrame, mapping: DataFrame) -> DataFrame:
    """The prefixes of every code that are as long as one in the mapping, for an equi join against these."""
    lengths = [row[0] for row in mapping.select(F.length("dx_clean")).distinct().dropna().collect()]  # of a code table
    cut = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda k: k <= F.length("dx"))
    return codes.withColumn("_prefix", F.explode(F.transform(cut, lambda k: F.substring("dx", F.lit(1), k))))


def match_codes(codes: DataFrame, mapping: DataFrame, keys=()) -> DataFrame:
    """Match each distinct (keys..., dx) to the mapping row of smallest priority.

    ``codes`` holds non-null ``dx`` and any grouping ``keys``.  Codes with no
    matching prefix drop out.  Returns keys, dx, priority, category, score.
    The winning priority is an integer minimum (a hash aggregate); its
    category and score are then looked up in the broadcast mapping.
    """
    keys = list(keys)
    rows = mapping.select(F.col("dx_clean").alias("_prefix"), "priority", "category", "score")
    best = (
        _prefixes(codes.select(*keys, "dx"), mapping)
        .join(rows.select("_prefix", "priority"), "_prefix")
        .groupBy(*keys, "dx")
        .agg(F.min("priority").alias("priority"))
    )
    by_priority = rows.select("priority", "category", "score").dropDuplicates(["priority"])
    return best.join(by_priority, "priority").select(*keys, "dx", "priority", "category", "score")


def prefix_match(diagnosis: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every distinct non-null code of ``diagnosis`` with its Charlson category."""
    codes = diagnosis.filter(F.col("dx").isNotNull()).select("dx").distinct()
    return match_codes(codes, mapping).select("dx", F.col("priority").alias("line_no"), "category", "score")


def pre_index_codes(diagnosis: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct codes of each index patient on or before the index date, no look-back limit."""
    require_columns(diagnosis, ["site", "patid", "dx", "admit_date"], "diagnosis")
    idx = index.select(*PATIENT_KEY, "syn_pt_id", "index_date")
    # A code counts when its first date is on or before the index date, so each
    # (patient, code) is reduced to its first date before the patient join: the
    # reduction combines map-side and bounds every patient by its distinct codes.
    first_seen = (
        diagnosis.filter(F.col("patid").isNotNull() & F.col("dx").isNotNull() & F.col("admit_date").isNotNull())
        .groupBy(*PATIENT_KEY, "dx")
        .agg(F.min("admit_date").alias("first_date"))
    )
    return (
        first_seen.join(idx, PATIENT_KEY)
        .filter(F.col("first_date") <= F.col("index_date"))
        .select(*PATIENT_KEY, "syn_pt_id", "dx")
    )


def patient_categories(codes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per patient, each matched category once, weighted by the category's last line."""
    matched = match_codes(codes, mapping, keys=[*PATIENT_KEY, "syn_pt_id"])
    cats = matched.select(*PATIENT_KEY, "syn_pt_id", "category").distinct()
    weights = category_weights(mapping)
    return cats.join(weights, "category").select(*PATIENT_KEY, "syn_pt_id", "category", "score")


def charlson_scores(categories: DataFrame) -> DataFrame:
    """Sum of category weights per patient and its band; unmatched patients get no row."""
    return (
        categories.groupBy(*PATIENT_KEY, "syn_pt_id")
        .agg(F.sum("score").cast("int").alias("CCI_score"))
        .withColumn("CCI_category", charlson_band("CCI_score"))
    )


def with_zero_scores(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Every index patient; patients without a matched category score 0."""
    return (
        index.select(*PATIENT_KEY, "syn_pt_id")
        .join(scores.select(*PATIENT_KEY, "CCI_score"), PATIENT_KEY, "left")
        .select(*PATIENT_KEY, "syn_pt_id", F.coalesce("CCI_score", F.lit(0)).cast("int").alias("CCI_score"))
        .withColumn("CCI_category", charlson_band("CCI_score"))
    )


def birth_dates(demographic: DataFrame) -> DataFrame:
    """Earliest non-null birth date per patient."""
    return (
        demographic.filter(F.col("patid").isNotNull())
        .groupBy(*PATIENT_KEY)
        .agg(F.min("birth_date").alias("birth_date"))
    )


def age_adjusted(scores: DataFrame, index: DataFrame, demographic: DataFrame) -> DataFrame:
    """Add age points at the index date (unrounded age) and the age-adjusted band."""
    idx = index.select(*PATIENT_KEY, "index_date")
    age = age_years("birth_date", F.col("index_date"))
    points = charlson_age_points(age)
    out = (
        scores.join(idx, PATIENT_KEY)
        .join(birth_dates(demographic), PATIENT_KEY, "left")
        .withColumn("age_score", points)
        .withColumn("CCI_score_age_based", (F.col("CCI_score") + F.col("age_score")).cast("int"))
        .withColumn("CCI_category_age_based", charlson_band("CCI_score_age_based"))
    )
    return out


def report_missing_age(adjusted: DataFrame) -> int:
    """Log how many scored patients have no age score (no birth date)."""
    n = adjusted.filter(F.col("age_score").isNull()).count()
    if n:
        log.warning("Charlson age adjustment: %d patients have no birth date and no age score", n)
    return n
