"""Diagnosis codes that miss a study code only by how they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.patient import PATIENT_KEY
from ..sources.schema import require_columns

# Dots and white space of any kind, non-breaking spaces included.
_DRESSING = r"[.\p{IsWhite_Space}]"


def bare_code(code: str) -> Column:
    """A code in upper case without dots and white space."""
    return F.upper(F.regexp_replace(code, _DRESSING, ""))


def miswritten_codes(diagnosis: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes that equal none of ``codes`` (one column, ``code``) as written, but one of them in bare form.

    One row per site and code as written, with the code it should have been,
    how many diagnoses have it, how many patients, and how many of these have no
    diagnosis with the right code at that site.  Of several right codes with one
    bare form, the first in binary order is meant.
    """
    require_columns(diagnosis, ["diagnosisid", *PATIENT_KEY, "dx"], "diagnosis")
    require_columns(codes, ["code"], "study codes")
    right = (
        codes.select("code", bare_code("code").alias("_bare"))
        .filter(F.col("_bare") != "")
        .groupBy("_bare")
        .agg(F.min("code").alias("intended_code"), F.collect_set("code").alias("_right"))
    )
    wrong = ~F.array_contains("_right", F.col("dx"))
    known = F.col("patid").isNotNull()
    # Rows with the right code only tell that the patient has it, so they collapse before the shuffle.
    rows = (
        diagnosis.withColumn("_bare", bare_code("dx"))
        .join(right, "_bare")
        .withColumn("_wrong", wrong)
        .filter(F.col("_wrong") | (known & (F.col("dx") == F.col("intended_code"))))
        .select(*PATIENT_KEY, "dx", "intended_code", "_wrong", F.when(F.col("_wrong"), F.col("diagnosisid")).alias("_id"))
        .distinct()
    )
    # One row per patient and spelling: what a window holds is bounded by the spellings of one code.
    spellings = rows.groupBy(*PATIENT_KEY, "intended_code", "dx", "_wrong").agg(F.count("_id").alias("_n"))
    has_right = F.max(~F.col("_wrong")).over(Window.partitionBy(*PATIENT_KEY, "intended_code"))
    return (
        spellings.withColumn("_has_right", has_right)
        .filter("_wrong")
        .groupBy("site", "dx", "intended_code")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("patid").alias("n_patients"),
            F.count_if(known & ~F.col("_has_right")).alias("n_patients_missed"),
        )
    )
