"""COVID-19 indications: dated evidence rows built from labs, diagnoses and prescriptions.

The union of the three kinds is the stored ``index_all`` table that cohort
selection reads.  Each builder is a filter plus a semi join against a small
code table, so it runs map-side with no shuffle of the event table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patient import as_date, parse_date_text, synthetic_patient_id
from ..sources.schema import require_columns

# Lab results read as a positive SARS-CoV-2 test; any other value is negative.
POSITIVE_RESULTS = ["POSITIVE", "DETECTED", "PRESUMPTIVE POSITIVE"]

# Antiviral prescriptions count only from the start of the pandemic.
PAXLOVID_FIRST_DATE = dt.date(2020, 3, 1)

INDICATION_COLUMNS = ["site", "syn_pt_id", "patid", "index_date", "index_type", "index_result", "enc_type"]

KINDS = ("lab", "covid_dx", "paxlovid")


def code_list(code_sets: DataFrame, set_name: str) -> DataFrame:
    """Distinct codes of one named code set, as a one-column ``code`` table."""
    require_columns(code_sets, ["set_name", "code"], "code_sets")
    return code_sets.filter(F.col("set_name") == set_name).select("code").distinct()


def covid_test_codes(covid_tests: DataFrame, test_types=None) -> DataFrame:
    """Distinct test codes, optionally only of the given types (for example ``('Ag',)``)."""
    require_columns(covid_tests, ["concept_code", "type"], "covid_tests")
    df = covid_tests
    if test_types is not None:
        df = df.filter(F.col("type").isin(list(test_types)))
    return df.select(F.col("concept_code").alias("code")).distinct()


def _shape(df: DataFrame, date_col, kind: str, result=None, enc_type=None) -> DataFrame:
    return df.select(
        "site",
        synthetic_patient_id().alias("syn_pt_id"),
        "patid",
        date_col.alias("index_date"),
        F.lit(kind).alias("index_type"),
        (result if result is not None else F.lit(None).cast("string")).alias("index_result"),
        (enc_type if enc_type is not None else F.lit(None).cast("string")).alias("enc_type"),
    )


def lab_result(col="result_qual"):
    """'positive' for an exact positive result, else 'negative' (null included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(POSITIVE_RESULTS), "positive").otherwise("negative")


def lab_indications(lab_result_cm: DataFrame, codes: DataFrame) -> DataFrame:
    """One 'lab' row per lab result whose code is a COVID-19 test code; repeats kept."""
    require_columns(lab_result_cm, ["site", "patid", "lab_loinc", "result_date", "result_qual"], "lab_result_cm")
    labs = lab_result_cm.filter(F.col("patid").isNotNull()).join(
        codes,
        F.col("lab_loinc") == F.col("code"),
        "left_semi",
    )
    return _shape(labs, F.col("result_date"), "lab", result=lab_result())


def dx_indications(diagnosis: DataFrame, codes: DataFrame) -> DataFrame:
    """One 'covid_dx' row per diagnosis whose code exactly equals a COVID-19 code."""
    require_columns(diagnosis, ["site", "patid", "dx", "admit_date", "enc_type"], "diagnosis")
    dx = diagnosis.filter(F.col("patid").isNotNull()).join(
        codes, F.col("dx") == F.col("code"), "left_semi"
    )
    return _shape(dx, F.col("admit_date"), "covid_dx", enc_type=F.col("enc_type"))


def paxlovid_indications(prescribing: DataFrame, codes: DataFrame, first_date=PAXLOVID_FIRST_DATE) -> DataFrame:
    """One 'paxlovid' row per antiviral prescription started on or after ``first_date``.

    The start date is read from text; unreadable or impossible dates are skipped.
    """
    require_columns(prescribing, ["site", "patid", "rxnorm_cui", "rx_start_date"], "prescribing")
    start = F.col("rx_start_date")
    if dict(prescribing.dtypes)["rx_start_date"] == "string":
        start = parse_date_text(start)
    rx = (
        prescribing.filter(F.col("patid").isNotNull())
        .join(codes, F.col("rxnorm_cui") == F.col("code"), "left_semi")
        .withColumn("_start", start)
        .filter(F.col("_start") >= F.lit(as_date(first_date)))
    )
    return _shape(rx, F.col("_start"), "paxlovid")


def build_index_all(
    kinds=KINDS,
    *,
    lab_result_cm: DataFrame | None = None,
    diagnosis: DataFrame | None = None,
    prescribing: DataFrame | None = None,
    covid_tests: DataFrame | None = None,
    code_sets: DataFrame | None = None,
    test_types=("Ag",),
) -> DataFrame:
    """Union all of the chosen indication kinds, duplicates kept.

    Lab rows use the ``covid_tests`` codes of ``test_types`` (all types when
    None); diagnosis and antiviral rows use the ``covid_dx`` and ``paxlovid``
    code sets.  An unknown kind or a missing input table is an error.
    """
    kinds = list(kinds)
    unknown = [k for k in kinds if k not in KINDS]
    if unknown or not kinds:
        raise ValueError(f"unknown indication kinds {unknown}; choose from {KINDS}")
    parts = []
    if "lab" in kinds:
        if lab_result_cm is None or covid_tests is None:
            raise ValueError("lab indications need lab_result_cm and covid_tests")
        parts.append(lab_indications(lab_result_cm, covid_test_codes(covid_tests, test_types)))
    if "covid_dx" in kinds:
        if diagnosis is None or code_sets is None:
            raise ValueError("diagnosis indications need diagnosis and code_sets")
        parts.append(dx_indications(diagnosis, code_list(code_sets, "covid_dx")))
    if "paxlovid" in kinds:
        if prescribing is None or code_sets is None:
            raise ValueError("antiviral indications need prescribing and code_sets")
        parts.append(paxlovid_indications(prescribing, code_list(code_sets, "paxlovid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*INDICATION_COLUMNS)
