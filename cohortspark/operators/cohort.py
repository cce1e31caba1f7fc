"""Cohort selection from stored indications and the index event per patient.

All cohort rules share one shape: a row predicate, optionally with a minimum
of two distinct dates.  ``patient_flags`` evaluates every rule and the index
event in a single aggregation keyed by patient, so the indication table is
shuffled once, with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patient import PATIENT_KEY, in_period, synthetic_patient_id
from ..sources.schema import require_columns

# Encounter types of the inpatient and outpatient cohort rules.
INPATIENT_ENC = ["IP", "EI"]
OUTPATIENT_ENC = ["AV", "ED", "TH", "OA"]

INDEX_COLUMNS = ["site", "syn_pt_id", "index_date", "index_type", "index_result", "enc_type"]


@dataclass(frozen=True)
class StudyPeriod:
    start: dt.date = dt.date(2020, 3, 1)
    end: dt.date = dt.date(2022, 7, 30)


def _is(cond: Column) -> Column:
    """A null-safe predicate: null counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_type(kind: str) -> Column:
    return _is(F.col("index_type") == kind)


def lab_positive() -> Column:
    return _is((F.col("index_type") == "lab") & (F.col("index_result") == "positive"))


def inpatient_dx() -> Column:
    return _is((F.col("index_type") == "covid_dx") & F.col("enc_type").isin(INPATIENT_ENC))


def outpatient_dx() -> Column:
    return _is((F.col("index_type") == "covid_dx") & F.col("enc_type").isin(OUTPATIENT_ENC))


def eligible_event() -> Column:
    """Rows that may set the index date: not an antiviral, not a negative lab."""
    negative_lab = _is((F.col("index_type") == "lab") & (F.col("index_result") == "negative"))
    return ~is_type("paxlovid") & ~negative_lab


# Named selector rules over stored indications: (row predicate, needs two distinct dates).
SELECTORS = {
    "lab": (lab_positive, False),
    "covid_dx": (lambda: is_type("covid_dx"), False),
    "inpatient": (inpatient_dx, False),
    "outpatient": (outpatient_dx, False),
    "two_outpatient": (outpatient_dx, True),
    "paxlovid": (lambda: is_type("paxlovid"), False),
    "remdesivir": (lambda: is_type("remdesivir"), False),
    "complications": (lambda: is_type("complications"), False),
    "pasc": (lambda: is_type("pasc"), False),
}


def _patients(index_all: DataFrame) -> DataFrame:
    require_columns(index_all, ["site", "patid", "index_date", "index_type", "index_result", "enc_type"], "index_all")
    return index_all.filter(F.col("patid").isNotNull())


def select_patients(index_all: DataFrame, rule: str) -> DataFrame:
    """Distinct patients meeting one named rule over all their rows, whatever the date."""
    pred, two_dates = SELECTORS[rule]
    rows = _patients(index_all).filter(pred())
    if two_dates:
        rows = (
            rows.groupBy(*PATIENT_KEY)
            .agg(F.min("index_date").alias("_first"), F.max("index_date").alias("_last"))
            .filter(F.col("_first") < F.col("_last"))
        )
    else:
        rows = rows.select(*PATIENT_KEY).distinct()
    return rows.select(synthetic_patient_id().alias("syn_pt_id"))


def in_period_rows(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """Indication rows of known patients dated inside the study period."""
    return _patients(index_all).filter(in_period("index_date", period.start, period.end))


def _first_eligible() -> Column:
    """Earliest eligible row; ties by index_type, enc_type, index_result, nulls last."""
    key = F.struct(
        F.col("index_date").alias("index_date"),
        F.col("index_type").isNull().alias("_t_null"),
        F.col("index_type").alias("index_type"),
        F.col("enc_type").isNull().alias("_e_null"),
        F.col("enc_type").alias("enc_type"),
        F.col("index_result").isNull().alias("_r_null"),
        F.col("index_result").alias("index_result"),
    )
    return F.min(F.when(eligible_event(), key))


def patient_flags(rows: DataFrame) -> DataFrame:
    """Per patient of ``rows``: every rule flag, cohort membership and the index event.

    One aggregation: booleans are ``max``, two outpatient dates is
    ``min(date) < max(date)`` and the index event is a ``min`` over an ordered
    struct, all of which combine partially before the shuffle.
    """
    out_date = F.when(outpatient_dx(), F.col("index_date"))
    flags = rows.groupBy(*PATIENT_KEY).agg(
        F.max(lab_positive()).alias("lab"),
        F.max(is_type("covid_dx")).alias("covid_dx"),
        F.max(inpatient_dx()).alias("inpatient"),
        F.max(outpatient_dx()).alias("outpatient"),
        F.min(out_date).alias("_out_first"),
        F.max(out_date).alias("_out_last"),
        F.max(is_type("paxlovid")).alias("paxlovid"),
        F.max(is_type("remdesivir")).alias("remdesivir"),
        F.max(is_type("complications")).alias("complications"),
        F.max(is_type("pasc")).alias("pasc"),
        _first_eligible().alias("_first"),
        F.min("index_date").alias("_any_first"),
    )
    two = F.coalesce(F.col("_out_first") < F.col("_out_last"), F.lit(False))
    return (
        flags.withColumn("two_outpatient", two)
        .withColumn("in_cohort", F.col("lab") | F.col("inpatient") | F.col("two_outpatient"))
        .withColumn("syn_pt_id", synthetic_patient_id())
        .drop("_out_first", "_out_last")
    )


FLAG_COLUMNS = [
    "syn_pt_id", "lab", "covid_dx", "inpatient", "outpatient", "two_outpatient",
    "paxlovid", "remdesivir", "complications", "pasc", "in_cohort",
]


def membership_flags(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """One row of rule flags per patient with an in-period indication."""
    return patient_flags(in_period_rows(index_all, period)).select(*FLAG_COLUMNS)


def index_events(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """The first eligible in-period indication of every cohort patient.

    The study period is applied before the cohort rules.  The result has one
    row per patient: ``site, patid, syn_pt_id, index_date, index_type,
    index_result, enc_type``.
    """
    flags = patient_flags(in_period_rows(index_all, period))
    return flags.filter(F.col("in_cohort") & F.col("_first").isNotNull()).select(
        "site",
        "patid",
        "syn_pt_id",
        F.col("_first.index_date").alias("index_date"),
        F.col("_first.index_type").alias("index_type"),
        F.col("_first.index_result").alias("index_result"),
        F.col("_first.enc_type").alias("enc_type"),
    )


def index_delays(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """Per index patient: days from the first in-period indication of any kind to the index event.

    Antivirals and negative labs can come first but never set the index date,
    so the delay shows how far such early records precede it.  The first date
    comes from the same per-patient aggregation as the index event.
    """
    flags = patient_flags(in_period_rows(index_all, period))
    return flags.filter(F.col("in_cohort") & F.col("_first").isNotNull()).select(
        "site",
        "syn_pt_id",
        F.col("_any_first").alias("first_indication_date"),
        F.col("_first.index_date").alias("index_date"),
        F.col("_first.index_type").alias("index_type"),
        F.datediff(F.col("_first.index_date"), F.col("_any_first")).alias("delay_days"),
    )


def eligible_index_rows(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """Every in-period row of a cohort patient that may serve as index event; repeats kept."""
    rows = in_period_rows(index_all, period)
    cohort = patient_flags(rows).filter("in_cohort").select(*PATIENT_KEY)
    return (
        rows.filter(eligible_event())
        .join(cohort, PATIENT_KEY, "left_semi")
        .select(
            "site",
            synthetic_patient_id().alias("syn_pt_id"),
            "index_date", "index_type", "index_result", "enc_type",
        )
    )


# Patients are hashed to this many places, which bounds what ``near_patients`` broadcasts.
PATIENT_PLACES = 1 << 20


def near_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows of the given patients, and of a few others, picked before anything is shuffled.

    Only the places that the patients hash to are broadcast, at most 2^20 numbers
    for a cohort of any size.  An exact join by patient has to follow.
    """
    place = F.pmod(F.xxhash64(*PATIENT_KEY), F.lit(PATIENT_PLACES)).cast("int")
    places = patients.select(place.alias("_place")).distinct()
    return rows.withColumn("_place", place).join(F.broadcast(places), "_place", "left_semi").drop("_place")


def cohort_extract(table: DataFrame, index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """Rows of ``table`` whose patient has any in-period indication.

    A semi join: the number of matching indications never multiplies rows.
    """
    keys = in_period_rows(index_all, period).select(*PATIENT_KEY)
    return table.filter(F.col("patid").isNotNull()).join(keys, PATIENT_KEY, "left_semi")
