"""Infection episodes: which records tell of one infection, and which of the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patient import PATIENT_KEY
from ..sources.schema import require_columns
from .cohort import StudyPeriod, in_period_rows, is_type, lab_positive

REINFECTION_DAYS = 90


def infection_evidence(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """Indications in the study period that show an infection: positive labs and COVID-19 diagnoses."""
    return in_period_rows(index_all, period).filter(lab_positive() | is_type("covid_dx"))


def _episodes(dates: Column, days: int) -> Column:
    """Episodes of an ascending list of dates, as an array of (start_date, end_date, n_days)."""

    def episode(start: Column, end: Column, n_days: Column) -> Column:
        return F.struct(start.alias("start_date"), end.alias("end_date"), n_days.cast("long").alias("n_days"))

    def place(found: Column, date: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        opens = F.array(episode(date, date, F.lit(1)))
        grown = F.array(episode(last["start_date"], date, last["n_days"] + 1))
        is_next = last.isNull() | (F.datediff(date, last["start_date"]) >= days)
        return F.when(is_next, F.concat(found, opens)).otherwise(
            F.concat(F.slice(found, F.lit(1), F.size(found) - 1), grown)
        )

    none = F.array().cast("array<struct<start_date:date,end_date:date,n_days:bigint>>")
    return F.aggregate(dates, none, place)


def infection_episodes(evidence: DataFrame, days: int = REINFECTION_DAYS) -> DataFrame:
    """One row per patient and episode, numbered from 1, with its first and last date and how many dates it has.

    An episode takes in everything less than ``days`` after its start; the next
    record opens another.  Where an episode starts depends on the one before, so
    a patient's dates are gone through in order.  They are distinct dates, which
    are brought together before the shuffle and can't outnumber the days of the
    period, however many records a patient has.
    """
    require_columns(evidence, [*PATIENT_KEY, "index_date"], "infection evidence")
    dated = evidence.filter(F.col("index_date").isNotNull())
    dates = dated.groupBy(*PATIENT_KEY).agg(F.array_sort(F.collect_set("index_date")).alias("_dates"))
    return dates.select(*PATIENT_KEY, F.posexplode(_episodes(F.col("_dates"), days)).alias("_at", "_e")).select(
        *PATIENT_KEY, (F.col("_at") + 1).alias("episode"), "_e.start_date", "_e.end_date", "_e.n_days"
    )
