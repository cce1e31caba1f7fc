"""Demographic cleanup: labels, race-ethnicity group and age bands per demographic row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.demographics import (
    age_group,
    age_years,
    clean_ethnicity,
    clean_race,
    clean_sex,
    race_ethnicity,
)
from ..functions.patient import synthetic_patient_id
from ..sources.schema import require_columns

DEMOGRAPHIC_COLUMNS = ["site", "patid", "birth_date", "sex", "race", "hispanic"]


def distinct_demographics(demographic: DataFrame) -> DataFrame:
    """Exact repeated rows count once; differing rows of one patient are all kept."""
    require_columns(demographic, DEMOGRAPHIC_COLUMNS, "demographic")
    return demographic.select(*DEMOGRAPHIC_COLUMNS).distinct()


def clean_demographics(demographic: DataFrame, as_of) -> DataFrame:
    """Study labels for every distinct demographic row, with age and age group on ``as_of``.

    Pure projections: no shuffle beyond the distinct.
    """
    d = distinct_demographics(demographic)
    age = age_years("birth_date", as_of)
    return d.select(
        "site",
        "patid",
        synthetic_patient_id().alias("syn_pt_id"),
        "birth_date",
        clean_sex("sex").alias("sex"),
        clean_race("race").alias("race"),
        clean_ethnicity("hispanic").alias("hispanic"),
    ).select(
        "*",
        race_ethnicity("hispanic", "race").alias("race_ethnicity"),
        age.alias("age_as_of_today"),
        age_group(age).alias("age_as_of_today_group"),
    )
