"""Column-level functions: patient keys, date parsing, recodes, ages and bands."""

from .bands import charlson_age_points, charlson_band, onset_interval, pasc_status, year_month
from .demographics import (
    age_group,
    age_years,
    clean_ethnicity,
    clean_race,
    clean_sex,
    race_ethnicity,
    recode,
)
from .patient import PATIENT_KEY, as_date, in_period, parse_date_text, synthetic_patient_id

__all__ = [
    "PATIENT_KEY",
    "age_group",
    "age_years",
    "as_date",
    "charlson_age_points",
    "charlson_band",
    "clean_ethnicity",
    "clean_race",
    "clean_sex",
    "in_period",
    "onset_interval",
    "parse_date_text",
    "pasc_status",
    "race_ethnicity",
    "recode",
    "synthetic_patient_id",
    "year_month",
]
