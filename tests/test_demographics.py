"""Demographic recodes, race-ethnicity rules and age bands."""

import datetime as dt

import pytest

from cohortspark.functions import age_group, age_years, clean_ethnicity, clean_race, clean_sex, race_ethnicity
from cohortspark.operators.demographics import clean_demographics

AGES = [(-0.6, "unknown"), (-0.4, "<1"), (0.5, "<1"), (0.6, "1-4"), (4.5, "1-4"), (9.5, "10-15"),
        (20.5, "16-20"), (65.4, "56-65"), (65.5, "66+"), (None, "unknown"), (float("nan"), "unknown")]


def test_age_group_boundaries(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGES], "age double")
    got = [r.g for r in df.select(age_group("age").alias("g")).collect()]
    assert got == [g for _, g in AGES]


def test_age_in_mean_years(spark):
    df = spark.createDataFrame([(dt.date(2013, 3, 1),), (None,), (dt.date(2030, 1, 1),)], "b date")
    got = [r.a for r in df.select(age_years("b", "2023-03-01").alias("a")).collect()]
    assert got[0] == pytest.approx(3652 / 365.2425)
    assert got[1] is None and got[2] < 0


RACE_ETHNICITY = [
    ("N", "5", "Non-Hispanic white"),
    ("N", "03", "Non-Hispanic black"),
    ("Y", None, "Hispanic"),
    ("N", "02", "Non-hispanic Asian"),
    ("UN", "05", "Missing/Unknown"),
    ("UN", "06", "Other"),
    ("OT", "02", "Other"),
    ("N", "", "Missing/Unknown"),
    (None, "05", "ISSUE WITH RACE OR ETHNICITY COLUMN"),
    ("N", "ZZ", "ISSUE WITH RACE OR ETHNICITY COLUMN"),
]


def test_race_ethnicity_rules_on_cleaned_labels(spark):
    df = spark.createDataFrame([(h, r) for h, r, _ in RACE_ETHNICITY], "hispanic string, race string")
    cleaned = df.select(clean_ethnicity("hispanic").alias("h"), clean_race("race").alias("r"))
    got = [x.g for x in cleaned.select(race_ethnicity("h", "r").alias("g")).collect()]
    assert got == [g for *_, g in RACE_ETHNICITY]


def test_recodes_are_exact_and_pass_other_values_through(spark):
    df = spark.createDataFrame(
        [("F", "01", "Y"), ("f", "001", "y"), ("", "", ""), (None, None, None), ("Male", "0", "R")],
        "sex string, race string, hispanic string",
    )
    got = [tuple(r) for r in df.select(clean_sex("sex"), clean_race("race"), clean_ethnicity("hispanic")).collect()]
    assert got == [
        ("Female", "American Indian or Alaska Native", "Hispanic"),
        ("f", "001", "y"),
        ("", "", ""),
        (None, None, None),
        ("Male", "Unknown", "Refuse to answer"),
    ]


def test_cleanup_keeps_distinct_rows_per_patient(spark):
    rows = [("s", "1", dt.date(1990, 1, 1), "F", "05", "N")] * 2 + [("s", "1", dt.date(1990, 1, 1), "M", "05", "N")]
    df = spark.createDataFrame(rows, "site string, patid string, birth_date date, sex string, race string, hispanic string")
    out = clean_demographics(df, "2023-03-01").collect()
    assert sorted(r.sex for r in out) == ["Female", "Male"]
    assert {r.race_ethnicity for r in out} == {"Non-Hispanic white"}
    assert {r.syn_pt_id for r in out} == {"s_1"}
