"""Statistical analyses against plain versions and hand-built rows; all rows are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from builders import INDEX_ALL, day
from pyspark.sql import functions as F

from cohortspark.operators import comparison, controls
from cohortspark.operators.cooccurrence import cooccurrence
from cohortspark.operators.regression import fit_logistic
from cohortspark.operators.survival import cumulative_incidence
from cohortspark.plans import analyses
from cohortspark.plans.study import Study
from cohortspark.sources.tables import Tables

FOLLOWED = "site string, days_followed int, onset_day int"


def plain_kaplan_meier(patients, first, last):
    free, rows = 1.0, []
    for t in range(first, last + 1):
        risk = [o for f, o in patients if f is not None and f >= t and (o is None or o >= t)]
        onsets = sum(o == t for o in risk)
        free *= 1 - onsets / len(risk) if risk else 1
        rows.append((t, len(risk), onsets, pytest.approx(1 - free)))
    return rows


def test_incidence_matches_plain_kaplan_meier_per_site(spark):
    pick = random.Random(3)
    patients = [("a", pick.choice([None, *range(0, 60)]), pick.choice([None, None, *range(10, 70)])) for _ in range(300)]
    patients += [(None, 15, 12), (None, 20, None), ("b", 5, None)]
    found = cumulative_incidence(spark.createDataFrame(patients, FOLLOWED), 10, 40, by=["site"]).orderBy("day").collect()
    for site in ("a", "b", None):
        expected = plain_kaplan_meier([p[1:] for p in patients if p[0] == site], 10, 40)
        assert [tuple(r)[1:5] for r in found if r.site == site] == expected


def test_incidence_by_hand(spark):
    patients = spark.createDataFrame([("a", 100, 10), ("a", 100, 12), ("a", 11, None), ("a", 100, None)], FOLLOWED)
    rows = cumulative_incidence(patients, 10, 13).orderBy("day").collect()
    assert [tuple(r)[:3] for r in rows] == [(10, 4, 1), (11, 3, 0), (12, 2, 1), (13, 1, 0)]
    assert [r.cumulative_incidence for r in rows] == [pytest.approx(v) for v in (0.25, 0.25, 0.625, 0.625)]
    # Greenwood: sqrt(1 / (4 * 3)) times the share without onset
    assert rows[0].standard_error == pytest.approx(0.75 * math.sqrt(1 / 12))
    empty = cumulative_incidence(patients.limit(0), 31, 180)
    assert empty.count() == 150 and empty.filter("n_at_risk > 0 or cumulative_incidence != 0").count() == 0


def test_fit_is_the_minimum_of_the_penalised_loss(spark):
    pick = np.random.default_rng(5)
    x = np.column_stack([pick.normal(50, 20, 3000), pick.integers(0, 2, 3000)])
    y = (pick.random(3000) < 1 / (1 + np.exp(3 - 0.04 * x[:, 0] - 0.5 * x[:, 1]))).astype(int)
    rows = [(int(a), float(b), int(c)) for a, (b, c) in zip(y, x)] + [(1, None, 0), (None, 1.0, 1)]
    fit = fit_logistic(spark.createDataFrame(rows, "y int, age double, f int"), "y", ["age", "f"], penalty=2.0)
    assert (fit.n_observations, fit.n_positive) == (3000, y.sum())
    b = np.array(list(fit.coefficients.values()))
    assert list(fit.coefficients) == ["intercept", "age", "f"]
    full = np.column_stack([np.ones(len(x)), x])
    # the loss is strictly convex, so only its minimum has no slope
    slope = full.T @ (1 / (1 + np.exp(-full @ b)) - y) + 2.0 * np.array([0, b[1], b[2]])
    assert np.abs(slope).max() < 1e-5
    assert fit.odds_ratios["f"] == pytest.approx(math.exp(b[2]))


def test_no_fit_without_both_outcomes(spark):
    rows = spark.createDataFrame([(1, 2.0), (1, 3.0)], "y int, x double")
    assert fit_logistic(rows, "y", ["x"]) is None
    assert fit_logistic(rows.limit(0), "y", ["x"]) is None


def test_separable_outcomes_fit_with_a_penalty(spark):
    rows = spark.createDataFrame([(int(i > 50), float(i * 40)) for i in range(100)], "y int, x double")
    assert fit_logistic(rows, "y", ["x"]).coefficients["x"] > 0


def test_comparison_of_rows_with_nulls(spark):
    schema = "site string, kind string, at date"
    stored = [("a", "lab", day(0)), ("a", "lab", day(0)), ("a", None, None), (None, "lab", None), ("b", "lab ", day(1))]
    rebuilt = [("a", "lab", day(0)), ("a", None, None), ("b", "lab", day(1)), ("b", "lab", None), ("b", "lab", None)]
    compared = comparison.compare_rows(
        spark.createDataFrame(stored, schema), spark.createDataFrame(rebuilt, schema), ["site", "kind", "at"]
    )
    assert {tuple(r) for r in compared.collect()} == {
        ("a", "lab", day(0), "both"), ("a", None, None, "both"), (None, "lab", None, "stored"),
        ("b", "lab ", day(1), "stored"), ("b", "lab", day(1), "rebuilt"), ("b", "lab", None, "rebuilt"),
    }
    counts = comparison.side_counts(compared, ["site"]).collect()
    assert {tuple(r) for r in counts} == {("a", 2, 0, 0), (None, 0, 1, 0), ("b", 0, 1, 2)}


def test_differing_indications_are_saved_with_their_side(spark, small_dir):
    counts = analyses.index_all_reconciliation(spark, small_dir)
    folder = counts.inputFiles()[0].rsplit("/counts/", 1)[0]
    saved = spark.read.parquet(f"{folder}/differences").groupBy("side").count().collect()
    totals = counts.agg(F.sum("n_only_stored"), F.sum("n_only_rebuilt")).first()
    assert {r["side"]: r["count"] for r in saved} == {"stored": totals[0], "rebuilt": totals[1]}


def test_controls_only_ever_tested_negative(spark):
    rows = [
        ("a", "1", day(9), "lab", "negative", None), ("a", "1", day(4), "lab", "negative", None),
        ("a", "2", day(0), "lab", "negative", None), ("a", "2", dt.date(2019, 1, 1), "lab", "positive", None),
        ("a", "3", day(0), "lab", "negative", None), ("a", "3", None, "paxlovid", None, None),
        ("a", "4", day(0), "lab", None, None), ("a", "5", dt.date(2023, 1, 1), "lab", "negative", None),
        ("a", "6", None, "lab", "negative", None), ("a", None, day(0), "lab", "negative", None),
        ("b", "6", dt.date(2022, 7, 30), "lab", "negative", None), ("b", "6", None, "lab", "negative", None),
    ]
    found = controls.negative_controls(spark.createDataFrame(rows, INDEX_ALL)).collect()
    assert {(r.syn_pt_id, r.index_date) for r in found} == {("a_1", day(4)), ("b_6", dt.date(2022, 7, 30))}


def test_excess_with_and_without_controls(spark):
    groups = spark.createDataFrame(
        [("a", str(i), i < 4) for i in range(10)], "site string, patid string, is_case boolean"
    )
    onsets = spark.createDataFrame(
        [("a", "0", "x"), ("a", "1", "x"), ("a", "5", "x"), ("a", "2", "y")], "site string, patid string, ccsr_category string"
    )
    categories = spark.createDataFrame([("x",), ("y",), ("z",), ("z",)], "ccsr_category string")

    def report(groups):
        return {r[0]: tuple(r)[1:] for r in controls.excess_over_controls(onsets, groups, categories).collect()}

    assert report(groups) == {
        "x": (2, 4, 0.5, 1, 6, pytest.approx(1 / 6), pytest.approx(3.0)),
        "y": (1, 4, 0.25, 0, 6, 0.0, None),
        "z": (0, 4, 0.0, 0, 6, 0.0, None),
    }
    assert report(groups.filter("is_case"))["x"] == (2, 4, 0.5, 0, 0, None, None)
    assert report(groups.limit(0))["z"] == (0, 0, None, 0, 0, None, None)


def test_no_patient_is_case_and_control(spark, small_dir):
    t = Tables(spark, small_dir)
    cases, others = Study(t).index(), controls.negative_controls(t.index_all)
    assert others.count() > 0
    assert cases.join(others, ["site", "patid"]).count() == 0


def test_pairs_of_conditions(spark):
    rows = [("a", p, c) for p, held in {"1": "xyz", "2": "xy", "3": "x", "4": "yZ"}.items() for c in held]
    onsets = spark.createDataFrame([*rows, rows[0]], "site string, patid string, ccsr_category string")
    found = {tuple(r) for r in cooccurrence(onsets, 10).collect()}
    assert found == {
        ("x", "y", 2, 3, 3, 20 / 9), ("x", "z", 1, 3, 1, 10 / 3), ("y", "z", 1, 3, 1, 10 / 3), ("Z", "y", 1, 1, 3, 10 / 3)
    }
    assert cooccurrence(onsets.limit(0), 0).count() == 0
