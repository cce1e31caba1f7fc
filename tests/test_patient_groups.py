"""Episodes, matching, code search, release and clusters against hand-built rows and plain versions; all rows are made up."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest
from builders import INDEX_ALL, day
from pyspark.sql import functions as F

from cohortspark.operators import clusters, code_scan, episodes, matching, timeline
from cohortspark.operators.disclosure import hide_rare_traits
from cohortspark.operators.miswritten import miswritten_codes
from cohortspark.operators.pasc import CURRENT_WINDOW
from cohortspark.operators.regression import fit_logistic


def test_episodes_start_by_the_one_before(spark):
    rows = [("a", "1", day(d), "lab", "positive", None) for d in (100, 0, 60, 60, 189, 190, 191)]
    rows += [("a", "1", day(95), "lab", "negative", None), ("a", "1", None, "covid_dx", None, None)]
    rows += [("a", "2", day(3), "covid_dx", None, None), ("a", None, day(3), "covid_dx", None, None)]
    evidence = episodes.infection_evidence(spark.createDataFrame(rows, INDEX_ALL))
    assert {tuple(r) for r in episodes.infection_episodes(evidence).collect()} == {
        ("a", "1", 1, day(0), day(60), 2), ("a", "1", 2, day(100), day(189), 2), ("a", "1", 3, day(190), day(191), 2),
        ("a", "2", 1, day(3), day(3), 1),
    }
    assert episodes.infection_episodes(evidence.limit(0)).count() == 0


def test_miswritten_codes(spark):
    codes = spark.createDataFrame([("U07.1",), ("U071 ",), ("J12.82",), ("J12.82",), (" . ",), (None,)], "code string")
    rows = [
        (1, "a", "1", "u07.1"), (1, "a", "1", "u07.1"), (2, "a", "1", "u07.1"), (3, "a", "2", "u07.1"), (4, "a", None, "u07.1"),
        (5, "a", "2", "U07.1"), (6, "b", "1", "U07.1"), (7, "a", "1", "U071 "), (8, "a", "3", " J1282\t "),
        (9, "a", "3", ""), (10, "a", "3", "."), (11, "a", "3", None), (12, "a", "3", "J12.8"), (13, "b", "1", "U071"),
    ]
    found = miswritten_codes(spark.createDataFrame(rows, "diagnosisid bigint, site string, patid string, dx string"), codes)
    assert {tuple(r) for r in found.collect()} == {
        ("a", "u07.1", "U07.1", 4, 2, 1), ("a", " J1282\t ", "J12.82", 1, 1, 1), ("b", "U071", "U07.1", 1, 1, 0)
    }


def test_numbers_match_plain_counting(spark, tmp_path):
    pick = random.Random(7)
    rows = [(pick.choice(["big"] * 8 + ["small", None]), i) for i in range(4000)]
    pick.shuffle(rows)
    found = matching.numbered_in_groups(
        spark.createDataFrame(rows, "g string, i int").repartition(7), ["g"], ["i"], str(tmp_path / "numbered")
    )
    expected, seen = set(), Counter()
    for g, i in sorted(rows, key=lambda r: r[1]):
        seen[g] += 1
        expected.add((g, i, seen[g]))
    assert {tuple(r) for r in found.collect()} == expected


def test_numbers_go_on_across_partitions(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = matching.numbered_in_groups(
            spark.range(5000).withColumn("g", F.lit("only")), ["g"], ["id"], str(tmp_path / "numbered")
        )
        assert found.filter("number != id + 1").count() == 0 and found.count() == 5000
        saved = spark.read.parquet(str(tmp_path / "numbered"))
        assert saved.selectExpr("shiftright(_place, 33)").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pairs_use_nobody_twice(spark, tmp_path):
    pick = random.Random(1)
    people = [
        (str(i), f"a_{i}", day(pick.randrange(5)), pick.random() < 0.4, pick.choice("xyz") if i % 9 else None)
        for i in range(200)
    ]
    schema = "patid string, syn_pt_id string, index_date date, is_case boolean, kind string"
    pairs = matching.matched_pairs(spark.createDataFrame(people, schema), ["kind"], str(tmp_path / "numbered")).collect()
    expected = set()
    for kind in "xyz":
        sides = [sorted((p[2], p[1]) for p in people if p[4] == kind and p[3] == case) for case in (True, False)]
        expected |= {(a[1], b[1]) for a, b in zip(*sides)}
    assert {(p.case_id, p.control_id) for p in pairs} == expected and len(pairs) == len(expected)


def test_p_value_is_the_exact_sign_test(spark):
    counts = [(m, n) for n in (0, 1, 2, 3, 7, 40, 401, 3000) for m in {0, 1, n // 3, n // 2} if 2 * m <= n]
    rows = spark.createDataFrame(counts, "m bigint, n bigint")
    for m, n, p in rows.select("m", "n", code_scan.even_odds_p_value(F.col("m"), F.col("n"))).collect():
        exact = min(1.0, 2 * sum(math.comb(n, i) for i in range(m + 1)) / 2**n)
        assert p == pytest.approx(exact, rel=1e-9, abs=1e-300), (m, n)


def test_false_discovery_rates(spark):
    counts = [("dx", str(i), 0, a, b) for i, (a, b) in enumerate([(9, 0), (0, 9), (8, 1), (5, 5), (0, 0), (12, 1), (1, 0)])]
    schema = "kind string, code string, n_both bigint, n_case_only bigint, n_control_only bigint"
    found = sorted((r.p_value, r.q_value) for r in code_scan.with_p_values(spark.createDataFrame(counts, schema)).collect())
    n = len(counts)
    for at, (_, q) in enumerate(found):
        assert q == pytest.approx(min(1.0, *[p * n / (j + 1) for j, (p, _) in enumerate(found) if j >= at]))


def test_new_codes_of_pairs(spark):
    members = spark.createDataFrame(
        [("a", "1", "p", True, day(0)), ("a", "2", "p", False, day(10))],
        "site string, patid string, pair_id string, is_case boolean, index_date date",
    )
    events = [
        ("1", "new", 31), ("1", "new", 20), ("1", "old", -8), ("1", "old", 40), ("1", "late", 181), ("1", "both", 180),
        ("2", "both", 41), ("2", "old", 41), ("2", "near", 40), ("3", "new", 41),
    ]
    rows = spark.createDataFrame(
        [("a", p, "dx", c, day(d)) for p, c, d in events], "site string, patid string, kind string, code string, event_date date"
    )
    found = code_scan.new_codes_in_pairs(rows.union(rows), members, CURRENT_WINDOW)
    assert {tuple(r)[1:] for r in found.collect()} == {("new", 0, 1, 0), ("both", 1, 0, 0), ("old", 0, 0, 1)}


def test_release_shows_no_rare_mix(spark):
    pick = random.Random(2)
    rows = [(pick.choice("ab"), pick.choice(["F", "F", "M", None]), pick.choice("1234"), pick.choice("vwxyyyyz"), i)
            for i in range(400)] + [("c", "F", "1", "v", 1000 + i) for i in range(10)]
    traits = ["site", "sex", "age", "race"]
    frame = spark.createDataFrame(rows, "site string, sex string, age string, race string, result int")
    released = hide_rare_traits(frame, traits, ["race", "age", "sex"]).collect()
    mixes = Counter(tuple(r)[:4] for r in released)
    assert min(mixes.values()) >= 11 and len({r.result for r in released}) == len(released)
    common = Counter(r[:4] for r in rows)
    by_result = {r.result: tuple(r)[:4] for r in released}
    for row in rows:
        if common[row[:4]] >= 11:
            assert by_result[row[4]] == row[:4]
        elif row[4] in by_result:
            assert by_result[row[4]][3] == "*"
    assert all(i not in by_result for i in range(1000, 1010))  # ten patients of a site of their own


def test_few_sets_of_conditions_are_clusters_of_their_own(spark, tmp_path):
    held = {"1": "xy", "2": "xy", "3": "x", "4": "y", "5": "y", "6": "y"}
    onsets = spark.createDataFrame(
        [("a", p, f"a_{p}", c) for p, cs in held.items() for c in cs],
        "site string, patid string, syn_pt_id string, ccsr_category string",
    )
    found = {r.patid: r.cluster for r in clusters.condition_clusters(onsets, str(tmp_path / "few")).collect()}
    assert found == {"4": 1, "5": 1, "6": 1, "1": 2, "2": 2, "3": 3}
    assert clusters.condition_clusters(onsets.limit(0), str(tmp_path / "none")).count() == 0


def test_clusters_are_near_the_best_grouping(spark, tmp_path):
    pick = random.Random(4)
    sets = ["".join(s) for n in (1, 2, 3) for s in itertools.combinations("uvwxy", n)]
    held = {str(i): pick.choice(sets[:9]) for i in range(120)}
    onsets = spark.createDataFrame(
        [("a", p, f"a_{p}", c) for p, cs in held.items() for c in cs],
        "site string, patid string, syn_pt_id string, ccsr_category string",
    )
    clustered = clusters.condition_clusters(onsets, str(tmp_path / "sets"), k=2)
    weights = Counter(held.values())

    def spread(groups):
        total = 0.0
        for group in groups:
            n = sum(weights[s] for s in group)
            for c in "uvwxy":
                share = sum(weights[s] for s in group if c in s) / n if n else 0
                total += n * share * (1 - share)
        return total

    names = sorted(weights)
    splits = [[{s for i, s in enumerate(names) if bits >> i & 1 == side} for side in (0, 1)] for bits in range(1, 2 ** (len(names) - 1))]
    found = {side: {"".join(r.categories) for r in clustered.collect() if r.cluster == side} for side in (1, 2)}
    assert not found[1] & found[2]
    assert spread(found.values()) <= 1.05 * min(spread(s) for s in splits)
    profiles = clusters.cluster_profiles(clustered).collect()
    assert sum(round(r.share * r.n_patients) for r in profiles) == sum(len(s) for s in held.values())


def test_predicted_chance(spark):
    rows = spark.createDataFrame([(i % 3 == 0, float(i % 7)) for i in range(210)], "y boolean, x double").selectExpr("int(y) y", "x")
    fit = fit_logistic(rows, "y", ["x"])
    # with a free intercept the predicted chances add up to the outcomes
    assert rows.agg(F.sum(fit.chance())).first()[0] == pytest.approx(70)


def test_timeline_keeps_null_codes_and_drops_copies(spark):
    index = spark.createDataFrame([("a", "1", "a_1", day(0))], "site string, patid string, syn_pt_id string, index_date date")
    tables = {
        "diagnosis": spark.createDataFrame(
            [("a", "1", day(-2), 9, None, None), ("a", "1", day(-2), 9, None, None), ("a", "1", day(-2), 4, "X ", "AV"),
             ("a", "2", day(1), 5, "X", "AV"), ("a", "1", None, 6, "X", "AV"), ("a", None, day(1), 7, "X", "AV")],
            "site string, patid string, admit_date date, diagnosisid bigint, dx string, enc_type string"),
        "lab_result_cm": spark.createDataFrame(
            [], "site string, patid string, result_date date, lab_result_cm_id bigint, lab_loinc string, result_qual string, "
            "result_num float, result_unit string"),
        "prescribing": spark.createDataFrame(
            [("a", "1", "2021-06-02 00:00:00", 1, "7", None, 5), ("a", "1", "2021-02-30", 2, "7", None, 5)],
            "site string, patid string, rx_start_date string, prescribingid bigint, rxnorm_cui string, "
            "raw_rx_med_name string, rx_days_supply int"),
    }
    found = timeline.patient_timeline(index, tables).orderBy("event_date").collect()
    assert [tuple(r)[:3] for r in found] == [("a_1", day(-2), -2), ("a_1", dt.date(2021, 6, 2), 1)]
    assert [tuple(d) for d in found[0].diagnoses] == [(4, "X ", "AV"), (9, None, None)]
    assert found[0].labs == [] and [tuple(p) for p in found[1].prescriptions] == [(1, "7", None, 5)]
