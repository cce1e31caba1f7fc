"""Charlson prefix matching, shipped and repaired mappings, on a small made-up mapping."""

import datetime as dt

import pytest
from builders import diagnoses, positive_labs

from cohortspark.operators import charlson, cohort

# line_no, category, dx_type, dx, score, dx_clean: a subset of the shipped sheet with its defects.
MAPPING = [
    (2, "Acute myocardial infarction", "I10", "I21", 1, "I21"),
    (7, "Congestive heart failure", "I10", "I50", 1, "I50"),
    (8, "Congestive heart failure", "I9", "428", 1, "428"),
    (140, "Diabetes", "I10", "E119", 1, "E11.9"),
    (155, "Diabetes complications", "I10", "E112", 2, "E11.2"),
    (168, "Paraplegia", "I10", "G81 ", 2, "G81. "),
    (193, "Renal disease", "I10", "N18", 2, "N18"),
    (240, "Cancer", "I10", "C5", 2, "#VALUE!"),
    (249, "Cancer", "I10", "C80", 2, "C80"),
    (277, "Metastatic cancer", "I10", "C78", 3, "C78"),
    (279, "Metastatic cancer", "I10", "C80", 3, "C80"),
    (288, "HIV", "I9", "42", 6, "#VALUE!"),
    (291, "HIV", "I10", "B20", 6, "B20"),
]
SCHEMA = "line_no int, category string, dx_type string, dx string, score int, dx_clean string"

# codes on or before the index date -> (score as shipped, score repaired)
CASES = {
    "a": (["I21.4", "I21.9"], 1, 1),
    "b": (["E11.9", "E11.22"], 3, 3),
    "c": (["C78.00", "I50.9"], 4, 4),
    "d": (["C80.1"], 2, 2),
    "e": (["C50.911"], None, 2),
    "f": (["G81.90"], None, 2),
    "g": (["427.31"], None, None),
}
INDEX_DAY = dt.date(2021, 6, 1)


@pytest.fixture(scope="module")
def setup(spark):
    rows = [(p, code, INDEX_DAY) for p, (codes, *_) in CASES.items() for code in codes]
    rows += [("a", "B20", INDEX_DAY + dt.timedelta(days=1)), ("a", None, INDEX_DAY)]  # later code, null code
    dx = diagnoses(spark, rows)
    idx = cohort.index_events(positive_labs(spark, list(CASES), date=INDEX_DAY))
    raw = spark.createDataFrame(MAPPING, SCHEMA)
    return dx, idx, raw


@pytest.mark.parametrize("repaired", [False, True])
def test_scores(setup, repaired):
    dx, idx, raw = setup
    mapping = charlson.load_mapping_repaired(raw) if repaired else charlson.load_mapping(raw, warn=False)
    scores = charlson.charlson_scores(charlson.patient_categories(charlson.pre_index_codes(dx, idx), mapping))
    got = {r.patid: r.CCI_score for r in scores.collect()}
    want = {p: c[2 if repaired else 1] for p, c in CASES.items() if c[2 if repaired else 1] is not None}
    assert got == want


def test_repaired_prefixes(setup, spark):
    _, _, raw = setup
    got = {r.priority: r.dx_clean for r in charlson.load_mapping_repaired(raw).collect()}
    assert got[155] == "E11.2" and got[168] == "G81" and got[240] == "C5" and got[288] == "042"


def test_unusable_prefixes_are_flagged(setup):
    _, _, raw = setup
    flagged = {r.priority for r in charlson.load_mapping(raw, warn=False).filter("unusable").collect()}
    assert flagged == {168, 240, 288}


def test_prefix_match_earliest_line_wins(setup):
    dx, _, raw = setup
    got = {r.dx: (r.line_no, r.category) for r in charlson.prefix_match(dx, charlson.load_mapping(raw, False)).collect()}
    assert got["C80.1"] == (249, "Cancer")
    assert "427.31" not in got and "C50.911" not in got


def test_zero_scores_and_bands(setup, spark):
    dx, idx, raw = setup
    scores = charlson.charlson_scores(
        charlson.patient_categories(charlson.pre_index_codes(dx, idx), charlson.load_mapping(raw, warn=False))
    )
    allp = {r.patid: (r.CCI_score, r.CCI_category) for r in charlson.with_zero_scores(idx, scores).collect()}
    assert allp["g"] == (0, "0") and allp["c"] == (4, "4+") and allp["a"] == (1, "1-3")


def test_age_points_and_bands(spark):
    from cohortspark.functions import charlson_age_points, charlson_band

    ages = [(-3.0, 0), (49.99, 0), (50.0, 1), (59.99, 1), (60.0, 2), (69.5, 2), (70.0, 3), (79.99, 3), (80.0, 4),
            (101.0, 4), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in ages], "age double")
    assert [r.p for r in df.select(charlson_age_points("age").alias("p")).collect()] == [p for _, p in ages]
    scores = spark.createDataFrame([(s,) for s in [0, 1, 3, 4, 12, None]], "s int")
    assert [r.b for r in scores.select(charlson_band("s").alias("b")).collect()] == ["0", "1-3", "1-3", "4+", "4+", None]


def test_the_wide_category_table_holds_every_weight(spark, small_dir):
    from cohortspark.plans import jobs

    long_form = {(r.syn_pt_id, r.category): r.score for r in jobs.charlson_categories(spark, small_dir).collect()}
    wide = [row.asDict() for row in jobs.charlson_category_matrix(spark, small_dir).collect()]
    cells = {(row["syn_pt_id"], c): v for row in wide for c, v in row.items() if c != "syn_pt_id" and v is not None}
    assert cells == long_form


def test_a_very_long_code_matches_by_its_start(spark):
    mapping = spark.createDataFrame(
        [(1, "Cancer", "C80", 6), (2, "Heart", "I21", 1)], "priority int, category string, dx_clean string, score int"
    )
    codes = spark.createDataFrame([("I21." + "9" * 200_000,), ("C8",), ("",)], "dx string")  # a made-up dirty code
    assert [(len(r.dx), r.category) for r in charlson.match_codes(codes, mapping).collect()] == [(200_004, "Heart")]
