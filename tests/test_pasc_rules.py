"""Boundary days of both PASC algorithms, per patient and category."""

import datetime as dt

import pytest
from builders import DEFINITION, day, diagnoses, positive_labs

from cohortspark.operators import cohort, pasc

END = "2022-07-30"

# offsets of one category -> (current onset, legacy minimum, legacy status, subphenotype band)
CASES = {
    "p01": ([-8], None, -8, -1, None),
    "p02": ([-7], None, -7, 0, None),
    "p03": ([-6, 0, 29], None, None, None, None),
    "p04": ([30], None, 30, 0, "30-59"),
    "p05": ([31], 31, 31, 1, "30-59"),
    "p06": ([149], 149, 149, 1, "120-149"),
    "p07": ([180], 180, 180, 1, "150+"),
    "p08": ([181], None, None, None, None),
    "p09": ([-400, 40], None, -400, -1, None),
    "p10": ([-7, 40], 40, -7, 0, None),
    "p11": ([10, 40], 40, 40, 1, "30-59"),
    "p12": ([30, 40], 40, 30, 0, "30-59"),
}


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(p, "R53.83", day(d)) for p, (offs, *_) in CASES.items() for d in offs]
    rows += [(p, "R53.83", day(d)) for p, (offs, *_) in CASES.items() for d in offs]  # repeats change nothing
    # two patients with identical offsets; and Anemia and Fever on the same day
    rows += [("q1", "D64.9", day(50)), ("q2", "D64.9", day(50)), ("q1", "R50.9", day(50)), ("q2", "R50.9", day(50))]
    dx = diagnoses(spark, rows)
    idx = cohort.index_events(positive_labs(spark, list(CASES) + ["q1", "q2"]))
    definition = spark.createDataFrame(
        [("R53.83", "Malaise and fatigue"), ("D64.9", "Anemia"), ("R50.9", "Fever")], DEFINITION
    )
    current = pasc.category_offsets(dx, idx, definition, pasc.CURRENT_WINDOW, END)
    legacy = pasc.category_offsets(dx, idx, definition, pasc.LEGACY_WINDOW, END)
    return idx, current, legacy


def _by_patient(df, col):
    return {r.patid: r[col] for r in df.collect()}


def test_current_onsets(frames):
    _, current, _ = frames
    got = _by_patient(pasc.new_conditions(current).filter("ccsr_category = 'Malaise and fatigue'"), "days_incidence")
    want = {p: c[1] for p, c in CASES.items() if c[1] is not None}
    assert got == want


def test_legacy_minimum_and_status(frames):
    _, _, legacy = frames
    malaise = pasc.category_status(legacy).filter("ccsr_category = 'Malaise and fatigue'")
    assert _by_patient(malaise, "min_days") == {p: c[2] for p, c in CASES.items() if c[2] is not None}
    assert _by_patient(malaise, "status") == {p: c[3] for p, c in CASES.items() if c[3] is not None}


def test_subphenotype_band_and_flag(frames):
    idx, _, legacy = frames
    pts = pasc.pasc_patient_list(idx, legacy)
    bands = _by_patient(pts, "subphenotype_interval")
    for p, c in CASES.items():
        assert bands[p] == c[4], p
    flags = _by_patient(pts, "pasc_yn")
    assert flags["p05"] == 1 and flags["p04"] == 0 and flags["p03"] == 0


def test_equal_offsets_keep_both_patients_and_ties_go_to_first_name(frames):
    idx, _, legacy = frames
    pts = {r.patid: r for r in pasc.pasc_patient_list(idx, legacy).collect()}
    assert pts["q1"].pasc_yn == 1 and pts["q2"].pasc_yn == 1
    assert pts["q1"].subphenotype_name == "Anemia" and pts["q2"].subphenotype_name == "Anemia"
    assert pts["q1"].subphenotype_days == 50


def test_onset_month_and_year(frames):
    _, current, _ = frames
    row = pasc.new_conditions(current).filter("patid = 'p05'").collect()[0]
    assert (row.year_incidence, row.month_incidence) == (row.date_incidence.year, row.date_incidence.month)


def test_study_end_cuts_diagnoses(spark):
    dx = diagnoses(spark, [("z", "R53.83", day(40, base=dt.date(2022, 7, 1)))])
    idx = cohort.index_events(positive_labs(spark, ["z"], date=dt.date(2022, 7, 1)))
    definition = spark.createDataFrame([("R53.83", "Malaise and fatigue")], DEFINITION)
    cut = pasc.category_offsets(dx, idx, definition, pasc.CURRENT_WINDOW, END)
    uncut = pasc.category_offsets(dx, idx, definition, pasc.CURRENT_WINDOW, None)
    assert cut.count() == 0 and uncut.count() == 1
