"""Randomized checks of cohort, age-band and prefix rules against direct Python versions."""

import datetime as dt

from builders import INDEX_ALL
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortspark.functions import age_group
from cohortspark.operators import charlson, cohort

START, END = dt.date(2020, 3, 1), dt.date(2022, 7, 30)
TYPES = ["lab", "covid_dx", "paxlovid", "remdesivir", "pasc"]
RESULTS = ["positive", "negative", None, "Positive"]
ENCS = ["IP", "EI", "AV", "ED", "TH", "OA", "OT", None]

row = st.tuples(
    st.sampled_from(["s1", "s2"]),
    st.sampled_from(["1", "2", "3", None]),
    st.one_of(st.none(), st.dates(dt.date(2020, 2, 25), dt.date(2020, 3, 8)),
              st.dates(dt.date(2022, 7, 25), dt.date(2022, 8, 3))),
    st.sampled_from(TYPES),
    st.sampled_from(RESULTS),
    st.sampled_from(ENCS),
)


def python_index(rows):
    """Direct reading of the rules: period first, then cohort, then the first eligible row."""
    kept = [r for r in rows if r[1] is not None and r[2] is not None and START <= r[2] <= END]
    by_patient = {}
    for r in kept:
        by_patient.setdefault((r[0], r[1]), []).append(r)
    out = {}
    for (site, patid), rs in by_patient.items():
        lab = any(r[3] == "lab" and r[4] == "positive" for r in rs)
        inpt = any(r[3] == "covid_dx" and r[5] in ("IP", "EI") for r in rs)
        out_dates = {r[2] for r in rs if r[3] == "covid_dx" and r[5] in ("AV", "ED", "TH", "OA")}
        if not (lab or inpt or len(out_dates) >= 2):
            continue
        eligible = [r for r in rs if r[3] != "paxlovid" and not (r[3] == "lab" and r[4] == "negative")]

        def key(r):
            return (r[2], r[3] is None, r[3] or "", r[5] is None, r[5] or "", r[4] is None, r[4] or "")

        best = min(eligible, key=key)
        out[f"{site}_{patid}"] = (best[2], best[3], best[4], best[5])
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_index_events_match_direct_rules(spark, rows):
    df = spark.createDataFrame(rows, INDEX_ALL)
    got = {r.syn_pt_id: (r.index_date, r.index_type, r.index_result, r.enc_type)
           for r in cohort.index_events(df).collect()}
    assert got == python_index(rows)


def python_age_group(a):
    if a is None:
        return "unknown"
    r = round(a)  # Python rounds half to even
    if r < 0:
        return "unknown"
    for upper, label in [(0, "<1"), (4, "1-4"), (9, "5-9"), (15, "10-15"), (20, "16-20"), (35, "21-35"),
                         (45, "36-45"), (55, "46-55"), (65, "56-65")]:
        if r <= upper:
            return label
    return "66+"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(-3, 120, allow_nan=False),
                          st.integers(-2, 120).map(lambda i: i + 0.5)), min_size=1, max_size=40))
def test_age_group_matches_round_half_even(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r.g for r in df.select(age_group("age").alias("g")).collect()]
    assert got == [python_age_group(a) for a in ages]


MAPPING = [(1, "A", "I10", "I21", 1, "I21"), (2, "B", "I10", "I2", 2, "I2"), (3, "C", "I10", "E11.", 1, "E11."),
           (4, "D", "I10", "E11.2", 2, "E11.2"), (5, "E", "I9", "4", 3, "4"), (6, "F", "I10", "X ", 1, "X ")]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="IE12.4 X", min_size=0, max_size=7), min_size=1, max_size=30))
def test_prefix_match_matches_startswith(spark, codes):
    dx = spark.createDataFrame([(c,) for c in codes], "dx string")
    mapping = charlson.load_mapping(
        spark.createDataFrame(MAPPING, "line_no int, category string, dx_type string, dx string, score int, "
                                       "dx_clean string"), warn=False)
    got = {r.dx: r.category for r in charlson.prefix_match(dx, mapping).collect()}
    want = {}
    for c in set(codes):
        hits = [m for m in MAPPING if c.startswith(m[5])]
        if hits:
            want[c] = min(hits)[1]
    assert got == want


OFFSETS = [-400, -8, -7, -6, 0, 29, 30, 31, 100, 149, 150, 180, 181]
CODES = {"R53.83": ["Malaise and fatigue"], "D64.9": ["Anemia"], "R05": ["Respiratory signs and symptoms", "Anemia"]}


def python_pasc(dx_rows):
    """dx_rows: (patient, code, offset). Returns current onsets and legacy (status, subphenotype) per patient."""
    current, legacy = {}, {}
    for p, code, d in dx_rows:
        for cat in CODES[code]:
            if not (-7 <= d <= 30) and d <= 180:
                current[(p, cat)] = min(current.get((p, cat), d), d)
            if not (-7 < d < 30) and d <= 180:
                legacy[(p, cat)] = min(legacy.get((p, cat), d), d)
    onsets = {k: v for k, v in current.items() if v >= 0}
    flags, subs = {}, {}
    for (p, cat), m in legacy.items():
        flags[p] = max(flags.get(p, 0), 1 if m > 30 else 0)
        if m >= 0 and (p not in subs or (m, cat) < subs[p]):
            subs[p] = (m, cat)
    return onsets, flags, subs


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(sorted(CODES)),
                          st.sampled_from(OFFSETS)), min_size=1, max_size=20))
def test_pasc_rules_match_direct_reading(spark, dx_rows):
    from builders import DEFINITION, day, diagnoses, positive_labs

    from cohortspark.operators import pasc

    dx = diagnoses(spark, [(p, code, day(d)) for p, code, d in dx_rows])
    idx = cohort.index_events(positive_labs(spark, ["a", "b", "c"]))
    definition = spark.createDataFrame([(c, cat) for c, cats in CODES.items() for cat in cats], DEFINITION)
    current = pasc.category_offsets(dx, idx, definition, pasc.CURRENT_WINDOW, END)
    legacy = pasc.category_offsets(dx, idx, definition, pasc.LEGACY_WINDOW, END)
    onsets, flags, subs = python_pasc(dx_rows)
    got_onsets = {(r.patid, r.ccsr_category): r.days_incidence for r in pasc.new_conditions(current).collect()}
    assert got_onsets == onsets
    pts = {r.patid: r for r in pasc.pasc_patient_list(idx, legacy).collect()}
    for p in ("a", "b", "c"):
        assert pts[p].pasc_yn == flags.get(p, 0)
        want = subs.get(p)
        assert (pts[p].subphenotype_days, pts[p].subphenotype_name) == (want if want else (None, None))
