"""Cohort membership and index-event rules on made-up indication rows."""

import datetime as dt

from builders import INDEX_ALL

from cohortspark.operators import cohort

D = dt.date


def index_of(spark, rows):
    df = spark.createDataFrame(rows, INDEX_ALL)
    return {r.patid: r for r in cohort.index_events(df).collect()}


def test_outpatient_rules(spark):
    rows = [
        ("s", "a", D(2021, 1, 5), "covid_dx", None, "AV"),
        ("s", "a", D(2021, 1, 5), "covid_dx", None, "ED"),  # same day: not two dates
        ("s", "b", D(2021, 1, 5), "covid_dx", None, "AV"),
        ("s", "b", D(2021, 2, 5), "covid_dx", None, "ED"),
        ("s", "c", D(2020, 1, 5), "covid_dx", None, "AV"),  # before the study period
        ("s", "c", D(2021, 2, 5), "covid_dx", None, "AV"),
    ]
    got = index_of(spark, rows)
    assert set(got) == {"b"}
    assert got["b"].index_date == D(2021, 1, 5)


def test_eligibility_and_earliest_row(spark):
    rows = [
        ("s", "px", D(2021, 1, 1), "paxlovid", None, None),
        ("s", "neg", D(2021, 1, 1), "lab", "negative", None),
        ("s", "mix", D(2021, 1, 1), "paxlovid", None, None),
        ("s", "mix", D(2021, 1, 2), "lab", "negative", None),
        ("s", "mix", D(2021, 1, 3), "lab", "positive", None),
        ("s", "av", D(2021, 3, 1), "covid_dx", None, "AV"),
        ("s", "av", D(2021, 6, 1), "lab", "positive", None),
        ("s", "nul", D(2021, 3, 1), "lab", None, None),
        ("s", "nul", D(2021, 4, 1), "covid_dx", None, "IP"),
        ("s", "first", D(2020, 3, 1), "lab", "positive", None),
        ("s", "last", D(2022, 7, 30), "lab", "positive", None),
        ("s", "after", D(2022, 7, 31), "lab", "positive", None),
        ("s", None, D(2021, 1, 1), "lab", "positive", None),
    ]
    got = index_of(spark, rows)
    assert set(got) == {"mix", "av", "nul", "first", "last"}
    assert got["mix"].index_type == "lab" and got["mix"].index_date == D(2021, 1, 3)
    assert got["av"].index_type == "covid_dx"
    assert got["nul"].index_type == "lab" and got["nul"].index_result is None


def test_ties_and_repeats(spark):
    rows = [
        ("s", "t", D(2021, 1, 1), "lab", "positive", None),
        ("s", "t", D(2021, 1, 1), "covid_dx", None, None),
        ("s", "t", D(2021, 1, 1), "covid_dx", None, "IP"),
        ("s", "t", D(2021, 1, 1), "covid_dx", None, "IP"),
    ]
    got = index_of(spark, rows)
    assert (got["t"].index_type, got["t"].enc_type) == ("covid_dx", "IP")


def test_selectors_and_flags(spark):
    rows = [
        ("s", "r", D(2019, 1, 1), "remdesivir", None, None),
        ("s", "p", D(2021, 1, 1), "paxlovid", None, None),
        ("s", "o", D(2021, 1, 1), "covid_dx", None, "TH"),
        ("s", "o", D(2021, 2, 1), "covid_dx", None, "OA"),
        ("s", "o", D(2021, 2, 1), "covid_dx", None, None),
    ]
    df = spark.createDataFrame(rows, INDEX_ALL)

    def pts(rule):
        return {r.syn_pt_id for r in cohort.select_patients(df, rule).collect()}

    assert pts("remdesivir") == {"s_r"}
    assert pts("paxlovid") == {"s_p"}
    assert pts("two_outpatient") == {"s_o"} and pts("two_outpatient") <= pts("outpatient") <= pts("covid_dx")
    flags = {r.syn_pt_id: r for r in cohort.membership_flags(df).collect()}
    assert "s_r" not in flags  # only out-of-period rows
    assert flags["s_o"].two_outpatient and flags["s_o"].in_cohort and not flags["s_p"].in_cohort


def test_index_delay_counts_from_any_in_period_indication(spark):
    rows = [
        ("s", "px", D(2021, 1, 1), "paxlovid", None, None),  # antiviral first: counts, never indexes
        ("s", "px", D(2021, 1, 11), "lab", "positive", None),
        ("s", "neg", D(2021, 2, 1), "lab", "negative", None),
        ("s", "neg", D(2021, 2, 3), "covid_dx", None, "IP"),
        ("s", "same", D(2021, 3, 1), "lab", "positive", None),
        ("s", "same", D(2021, 3, 1), "lab", "positive", None),  # repeated row
        ("s", "early", D(2019, 12, 1), "paxlovid", None, None),  # before the study period: ignored
        ("s", "early", D(2021, 4, 1), "lab", "positive", None),
        ("s", "out", D(2021, 5, 1), "paxlovid", None, None),  # never in the cohort: absent
    ]
    got = {r.syn_pt_id: r for r in cohort.index_delays(spark.createDataFrame(rows, INDEX_ALL)).collect()}
    assert {k: got[k].delay_days for k in got} == {"s_px": 10, "s_neg": 2, "s_same": 0, "s_early": 0}
    assert got["s_px"].first_indication_date == D(2021, 1, 1)
    assert got["s_neg"].index_type == "covid_dx"
