"""Properties that hold on any input: order, partitioning and repeats change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import cohort, pasc
from cohortspark.plans.study import Study
from cohortspark.sources import codesets
from cohortspark.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def onsets(tables, diagnosis, index_all):
    idx = cohort.index_events(index_all)
    definition = codesets.pasc_definition(tables.pasc_definition)
    long_form = pasc.category_offsets(diagnosis, idx, definition, pasc.CURRENT_WINDOW, "2022-07-30")
    return pasc.new_conditions(long_form)


def test_index_has_one_row_per_patient(tables):
    idx = cohort.index_events(tables.index_all)
    assert idx.count() == idx.select("syn_pt_id").distinct().count()


def test_results_ignore_order_partitioning_and_repeats(tables):
    base = onsets(tables, tables.diagnosis, tables.index_all)
    shuffled_dx = tables.diagnosis.unionByName(tables.diagnosis).repartition(7, F.rand(seed=3))
    shuffled_ia = tables.index_all.unionByName(tables.index_all).repartition(3)
    again = onsets(tables, shuffled_dx, shuffled_ia)
    assert rows(base) == rows(again)


def test_onset_days_lie_in_window(tables):
    out = onsets(tables, tables.diagnosis, tables.index_all)
    lo, hi = out.agg(F.min("days_incidence"), F.max("days_incidence")).first()
    assert 31 <= lo and hi <= 180


def test_selectors_nest(tables):
    def ids(rule):
        return {r.syn_pt_id for r in cohort.select_patients(tables.index_all, rule).collect()}

    assert ids("two_outpatient") <= ids("outpatient") <= ids("covid_dx")
    assert ids("inpatient") <= ids("covid_dx")


def test_cohort_union_equals_fused_flags(tables):
    flags = {r.syn_pt_id for r in cohort.membership_flags(tables.index_all).filter("in_cohort").collect()}
    rows_in = cohort.in_period_rows(tables.index_all)
    union = set()
    for rule in ("lab", "inpatient", "two_outpatient"):
        union |= {r.syn_pt_id for r in cohort.select_patients(rows_in, rule).collect()}
    assert flags == union


def test_study_saves_each_step(spark, tables, tmp_path):
    study = Study(tables, workdir=str(tmp_path / "run"), extract_cohort=True)
    crosstab = study.run()
    for step in ("index", "pasc_patients", "flat_file", "crosstab"):
        assert spark.read.parquet(str(tmp_path / "run" / step)).count() > 0
    total = crosstab.filter("sex = 'All'").first()
    assert total.n_all == study.flat_file().filter("sex IS NOT NULL").select("syn_pt_id").distinct().count()


def test_wide_matrix_round_trips_to_long_form(spark, tables):
    from cohortspark.plans import jobs

    wide = jobs.pasc_category_matrix(spark, tables.data_dir)
    cats = [c for c in wide.columns if c != "syn_pt_id"]
    assert cats == sorted(cats)
    stacked = wide.unpivot("syn_pt_id", cats, "ccsr_category", "min_days").filter("min_days IS NOT NULL")
    long_form = jobs.pasc_category_days(spark, tables.data_dir)
    assert rows(stacked) == rows(long_form)


def test_category_can_be_the_simple_name(spark, tables):
    from cohortspark.plans.study import StudyParams

    simple = Study(tables, StudyParams(category="pasc_name_simple"), save=False).pasc_all()
    names = {r.pasc_name_simple for r in codesets.pasc_definition(tables.pasc_definition).collect()}
    got = {r.ccsr_category for r in simple.select("ccsr_category").distinct().collect()}
    assert got and got <= names
