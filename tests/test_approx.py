"""Approximate reports against exact brute-force answers, within their stated error."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortspark.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_patients_per_site_within_five_percent(spark, data_dir):
    est = {r.site: r.est_patients for r in jobs.approx_patients_per_site(spark, data_dir).collect()}
    dx = spark.read.parquet(os.path.join(data_dir, "diagnosis.parquet"))
    exact = {r.site: r.n for r in dx.groupBy("site").agg(
        F.count_distinct(F.concat("site", F.lit("_"), "patid")).alias("n")).collect()}
    assert set(est) == set(exact)
    for site, n in exact.items():
        assert abs(est[site] - n) <= 0.05 * n


def test_crosstab_estimates_within_five_percent(spark, data_dir):
    est = {r.sex: r for r in jobs.approx_pasc_crosstab(spark, data_dir).collect()}
    exact = {r.sex: r for r in jobs.study_crosstab(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for sex, row in exact.items():
        for c in ("n_pasc_0", "n_pasc_1", "n_all"):
            assert abs(est[sex][c] - row[c]) <= 0.05 * row[c]


def test_quartiles_are_values_within_one_percent_rank(spark, data_dir):
    est = {r.site: r for r in jobs.approx_age_quantiles(spark, data_dir).collect()}
    flat = jobs.study_flat_file(spark, data_dir).filter("age_as_of_index IS NOT NULL")
    for site in est:
        values = sorted(r.age_as_of_index for r in flat.filter(F.col("site") == site).collect())
        n = len(values)
        assert est[site].n == n
        for p, q in ((0.25, est[site].q25), (0.5, est[site].q50), (0.75, est[site].q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_codes_are_the_most_frequent(spark, data_dir):
    got = jobs.approx_top_dx_codes(spark, data_dir).collect()
    dx = spark.read.parquet(os.path.join(data_dir, "diagnosis.parquet")).filter("dx IS NOT NULL")
    counts = {}
    for r in dx.groupBy("site", "dx").count().collect():
        counts.setdefault(r.site, {})[r.dx] = r["count"]
    for site, codes in counts.items():
        listed = [r for r in got if r.site == site]
        assert len(listed) == min(20, len(codes))
        twentieth = sorted(codes.values(), reverse=True)[len(listed) - 1]
        rows = sum(codes.values())
        for r in listed:
            assert abs(r.est_rows - codes[r.dx]) <= 0.01 * rows
            assert codes[r.dx] >= twentieth - 0.01 * rows
        assert [r.rank for r in sorted(listed, key=lambda r: r.rank)] == list(range(1, len(listed) + 1))
