"""Plan shape: native expressions only, no cartesian products or nested-loop joins, pushed-down scans."""

import pytest

from cohortspark.plans import jobs

JOBS = [jobs.pasc_all, jobs.charlson_index, jobs.study_crosstab, jobs.site_data_quality, jobs.cohort_attrition,
        jobs.patient_study_table, jobs.pasc_algorithm_diff]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_nested_loop(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_diagnosis_scan_is_pruned_and_filtered(spark, small_dir):
    plan = plan_of(jobs.pasc_all(spark, small_dir))
    scan = [line for line in plan.splitlines() if "diagnosis.parquet" in line or "FileScan parquet" in line]
    text = "\\n".join(scan)
    assert "PushedFilters: [IsNotNull(admit_date)" in plan or "IsNotNull(admit_date)" in text
    assert "raw_dx" not in text  # unused wide column never read


def test_diagnoses_of_other_patients_leave_before_the_shuffle(spark, small_dir):
    lines = plan_of(jobs.index_offsets(spark, small_dir)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "admit_date" in line)
    above = [line for line in reversed(lines[:scan]) if "Join" in line or "hashpartitioning" in line]
    assert "LeftSemi" in above[0], above[:3]


@pytest.mark.parametrize("job", [jobs.pasc_all, jobs.charlson_index, jobs.pre_index_diagnoses, jobs.index_offsets],
                         ids=lambda j: j.__name__)
def test_diagnoses_are_reduced_before_the_patient_shuffle(spark, data_root, job):
    """With the index too large to broadcast, diagnoses reach the patient join already aggregated."""
    import re

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")  # between the code tables and the index
    try:
        lines = plan_of(job(spark, f"{data_root}/sf0.1")).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    patient_exchanges = [
        i for i, line in enumerate(lines)
        if i > join and re.search(r"Exchange hashpartitioning\(site#\d+, patid#\d+, \d+\)", line)
    ]
    assert patient_exchanges, "the patient join should shuffle by (site, patid)"
    below = lines[patient_exchanges[0] + 1:]
    first_real = next(line for line in below if not re.search(r"\+- (\*\(\d+\) )?(Filter|Project)", line))
    assert "HashAggregate" in first_real, first_real
