"""Patients who only ever tested negative, as controls for the COVID-19 cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.patient import PATIENT_KEY, in_period, synthetic_patient_id
from ..sources.schema import require_columns
from .cohort import StudyPeriod


def negative_controls(index_all: DataFrame, period: StudyPeriod = StudyPeriod()) -> DataFrame:
    """Patients whose indications, of any date, are all negative labs, with the first one in the study period.

    Columns: ``site, patid, syn_pt_id, index_date``.  Such a patient can't be in
    the COVID-19 cohort, which needs another kind of indication.
    """
    require_columns(index_all, ["site", "patid", "index_date", "index_type", "index_result"], "index_all")
    negative = F.coalesce((F.col("index_type") == "lab") & (F.col("index_result") == "negative"), F.lit(False))
    dated = F.when(negative & in_period("index_date", period.start, period.end), F.col("index_date"))
    return (
        index_all.filter(F.col("patid").isNotNull())
        .groupBy(*PATIENT_KEY)
        .agg(F.min(negative).alias("_all_negative"), F.min(dated).alias("index_date"))
        .filter(F.col("_all_negative") & F.col("index_date").isNotNull())
        .select(*PATIENT_KEY, synthetic_patient_id().alias("syn_pt_id"), "index_date")
    )


def with_controls(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Both groups as one index table, with ``is_case``, so that one pass over the diagnoses serves both."""
    columns = [*PATIENT_KEY, "syn_pt_id", "index_date"]
    return cases.select(*columns, F.lit(True).alias("is_case")).unionByName(
        controls.select(*columns, F.lit(False).alias("is_case"))
    )


def excess_over_controls(onsets: DataFrame, groups: DataFrame, categories: DataFrame) -> DataFrame:
    """How often each category newly appears in cases and controls, and the ratio of both shares.

    ``onsets`` has one row per patient and category, ``groups`` one per patient
    with ``is_case``, ``categories`` those to report.  A share is null for an
    empty group, and the ratio also where no control has the category.
    """
    found = onsets.select(*PATIENT_KEY, "ccsr_category").join(groups.select(*PATIENT_KEY, "is_case"), PATIENT_KEY)
    category = F.col("ccsr_category")
    # the groups' own rows have no category: they give the sizes, on every row of the small result
    counted = (
        found.select("ccsr_category", "is_case")
        .unionByName(groups.select(F.lit(None).cast("string").alias("ccsr_category"), "is_case"))
        .unionByName(categories.select("ccsr_category", F.lit(None).cast("boolean").alias("is_case")).distinct())
        .groupBy("ccsr_category")
        .agg(F.count_if("is_case").alias("n_cases_new"), F.count_if(~F.col("is_case")).alias("n_controls_new"))
    )
    everyone = Window.partitionBy()
    sized = counted.select(
        "*",
        *[F.sum(F.when(category.isNull(), F.col(f"n_{g}_new")).otherwise(0)).over(everyone).alias(f"n_{g}")
          for g in ("cases", "controls")],
    ).filter(category.isNotNull())
    shares = sized.select(
        "*", *[F.try_divide(f"n_{g}_new", f"n_{g}").cast("double").alias(f"share_{g}") for g in ("cases", "controls")]
    )
    return shares.select(
        "ccsr_category", "n_cases_new", "n_cases", "share_cases", "n_controls_new", "n_controls", "share_controls",
        F.try_divide("share_cases", "share_controls").alias("risk_ratio"),
    )
