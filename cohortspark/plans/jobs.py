"""Batch jobs: one function per study table or report, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one Parquet dataset per site table
(``diagnosis.parquet``, ``index_all.parquet``, ...) and per code table.  The
returned DataFrame is lazy except where a job's purpose is to save a table;
those write to the run folder in the shared storage and return the saved
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import onset_interval
from ..functions.patient import PATIENT_KEY, synthetic_patient_id
from ..operators import approx, charlson, cohort, indications, pasc, quality
from ..operators.crosstab import status_crosstab
from ..operators.demographics import clean_demographics
from ..sources import codesets
from ..sources.storage import run_dir, save_parquet
from ..sources.tables import Tables
from .study import Study, StudyParams

PARAMS = StudyParams()

INDEX_COLUMNS = cohort.INDEX_COLUMNS


def _study(spark: SparkSession, data_dir: str, save: bool = False) -> Study:
    """A study for one job.  A job is one Spark action, inside which Spark already
    reuses the identical index subplan across branches, so only jobs whose purpose
    is a saved table write their steps to the shared folder."""
    return Study(Tables(spark, data_dir), PARAMS, save=save)


# --------------------------------------------------------------------------
# Cohort selectors over the stored indications (all dates count)
# --------------------------------------------------------------------------
def _selector(rule: str, doc: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return cohort.select_patients(Tables(spark, data_dir).index_all, rule)

    job.__name__ = f"{rule}_patients"
    job.__doc__ = f"Distinct patients with {doc}, on stored indication rows of any date."
    return job


lab_patients = _selector("lab", "a positive COVID-19 lab indication")
dx_patients = _selector("covid_dx", "any COVID-19 diagnosis indication")
inpatient_dx_patients = _selector("inpatient", "a COVID-19 diagnosis in an inpatient setting (IP, EI)")
outpatient_dx_patients = _selector("outpatient", "a COVID-19 diagnosis in an outpatient setting (AV, ED, TH, OA)")
two_outpatient_dx_patients = _selector("two_outpatient", "outpatient COVID-19 diagnoses on two or more different days")
complication_patients = _selector("complications", "a recorded COVID-19 complication indication")
pasc_dx_patients = _selector("pasc", "a recorded post-COVID condition indication")
paxlovid_patients = _selector("paxlovid", "an antiviral (nirmatrelvir-ritonavir) prescription indication")
remdesivir_patients = _selector("remdesivir", "a remdesivir indication")


def cohort_membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort rule as a flag, per patient with an in-period indication."""
    return cohort.membership_flags(Tables(spark, data_dir).index_all, PARAMS.period)


def eligible_index_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-period rows of cohort patients that may set the index date."""
    return cohort.eligible_index_rows(Tables(spark, data_dir).index_all, PARAMS.period)


def study_index_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved index table: each cohort patient's first eligible in-period indication."""
    return _study(spark, data_dir, save=True).index().select(*INDEX_COLUMNS)


def covid_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cohort patients: positive lab, inpatient diagnosis or two outpatient dates."""
    flags = cohort.membership_flags(Tables(spark, data_dir).index_all, PARAMS.period)
    return flags.filter("in_cohort").select("syn_pt_id")


def cohort_extract_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic rows of patients with any in-period indication."""
    t = Tables(spark, data_dir)
    rows = cohort.cohort_extract(t.demographic, t.index_all, PARAMS.period)
    return rows.select("site", synthetic_patient_id().alias("syn_pt_id"), "patid", "birth_date", "race",
                       "hispanic", "sex")


def cohort_extract_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses up to the study end of patients with any in-period indication."""
    t = Tables(spark, data_dir)
    dx = t.diagnosis.filter(F.col("admit_date") <= F.lit(PARAMS.end))
    rows = cohort.cohort_extract(dx, t.index_all, PARAMS.period)
    return rows.select("site", synthetic_patient_id().alias("syn_pt_id"), "patid", "admit_date", "dx", "enc_type")


def index_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index patients per site by the kind of indication that set the index date."""
    idx = _study(spark, data_dir).index()
    return idx.groupBy("site", "index_type", "index_result", "enc_type").agg(
        F.count(F.lit(1)).alias("n_patients")
    )


def index_event_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and index type: index patients, how many had an earlier indication, mean and longest delay.

    The delay is the number of days between a patient's first in-period
    indication of any kind (antivirals and negative labs included) and the
    chosen index event.
    """
    delays = cohort.index_delays(Tables(spark, data_dir).index_all, PARAMS.period)
    return delays.groupBy("site", "index_type").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count(F.when(F.col("delay_days") > 0, True)).alias("n_delayed"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def index_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index patients per site and calendar month of the index date: the curve of cohort entry."""
    month = [F.year("index_date").alias("year"), F.month("index_date").alias("month")]
    return study_index_events(spark, data_dir).groupBy("site", *month).agg(F.count(F.lit(1)).alias("n_patients"))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per site at each step: any row, in period, in cohort, indexed."""
    ia = Tables(spark, data_dir).index_all
    anyone = ia.filter(F.col("patid").isNotNull()).select(*PATIENT_KEY).distinct()
    flags = cohort.patient_flags(cohort.in_period_rows(ia, PARAMS.period)).select(
        *PATIENT_KEY,
        F.lit(True).alias("in_period"),
        "in_cohort",
        (F.col("in_cohort") & F.col("_first").isNotNull()).alias("indexed"),
    )

    def n(c):
        return F.sum(F.when(F.coalesce(F.col(c), F.lit(False)), 1).otherwise(0)).cast("long")

    rolled = (
        anyone.join(flags, PATIENT_KEY, "left")
        .rollup("site")
        .agg(
            F.count(F.lit(1)).alias("n_any"),
            n("in_period").alias("n_in_period"),
            n("in_cohort").alias("n_cohort"),
            n("indexed").alias("n_index"),
            F.grouping("site").alias("_all"),
        )
    )
    return rolled.filter(F.col("site").isNotNull() | (F.col("_all") == 1)).select(
        F.when(F.col("_all") == 1, F.lit(None).cast("string")).otherwise(F.col("site")).alias("site"),
        "n_any", "n_in_period", "n_cohort", "n_index",
    )


# --------------------------------------------------------------------------
# Indications
# --------------------------------------------------------------------------
def lab_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SARS-CoV-2 test result (any test type) as a positive or negative lab indication."""
    t = Tables(spark, data_dir)
    rows = indications.lab_indications(t.lab_result_cm, indications.covid_test_codes(t.covid_tests))
    return rows.select("site", "syn_pt_id", "index_date", "index_type", "index_result")


def lab_positivity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARS-CoV-2 tests, positive tests and the positive share per site and calendar month of the result."""
    t = Tables(spark, data_dir)
    rows = indications.lab_indications(t.lab_result_cm, indications.covid_test_codes(t.covid_tests))
    return (
        rows.filter(F.col("index_date").isNotNull())
        .groupBy("site", F.year("index_date").cast("int").alias("year"),
                 F.month("index_date").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_tests"),
             F.sum(F.when(F.col("index_result") == "positive", 1).otherwise(0)).cast("long").alias("n_positive"))
        .withColumn("share_positive", (F.col("n_positive") / F.col("n_tests")).cast("double"))
    )


def dx_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses exactly equal to a COVID-19 diagnosis code as 'covid_dx' indications."""
    t = Tables(spark, data_dir)
    return indications.dx_indications(t.diagnosis, indications.code_list(t.code_sets, "covid_dx"))


def paxlovid_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antiviral prescriptions from 2020-03-01 as 'paxlovid' indications."""
    t = Tables(spark, data_dir)
    return indications.paxlovid_indications(t.prescribing, indications.code_list(t.code_sets, "paxlovid"))


def build_index_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three indication kinds, as a site would store them (antigen tests only)."""
    t = Tables(spark, data_dir)
    return indications.build_index_all(
        lab_result_cm=t.lab_result_cm, diagnosis=t.diagnosis, prescribing=t.prescribing,
        covid_tests=t.covid_tests, code_sets=t.code_sets, test_types=("Ag",),
    )


# --------------------------------------------------------------------------
# PASC
# --------------------------------------------------------------------------
def pasc_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stringent post-acute condition code set under study names."""
    return codesets.pasc_definition(Tables(spark, data_dir).pasc_definition, stringent_only=True)


def pasc_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated diagnoses of known patients whose code exactly equals a stringent definition code.

    One row per category: a code listed in two categories yields two rows; repeats are kept.
    """
    study = _study(spark, data_dir)
    rows = pasc.coded_diagnoses(study.tables.diagnosis, study.definition(), dedupe=False)
    return rows.select("site", synthetic_patient_id().alias("syn_pt_id"), "admit_date", "dx", "ccsr_category")


def pasc_subphenotype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rules: each index patient's earliest new category, its day and band; others absent."""
    pts = _study(spark, data_dir).pasc_patients()
    return pts.filter(F.col("subphenotype_name").isNotNull()).select(
        "syn_pt_id", "subphenotype_name", "subphenotype_days", "subphenotype_interval"
    )


def pasc_subphenotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index patients per subphenotype category and onset band (legacy rules), with an 'All' band per category."""
    pts = _study(spark, data_dir).pasc_patients().filter(F.col("subphenotype_name").isNotNull())
    totals = pts.groupBy("subphenotype_name").agg(F.count(F.lit(1)).alias("n_patients")).select(
        "subphenotype_name", F.lit("All").alias("subphenotype_interval"), "n_patients"
    )
    bands = pts.groupBy("subphenotype_name", "subphenotype_interval").agg(F.count(F.lit(1)).alias("n_patients"))
    return bands.unionByName(totals)


def pasc_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rules: new categories first seen 31..180 days after the index date."""
    return _study(spark, data_dir).pasc_all().select(
        "syn_pt_id", "ccsr_category", "days_incidence", "date_incidence", "year_incidence", "month_incidence"
    )


def pasc_onset_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New conditions under the current rules per category and onset band, with an 'All' band per category."""
    onsets = pasc_all(spark, data_dir).select("ccsr_category", onset_interval("days_incidence").alias("onset_interval"))
    bands = onsets.groupBy("ccsr_category", "onset_interval").agg(F.count(F.lit(1)).alias("n_patients"))
    totals = bands.groupBy("ccsr_category").agg(F.sum("n_patients").alias("n_patients"))
    return bands.unionByName(totals.withColumn("onset_interval", F.lit("All")))


def pasc_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy window: smallest offset per patient and category (long matrix)."""
    return _study(spark, data_dir).pasc_long(legacy=True).select("syn_pt_id", "ccsr_category", "min_days")


def pasc_category_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy window: first date per patient and category (long matrix)."""
    return _study(spark, data_dir).pasc_long(legacy=True).select("syn_pt_id", "ccsr_category", "first_date")


def pasc_first_category_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy window: each patient's earliest first date and its category."""
    long_form = _study(spark, data_dir).pasc_long(legacy=True)
    return pasc.first_category_date(long_form).select("syn_pt_id", "first_date", "ccsr_category")


def pasc_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy window as a wide patient-by-category matrix of smallest offsets.

    One column per category of the definition, in sorted order, so the schema
    does not depend on which categories the data happens to contain; a null
    cell means the category was not seen.
    """
    study = _study(spark, data_dir)
    categories = pasc.definition_categories(study.definition())
    return pasc.wide_matrix(study.pasc_long(legacy=True), "min_days", categories)


def pasc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy status per patient and category: 1 new, -1 pre-existing, 0 neither."""
    return _study(spark, data_dir).pasc_status().select("syn_pt_id", "ccsr_category", "status")


def study_pasc_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index patient with legacy PASC flag and subphenotype."""
    return _study(spark, data_dir).pasc_patients().select(
        "syn_pt_id", "index_date", "pasc_yn", "subphenotype_name", "subphenotype_days", "subphenotype_interval"
    )


def index_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated diagnosis of an index patient with its signed offset from the index date."""
    study = _study(spark, data_dir)
    dx = study.tables.diagnosis.filter(F.col("patid").isNotNull() & F.col("admit_date").isNotNull())
    # Other patients' diagnoses leave before the shuffle, and repeats collapse before the
    # patient join, so a hot patient arrives deduplicated.
    dx = cohort.near_patients(dx.select(*PATIENT_KEY, "dx", "admit_date"), study.index())
    rows = pasc.with_offsets(dx.distinct(), study.index())
    return rows.select(
        "syn_pt_id", "index_date", "dx", "admit_date", "days_from_index",
        (-F.col("days_from_index")).cast("int").alias("index_to_admit"),
    )


def pasc_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded diagnoses outside the current blackout and no later than day 180."""
    rows = _study(spark, data_dir).pasc_window_rows()
    return rows.select("syn_pt_id", "ccsr_category", "dx", "admit_date", "days_from_index").distinct()


def pre_index_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes of each index patient on or before the index date."""
    study = _study(spark, data_dir)
    return charlson.pre_index_codes(study.tables.diagnosis, study.index()).select("syn_pt_id", "dx")


def pasc_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """New conditions labelled with organ system and plot colour."""
    study = _study(spark, data_dir)
    systems = codesets.pasc_systems(study.tables.pasc_systems)
    return pasc.crosswalk(study.pasc_all(), systems).select(
        "syn_pt_id", "ccsr_category", "days_incidence", "system", "color"
    )


def pasc_algorithm_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """(patient, category) pairs where the current and legacy rules disagree on a new onset."""
    study = _study(spark, data_dir)
    keys = [*PATIENT_KEY, "syn_pt_id", "ccsr_category"]
    current = study.pasc_all().select(*keys, F.lit(True).alias("current_onset"))
    legacy = study.pasc_status().select(
        *keys, F.col("status").alias("legacy_status"), F.col("min_days").alias("legacy_min_days")
    )
    joined = current.join(legacy, keys, "full")
    cur = F.coalesce(F.col("current_onset"), F.lit(False))
    leg = F.coalesce(F.col("legacy_status") == 1, F.lit(False))
    return joined.filter(cur != leg).select(
        "syn_pt_id", "ccsr_category", cur.alias("current_onset"), "legacy_status", "legacy_min_days"
    )


def pasc_organ_system_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, pairs and first onset day per organ system of new conditions."""
    cw = pasc_crosswalk(spark, data_dir)
    return cw.groupBy("system").agg(
        F.count_distinct("syn_pt_id").alias("n_patients"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.min("days_incidence").cast("int").alias("first_days"),
    )


def pasc_category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each site's index patients with a new condition, per category."""
    study = _study(spark, data_dir)
    per_site = study.index().groupBy("site").agg(F.count(F.lit(1)).alias("n_index"))
    counts = study.pasc_all().groupBy("site", "ccsr_category").agg(F.count(F.lit(1)).alias("n_patients"))
    return counts.join(per_site, "site").select(
        "site", "ccsr_category", "n_patients", "n_index",
        (F.col("n_patients") / F.col("n_index")).cast("double").alias("share"),
    )


def pasc_incidence_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New onsets per category and calendar month of first diagnosis."""
    return _study(spark, data_dir).pasc_all().groupBy("ccsr_category", "year_incidence", "month_incidence").agg(
        F.count(F.lit(1)).alias("n_patients")
    )


# --------------------------------------------------------------------------
# Charlson comorbidity
# --------------------------------------------------------------------------
def charlson_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix mapping as shipped, with priority and an unusable-prefix flag (warns)."""
    return charlson.load_mapping(Tables(spark, data_dir).charlson_mapping, warn=True)


def charlson_mapping_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix mapping with dotted prefixes rebuilt from the undotted codes."""
    return charlson.load_mapping_repaired(Tables(spark, data_dir).charlson_mapping)


def charlson_prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct diagnosis code with its Charlson category (earliest line wins)."""
    t = Tables(spark, data_dir)
    return charlson.prefix_match(t.diagnosis, charlson.load_mapping(t.charlson_mapping, warn=False))


def charlson_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index patient's Charlson categories with their weights."""
    return _study(spark, data_dir).charlson_categories().select("syn_pt_id", "category", "score")


def charlson_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charlson categories as a wide table: one row per scored patient, one weight column per category of the mapping."""
    study = _study(spark, data_dir)
    names = study.tables.charlson_mapping.where("category IS NOT NULL").select("category").distinct().orderBy("category")
    categories = [row.category for row in names.collect()]  # of a code table
    return study.charlson_categories().groupBy("syn_pt_id").pivot("category", categories).agg(F.max("score"))


def charlson_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charlson score and band per scored index patient (mapping as shipped; warns)."""
    return _study(spark, data_dir).charlson_index().select("syn_pt_id", "CCI_score", "CCI_category")


def charlson_index_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charlson score and band per scored index patient with the repaired mapping."""
    return _study(spark, data_dir).charlson_index(repaired=True).select("syn_pt_id", "CCI_score", "CCI_category")


def charlson_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charlson score for every index patient, 0 when nothing matched."""
    return _study(spark, data_dir).charlson_cohort_scores().select("syn_pt_id", "CCI_score", "CCI_category")


def charlson_age_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charlson score plus age points at the index date; reports patients without an age."""
    study = _study(spark, data_dir)
    adjusted = charlson.age_adjusted(study.charlson_index(), study.index(), study.tables.demographic).select(
        "syn_pt_id", "CCI_score", "CCI_category", "age_score", "CCI_score_age_based", "CCI_category_age_based"
    )
    adjusted = save_parquet(adjusted, run_dir(spark, "charlson_age_adjusted"))  # computed once for report and result
    charlson.report_missing_age(adjusted)
    return adjusted


def charlson_by_pasc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index patients by Charlson band and legacy PASC status, with totals."""
    study = _study(spark, data_dir)
    joined = study.pasc_patients().select(*PATIENT_KEY, "syn_pt_id", "pasc_yn").join(
        study.charlson_cohort_scores().select(*PATIENT_KEY, "CCI_category"), PATIENT_KEY
    )
    return status_crosstab(joined, "CCI_category")


def pasc_by_index_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index patients by the kind of indication that set the index date and legacy PASC status, with totals.

    Shows whether patients who entered through a positive lab and those who
    entered through a diagnosis develop new conditions at different rates.
    """
    study = _study(spark, data_dir)
    joined = study.pasc_patients().select(*PATIENT_KEY, "syn_pt_id", "pasc_yn").join(
        study.index().select(*PATIENT_KEY, "index_type"), PATIENT_KEY
    )
    return status_crosstab(joined, "index_type")


def charlson_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index patients per site and Charlson band (zero for unscored patients), with the band's share of the site."""
    study = _study(spark, data_dir)
    scores = study.charlson_cohort_scores().select("site", "CCI_category")
    counts = scores.groupBy("site", "CCI_category").agg(F.count(F.lit(1)).alias("n_patients"))
    per_site = scores.groupBy("site").agg(F.count(F.lit(1)).alias("n_site"))
    return counts.join(per_site, "site").select(
        "site", "CCI_category", "n_patients", (F.col("n_patients") / F.col("n_site")).cast("double").alias("share")
    )


def patient_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analysis row per index patient: index event, Charlson score and both PASC results."""
    study = _study(spark, data_dir)
    onsets = study.pasc_all().groupBy(*PATIENT_KEY).agg(
        F.count(F.lit(1)).alias("n_new_categories"), F.min("days_incidence").cast("int").alias("first_onset_days")
    )
    return (
        study.index().select(*PATIENT_KEY, "syn_pt_id", "index_date", "index_type")
        .join(study.charlson_index().select(*PATIENT_KEY, "CCI_score"), PATIENT_KEY, "left")
        .join(onsets, PATIENT_KEY, "left")
        .join(study.pasc_patients().select(*PATIENT_KEY, "pasc_yn", "subphenotype_name"), PATIENT_KEY, "left")
        .select(
            "site", "syn_pt_id", "index_date", "index_type",
            F.coalesce("CCI_score", F.lit(0)).cast("int").alias("CCI_score"),
            F.coalesce("n_new_categories", F.lit(0)).cast("long").alias("n_new_categories"),
            "first_onset_days",
            F.coalesce("pasc_yn", F.lit(0)).cast("int").alias("pasc_yn"),
            "subphenotype_name",
        )
    )


# --------------------------------------------------------------------------
# Demographics and the study report
# --------------------------------------------------------------------------
def clean_demographic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sex, race and ethnicity codes recoded to labels, per distinct demographic row."""
    d = clean_demographics(Tables(spark, data_dir).demographic, PARAMS.as_of)
    return d.select("site", "syn_pt_id", "sex", "race", "hispanic")


def race_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined race-ethnicity group per distinct demographic row."""
    d = clean_demographics(Tables(spark, data_dir).demographic, PARAMS.as_of)
    return d.select("site", "syn_pt_id", "race", "hispanic", "race_ethnicity")


def age_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age on the fixed study date (2023-03-01) and its band, per distinct demographic row."""
    d = clean_demographics(Tables(spark, data_dir).demographic, PARAMS.as_of)
    return d.select("site", "syn_pt_id", "birth_date", "age_as_of_today", "age_as_of_today_group")


def demographic_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All demographic labels, race-ethnicity, age and age group per distinct row."""
    d = clean_demographics(Tables(spark, data_dir).demographic, PARAMS.as_of)
    return d.select("site", "syn_pt_id", "birth_date", "sex", "race", "hispanic", "race_ethnicity",
                    "age_as_of_today", "age_as_of_today_group")


def study_flat_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved patient-level study table."""
    return _study(spark, data_dir, save=True).flat_file()


def study_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index patients by cleaned sex and PASC status, with totals."""
    return _study(spark, data_dir).crosstab("sex")


def pasc_by_site_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index patients by site and legacy PASC status, with totals, to compare sites."""
    return _study(spark, data_dir).crosstab("site")


def pasc_by_race_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index patients by race-ethnicity group and legacy PASC status, with totals."""
    return _study(spark, data_dir).crosstab("race_ethnicity")


def pasc_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index patients by age band at the index date and legacy PASC status, with totals."""
    return _study(spark, data_dir).crosstab("age_as_of_index_group")


def covid_pasc_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study from the site tables to the sex by PASC crosstab, saving every step."""
    return Study(Tables(spark, data_dir), PARAMS, extract_cohort=True).run()


# --------------------------------------------------------------------------
# ARI, data quality and approximate reports
# --------------------------------------------------------------------------
def ari_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that are acute respiratory infection codes, with the code description."""
    t = Tables(spark, data_dir)
    lookup = codesets.ari_lookup(t.ari_mapping)
    return t.diagnosis.join(lookup, F.col("dx") == F.col("concept_code")).select(
        "diagnosisid", "site", synthetic_patient_id().alias("syn_pt_id"), "admit_date", "dx", "concept_name"
    )


def ari_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI diagnoses and distinct patients per site and calendar month."""
    rows = ari_code_lookup(spark, data_dir).filter(F.col("admit_date").isNotNull())
    return rows.groupBy(
        "site", F.year("admit_date").cast("int").alias("year"), F.month("admit_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("syn_pt_id").alias("n_patients"))


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, missing keys, unknown patients and unusable dates per site and table."""
    t = Tables(spark, data_dir)
    events = {name: t.get(name) for name in quality.EVENT_TABLES}
    return quality.site_data_quality(events, t.demographic)


def approx_patients_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per site in the diagnosis table (HyperLogLog, 1% standard error)."""
    return approx.patients_per_site(Tables(spark, data_dir).diagnosis)


def approx_pasc_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sex by PASC status crosstab with estimated distinct-patient counts."""
    return _study(spark, data_dir).crosstab("sex", approximate=True)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of age at the index date per site, among patients with a birth date."""
    flat = _study(spark, data_dir).flat_file()
    return approx.quartiles(flat, "site", "age_as_of_index")


def approx_top_dx_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent diagnosis codes per site with their counts."""
    return approx.top_codes(Tables(spark, data_dir).diagnosis, k=20)


