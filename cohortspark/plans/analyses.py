"""Statistical analyses of the study: one function per report, each ``(spark, data_dir) -> DataFrame``.

They build on the steps of ``Study``.  The index table, which each of them needs
more than once, is saved first.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.demographics import AGE_UNKNOWN, age_group, age_years
from ..functions.patient import PATIENT_KEY, as_date, parse_date_text
from ..operators import clusters, code_scan, cohort, comparison, controls, indications, matching, miswritten, pasc
from ..operators import episodes as infections
from ..operators import timeline as records
from ..operators.cooccurrence import cooccurrence
from ..operators.disclosure import hide_rare_traits
from ..operators.regression import fit_logistic
from ..operators.survival import cumulative_incidence
from ..sources.extract import index_all_refresh
from ..sources.schema import TABLE_SCHEMAS, require_columns
from ..sources.storage import job_dir, run_dir, save_parquet
from ..sources.tables import Tables
from .study import Study, StudyParams

log = logging.getLogger("cohortspark")

PARAMS = StudyParams()

RISK_FACTORS = ["age_decades", "female", "cci_score", "inpatient"]
DAYS_PER_DECADE = 3652.425


def pasc_cumulative_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of index patients with any new condition by each day, with follow-up cut short by the study end."""
    study = Study(Tables(spark, data_dir), PARAMS)
    onsets = study.pasc_all().groupBy(*PATIENT_KEY).agg(F.min("days_incidence").alias("onset_day"))
    followed = F.datediff(F.lit(as_date(PARAMS.end)), "index_date").alias("days_followed")
    patients = study.index().join(onsets, PATIENT_KEY, "left").select(followed, "onset_day")
    window = PARAMS.current_window
    return cumulative_incidence(patients, window.blackout_to + 1, window.horizon).select(
        "day", "n_at_risk", "n_onsets", "cumulative_incidence"
    )


def pasc_risk_observations(study: Study) -> DataFrame:
    """One row per index patient with a birth date: key, index date, whether they had a new condition, ``RISK_FACTORS``."""
    people = study.tables.demographic.groupBy(*PATIENT_KEY).agg(
        F.min("birth_date").alias("birth_date"), F.count_if(F.col("sex") == "F").alias("n_female")
    )
    scores = study.charlson_cohort_scores().select(*PATIENT_KEY, "CCI_score")
    onsets = study.pasc_all().select(*PATIENT_KEY, F.lit(1).alias("onset")).distinct()
    inpatient = F.coalesce(F.col("enc_type").isin(cohort.INPATIENT_ENC), F.lit(False))
    return (
        study.index()
        .join(people.filter(F.col("birth_date").isNotNull()), PATIENT_KEY)
        .join(scores, PATIENT_KEY)
        .join(onsets, PATIENT_KEY, "left")
        .select(
            *PATIENT_KEY, "index_date",
            F.coalesce("onset", F.lit(0)).alias("onset"),
            (F.datediff("index_date", "birth_date") / DAYS_PER_DECADE).alias("age_decades"),
            (F.col("n_female") > 0).cast("int").alias("female"),
            F.col("CCI_score").alias("cci_score"),
            inpatient.cast("int").alias("inpatient"),
        )
    )


def pasc_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of a new condition by age, sex, comorbidity and inpatient infection; no rows if nothing can be fitted."""
    observations = save_parquet(
        pasc_risk_observations(Study(Tables(spark, data_dir), PARAMS)), run_dir(spark, "pasc_risk_observations")
    )
    fit = fit_logistic(observations, "onset", RISK_FACTORS)
    rows = [(term, ratio, fit.n_observations, fit.n_positive) for term, ratio in fit.odds_ratios.items()] if fit else []
    return spark.createDataFrame(rows, "term string, odds_ratio double, n_patients bigint, n_onsets bigint")


INDICATION_KEY = ["site", "patid", "index_date", "index_type", "index_result", "enc_type"]


def index_all_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored indications against those rebuilt from the raw records, counted per site and kind.

    Indications on one side only are saved in the run folder with their side.
    """
    t = Tables(spark, data_dir)
    rebuilt = indications.build_index_all(
        lab_result_cm=t.lab_result_cm, diagnosis=t.diagnosis, prescribing=t.prescribing,
        covid_tests=t.covid_tests, code_sets=t.code_sets, test_types=("Ag",),
    )
    known = F.col("patid").isNotNull()
    compared = comparison.compare_rows(t.index_all.filter(known), rebuilt.filter(known), INDICATION_KEY).persist()
    try:
        folder = run_dir(spark, "index_all_reconciliation")
        save_parquet(compared.filter(F.col("side") != comparison.BOTH), f"{folder}/differences")
        log.info("indications that differ are saved under %s/differences", folder)
        return save_parquet(comparison.side_counts(compared, ["site", "index_type"]), f"{folder}/counts")
    finally:
        compared.unpersist()


def pasc_excess_over_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """New conditions per category in index patients and in patients who only ever tested negative."""
    study = Study(Tables(spark, data_dir), PARAMS)
    groups = controls.with_controls(study.index(), controls.negative_controls(study.tables.index_all, PARAMS.period))
    offsets = pasc.category_offsets(
        study.tables.diagnosis, groups, study.definition(), PARAMS.current_window, PARAMS.end
    )
    return controls.excess_over_controls(pasc.new_conditions(offsets), groups, study.definition())


def pasc_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of new conditions in the same index patients, with their lift over chance."""
    study = Study(Tables(spark, data_dir), PARAMS)
    return cooccurrence(study.pasc_all(), study.index().count())


RAW_TABLES = [
    "lab_result_cm", "diagnosis", "prescribing", "covid_tests", "code_sets", "demographic", "pasc_definition", "charlson_mapping",
]


def patient_demographics(study: Study) -> DataFrame:
    """One row per patient: earliest birth date, and sex and race-ethnicity where all their rows agree on a label."""

    def agreed(label: str):
        return F.when(F.min(label) == F.max(label), F.min(label)).alias(label)

    return study.demographics().groupBy(*PATIENT_KEY).agg(
        F.min("birth_date").alias("birth_date"), agreed("sex"), agreed("race_ethnicity")
    )


def raw_records_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study from the sites' raw records alone: one row per COVID-19 index patient.

    The indications are rebuilt from labs, diagnoses and prescriptions, whatever
    the sites have stored.  Missing columns fail the study before anything runs.
    The indications, the index table and the result are saved in one folder,
    which a rerun replaces.
    """
    raw = Tables(spark, data_dir)
    for name in RAW_TABLES:
        require_columns(raw.get(name), [column for column, _ in TABLE_SCHEMAS[name]], name)
    folder = job_dir(spark, "raw_records_study", data_dir)
    rebuilt = index_all_refresh(raw, f"{folder}/index_all")
    study = Study(raw.replacing(index_all=rebuilt), PARAMS, workdir=folder)
    onsets = study.pasc_all().groupBy(*PATIENT_KEY).agg(
        F.count(F.lit(1)).alias("n_new_categories"), F.min("days_incidence").alias("first_onset_days")
    )
    patients = (
        study.index()
        .join(study.charlson_cohort_scores().select(*PATIENT_KEY, "CCI_score"), PATIENT_KEY)
        .join(onsets, PATIENT_KEY, "left")
        .join(patient_demographics(study), PATIENT_KEY, "left")
        .select(
            "site", "syn_pt_id", "index_date", "index_type", "sex", "race_ethnicity",
            age_group(age_years("birth_date", F.col("index_date"))).alias("age_group"),
            "CCI_score", F.coalesce("n_new_categories", F.lit(0)).alias("n_new_categories"), "first_onset_days",
        )
    )
    return save_parquet(patients, f"{folder}/patients")


def infection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index patient's infections: one episode for records less than 90 days after its start."""
    study = Study(Tables(spark, data_dir), PARAMS)
    found = infections.infection_episodes(infections.infection_evidence(study.tables.index_all, PARAMS.period))
    return found.join(study.index().select(*PATIENT_KEY, "syn_pt_id"), PATIENT_KEY).select(
        "syn_pt_id", "episode", "start_date", "end_date", "n_days"
    )


def miswritten_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes that the study misses for their dots, spaces or case, and the patients lost by them."""
    t = Tables(spark, data_dir)
    codes = t.code_sets.filter(F.col("vocabulary") == "ICD10CM").select("code").unionByName(
        t.pasc_definition.select(F.col("icd10cm_code_clean").alias("code"))
    )
    return miswritten.miswritten_codes(t.diagnosis, codes)


ALIKE = ["site", "sex", "age_group", "index_month"]


def _matched_pairs(study: Study, folder: str) -> DataFrame:
    """Index patients paired with patients who only ever tested negative, alike in all of ``ALIKE``."""
    groups = controls.with_controls(study.index(), controls.negative_controls(study.tables.index_all, PARAMS.period))
    group = age_group(age_years("birth_date", F.col("index_date")))
    people = (
        groups.join(patient_demographics(study), PATIENT_KEY)
        .withColumn("age_group", F.nullif(group, F.lit(AGE_UNKNOWN)))
        .withColumn("index_month", F.trunc("index_date", "month"))
        .select("syn_pt_id", "index_date", "is_case", *ALIKE, "patid")
    )
    return matching.matched_pairs(people, ALIKE, f"{folder}/numbered")


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 index patients and their test-negative partners of the same site, sex, age group and index month."""
    study = Study(Tables(spark, data_dir), PARAMS)
    return _matched_pairs(study, study.workdir).select(
        "case_id", "control_id", "site", "sex", "age_group", "case_index_date", "control_index_date"
    )


def post_acute_code_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis and drug codes by how much more often they are new in cases than in their matched controls."""
    study = Study(Tables(spark, data_dir), PARAMS)
    t = study.tables
    pairs = save_parquet(_matched_pairs(study, study.workdir), f"{study.workdir}/pairs")
    members = pairs.select(
        "site", F.col("case_id").alias("pair_id"),
        F.inline(F.array(*[
            F.struct(F.col(f"{side}_patid").alias("patid"), F.col(f"{side}_index_date").alias("index_date"),
                     F.lit(side == "case").alias("is_case"))
            for side in ("case", "control")
        ])),
    )

    def events(table: DataFrame, kind: str, code: str, date: Column) -> DataFrame:
        dated = table.select(*PATIENT_KEY, F.lit(kind).alias("kind"), F.col(code).alias("code"), date.alias("event_date"))
        return dated.filter(
            F.col("patid").isNotNull() & (F.col("code") != "") & (F.col("event_date") <= F.lit(as_date(PARAMS.end)))
        )

    coded = events(t.diagnosis, "dx", "dx", F.col("admit_date")).unionByName(
        events(t.prescribing, "rx", "rxnorm_cui", parse_date_text("rx_start_date"))
    )
    counts = save_parquet(
        code_scan.new_codes_in_pairs(coded, members, PARAMS.current_window), f"{study.workdir}/code_counts"
    )
    return code_scan.with_p_values(counts)


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index patient's diagnoses, lab results and prescriptions, day by day around the index date."""
    study = Study(Tables(spark, data_dir), PARAMS)
    return records.patient_timeline(study.index(), {name: study.tables.get(name) for name in records.RECORDS})


# Days after the index date within which an antiviral counts as early treatment.
EARLY_TREATMENT_DAYS = 5


def antiviral_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """New conditions with and without early antiviral treatment, as seen and adjusted for who gets treated.

    Patients are weighted by the inverse of their chance of the treatment they had,
    so that both groups resemble the whole cohort in the ``RISK_FACTORS``.
    """
    study = Study(Tables(spark, data_dir), PARAMS)
    given = study.tables.index_all.filter(cohort.is_type("paxlovid")).select(
        *PATIENT_KEY, F.col("index_date").alias("given")
    ).distinct()
    observed = pasc_risk_observations(study)
    early = F.datediff("given", "index_date").between(0, EARLY_TREATMENT_DAYS)
    treated = observed.join(given, PATIENT_KEY).filter(early).select(*PATIENT_KEY, F.lit(1).alias("treated")).distinct()
    patients = save_parquet(
        observed.join(treated, PATIENT_KEY, "left").withColumn("treated", F.coalesce("treated", F.lit(0))),
        f"{study.workdir}/treatment_observations",
    )
    fit = fit_logistic(patients, "treated", RISK_FACTORS)
    chance = fit.chance() if fit else F.lit(1.0)
    of_own = F.when(F.col("treated") == 1, chance).otherwise(1 - chance) if fit else chance
    weighted = patients.withColumn("_weight", 1 / of_own)
    return (
        weighted.groupBy((F.col("treated") == 1).alias("treated"))
        .agg(
            F.count(F.lit(1)).alias("n_patients"), F.sum("onset").alias("n_onsets"),
            F.avg("onset").alias("share"),
            (F.sum(F.col("_weight") * F.col("onset")) / F.sum("_weight")).alias("adjusted_share"),
        )
    )


TRAITS = ["site", "sex", "age_group", "race_ethnicity"]


def study_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-level results to share outside the sites: no ids or dates, and no mix of traits rarer than 11 patients.

    The released table is saved in the run folder, in an order that says nothing
    about the patients' ids.
    """
    study = Study(Tables(spark, data_dir), PARAMS)
    patients = (
        study.index().select(*PATIENT_KEY, "index_date")
        .join(study.charlson_cohort_scores().select(*PATIENT_KEY, "CCI_category"), PATIENT_KEY)
        .join(study.pasc_patients().select(*PATIENT_KEY, "pasc_yn", "subphenotype_name"), PATIENT_KEY)
        .join(patient_demographics(study), PATIENT_KEY, "left")
        .select(
            "site", "sex", age_group(age_years("birth_date", F.col("index_date"))).alias("age_group"), "race_ethnicity",
            "CCI_category", "pasc_yn", "subphenotype_name",
        )
    )
    released = hide_rare_traits(
        save_parquet(patients, f"{study.workdir}/release_candidates"), TRAITS, ["race_ethnicity", "age_group", "sex"]
    )
    columns = released.columns
    return save_parquet(released.repartitionByRange(*columns).sortWithinPartitions(*columns), f"{study.workdir}/release")


def pasc_condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with new conditions in four groups by the conditions they have; the groups' profiles are saved."""
    study = Study(Tables(spark, data_dir), PARAMS)
    clustered = clusters.condition_clusters(study.pasc_all(), f"{study.workdir}/clusters")
    save_parquet(clusters.cluster_profiles(clustered), f"{study.workdir}/cluster_profiles")
    log.info("cluster profiles are saved under %s/cluster_profiles", study.workdir)
    return clustered.select("syn_pt_id", "cluster", F.size("categories").cast("long").alias("n_categories"))
