"""Streaming upkeep of the study tables as site files arrive.

Every upkeep function takes the streamed table(s), an output folder and a
checkpoint folder.  Restarting with the same checkpoint resumes where the
last run stopped: Structured Streaming replays an uncommitted micro-batch,
and every write is idempotent per batch, so nothing is lost or doubled.
Late and repeated rows are handled by keyed state (no watermark: a row may
arrive arbitrarily late, and per-key state stays one row per key).

``*_stream(spark, data_dir)`` run one available-now pass over the tables of
``data_dir`` and return the stored result.  If such a run stops, the next one goes
on with its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import year_month
from ..functions.patient import PATIENT_KEY, in_period, synthetic_patient_id
from ..operators import cohort, indications, pasc
from ..plans.study import Study, StudyParams
from ..sources import codesets
from ..sources.storage import resumable_run
from ..sources.tables import Tables
from .core import (
    BATCH,
    DELETED,
    latest_versions,
    run_to_end,
    start_foreach,
    stored_batches,
    stream_from_data_dir,
    write_batch,
)

PARAMS = StudyParams()


# --------------------------------------------------------------------------
# Indications: a stateless map of three streams into an append-only table
# --------------------------------------------------------------------------
def upkeep_index_all(labs: DataFrame, diagnosis: DataFrame, prescribing: DataFrame, covid_tests: DataFrame,
                     code_sets: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append indications built from streamed labs, diagnoses and prescriptions.

    The code tables are static and broadcast; the file sink's commit log makes
    each batch land exactly once across restarts.
    """
    built = indications.build_index_all(
        lab_result_cm=labs, diagnosis=diagnosis, prescribing=prescribing,
        covid_tests=covid_tests, code_sets=code_sets, test_types=("Ag",),
    )
    query = (built.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out_path))
    run_to_end(query)
    return labs.sparkSession.read.parquet(out_path)


def index_all_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indications kept current from streamed labs, diagnoses and prescriptions."""
    t = Tables(spark, data_dir)
    with resumable_run(spark, "index_all_stream", data_dir) as base:
        out = upkeep_index_all(
            stream_from_data_dir(spark, data_dir, "lab_result_cm"),
            stream_from_data_dir(spark, data_dir, "diagnosis"),
            stream_from_data_dir(spark, data_dir, "prescribing"),
            t.covid_tests, t.code_sets, f"{base}/table", f"{base}/checkpoint",
        )
        return out.select(*indications.INDICATION_COLUMNS)


# --------------------------------------------------------------------------
# Diagnosis load with de-duplication by id
# --------------------------------------------------------------------------
def upkeep_dedupe(diagnosis: DataFrame, out_path: str, checkpoint: str, key: str = "diagnosisid") -> DataFrame:
    """Store each distinct id once, however far apart its copies arrive.

    Streaming de-duplication keeps the seen ids in the state store (one entry
    per id, spread over the shuffle partitions); the file sink commits each
    batch exactly once.
    """
    query = (diagnosis.dropDuplicates([key]).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))
    run_to_end(query)
    return diagnosis.sparkSession.read.parquet(out_path)


def diagnosis_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses loaded from a stream so that each diagnosis id lands once."""
    with resumable_run(spark, "diagnosis_stream_dedupe", data_dir) as base:
        out = upkeep_dedupe(stream_from_data_dir(spark, data_dir, "diagnosis"), f"{base}/table", f"{base}/checkpoint")
        return out.select("diagnosisid", "site", "patid", "encounterid", "enc_type", "admit_date", "dx", "dx_type",
                          "dx_source", "raw_dx")


# --------------------------------------------------------------------------
# Running per-site profile
# --------------------------------------------------------------------------
def upkeep_profile(diagnosis: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Per-site row counts and distinct patients, kept current batch by batch.

    Each batch stores its row counts per site and the (site, patient) pairs
    not seen in earlier batches, in its own partition; a replayed batch
    rewrites exactly its own partition, so restarts never double count.
    """
    spark = diagnosis.sparkSession
    rows_path, pairs_path = f"{out_path}/rows", f"{out_path}/pairs"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("site").agg(F.count(F.lit(1)).alias("n_rows")), rows_path, batch_id)
        pairs = batch.filter(F.col("patid").isNotNull()).select("site", synthetic_patient_id().alias("syn_pt_id"))
        pairs = pairs.distinct()
        seen = stored_batches(spark, pairs_path, before=batch_id)
        if seen is not None:
            pairs = pairs.join(seen.select("site", "syn_pt_id"), ["site", "syn_pt_id"], "left_anti")
        write_batch(pairs, pairs_path, batch_id)

    run_to_end(start_foreach(diagnosis, process, checkpoint))
    return read_profile(spark, out_path)


def read_profile(spark: SparkSession, out_path: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_path}/rows").groupBy("site").agg(F.sum("n_rows").cast("long").alias("n_rows"))
    pats = spark.read.parquet(f"{out_path}/pairs").groupBy("site").agg(F.count(F.lit(1)).alias("n_patients"))
    return rows.join(pats, "site", "left").select(
        "site", "n_rows", F.coalesce("n_patients", F.lit(0)).cast("long").alias("n_patients")
    )


def extract_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-site diagnosis rows and distinct patients from a stream."""
    with resumable_run(spark, "extract_profile_stream", data_dir) as base:
        return upkeep_profile(stream_from_data_dir(spark, data_dir, "diagnosis"), f"{base}/table", f"{base}/checkpoint")


# --------------------------------------------------------------------------
# Index events: keyed streaming aggregation + upsert by patient
# --------------------------------------------------------------------------
def upkeep_index_events(index_all: DataFrame, out_path: str, checkpoint: str,
                        period: cohort.StudyPeriod = PARAMS.period) -> DataFrame:
    """Maintain each cohort patient's index event as indication rows stream in.

    The cohort flags and the earliest eligible row are one streaming
    aggregation per patient (update mode); each batch upserts the patients
    whose row changed.  Membership only ever turns on and the earliest row
    only moves earlier, so the latest version of a patient is the answer.
    """
    spark = index_all.sparkSession
    rows = index_all.filter(F.col("patid").isNotNull()).filter(in_period("index_date", period.start, period.end))
    flags = cohort.patient_flags(rows)

    def process(batch: DataFrame, batch_id: int) -> None:
        upserts = batch.filter(F.col("in_cohort") & F.col("_first").isNotNull()).select(
            "site", "syn_pt_id",
            F.col("_first.index_date").alias("index_date"),
            F.col("_first.index_type").alias("index_type"),
            F.col("_first.index_result").alias("index_result"),
            F.col("_first.enc_type").alias("enc_type"),
        )
        write_batch(upserts, out_path, batch_id)

    run_to_end(start_foreach(flags, process, checkpoint, output_mode="update"))
    return read_index_events(spark, out_path)


def read_index_events(spark: SparkSession, out_path: str) -> DataFrame:
    latest = latest_versions(spark.read.parquet(out_path), ["syn_pt_id"])
    return latest.select(*cohort.INDEX_COLUMNS)


def index_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort patient's index event, corrected as earlier indications arrive late."""
    with resumable_run(spark, "index_event_stream", data_dir) as base:
        return upkeep_index_events(stream_from_data_dir(spark, data_dir, "index_all"), f"{base}/table",
                                   f"{base}/checkpoint")


# --------------------------------------------------------------------------
# PASC onsets: keyed streaming aggregation + upsert/delete by (patient, category)
# --------------------------------------------------------------------------
def upkeep_onsets(diagnosis: DataFrame, index: DataFrame, definition: DataFrame, out_path: str, checkpoint: str,
                  params: StudyParams = PARAMS) -> DataFrame:
    """Maintain new conditions (current rules) of index patients as diagnoses stream in.

    The first remaining offset per (patient, category) is a streaming min;
    each batch upserts pairs whose minimum is an onset (day 31 to 180) and
    writes a tombstone for pairs a late, earlier diagnosis disqualified.
    """
    spark = diagnosis.sparkSession
    coded = pasc.coded_diagnoses(diagnosis, definition, params.end, dedupe=False)
    windowed = pasc.windowed_diagnoses(pasc.with_offsets(coded, index), params.current_window)
    firsts = pasc.first_offsets(windowed)

    def process(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "syn_pt_id", "ccsr_category",
            F.col("min_days").alias("days_incidence"),
            F.col("first_date").alias("date_incidence"),
            (F.col("min_days") < 0).alias(DELETED),
        )
        write_batch(out, out_path, batch_id)

    run_to_end(start_foreach(firsts, process, checkpoint, output_mode="update"))
    return read_onsets(spark, out_path)


def read_onsets(spark: SparkSession, out_path: str) -> DataFrame:
    latest = latest_versions(spark.read.parquet(out_path), ["syn_pt_id", "ccsr_category"])
    year, month = year_month("date_incidence")
    return latest.select(
        "syn_pt_id", "ccsr_category", "days_incidence", "date_incidence",
        year.alias("year_incidence"), month.alias("month_incidence"),
    )


def pasc_onset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New post-acute conditions kept current as diagnoses stream in, withdrawn when disqualified."""
    study = Study(Tables(spark, data_dir), PARAMS)
    with resumable_run(spark, "pasc_onset_stream", data_dir) as base:
        definition = codesets.pasc_definition(study.tables.pasc_definition, PARAMS.stringent)
        return upkeep_onsets(
            stream_from_data_dir(spark, data_dir, "diagnosis"), study.index().select(*PATIENT_KEY, "syn_pt_id",
                                                                                     "index_date"),
            definition, f"{base}/table", f"{base}/checkpoint",
        )


__all__ = [
    "BATCH",
    "diagnosis_stream_dedupe",
    "extract_profile_stream",
    "index_all_stream",
    "index_event_stream",
    "pasc_onset_stream",
    "upkeep_dedupe",
    "upkeep_index_all",
    "upkeep_index_events",
    "upkeep_onsets",
    "upkeep_profile",
]
