"""Per-site data-quality and extraction profiles of the event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patient import PATIENT_KEY, parse_date_text, synthetic_patient_id

# Event tables: (row id whose equal values mark copies, event date column).
EVENT_TABLES = {
    "diagnosis": ("diagnosisid", "admit_date"),
    "lab_result_cm": ("lab_result_cm_id", "result_date"),
    "prescribing": ("prescribingid", "rx_start_date"),
}


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def table_quality(table: DataFrame, name: str, demographic: DataFrame) -> DataFrame:
    """Repeated rows, missing keys, unknown patients and unusable dates per site.

    Rows sharing an id are copies of one another, so distinct rows are counted
    as distinct ids.  One scan, reduced in three combinable steps: per row id
    (copies collapse map-side, and a patient with very many rows is spread by
    id), per patient (where the join with the demographic keys moves one row
    per patient), and per site.
    """
    row_id, date_col = EVENT_TABLES[name]
    raw_date = F.col(date_col)
    if name == "prescribing" and dict(table.dtypes)[date_col] == "string":
        bad_date = raw_date.isNotNull() & parse_date_text(raw_date).isNull()
    else:
        bad_date = F.lit(False)
    per_id = table.groupBy("site", "patid", row_id).agg(
        F.count(F.lit(1)).alias("copies"),
        _count_if(raw_date.isNull()).alias("null_date"),
        _count_if(bad_date).alias("bad_date"),
    )
    per_patient = per_id.groupBy("site", "patid").agg(
        F.sum("copies").alias("n_rows"),
        # rows with a null id cannot be told apart, so each counts as distinct
        F.sum(F.when(F.col(row_id).isNull(), F.col("copies")).otherwise(1)).alias("n_distinct"),
        F.sum("null_date").alias("n_null_date"),
        F.sum("bad_date").alias("n_bad_date"),
    )
    known = demographic.filter(F.col("patid").isNotNull()).select(*PATIENT_KEY).distinct().withColumn("_known", F.lit(True))
    flagged = per_patient.join(known, PATIENT_KEY, "left")
    return flagged.groupBy("site").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_distinct").cast("long").alias("_n_distinct"),
        F.sum(F.when(F.col("patid").isNull(), F.col("n_rows")).otherwise(0)).cast("long").alias("n_null_patid"),
        F.sum(F.when(F.col("patid").isNotNull() & F.col("_known").isNull(), F.col("n_rows")).otherwise(0))
        .cast("long").alias("n_unknown_patient"),
        F.sum("n_null_date").cast("long").alias("n_null_date"),
        F.sum("n_bad_date").cast("long").alias("n_bad_date"),
    ).select(
        "site",
        F.lit(name).alias("tbl"),
        "n_rows",
        (F.col("n_rows") - F.col("_n_distinct")).cast("long").alias("n_repeated"),
        "n_null_patid",
        "n_unknown_patient",
        "n_null_date",
        "n_bad_date",
    )


def site_data_quality(tables: dict[str, DataFrame], demographic: DataFrame) -> DataFrame:
    parts = [table_quality(df, name, demographic) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def extract_profile(extract: DataFrame, n_columns: int) -> DataFrame:
    """Rows, distinct patients and sites per site, plus an overall row with site null."""
    pid = F.col("syn_pt_id") if "syn_pt_id" in extract.columns else synthetic_patient_id()
    # one row per patient before the rollup, which repeats its input for every total
    per_patient = extract.groupBy("site", pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_rows"))
    rolled = per_patient.rollup("site").agg(
        F.sum("_rows").alias("n_rows"),
        F.count_distinct("_pid").alias("n_patients"),
        F.count_distinct("site").cast("int").alias("n_sites"),
        F.grouping("site").alias("_all"),
    )
    # rollup also yields a per-site row for a null site; keep only real sites and the total.
    return rolled.filter(F.col("site").isNotNull() | (F.col("_all") == 1)).select(
        "site", "n_rows", "n_patients", F.lit(n_columns).cast("int").alias("n_columns"), "n_sites"
    )
