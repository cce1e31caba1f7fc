"""A patient's records day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patient import PATIENT_KEY, parse_date_text
from .cohort import near_patients

# Per table: the list its records go to, their date, and what is shown of each, the id first.
RECORDS = {
    "diagnosis": ("diagnoses", "admit_date", ["diagnosisid", "dx", "enc_type"]),
    "lab_result_cm": ("labs", "result_date", ["lab_result_cm_id", "lab_loinc", "result_qual", "result_num", "result_unit"]),
    "prescribing": (
        "prescriptions", "rx_start_date", ["prescribingid", "rxnorm_cui", "raw_rx_med_name", "rx_days_supply"]
    ),
}


def patient_timeline(index: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per index patient and day with a record, with that day's records of each kind in order of their ids.

    ``tables`` holds the tables of ``RECORDS`` by name.  Copies of a record count
    once.  Records are gathered by patient and day before they meet the index, so
    that a patient with very many of them is spread over tasks by day.
    """
    parts = []
    for name, (_, date, fields) in RECORDS.items():
        table = tables[name]
        day = parse_date_text(date) if dict(table.dtypes)[date] == "string" else F.col(date)
        dated = table.select(*PATIENT_KEY, day.alias("event_date"), *fields).filter(
            F.col("patid").isNotNull() & F.col("event_date").isNotNull()
        )
        parts.append(
            near_patients(dated, index).select(*PATIENT_KEY, "event_date", F.struct(*fields).alias(f"_{name}"))
        )
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = records.groupBy(*PATIENT_KEY, "event_date").agg(
        *[F.array_sort(F.collect_set(f"_{name}")).alias(kind) for name, (kind, _, _) in RECORDS.items()]
    )
    return days.join(index.select(*PATIENT_KEY, "syn_pt_id", "index_date"), PATIENT_KEY).select(
        "syn_pt_id", "event_date", F.datediff("event_date", "index_date").alias("days_from_index"),
        *[kind for kind, _, _ in RECORDS.values()],
    )
