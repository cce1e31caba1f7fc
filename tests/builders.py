"""Small hand-built tables for rule tests; all rows are made up for the tests."""

import datetime as dt

INDEX_ALL = "site string, patid string, index_date date, index_type string, index_result string, enc_type string"
DIAGNOSIS = (
    "diagnosisid bigint, site string, patid string, encounterid bigint, enc_type string, admit_date date, "
    "dx string, dx_type string, dx_source string, raw_dx string"
)
DEFINITION = "i10_code string, ccsr_category string"
DEMOGRAPHIC = "site string, patid string, birth_date date, sex string, race string, hispanic string"


def day(offset: int, base: dt.date = dt.date(2021, 6, 1)) -> dt.date:
    return base + dt.timedelta(days=offset)


def diagnoses(spark, rows):
    """rows: (patid, dx, admit_date[, site])"""
    out = []
    for i, r in enumerate(rows):
        site = r[3] if len(r) > 3 else "aaa"
        out.append((i + 1, site, r[0], i + 1, "AV", r[2], r[1], "10", None, None))
    return spark.createDataFrame(out, DIAGNOSIS)


def positive_labs(spark, patids, date=dt.date(2021, 6, 1), site="aaa"):
    return spark.createDataFrame([(site, p, date, "lab", "positive", None) for p in patids], INDEX_ALL)
