"""Site extraction: conformance, failure isolation, resumable runs and sinks."""

import datetime as dt

import pytest
from builders import DEMOGRAPHIC
from cohortspark.sources.schema import SchemaError, conform, require_columns
from cohortspark.sources.tables import Tables


def demo(spark):
    rows = [
        ("aaa", "001", dt.date(1980, 1, 2), "F", "01", "N"),
        ("aaa", "001", dt.date(1980, 1, 2), "F", "01", "N"),
        ("bbb", "001", None, "", None, " Y"),
        ("ccc", "007", dt.date(1950, 5, 5), "M", "05", ""),
    ]
    return spark.createDataFrame(rows, DEMOGRAPHIC)


def test_date_text_becomes_date_or_null(spark):
    df = spark.createDataFrame(
        [("2021-04-15",), ("2021-04-15 00:00:00",), ("2021-02-30",), ("0000-00-00",), ("",), ("N/A",),
         ("20210415",), ("2021-04-15 10:00:00",), (None,)],
        "rx_start_date string",
    )
    got = [r.rx_start_date for r in conform(df).collect()]
    assert got == [dt.date(2021, 4, 15), dt.date(2021, 4, 15)] + [None] * 7


def test_required_columns_fail_before_running(spark):
    with pytest.raises(SchemaError):
        require_columns(demo(spark), ["site", "patid", "no_such_column"], "demographic")


def test_code_table_export_with_bom_and_crlf(spark, tmp_path):
    from cohortspark.sources.codesets import read_export

    path = tmp_path / "mapping.csv"
    # made-up rows in the shape of a spreadsheet export: byte-order mark and CRLF line ends
    path.write_bytes("﻿line_no,dx,dx_clean\r\n2,I21,I21\r\n168,G81 ,G81. \r\n288,42,#VALUE!\r\n".encode())
    df = read_export(spark, str(path), {"line_no": "int"})
    assert df.columns == ["line_no", "dx", "dx_clean"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(2, "I21", "I21"), (168, "G81 ", "G81. "), (288, "42", "#VALUE!")]


def test_offsets_need_exactly_one_source(spark):
    from cohortspark.operators import pasc

    rows = spark.createDataFrame([("s", "1", "A", dt.date(2021, 1, 1), 5)],
                                 "site string, patid string, dx string, admit_date date, index_to_admit int")
    assert pasc.offsets_from(rows).first().days_from_index == -5
    with pytest.raises(ValueError):
        pasc.offsets_from(rows.drop("index_to_admit"))
    with pytest.raises(ValueError):
        pasc.offsets_from(rows, rows)


def test_site_column_names_are_renamed_on_read(spark, tmp_path):
    from cohortspark.sources.tables import Tables

    df = spark.createDataFrame([("aaa", "1", dt.date(2021, 1, 1), "lab", "positive", None)],
                               "site string, PATID string, index_date date, index_type string, index_result string, "
                               "enc_type string")
    df.write.parquet(str(tmp_path / "index_all.parquet"))
    t = Tables(spark, str(tmp_path), renames={"index_all": {"PATID": "patid"}})
    assert t.index_all.select("patid").first().patid == "1"
    with pytest.raises(SchemaError):
        Tables(spark, str(tmp_path)).index_all


def test_study_dates_accept_month_first_text():
    from cohortspark.functions import as_date

    assert as_date("03/01/2020") == dt.date(2020, 3, 1) == as_date("2020-03-01")
    with pytest.raises(ValueError):
        as_date("2020-02-30")


def test_text_in_a_number_column_fails_instead_of_becoming_null(spark):
    ids = spark.createDataFrame([("12",), (" ",), (None,)], "encounterid string")
    assert [r.encounterid for r in conform(ids).collect()] == [12, None, None]
    with pytest.raises(Exception, match="encounterid holds no bigint: A17"):
        conform(ids.selectExpr("'A17' AS encounterid")).collect()


def test_profile_counts_rows_and_patients(spark):
    from cohortspark.operators.quality import extract_profile

    got = {(r.site, r.n_rows, r.n_patients, r.n_sites) for r in extract_profile(demo(spark), 6).collect()}
    assert got == {("aaa", 2, 1, 1), ("bbb", 1, 1, 1), ("ccc", 1, 1, 1), (None, 4, 3, 3)}
