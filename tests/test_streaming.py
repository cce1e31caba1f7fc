"""Streaming upkeep equals the batch result, across a stop and restart, with late and repeated rows."""

import os

import pyarrow.parquet as pq
import pytest

from cohortspark.operators import cohort
from cohortspark.plans import jobs
from cohortspark.sources import codesets
from cohortspark.sources.tables import Tables
from cohortspark.streaming import jobs as sj
from cohortspark.streaming.core import stream_table


def land(df, folder, parts, only=None):
    """Drop a small table as several Parquet files, in row order, like daily deliveries from a site."""
    os.makedirs(folder, exist_ok=True)
    table = df.toArrow()
    size = -(-table.num_rows // parts)
    for i in range(parts):
        if only is None or i in only:
            pq.write_table(table.slice(i * size, size), os.path.join(folder, f"drop{i:02d}.parquet"))
    return folder


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_twice(spark, tmp_path, table, df, upkeep):
    """Stream the first two of four files, stop, then restart on all four with the same checkpoint."""
    landing = str(tmp_path / f"{table}_landing")
    land(df, landing, 4, only={0, 1})
    upkeep(stream_table(spark, landing, table, max_files_per_trigger=1))
    land(df, landing, 4, only={2, 3})
    return upkeep(stream_table(spark, landing, table, max_files_per_trigger=1))


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_dedupe_stream(spark, tables, tmp_path):
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    got = run_twice(spark, tmp_path, "diagnosis", tables.diagnosis, lambda s: sj.upkeep_dedupe(s, out, ck))
    assert collect_sorted(got.select(*tables.diagnosis.columns)) == collect_sorted(tables.diagnosis.distinct())


def test_index_event_stream(spark, tables, tmp_path):
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    got = run_twice(spark, tmp_path, "index_all", tables.index_all, lambda s: sj.upkeep_index_events(s, out, ck))
    want = cohort.index_events(tables.index_all).select(*cohort.INDEX_COLUMNS)
    assert collect_sorted(got) == collect_sorted(want)


def test_onset_stream(spark, tables, small_dir, tmp_path):
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    idx = cohort.index_events(tables.index_all).select("site", "patid", "syn_pt_id", "index_date")
    definition = codesets.pasc_definition(tables.pasc_definition)
    got = run_twice(spark, tmp_path, "diagnosis", tables.diagnosis,
                    lambda s: sj.upkeep_onsets(s, idx, definition, out, ck))
    assert collect_sorted(got) == collect_sorted(jobs.pasc_all(spark, small_dir))


def test_profile_stream(spark, tables, tmp_path):
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    got = run_twice(spark, tmp_path, "diagnosis", tables.diagnosis, lambda s: sj.upkeep_profile(s, out, ck))
    from pyspark.sql import functions as F

    want = tables.diagnosis.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.concat("site", F.lit("_"), "patid")).alias("n_patients"),
    )
    assert collect_sorted(got) == collect_sorted(want)


def test_index_all_stream_matches_refresh(spark, tables, tmp_path):
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    from cohortspark.operators import indications

    want = indications.build_index_all(
        lab_result_cm=tables.lab_result_cm, diagnosis=tables.diagnosis, prescribing=tables.prescribing,
        covid_tests=tables.covid_tests, code_sets=tables.code_sets,
    )
    got = sj.upkeep_index_all(
        stream_table(spark, land(tables.lab_result_cm, str(tmp_path / "l"), 3), "lab_result_cm"),
        stream_table(spark, land(tables.diagnosis, str(tmp_path / "d"), 3), "diagnosis"),
        stream_table(spark, land(tables.prescribing, str(tmp_path / "p"), 3), "prescribing"),
        tables.covid_tests, tables.code_sets, out, ck,
    )
    assert collect_sorted(got.select(*want.columns)) == collect_sorted(want)


def test_failed_batch_is_replayed_without_double_counting(spark, tables, tmp_path):
    """A batch that fails halfway (unreadable file) is replayed after the fix and counted once."""
    from pyspark.sql import functions as F

    landing = str(tmp_path / "landing")
    land(tables.diagnosis, landing, 3, only={0, 1})
    broken = os.path.join(landing, "drop02.parquet")
    with open(broken, "wb") as fh:
        fh.write(b"not a parquet file")  # a made-up truncated delivery
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    with pytest.raises(Exception):
        sj.upkeep_profile(stream_table(spark, landing, "diagnosis", max_files_per_trigger=1), out, ck)
    land(tables.diagnosis, landing, 3, only={2})  # the site re-sends the file
    got = sj.upkeep_profile(stream_table(spark, landing, "diagnosis", max_files_per_trigger=1), out, ck)
    want = tables.diagnosis.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.concat("site", F.lit("_"), "patid")).alias("n_patients"),
    )
    assert collect_sorted(got) == collect_sorted(want)


def test_streams_read_a_table_of_several_files(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    for name in os.listdir(small_dir):
        if name != "diagnosis.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    spark.read.parquet(f"{small_dir}/diagnosis.parquet").repartition(3).write.parquet(f"{folder}/diagnosis.parquet")
    several = sj.diagnosis_stream_dedupe(spark, folder)
    assert several.count() == sj.diagnosis_stream_dedupe(spark, small_dir).count() > 0


def test_a_stopped_stream_job_goes_on_with_its_checkpoint(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    write, batches = sj.write_batch, []

    def failing(df, path, batch_id):
        batches.append(path)
        if len(batches) == 2:
            raise OSError("the disk is full")  # made up, after the first of two tables of the batch
        write(df, path, batch_id)

    monkeypatch.setattr(sj, "write_batch", failing)
    with pytest.raises(Exception, match="the disk is full"):
        sj.extract_profile_stream(spark, folder)
    got = sj.extract_profile_stream(spark, folder)
    assert collect_sorted(got) == collect_sorted(sj.extract_profile_stream(spark, small_dir))
    assert batches[0] == batches[2]
