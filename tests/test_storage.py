"""Saved tables go to the shared folder; a local session without one gets its own."""

import os
import subprocess
import sys
import textwrap
import uuid

import pytest

from cohortspark.sources import storage

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_local_session_without_checkpoint_setting(tmp_path, small_dir):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()  # an empty Spark configuration folder: no spark.checkpoint.dir at all
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        from cohortspark.plans import jobs
        from cohortspark.sources.storage import shared_root
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        n = jobs.study_index_events(spark, {small_dir!r}).count()
        root = shared_root(spark)
        assert root == shared_root(spark)
        print("OK", n, root)
    """)
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "OK" in out.stdout


def test_run_folders_are_distinct(spark):
    from cohortspark.sources.storage import run_dir

    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.rsplit("/", 2)[0] == b.rsplit("/", 2)[0]


def test_only_missing_data_counts_as_not_stored(spark, tmp_path):
    empty, text = tmp_path / "empty", tmp_path / "text"
    empty.mkdir()
    text.mkdir()
    (text / "part-0.parquet").write_text("made up for the test: this is no Parquet file")
    assert storage.read_if_stored(spark, str(tmp_path / "missing")) is None
    assert storage.read_if_stored(spark, str(empty)) is None
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        storage.read_if_stored(spark, str(text))


def test_a_stopped_run_is_continued_and_an_ended_one_is_not(spark):
    from cohortspark.sources.storage import resumable_run

    data = f"/made-up/{uuid.uuid4().hex}"  # no such folder; only its name counts
    folders = []
    with pytest.raises(OSError), resumable_run(spark, "job", data) as folder:
        folders.append(folder)
        raise OSError("the cluster went away")
    for _ in range(2):
        with resumable_run(spark, "job", data) as folder:
            folders.append(folder)
    with resumable_run(spark, "job", f"{data}/other") as folder:
        folders.append(folder)
    assert folders[0] == folders[1] and len(set(folders)) == 3
