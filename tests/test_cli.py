"""The command-line runner finds every job and runs one."""

import os

from cohortspark.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = set(available_jobs())
    for expected in ("pasc_all", "study_crosstab", "lab_patients", "csv_sink_job", "pasc_onset_stream",
                     "charlson_index_repaired", "approx_top_dx_codes"):
        assert expected in names
    assert len(names) >= 80


def test_run_and_save(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "crosstab")
    assert main(["study_crosstab", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).filter("sex = 'All'").count() == 1
    assert main(["list"]) == 0
    assert "pasc_all" in capsys.readouterr().out
    assert os.path.isdir(out)
