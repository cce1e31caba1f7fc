"""Where jobs save their tables.

Saved tables go to the shared folder the cluster names in
``spark.checkpoint.dir``: every executor and a restarted driver can read it,
and a saved table cuts the lineage so a lost executor does not recompute the
whole study.  Tables that a later run replaces or continues lie in a folder that
all runs over the same data folder share; other results get a new folder each.  Only a local session with no such setting gets a folder of its
own; a cluster session without one is refused rather than silently writing to
one machine's disk.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("cohortspark")

_PREFIX = "cohortspark"


def shared_root(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    A local session with neither gets a temporary folder, registered as its
    checkpoint folder so later calls and ``DataFrame.checkpoint`` agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortspark-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by the cluster "
        "(HDFS, S3, ...) so saved study tables survive executor loss"
    )


def run_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one run of one job: ``<shared>/cohortspark/<name>/<run_id>``."""
    return f"{shared_root(spark)}/{_PREFIX}/{name}/{run_id or uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that all runs of a job over one data folder share."""
    return run_dir(spark, name, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


@contextmanager
def resumable_run(spark: SparkSession, name: str, data_dir: str) -> Iterator[str]:
    """Folder for a run that the next one continues if it stops before the end of the block.

    A run that ended is left as it is, and the next one starts in a new folder.
    Only one run of a job over the same data folder may be under way at a time.
    """
    base = job_dir(spark, name, data_dir)
    stored = read_if_stored(spark, f"{base}/_runs")
    states = stored.groupBy("run").agg(F.max("ended").alias("ended")).collect() if stored is not None else []
    stopped = [state.run for state in states if not state.ended]
    run = stopped[0] if stopped else uuid.uuid4().hex

    def record(ended: bool) -> None:
        row = spark.range(1).select(F.lit(run).alias("run"), F.lit(ended).alias("ended"))
        row.write.mode("append").parquet(f"{base}/_runs")

    if stopped:
        log.info("%s goes on where a run stopped, in %s/%s", name, base, run)
    else:
        record(False)
    yield f"{base}/{run}"
    record(True)


def save_parquet(
    df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", compression: str = "zstd"
) -> DataFrame:
    """Write a Parquet dataset and return a scan of what was written."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data in a folder, or None if it is missing or has no files yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
