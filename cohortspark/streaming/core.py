"""Building blocks for streaming upkeep of stored tables.

Sources are file streams over folders where sites drop Parquet files (read
in arrival order).  Stored results are written per micro-batch into a
``batch_id=<n>`` partition: a replayed batch (after a crash between the write
and the checkpoint commit) overwrites its own partition, so every write is
idempotent.  Keyed tables are stored as versioned upserts, with tombstones
for deletions, and read back as the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.schema import TABLE_SCHEMAS
from ..sources.storage import read_if_stored

BATCH = "batch_id"
DELETED = "_deleted"


def schema_ddl(table: str) -> str:
    return ", ".join(f"{c} {t.simpleString()}" for c, t in TABLE_SCHEMAS[table])


def stream_table(spark: SparkSession, source: str, table: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one site table with its declared schema.

    ``source`` is a folder of Parquet files; ``glob`` narrows it to the files
    of this table (for a folder holding several tables).
    """
    reader = spark.readStream.schema(schema_ddl(table))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_from_data_dir(spark: SparkSession, data_dir: str, table: str, **kw) -> DataFrame:
    """Stream the table ``<data_dir>/<table>.parquet``, a single file or a dataset folder of several.

    A landing folder that holds only this table's files is streamed with
    ``stream_table(spark, folder, table)`` instead.
    """
    root, name = data_dir.rstrip("/"), f"{table}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return stream_table(spark, f"{root}/{name}", table, **kw)
    return stream_table(spark, root, table, glob=name, **kw)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing a replayed attempt."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{BATCH}={batch_id}")


def stored_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The stored partitions (optionally only those of earlier batches), or None if none yet."""
    df = read_if_stored(spark, path)
    if df is not None and before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Latest stored version of each key, tombstones removed.

    One aggregation keyed by ``keys`` picks the row of the highest batch.
    """
    value_cols = [c for c in df.columns if c not in keys and c != BATCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_v"))
    out = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    if DELETED in value_cols:
        out = out.filter(~F.col(DELETED)).drop(DELETED)
    return out


def start_foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(fn).trigger(availableNow=True).start())
