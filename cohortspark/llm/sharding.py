"""Sharding by extendible hashing: shards are hash prefixes, and only those that are too large split on another bit.

All rows start in one shard.  A shard over its byte limit splits by the next
bit of the key's hash until every shard fits, so growing data splits the
shards that grew and leaves the others alone.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from pyspark.sql.window import Window

from ..sources.storage import run_dir
from .tables import corpus_table, fresh_name, saved, whole_text

# Extra bits looked at in one pass, beyond those that even shards would need.
SPARE_BITS = 4
# Tasks that write shards take about one shard's limit each, but more where this many tasks wouldn't do.
MAX_TASKS = 20_000


def _prefix(hashed: str | Column, bits: int | Column) -> Column:
    """The leading bits of a 64-bit hash as text, such as ``0110``."""
    return F.substring(F.lpad(F.bin(hashed), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


Directory = list[tuple[int, DataFrame]]


def shard_directory(items: DataFrame, max_bytes: int) -> Directory:
    """The shards for ``items`` (``hashed``, ``bytes``): tables of hash cells and their shards, by bits of a cell.

    One table is enough unless a few keys are very large: then a second looks
    further into the hashes of only those cells that are still over the limit.
    """
    directory, waiting, depth = [], items, 0
    while True:
        total = waiting.agg(F.sum("bytes")).first()[0] or 0
        bits = min(64, depth + max(0, math.ceil(math.log2(max(1, total) / max_bytes))) + SPARE_BITS)
        cells = waiting.groupBy(_prefix("hashed", bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"),
            F.count("*").alias("rows"),
            F.min("hashed").alias("low"),
            F.max("hashed").alias("high"),
        )
        # every prefix of every cell, with what it holds: a cell goes to its shortest prefix that fits
        prefixes = cells.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(bits)))).withColumn(
            "shard", F.substring(F.col("cell"), F.lit(1), F.col("bits"))
        )
        held = prefixes.groupBy("bits", "shard").agg(
            F.sum("bytes").alias("shard_bytes"),
            F.sum("rows").alias("shard_rows"),
            (F.min("low") == F.max("high")).alias("single"),
        )
        cell = Window.partitionBy("cell")
        chosen = saved(
            prefixes.select("cell", "bits", "shard")
            .join(held, ["bits", "shard"])
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | F.col("single"))
            .withColumn("choice", F.row_number().over(cell.orderBy(F.desc("fits"), "bits")))
            .where("choice = 1")
            .select("cell", "shard", "shard_bytes", "shard_rows", "fits"),
            "shard_directory",
        )
        directory.append((bits, chosen.where("fits").drop("fits")))
        too_large = chosen.where("not fits").select("cell")
        if bits == 64 or too_large.isEmpty():
            return _with_tasks(directory, max_bytes)
        waiting = waiting.join(too_large, _prefix("hashed", bits) == F.col("cell"), "left_semi")
        depth = bits + 1


def _with_tasks(directory: Directory, max_bytes: int) -> Directory:
    """Give every shard a ``shard_task``: shards next to each other go to one task until it has its share of the bytes."""
    shards = reduce(DataFrame.unionByName, [cells.select("shard", "shard_bytes").distinct() for _, cells in directory])
    total = shards.agg(F.sum("shard_bytes")).first()[0] or 0
    share = max(max_bytes, math.ceil(total / MAX_TASKS))
    earlier = F.sum("shard_bytes").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    task = F.floor(F.coalesce(earlier, F.lit(0)) / share).cast("int")
    tasks = saved(shards.select("shard", task.alias("shard_task")), "shard_tasks")
    # saved, so that Spark knows their size before it plans how the rows meet them
    return [(bits, saved(cells.join(tasks, "shard"), "shard_directory")) for bits, cells in directory]


def by_task(rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """Placed rows, each in the partition of its ``shard_task``; ``tasks`` is any table with all task numbers."""
    last = tasks.agg(F.max("shard_task")).first()[0] or 0
    return rows.repartitionById(last + 1, "shard_task")


def place(rows: DataFrame, hashed: Column, directory: Directory) -> DataFrame:
    """Add where every row belongs.

    The columns are ``shard`` (the hash prefix; empty if one shard holds all),
    ``shard_bytes``, ``shard_rows`` and ``shard_task``, which shares the shards out
    evenly among tasks.
    """
    added = ["shard", "shard_bytes", "shard_rows", "shard_task"]
    columns = [c for c in rows.columns if c.lower() not in added]
    found = rows.select(*columns)
    names = [(fresh_name(rows, f"cell_{i}"), fresh_name(rows, f"shard_{i}")) for i in range(len(directory))]
    for (bits, cells), (cell, shard) in zip(directory, names, strict=True):
        cells = cells.select(F.col("cell").alias(cell), F.struct(*added).alias(shard))
        found = found.join(cells, _prefix(hashed, bits) == F.col(cell), "left")
    shard = F.coalesce(*(F.col(shard) for _, shard in names))
    return found.select(*columns, *(shard[name].alias(name) for name in added))


def assign_shards(rows: DataFrame, keys: list[str], row_bytes: Column, max_bytes: int) -> DataFrame:
    """Place every row in a shard of at most ``max_bytes`` by the hash of its keys; see ``place``.

    Rows with equal keys always share a shard, so a shard over the limit holds
    a single key: choose keys that tell rows apart.  Null keys are keys like any
    other.  No row is dropped, and columns of ``rows`` named like the added ones
    are replaced.
    """
    hashed = F.xxhash64(*keys)
    items = rows.select(hashed.alias("hashed"), F.coalesce(row_bytes, F.lit(0)).cast("long").alias("bytes"))
    return place(rows, hashed, shard_directory(items, max_bytes))


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Write assigned rows, with all their columns, as one folder per shard, and return a scan of them."""
    by_task(rows, rows).write.partitionBy("shard").parquet(path)
    # the schema keeps shards such as 0110 from being read as numbers; the empty prefix is stored as null
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.withColumn("shard", F.coalesce("shard", F.lit(""))).select(*rows.columns)


def row_size(rows: DataFrame) -> Column:
    """Bytes of a row: those of its texts, and eight for each other value."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, (StringType, BinaryType)) else F.lit(8)
        for f in rows.schema.fields
    ]
    return sum(sizes, F.lit(0).cast("long"))


def document_shards(spark: SparkSession, data_dir: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Write all documents to shards of at most 64 MiB, and list what the shards hold.

    Columns: doc_id, text_bytes, shard, shard_bytes (of whole rows), shard_rows.
    """
    docs = corpus_table(spark, data_dir, "documents")
    placed = assign_shards(docs, ["doc_id"], row_size(docs), max_bytes)
    stored = write_shards(placed, run_dir(spark, "document_shards"))
    text_bytes = F.octet_length(whole_text("text")).cast("long").alias("text_bytes")
    return stored.select("doc_id", text_bytes, "shard", "shard_bytes", "shard_rows")
