"""Reading the corpus tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import run_dir, save_parquet


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str | Column) -> Column:
    """The text as it stands, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def fresh_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened with underscores until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new folder in the cluster's shared storage and return a scan of it.

    Later steps read the files instead of computing the rows again, also after
    executors are lost.
    """
    return save_parquet(df, run_dir(df.sparkSession, name))
