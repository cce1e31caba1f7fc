"""Reading the sites' tables and the code tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import TABLE_SCHEMAS, declared


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Scan one table lazily, checking its declared columns and types.

    ``renames`` maps a site's own column names to the model's names (for
    example ``{"PATID": "patid"}``) before the check.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if renames:
        df = df.withColumnsRenamed(renames)
    return declared(df, name) if name in TABLE_SCHEMAS else df


class Tables:
    """Lazy, declared-schema scans of every table in one folder.

    Each attribute (``tables.diagnosis``, ``tables.index_all``, ...) is a plain
    Parquet scan; nothing is read until a job runs, and Catalyst pushes filters
    and column pruning into each scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, renames: dict[str, dict[str, str]] | None = None):
        """``renames`` gives, per table, column renames to apply on read."""
        self.spark = spark
        self.data_dir = data_dir
        self.renames = renames or {}
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.renames.get(name))
        return self._cache[name]

    def replacing(self, **tables: DataFrame) -> Tables:
        """The same tables, with others in the place of those named; the folder isn't read for these."""
        other = Tables(self.spark, self.data_dir, self.renames)
        other._cache = self._cache | {name: declared(df, name) for name, df in tables.items()}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
