"""Loading the code tables: PASC definition, organ systems and ARI descriptions.

Code tables are caller-supplied DataFrames (read from CSV or Parquet
exports), so a study can swap in its own definition.  The Charlson mapping
loaders live with the scoring in ``operators.charlson``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import require_columns

# Byte-order mark that spreadsheet exports put before the first header name.
BOM = "\ufeff"


def read_export(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Read a code table exported as CSV (header line) or Parquet.

    CSV values are read as text, so codes keep leading zeros and trailing
    spaces; a byte-order mark before the first header and CRLF line ends are
    handled.  ``types`` casts named columns (for example ``{"line_no": "int"}``).
    """
    if path.lower().rstrip("/").endswith(".csv"):
        df = (spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").option("multiLine", "true").csv(path))
        df = df.toDF(*[c.lstrip(BOM).strip("\r") for c in df.columns])
        last = df.columns[-1]
        df = df.withColumn(last, F.regexp_replace(F.col(last), "\r$", ""))
    else:
        df = spark.read.parquet(path)
    for name, dtype in (types or {}).items():
        df = df.withColumn(name, F.col(name).try_cast(dtype))
    return df


# Spreadsheet column names of the post-acute condition definition and their study names.
PASC_DEFINITION_NAMES = {
    "icd10cm_code_clean": "i10_code",
    "pasc": "ccsr_category",
    "pasc_name_simple": "pasc_name_simple",
}

# The ARI vocabulary preferred when a code is listed under both.
PREFERRED_ARI_VOCABULARY = "ICD10CM"


def pasc_definition(raw: DataFrame, stringent_only: bool = True) -> DataFrame:
    """The definition under study names, one row per distinct (code, category, name).

    ``stringent_only`` keeps rows with ``selected_stringent = 1``; 0 and null
    are dropped.  Values are not trimmed or recoded.
    """
    require_columns(raw, list(PASC_DEFINITION_NAMES), "pasc_definition")
    df = raw
    if stringent_only:
        require_columns(raw, ["selected_stringent"], "pasc_definition")
        df = df.filter(F.col("selected_stringent") == 1)
    return df.select(*[F.col(src).alias(dst) for src, dst in PASC_DEFINITION_NAMES.items()]).distinct()


def pasc_systems(raw: DataFrame) -> DataFrame:
    require_columns(raw, ["ccsr_category", "system", "color"], "pasc_systems")
    return raw.select("ccsr_category", "system", "color")


def ari_lookup(raw: DataFrame) -> DataFrame:
    """One description per ARI code: the ICD10CM entry if the code has one, else another."""
    require_columns(raw, ["vocabulary_id", "concept_code", "concept_name"], "ari_mapping")
    rank = F.when(F.col("vocabulary_id") == PREFERRED_ARI_VOCABULARY, 0).otherwise(1)
    best = F.min(F.struct(rank.alias("r"), F.col("vocabulary_id").alias("v"), F.col("concept_name").alias("n")))
    return raw.groupBy("concept_code").agg(best.alias("_b")).select(
        "concept_code", F.col("_b.n").alias("concept_name")
    )
