"""From raw documents to token ids: quality, near copies, benchmark leaks, secrets, tokenising.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.bpe import RANK_FILE, ByteBpe
from cohortspark.llm.quality_rules import fit_rules
from cohortspark.llm.secret_scan import discovery_limits, redacted, with_secrets
from cohortspark.llm.shingle_join import without_near_copies
from cohortspark.llm.tables import corpus_table, fresh_name, saved, whole_text
from cohortspark.llm.templates import without_benchmark


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor than of good quality."""
    rules = fit_rules(docs, corpus_table(spark, data_dir, "labels"))
    return docs.where(rules.score("text") >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_benchmark(docs, corpus_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and correct ``n_chars``; every document stays."""
    known, secrets = fresh_name(docs, "known_secrets"), fresh_name(docs, "secrets")
    found = with_secrets(docs, discovery_limits(docs), names=(known, secrets))
    text = F.when(F.size(secrets) > 0, redacted("text", secrets)).otherwise(F.col("text"))
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(secrets) > 0, F.length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, token_ids."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.select("doc_id", bpe.encode(whole_text("text")).alias("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
