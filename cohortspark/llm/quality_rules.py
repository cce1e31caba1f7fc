"""Document quality from a sparse ensemble of rules over text statistics.

Trees grown on labelled documents supply the rules: every path from a root is
a conjunction of comparisons over statistics of the text.  A lasso-penalised
logistic regression weighs the rules and drops most of them.  What is left
compiles into one Spark column expression, so scoring needs no model object
and no Python on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, saved, whole_text


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of the text match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def text_statistics(text: str | Column) -> Column:
    """A struct of doubles that describe a text's form, not its topic.  A null text counts as empty: all zero."""
    full = whole_text(text)
    views = F.struct(
        full.alias("text"),
        F.array_remove(F.split(full, " "), "").alias("words"),
        F.array_remove(F.split(full, "\n"), "").alias("lines"),
    )

    def statistics(v: Column) -> Column:
        chars, words, lines = F.length(v.text), F.size(v.words), F.size(v.lines)
        values = {
            "log_chars": F.log1p(chars),
            "log_words": F.log1p(words),
            "word_length": _share(chars, words),
            "words_per_line": _share(words, lines),
            "distinct_words": _share(F.size(F.array_distinct(v.words)), words),
            "distinct_lines": _share(F.size(F.array_distinct(v.lines)), lines),
            "upper": _share(_removed(v.text, r"\p{Lu}"), chars),
            "symbols": _share(_removed(v.text, r"[^\p{L}\p{N}\s.,;:?'\"()-]"), chars),
        }
        return F.struct(*(value.cast("double").alias(name) for name, value in values.items()))

    # the lambda variable holds the split text, so it is split once for all statistics
    return F.transform(F.array(views), statistics)[0]


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, "<=" or ">", threshold)."""

    terms: tuple[tuple[str, str, float], ...]

    def holds(self, stats: Column) -> Column:
        held = F.lit(True)
        for name, sign, at in self.terms:
            held = held & (stats[name] <= at if sign == "<=" else stats[name] > at)
        return held

    def rows(self, table: pd.DataFrame) -> np.ndarray:
        """Whether the rule holds, for each row of a table with the statistics as columns."""
        held = np.ones(len(table), bool)
        for name, sign, at in self.terms:
            held &= table[name].to_numpy() <= at if sign == "<=" else table[name].to_numpy() > at
        return held


def tree_rules(tree_text: str, names: list[str]) -> set[Rule]:
    """Every path prefix of the trees in a Spark ML tree model's debug string, as a rule.

    A later comparison of the same statistic in the same direction is the
    tighter one and replaces the earlier.
    """
    rules, path = set(), []
    for line in tree_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\dEe.]+)\)", line)
        if found:
            indent = len(found[1])
            path = [p for p in path if p[0] < indent] + [(indent, names[int(found[2])], found[3], float(found[4]))]
            rules.add(Rule(tuple(sorted({(name, sign): (name, sign, at) for _, name, sign, at in path}.values()))))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the intercept and the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: str | Column) -> Column:
        """Probability, 0 to 1, that a text is of good quality."""

        def probability(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                total = total + F.when(rule.holds(stats), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.transform(F.array(text_statistics(text)), probability)[0]


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Learn a rule ensemble from ``labels`` (doc_id and 0/1 in ``label``) of documents (doc_id, text).

    Learns from at most ``max_rows`` labelled documents, those whose doc_id
    hashes lowest, so a rerun takes the same ones.  Null labels are left out.
    Without both labels present there is nothing to tell apart, and every text
    gets the share of label 1 (0.5 without any label).
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    # at most max_rows narrow rows, so the documents need no shuffle
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "label", text_statistics("text").alias("stats")
    )
    names = rows.schema["stats"].dataType.names
    train = rows.select("label", "stats", array_to_vector(F.array(*(F.col("stats")[n] for n in names))).alias("features"))
    train = saved(train, "quality_rules")
    counts = {row.label: row["count"] for row in train.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({(): 0.0, (0.0,): -4.0, (1.0,): 4.0}[tuple(counts)], {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=7).fit(train)
    rules = sorted(tree_rules(forest.toDebugString, names), key=lambda rule: rule.terms)
    table = train.select("label", "stats.*").toPandas()  # at most max_rows narrow rows
    held = np.column_stack([rule.rows(table) for rule in rules])
    patterns, counts = np.unique(np.column_stack([table["label"], held]), axis=0, return_counts=True)
    intercept, weights = lasso_logistic(patterns[:, 1:], patterns[:, 0], counts / counts.sum(), penalty)
    return RuleEnsemble(intercept, {rule: float(w) for rule, w in zip(rules, weights, strict=True) if w})


def lasso_logistic(
    x: np.ndarray, y: np.ndarray, share: np.ndarray, penalty: float, steps: int = 3000
) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty on the weights.

    ``share`` is each row's part of the training data.  Accelerated proximal
    gradient steps: the shrinking after each step sets useless weights to exactly zero.
    """
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 / np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-x @ ahead)) - y))
        moved = ahead - rate * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return float(weights[0]), weights[1:]


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds made by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones.

    Columns: doc_id, held_out (the quarter not learnt from), score, predicted
    (1 from a score of 0.7).
    """
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    rules = fit_rules(docs, labels.where(~in_fold("doc_id", 4, 2)))
    return docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), rules.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
