"""Ranking all documents for each of a set of queries by the terms they share, exactly and without scoring every document.

Tasks turn their documents into blocks of posting lists, one per query term,
with what the term adds to each document's score.  A sparse table over the lists
gives the largest addition in any range of documents, so the sum over a query's
terms bounds the scores of an interval.  The search opens the interval with the
highest bound, scores the document where the strongest term has its maximum, and
goes on with the intervals on both sides of it, until no bound reaches the
documents already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import corpus_table, saved, whole_text

BEST = 50
# Query terms that one pass over the documents looks for; more queries take more passes.
PASS_TERMS = 1 << 17
BLOCK_POSTINGS = 1 << 21
OPENED_AT_ONCE = 256

# Terms are what stands between ASCII characters other than letters and digits; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """All terms of a text, in order, with repeats."""
    return text.encode().translate(_TERM_BYTES).split()


class Block:
    """Posting lists of some documents, for queries on them.

    ``term`` and ``place`` (a document's number in the block) stand for one
    posting each; ``adds`` is what it adds to the document's score.
    """

    def __init__(self, ids: np.ndarray, term: np.ndarray, place: np.ndarray, adds: np.ndarray):
        self.ids = ids
        self.size = len(ids)
        keys = term * self.size + place
        order = np.argsort(keys)
        self.keys, self.adds = keys[order], adds[order]
        # peaks[k][i]: which of 2^k postings from i on adds most; lists never need more than their own length
        longest = int(np.bincount(term).max()) if len(term) else 0
        self.peaks = [np.arange(len(keys), dtype="int32")]
        width = 1
        while 2 * width <= longest:
            left, right = self.peaks[-1][:-width], self.peaks[-1][width:]
            self.peaks.append(np.where(self.adds[left] >= self.adds[right], left, right))
            width *= 2

    def _peaks(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting that adds most from low up to high, for arrays of non-empty ranges."""
        level = np.frexp((high - low).astype("float64"))[1] - 1
        found = np.empty(len(low), "int64")
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            left, right = self.peaks[k][low[at]], self.peaks[k][high[at] - (1 << int(k))]
            found[at] = np.where(self.adds[left] >= self.adds[right], left, right)
        return found

    def best(self, query: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score highest for a query's distinct terms.

        At least the ``count`` best that score ``least`` or more are among them,
        with all that score like the last of these.
        """
        starts = query * self.size
        low, high = np.searchsorted(self.keys, starts), np.searchsorted(self.keys, starts + self.size)
        starts, low, high = starts[low < high], low[low < high], high[low < high]
        places, scores = [np.empty(0, "int64")], [np.empty(0, "int64")]
        top = np.empty(0, "int64")
        if not len(starts):
            return places[0], scores[0]
        # open intervals: a row each, with the range of every term's postings, the bound and where to split
        bounds, splits = self._bounds(low[None], high[None])
        lows, highs = low[None], high[None]
        while len(bounds):
            chosen = np.arange(len(bounds))
            if len(bounds) > OPENED_AT_ONCE:
                chosen = np.argpartition(-bounds, OPENED_AT_ONCE)[:OPENED_AT_ONCE]
            place = splits[chosen]
            # where the document stands, or would stand, in each term's range
            at = np.searchsorted(self.keys, starts + place[:, None])
            held = at < highs[chosen]
            held[held] = self.keys[at[held]] == (starts + place[:, None])[held]
            score = np.where(held, self.adds[np.minimum(at, len(self.adds) - 1)], 0).sum(1)
            places.append(place)
            scores.append(score)
            top = np.sort(np.concatenate([top, score]))[-count:]
            if len(top) == count:
                least = max(least, int(top[0]))
            new_lows, new_highs = np.concatenate([lows[chosen], at + held]), np.concatenate([at, highs[chosen]])
            filled = (new_lows < new_highs).any(1)
            new_lows, new_highs = new_lows[filled], new_highs[filled]
            new_bounds, new_splits = self._bounds(new_lows, new_highs)
            rest = np.ones(len(bounds), bool)
            rest[chosen] = False
            rest &= bounds >= least
            new = new_bounds >= least
            lows, highs = np.concatenate([lows[rest], new_lows[new]]), np.concatenate([highs[rest], new_highs[new]])
            bounds, splits = np.concatenate([bounds[rest], new_bounds[new]]), np.concatenate([splits[rest], new_splits[new]])
        places, scores = np.concatenate(places), np.concatenate(scores)
        return self.ids[places[scores >= least]], scores[scores >= least]

    def _bounds(self, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the sum of its terms' largest additions, and the document with the largest of all."""
        adds = np.zeros(lows.shape, "int64")
        peaks = np.zeros(lows.shape, "int64")
        filled = lows < highs
        peaks[filled] = self._peaks(lows[filled], highs[filled])
        adds[filled] = self.adds[peaks[filled]]
        strongest = np.where(filled, adds, -1).argmax(1)
        return adds.sum(1), self.keys[peaks[np.arange(len(lows)), strongest]] % self.size


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct terms of each item_id: item_id, term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text))) for text in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows)), pa.array([t for f in found for t in f], pa.binary())],
                ["item_id", "term"],
            )

    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), whole_text("text").alias("text"))
    return rows.mapInArrow(split, "item_id long, term binary").distinct()


def _indexed(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms, ``size``, and how often each numbered term occurs: terms, counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.arrow_udf("struct<size: long, terms: array<int>, counts: array<int>>")
    def index(texts: pa.Array) -> pa.Array:
        number, sizes, found, counts, ends = shared.value.get, [], [], [], [0]
        for text in texts:
            words = terms(text.as_py())
            known = np.array([n for n in map(number, words) if n is not None], "int32")
            held, times = np.unique(known, return_counts=True)
            sizes.append(len(words))
            found.append(held)
            counts.append(times.astype("int32"))
            ends.append(ends[-1] + len(held))
        ends = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, "int32"), *found]))),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, "int32"), *counts]))),
            ],
            ["size", "terms", "counts"],
        )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), index(whole_text("text")).alias("i")).select("doc_id", "i.*")


def _ranked(docs: DataFrame, rows: list, count: int) -> DataFrame:
    """Each task's best documents (item_id, doc_id, score) for queries given as rows of item_id and term."""
    numbers = {term: i for i, term in enumerate(sorted({bytes(row.term) for row in rows}))}
    index = saved(_indexed(docs, numbers), "term_index")
    size = index.where("size > 0").agg(F.count("*").alias("docs"), F.sum("size").alias("terms")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    weights = np.zeros(len(numbers), "int64")
    for row in held:  # at most one row per query term
        weights[row.term] = math.floor(1000 * math.log((2 * size.docs + 2) / (2 * row.n + 1)))
    queries: dict = {}
    for row in rows:
        queries.setdefault(row.item_id, []).append(numbers[bytes(row.term)])
    queries = {item: np.array(sorted(found), "int64") for item, found in queries.items()}
    shared = docs.sparkSession.sparkContext.broadcast((weights, queries))
    n_docs, n_terms = size.docs, size.terms

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        weights = shared.value[0]

        def block(parts: list[pa.RecordBatch]) -> Block:
            table = pa.Table.from_batches(parts)
            held = table["terms"].combine_chunks()
            lengths = held.value_lengths().to_numpy()
            place = np.repeat(np.arange(len(table)), lengths)
            term = held.flatten().to_numpy().astype("int64")
            times = table["counts"].combine_chunks().flatten().to_numpy().astype("int64")
            longer = 50 + 50 * table["size"].to_numpy() * n_docs // n_terms
            adds = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * longer[place]))
            return Block(table["doc_id"].to_numpy(), term, place, adds)

        parts, postings = [], 0
        for batch in batches:
            start = 0
            ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_POSTINGS - postings, "right")))
                parts.append(batch.slice(start, stop - start))
                postings += int(ends[stop - 1] - done)
                start = stop
                if start < len(batch) or postings >= BLOCK_POSTINGS:
                    yield block(parts)
                    parts, postings = [], 0
        if parts:
            yield block(parts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value[1]
        best = {item: (np.empty(0, "int64"), np.empty(0, "int64")) for item in queries}
        for block in blocks(batches):
            for item, query in queries.items():
                ids, scores = best[item]
                least = int(scores[-1]) if len(scores) == count else 1
                found = block.best(query, count, least)
                ids, scores = np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]])
                order = np.lexsort((ids, -scores))[:count]
                best[item] = ids[order], scores[order]
        for item, (ids, scores) in best.items():
            items = pa.array([item] * len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([items, pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.where("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` documents (doc_id, text) that score highest for each query (item_id, text).

    Columns: item_id, rank (from 1), doc_id, score; only scores above 0, equal
    ones by doc_id.  A term weighs more the fewer documents hold it, and counts
    for more the more often a document holds it and the shorter that is.  Null and
    empty texts have no terms: as queries they find nothing.  Rows with the same
    item_id are one query; rows with the same doc_id are ranked one by one.
    """
    wanted = saved(_query_terms(queries), "query_terms")
    passes = max(1, math.ceil(wanted.count() / PASS_TERMS))
    found = None
    for number in range(passes):
        # only the terms of one pass are ever on the driver, whatever the number of queries
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        ranked = _ranked(docs, rows, count)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= count)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item; see ``rank_documents``."""
    return rank_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
