"""Scoring texts with a byte-level language model by context-tree weighting, and with word frequencies as a baseline.

Every byte is eight binary decisions.  For each decision the model has a tree
of contexts, the preceding 0 to ``depth`` bytes, with Krichevsky-Trofimov
estimates at every node, and mixes the estimates of all depths by how well each
explains the training texts.  Counts come from all training texts, and the model
is a table that grows with them; only its commonest part goes to every executor.

All contexts that end in the same two bytes are mixed in one task, as arrays.
Only the estimates after one byte and after none need the sums of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .quality_rules import in_fold
from .tables import corpus_table, saved, whole_text

DEPTH = 6  # held-out texts took 2.05 bits a byte with 6, 2.11 with 5 and 2.21 with 4
# Most byte strings of depth + 1, and words, in the tables that every executor gets; the others are joined.
MAX_GRAMS = 1 << 21
MAX_WORDS = 1 << 19
# Texts are scored, and counted, in pieces of about this many bytes.
CHUNK_BYTES = 1 << 20
COUNT_BYTES = 1 << 22
TALLY_SIZE = 1 << 22  # numbers that a task counts before it passes them on
MIXED_BYTES = 1 << 23  # of strings whose contexts are mixed at once; those after the same two bytes stay together
END = -1  # stands for the end of a text among the hashes of words

_MIX = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """A read-only map from distinct 64-bit numbers to floating-point values, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, "uint64")
        self.values = np.full(1 << self.bits, np.nan, values.dtype)  # nan: free
        waiting, slots = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = waiting[np.isnan(self.values[slots[waiting]])]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> np.uint64(64 - self.bits)).astype("int64")

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys; nan for those not in the table."""
        slots = self._slots(keys)
        found = self.values[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys) & ~np.isnan(found))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found[open_] = self.values[slots[open_]]
            open_ = open_[(self.keys[slots[open_]] != keys[open_]) & ~np.isnan(found[open_])]
        return found


def text_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and each text's end: the byte with its context as one number; and where texts start.

    The end is a zero byte, and so is the context before a text's start.
    """
    pad = b"\0" * depth
    stream = np.frombuffer(b"".join(part for t in texts for part in (pad, t, b"\0")), "uint8")
    grams = np.zeros(max(0, len(stream) - depth), "uint64")
    for i in range(depth + 1):
        grams = (grams << np.uint64(8)) | stream[i : i + len(grams)]
    sizes = np.array([len(t) + 1 for t in texts], "int64")
    ends = np.cumsum(sizes + depth) - depth
    keep = np.ones(len(grams), bool)
    for i in range(depth):  # strings that end in the padding between two texts
        keep[ends[:-1] + i] = False
    return grams[keep], np.cumsum(sizes) - sizes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    product = x.copy()
    for i in range(1, 6):
        product *= x + i
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _own(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives all decisions at a node."""
    return _log_gamma(ones + 0.5) + _log_gamma(n - ones + 0.5) - _log_gamma(n + 1.0) - math.log(math.pi)


def _mixed(own: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of both kinds of model at even odds, and the share of the node's own in it."""
    return np.logaddexp(own, split) - math.log(2), 1 / (1 + np.exp(np.minimum(split - own, 700)))


class ContextTree:
    """One of the eight decisions in the last byte of strings, after contexts of 2 to ``depth`` bytes.

    A node's key is its context, then the byte's bits before the decision.
    """

    def __init__(self, strings: np.ndarray, n: np.ndarray, depth: int, decision: int):
        byte = strings & 255
        keys = strings - byte + ((byte + 256) >> (8 - decision))
        self.bit = (byte >> (7 - decision)) & 1
        # per depth, from the longest contexts: n, ones, share; and for each longer context which of these it belongs to
        self.levels, self.parents = [], []
        ones, mixed = n * self.bit, None
        for length in range(depth, 1, -1):
            keys, parent = np.unique(keys & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
            n, ones = np.bincount(parent, n), np.bincount(parent, ones)
            own = _own(n, ones)
            mixed, share = (own, np.ones(len(own))) if mixed is None else _mixed(own, np.bincount(parent, mixed))
            self.levels.append((n, ones, share))
            self.parents.append(parent)
        self.top, self.mixed = keys & 0xFFFF, mixed

    def sums(self) -> np.ndarray:
        """n, ones and log probabilities, summed by the last byte of context and the bits: 3 x 65,536 numbers."""
        n, ones, _ = self.levels[-1]
        return np.stack([np.bincount(self.top, value, 1 << 16) for value in (n, ones, self.mixed)])

    def chances(self, short: np.ndarray) -> np.ndarray:
        """Probability of each string's decision, given the estimates after the last byte alone."""
        one, left = short[0, self.top], short[1, self.top]
        for i in range(len(self.levels) - 1, -1, -1):
            n, ones, share = self.levels[i]
            one, left = one + left * share * (ones + 0.5) / (n + 1), left * (1 - share)
            one, left = one[self.parents[i]], left[self.parents[i]]
        return np.where(self.bit == 1, one, 1 - one)


def short_estimates(sums: np.ndarray) -> np.ndarray:
    """After no and one byte of context: the chance of a one so far, and the weight left for longer contexts."""
    n, ones, split = sums
    mixed, share = _mixed(_own(n, ones), split)
    bits = np.arange(1 << 16) & 255
    n0, ones0, split0 = (np.bincount(bits, value, 256) for value in (n, ones, mixed))
    _, share0 = _mixed(_own(n0, ones0), split0)
    one = (share0 * (ones0 + 0.5) / (n0 + 1))[bits] + (1 - share0)[bits] * share * (ones + 0.5) / (n + 1)
    return np.stack([one, (1 - share0)[bits] * (1 - share)])


def _lowered(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes with A-Z in lower case."""
    return [t.lower() for t in texts.cast(pa.binary()).to_pylist()]


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()  # bytes split at ASCII white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words)).view("int64")
    return np.append(np.where(hashes == END, 0, hashes), END)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        start, size, texts = 0, 0, _lowered(batch.column("text"))
        for i, text in enumerate(texts):
            size += len(text)
            if size >= chunk_bytes or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def _summed(numbers: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct numbers in order, with the sums of their counts."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])) if len(numbers) else order
    return numbers[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)


def _group(kind: int, items: np.ndarray) -> np.ndarray:
    """What is counted and mixed together: strings by the two bytes before the last; words (kind 0) in groups below 0."""
    return ((items >> 8) & 0xFFFF) if kind else -1 - (items & 1023)


def _partial_counts(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts: a row for each group of words or strings, with the items as arrays."""
    held: dict[int, list] = {0: [], 1: []}

    def passed_on(kind: int) -> Iterator[pa.RecordBatch]:
        items, n, uses = held[kind].pop()
        order = np.argsort(_group(kind, items), kind="stable")
        group = _group(kind, items)[order]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        ends = pa.array(np.append(first, len(group)), pa.int32())
        arrays = [pa.ListArray.from_arrays(ends, pa.array(a[order])) for a in (items, n, uses)]
        yield pa.RecordBatch.from_arrays([pa.array(group[first], pa.int32()), *arrays], ["part", "items", "n", "uses"])

    for batch, chunk in _chunks(batches, COUNT_BYTES):
        training = np.array(batch.column("training").to_pylist(), bool)
        for trained in (True, False):
            part = [t for t, known in zip(chunk, training, strict=True) if known == trained]
            if not part:
                continue
            for kind, found in ((0, np.concatenate([_word_hashes(t) for t in part])), (1, text_grams(part, depth)[0].view("int64"))):
                items, uses = np.unique(found, return_counts=True)
                held[kind].append((items, uses * trained, uses))
                if sum(len(h[0]) for h in held[kind]) >= TALLY_SIZE:
                    held[kind] = [_summed(*map(np.concatenate, zip(*held[kind], strict=True)))]
                    if len(held[kind][0][0]) >= TALLY_SIZE // 2:
                        yield from passed_on(kind)
    for kind, parts in held.items():
        if parts:
            held[kind] = [_summed(*map(np.concatenate, zip(*parts, strict=True)))]
            yield from passed_on(kind)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in the order of ``part``, put together so that no part is torn."""
    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, len(batch) * MIXED_BYTES // max(1, batch.nbytes))
            yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))

    held, size = [], 0
    for batch in pieces():
        parts = batch.column("part").to_numpy()
        if size + batch.nbytes > MIXED_BYTES and len(parts):
            start = int(np.searchsorted(parts, parts[-1]))
            if start or (held and held[-1].column("part")[-1].as_py() != parts[0]):
                done = [*held, batch.slice(0, start)]
                yield pa.Table.from_batches(done)
                held, size, batch = [], 0, batch.slice(start)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _counts(texts: DataFrame, depth: int) -> DataFrame:
    """Each word (kind 0, by hash) and each string of depth + 1 bytes (kind 1) of all texts (text, training).

    ``n`` is how often it occurs in training texts, ``uses`` how often in all.
    Rows of kind 2 are parts of the sums that ``short_estimates`` needs, by their
    place in ``item``: n, and ``ones`` and ``mixed``.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, item: np.ndarray, n: np.ndarray, uses: np.ndarray, ones: np.ndarray, mixed: np.ndarray):
            columns = [np.full(len(item), kind, "int8"), item, n.astype("int64"), uses, ones, mixed]
            table = pa.table([pa.array(c) for c in columns], ["kind", "item", "n", "uses", "ones", "mixed"])
            return table.to_batches(max_chunksize=1 << 16)

        top = np.zeros((3, 1 << 16))
        for table in _whole_groups(batches):
            lists = [table[name].combine_chunks() for name in ("items", "n", "uses")]
            words = np.repeat(table["part"].to_numpy() < 0, lists[0].value_lengths().to_numpy())
            flat = [values.flatten().to_numpy() for values in lists]
            for kind, chosen in ((0, words), (1, ~words)):
                items, n, uses = _summed(*(values[chosen] for values in flat))
                nothing = np.zeros(len(items))
                yield from rows(kind, items, n, uses, nothing, nothing)
                if kind and len(items):
                    top += sum(ContextTree(items, n, depth, decision).sums() for decision in range(8))
        at = np.flatnonzero(top.any(0))
        yield from rows(2, at, top[0, at], np.zeros(len(at), "int64"), top[1, at], top[2, at])

    parts = texts.mapInArrow(
        lambda batches: _partial_counts(batches, depth), "part int, items array<long>, n array<long>, uses array<long>"
    )
    merged = parts.repartition("part").sortWithinPartitions("part").mapInArrow(
        merge, "kind byte, item long, n long, uses long, ones double, mixed double"
    )
    return saved(merged, "corpus_counts")


def _byte_values(strings: DataFrame, short: np.ndarray, depth: int) -> DataFrame:
    """item, uses and ``value``: log10 probability of each string's last byte after the ``depth`` bytes before it.

    Strings that training lacks have a count of 0, which changes no other probability.
    """
    shared = strings.sparkSession.sparkContext.broadcast(short)  # 2 x 65,536 numbers

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            items, n = table["item"].to_numpy(), table["n"].to_numpy()
            value = sum(
                np.log10(ContextTree(items, n, depth, decision).chances(shared.value)) for decision in range(8)
            )
            found = pa.table([table["item"], table["uses"], pa.array(value, pa.float64())], ["item", "uses", "value"])
            yield from found.to_batches(max_chunksize=1 << 16)

    part = F.shiftright("item", 8).bitwiseAND(0xFFFF).cast("int")
    grouped = strings.select(part.alias("part"), "item", "n", "uses").repartition("part").sortWithinPartitions("part")
    return grouped.mapInArrow(evaluate, "item long, uses long, value double")


def _commonest(values: DataFrame, most: int, kind: str) -> HashTable:
    """The values of the items with the most uses, at most ``most`` of them."""
    least = 1
    while values.where(F.col("uses") >= least).count() > most:
        least *= 2
    table = values.where(F.col("uses") >= least).select("item", F.col("value").cast(kind)).toArrow()
    return HashTable(table["item"].to_numpy().view("uint64"), table["value"].to_numpy())


def score_texts(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """Score every document (doc_id, text) with models of the documents for which ``training`` holds.

    Adds to doc_id: n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (sum of the words' log10 frequencies, smoothed by 0.1) and score
    (the context-tree model's log10 probability).  A-Z count as a-z.  A null
    text is empty and has only its end.  Without training documents every byte
    has probability 1/256.  ``depth`` is from 2 to 6, whatever the corpus holds.
    """
    if not 2 <= depth <= 6:
        raise ValueError(f"depth must be from 2 to 6, not {depth}")
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    counts = _counts(docs.select(whole_text("text").alias("text"), F.coalesce(training, F.lit(False)).alias("training")), depth)
    words, strings = counts.where("kind = 0"), counts.where("kind = 1")
    size = words.where("n > 0").agg(F.count("*").alias("vocabulary"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    total = size.tokens + 0.1 * (size.vocabulary + 1)
    sums = np.zeros((3, 1 << 16))
    top = counts.where("kind = 2").groupBy("item").agg(F.sum("n"), F.sum("ones"), F.sum("mixed")).toPandas()
    sums[:, top["item"]] = top.to_numpy("float64").T[1:]  # at most 65,536 rows
    values = saved(
        words.select("kind", "item", "uses", F.col("n").cast("double").alias("value")).unionByName(
            _byte_values(strings, short_estimates(sums), depth).withColumn("kind", F.lit(1).cast("byte"))
        ),
        "item_values",
    )
    # the commonest words and strings are looked up where the texts are read, the others by a join
    common = (
        _commonest(values.where("kind = 0"), MAX_WORDS, "double"), _commonest(values.where("kind = 1"), MAX_GRAMS, "float")
    )
    model = docs.sparkSession.sparkContext.broadcast(common)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_bytes = model.value
        row = TaskContext.get().partitionId() << 40  # tells rows with the same doc_id apart

        def by_text(items: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
            ends = np.cumsum(np.bincount(owner, minlength=texts))
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype("int32")), pa.array(items.view("int64")))

        for batch, chunk in _chunks(batches):
            grams, starts = text_grams(chunk, depth)
            logs = known_bytes.get(grams).astype("float64")
            new = np.flatnonzero(np.isnan(logs))
            logs[new] = 0
            hashes = [_word_hashes(t) for t in chunk]
            sizes = np.array([len(h) for h in hashes])
            tokens, owner = np.concatenate(hashes), np.repeat(np.arange(len(chunk)), sizes)
            seen = known_words.get(tokens.view("uint64")).astype("float64")
            rare = np.isnan(seen)
            base = np.where(rare, 0, np.log10((np.where(rare, 1, seen) + 0.1) / total))
            rows = row + np.arange(len(chunk))
            row += len(chunk)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows),
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes),
                    pa.array(np.bincount(owner, seen > 0, len(chunk)).astype("int64")),
                    pa.array(np.bincount(owner, base, len(chunk))),
                    pa.array(np.add.reduceat(logs, starts)),
                    by_text(tokens[rare], owner[rare], len(chunk)),
                    by_text(grams[new], np.searchsorted(starts, new, "right") - 1, len(chunk)),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare_words", "rare_strings"],
            )

    scored = saved(
        texts.mapInArrow(
            score,
            "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
            "rare_words array<long>, rare_strings array<long>",
        ),
        "text_scores",
    )
    rare = scored.select("row", F.lit(0).cast("byte").alias("kind"), F.explode("rare_words").alias("item")).unionByName(
        scored.select("row", F.lit(1).cast("byte").alias("kind"), F.explode("rare_strings").alias("item"))
    )
    word = F.col("kind") == 0
    rare = (
        rare.groupBy("row", "kind", "item")
        .agg(F.count("*").alias("times"))
        .join(values.drop("uses").hint("merge"), ["kind", "item"])  # small files, but many rows
        .groupBy("row")
        .agg(
            F.sum(F.when(word & (F.col("value") > 0), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.when(word, F.col("times") * F.log10((F.col("value") + 0.1) / F.lit(total))).otherwise(0.0)).alias("rare_base"),
            F.sum(F.when(word, 0.0).otherwise(F.col("times") * F.col("value"))).alias("rare_score"),
        )
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models of nine tenths of the documents; ``held_out`` marks the others."""
    held_out = in_fold("doc_id", 10, 0)
    scores = score_texts(corpus_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select("doc_id", "held_out", *[c for c in scores.columns if c != "doc_id"])
