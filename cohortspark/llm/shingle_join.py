"""Joining documents whose sets of word shingles are similar, and the components that the links form.

A grouped prefix join: with all shingles in one global order, rare ones first,
two similar sets must share one of their first few shingles.  Equal sets, and
sets of one size with equal prefixes, are joined as one group; pairs of groups
are filtered by how many prefix shingles they share, and the members of the
rest by how their shingles spread over a few hundred places.  Only texts of pairs
that pass are brought together and verified on their full sets.

Links inside a component add nothing to it.  So every shared shingle first
links its documents to a single pivot, and only documents that are then still
in different components are compared with each other.  A thousand near copies
cost about a thousand comparisons, not half a million.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bit_filter import bit_filter, passes
from .components import connected
from .tables import corpus_table, fresh_name, saved, whole_text

WORDS = 5
PERCENT = 80  # least 100 * intersection / union of linked sets

# Each document keeps how many of its shingles fall on each of this many places, up to 255.
SPREAD = 256

# The table of common shingles has 2^24 one-byte entries, whatever the corpus.
COMMON_BITS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    return np.unique(all_shingles(text, words))


def all_shingles(text: str, words: int = WORDS) -> np.ndarray:
    """A 64-bit hash of every word shingle of a text, A-Z as a-z; fewer words make one shingle."""
    parts = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), "uint64", len(parts))
    width = min(words, len(parts))
    if not width:
        return hashes
    mixed = np.full(len(parts) - width + 1, width, "uint64")
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _each(texts: pa.Array) -> Iterator[str]:
    """Texts one by one, so that a batch of long ones isn't in memory twice."""
    return (text.as_py() for text in texts)


def _spread(found: np.ndarray) -> bytes:
    """How many shingles of a set fall on each place, one byte each."""
    counts = np.bincount((found & np.uint64(SPREAD - 1)).astype("int64"), minlength=SPREAD)
    return np.minimum(counts, 255).astype("uint8").tobytes()


def _prefix_size(n: int) -> int:
    """How many leading shingles of a set of ``n`` must hold one of any similar set's leading ones."""
    return n - -(-PERCENT * n // 100) + 1


def _common_shingles(docs: DataFrame) -> Broadcast:
    """Levels of how common shingles are, by their leading bits.

    Only the order of shingles depends on this, so it may miss some and mix up
    others: that costs time, never a link.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [(all_shingles(t) >> np.uint64(64 - COMMON_BITS)).astype("uint32") for t in _each(batch.column(0))]
            places = np.concatenate(places or [np.empty(0, "uint32")])
            slots, counts = np.unique(places, return_counts=True)
            often = counts > 4 + 2 * len(places) / (1 << COMMON_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(slots[often].astype("int32")), pa.array(counts[often])], ["slot", "n"])

    counts = docs.select(whole_text("text").alias("text")).mapInArrow(repeated, "slot int, n long")
    levels = counts.groupBy("slot").agg(F.ceil(F.log2(F.sum("n").cast("double"))).cast("byte").alias("level")).toArrow()
    table = np.zeros(1 << COMMON_BITS, "uint8")  # at most one row per entry
    table[levels["slot"].to_numpy()] = levels["level"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(table.tobytes())


def _signatures(docs: DataFrame, common: Broadcast) -> DataFrame:
    """doc_id, n (size of the shingle set), set_hash, prefix (its first shingles, rare ones first), group_hash and spread.

    The group_hash is that of the size and the prefix.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(common.value, "uint8")
        for batch in batches:
            sets = [shingles(t) for t in _each(batch.column(1))]
            prefixes = []
            for found in sets:
                order = np.lexsort((found, levels[found >> np.uint64(64 - COMMON_BITS)]))
                prefixes.append(found[order[: _prefix_size(len(found))]].view("int64") if len(found) else found.view("int64"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(
                        [xxhash.xxh3_128_digest(p.tobytes(), len(s)) for p, s in zip(prefixes, sets, strict=True)], pa.binary()
                    ),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array([_spread(s) for s in sets], pa.binary()),
                ],
                ["doc_id", "n", "set_hash", "group_hash", "prefix", "spread"],
            )

    texts = docs.select("doc_id", whole_text("text"))
    schema = "doc_id long, n long, set_hash binary, group_hash binary, prefix array<long>, spread binary"
    return saved(texts.mapInArrow(sign, schema), "shingle_signatures")


def _id_hashes(ids: np.ndarray) -> np.ndarray:
    return ids.view("uint64") * _MIX


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the documents in ``ids`` and a few others; those of the rest are not shuffled."""
    hashed = F.arrow_udf(lambda id_: pa.array(_id_hashes(id_.to_numpy()).view("int64")), "long")
    keep = bit_filter(ids, hashed("id"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(keep, _id_hashes(batch.column(0).to_numpy()))))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), whole_text("text").alias("text"))
    return texts.mapInArrow(select, "id long, text string")


# Many pairs in a row have one text in common.
_recent_shingles = functools.lru_cache(maxsize=16)(shingles)


def similar(text_a: str, text_b: str) -> bool:
    """Whether the full shingle sets of two texts reach the least similarity."""
    a, b = _recent_shingles(text_a), _recent_shingles(text_b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * (100 + PERCENT) >= PERCENT * (len(a) + len(b))


def _spread_apart(spreads_a: pa.Array, spreads_b: pa.Array) -> pa.Array:
    """At least how many shingles are in only one of two sets, by their spreads."""
    a, b = (np.frombuffer(b"".join(s.to_pylist()), "uint8").reshape(-1, SPREAD).astype("int16") for s in (spreads_a, spreads_b))
    return pa.array(np.abs(a - b).sum(1, dtype="int64"))


def _verified(pairs: DataFrame, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose full sets are similar."""
    spreads = signed.select(F.col("doc_id").alias("id"), "n", "spread")
    first, second = (spreads.toDF(x, f"n_{x}", f"spread_{x}") for x in "ab")
    apart = F.arrow_udf(_spread_apart, "long")
    close = _close_enough(apart("spread_a", "spread_b"), F.col("n_a"), F.col("n_b"))
    # the hint keeps spreads of many documents off the driver, however small their files
    near = pairs.select("a", "b").join(first, "a").join(second.hint("merge"), "b").where(close)
    pairs = saved(near.select("a", "b"), "shingle_pairs")
    texts = saved(_texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "shingle_texts")

    @F.arrow_udf("boolean")
    def linked(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return pa.array(map(similar, _each(texts_a), _each(texts_b)), pa.bool_())

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").where(linked("text_a", "text_b")).select("a", "b")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def _close_enough(apart: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes can be similar if at least ``apart`` shingles are in only one of them."""
    return apart * (100 + PERCENT) <= (n_a + n_b) * (100 - PERCENT)


def _entry(suffix: str = "") -> Column:
    """A document's id, the size of its set and where in its prefix a shingle stands; orders by id."""
    return F.struct(*[F.col(f"{name}{suffix}").alias(name) for name in ("id", "n", "at")])


def _may_be_similar(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of documents, from their entries at every shared prefix shingle, that can be similar.

    Up to the last shared shingle, and on to the end of one of the prefixes,
    all shingles that aren't shared are in only one of the sets.
    """
    ordered = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    counted = ordered.groupBy(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")
    ).agg(F.count("*").alias("shared"), F.max("a.at").alias("at_a"), F.max("b.at").alias("at_b"))

    def after(n: str, at: str) -> Column:
        return F.floor(F.col(n) * (100 - PERCENT) / 100) - F.col(at)

    apart = F.col("at_a") + F.col("at_b") - 2 * (F.col("shared") - 1) + F.least(after("n_a", "at_a"), after("n_b", "at_b"))
    return counted.where(_close_enough(apart, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _pivot_pairs(entries: DataFrame, order: Column) -> DataFrame:
    """Pairs of the first document, by ``order``, of each shingle's first component with those in other components."""
    pivots = entries.groupBy("token").agg(
        F.min(F.struct("root", order.alias("order"), _entry().alias("entry"))).alias("p"), F.max("root").alias("high")
    )
    pairs = entries.join(pivots.where("p.root < high").select("token", "p"), "token").where("root != p.root")
    return _may_be_similar(pairs.select(_entry().alias("one"), F.col("p.entry").alias("other")))


def _pairs_apart(entries: DataFrame) -> DataFrame:
    """All pairs of documents in different components that can be similar.

    What stands before the first shared shingle of two sets is in only one of
    them.  So in one of two similar sets that shingle comes early, and entries
    where it comes late in both never meet: many texts around one common
    passage make no pairs, unless the passage is nearly all of a text.
    """
    early = _close_enough(2 * F.col("at"), F.col("n"), F.col("n"))
    marked = entries.withColumn("early", early)
    mixed = (
        marked.groupBy("token")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("early").alias("any_early"))
        .where("low < high and any_early")
    )
    left = marked.join(mixed.select("token"), "token")
    right = left.select("token", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "at", "root", "early")])
    rest = F.abs((F.col("n") - F.col("at")) - (F.col("n_b") - F.col("at_b")))
    pairs = left.where("early").join(right, "token").where(
        (F.col("root") != F.col("root_b"))
        & (~F.col("early_b") | (F.col("id") < F.col("id_b")))
        & _close_enough(F.col("at") + F.col("at_b") + rest, F.col("n"), F.col("n_b"))
    )
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def similar_components(docs: DataFrame) -> DataFrame:
    """For every document (doc_id, text) the component of similar documents that it belongs to.

    Columns: doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links, its own included.  Two documents link if the Jaccard similarity
    of their shingle sets is at least 0.8.  Null, empty and blank texts have no
    shingles and link with nothing.
    """
    signed = _signatures(docs, _common_shingles(docs))
    filled = signed.where("n > 0")
    # equal sets are one class, named by its smallest doc_id; classes of one size with equal prefixes are one group
    classes = saved(
        filled.groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("group_hash").alias("group_hash")),
        "shingle_classes",
    )
    groups = classes.groupBy("group_hash").agg(F.min("id").alias("group_id"))
    grouped = classes.join(groups, "group_hash").select("id", "n", "group_id")
    inside = grouped.where("id != group_id").select(F.col("group_id").alias("a"), F.col("id").alias("b"))
    links = saved(_verified(inside, docs, signed), "links")
    # a member that isn't similar to its group's first stands alone from here on
    alike = links.select(F.col("b").alias("id"), F.col("a").alias("first"))
    members = saved(
        grouped.join(alike, "id", "left").select("id", "n", F.coalesce("first", "id").alias("group_id")),
        "shingle_groups",
    )
    firsts = members.where("id = group_id").select("id", "n")
    # the shingles are dealt out once, both to find the shared ones and to keep their documents
    tokens = (
        filled.select(F.posexplode("prefix").alias("at", "token"), F.col("doc_id").alias("id")).repartition("token")
    )
    shared = tokens.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    entries = saved(tokens.join(shared.select("token"), "token").join(firsts, "id"), "shingle_entries")

    # link the documents at each shingle to one of them, then the rest to others of the component found so far
    roots = connected(links)
    for order in (F.col("id"), -F.col("id")):
        pairs = _pivot_pairs(_with_roots(entries, roots), order)
        links = saved(links.unionByName(_verified(pairs, docs, signed)), "links")
        roots = connected(links)

    # what is still apart is compared in full, member by member
    now = _with_roots(entries, roots)
    group_pairs = _pairs_apart(now)
    member = members.select("id", "group_id")
    expanded = group_pairs.join(member.select(F.col("group_id").alias("a"), F.col("id").alias("member_a")), "a").join(
        member.select(F.col("group_id").alias("b"), F.col("id").alias("member_b")), "b"
    )
    pairs = expanded.select(F.col("member_a").alias("a"), F.col("member_b").alias("b"))
    roots = connected(links.unionByName(_verified(pairs, docs, signed)))

    class_roots = _with_roots(classes, roots).select("set_hash", "root")
    return signed.join(class_roots, "set_hash", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each component of similar ones, that with the smallest doc_id; all columns stay."""
    copy = fresh_name(docs, "copy_id")
    copies = similar_components(docs).where("component_id != doc_id").select(F.col("doc_id").alias(copy))
    return docs.join(copies, docs["doc_id"] == copies[copy], "left_anti")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar documents of every document; see ``similar_components``."""
    return similar_components(corpus_table(spark, data_dir, "documents"))
