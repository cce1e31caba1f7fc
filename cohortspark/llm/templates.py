"""Finding benchmark questions in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template tokens are hash-joined between benchmark and
documents, and a match counts if the values behind the placeholders map
consistently from the question to the document.

A window of placeholders alone, such as a row of numbers, reads the same in every
table of figures.  So it is known by its values instead, and tells only whether
a copy is verbatim, unless the question has nothing but such windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bit_filter import bit_filter, passes
from .tables import corpus_table, fresh_name, saved, whole_text

UNITS = (
    "mm cm m km in ft yd mi g kg mg lb oz l ml s ms min h hr hrs kmh mph hz khz mhz ghz w kw v a ma pa kpa j kj cal kcal "
    "c f k percent dollars euros pounds cents meters metres miles feet inches grams kilograms liters litres seconds "
    "minutes hours days weeks months years"
).split()

WINDOW = 8
_WINDOWS = "hash long, at int, slots array<string>, names_first boolean, bare boolean"

# What a character is, as bits.
_LETTER, _UPPER, _LOWER, _DIGIT, _STOP, _APOSTROPHE, _JOINER, _CURRENCY, _PERCENT = (1 << i for i in range(9))
_CLASSES = {
    _LETTER: r"\p{L}",
    _UPPER: r"\p{Lu}",
    _LOWER: r"[\p{Ll}\p{Lt}]",
    _DIGIT: r"\p{N}",
    _STOP: r"[.!?:;|\n]",
    _APOSTROPHE: "['’]",
    _JOINER: "[.,:/]",  # inside a number
    _CURRENCY: "[$€£]",
    _PERCENT: "%",
}
_PLACEHOLDERS = {"number": 1, "unit": 2, "name": 3}  # and the hash of each
_BASE = 0x9E3779B97F4A7C15
_PART_CHARS = 1 << 16  # short texts are joined, and long ones cut, to about this size


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its bits and a random number that is the same for both cases of a letter."""
    every = "".join(map(chr, range(0x110000)))
    bits, codes = np.zeros(len(every), "uint16"), np.arange(1, len(every) + 1, dtype="uint64")
    for bit, pattern in _CLASSES.items():
        for found in regex.finditer(f"{pattern}+", every):
            bits[found.start() : found.end()] |= bit
    for place in np.flatnonzero(bits & _UPPER):
        codes[place] = ord(every[place].lower()[0]) + 1
    for shift in (31, 29):
        codes = codes * np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(shift)
    return bits, codes


@functools.cache
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, "uint64"))


def _pieces(text: str) -> tuple[np.ndarray, ...]:
    """Words, numbers and sentence ends of a text: start, end, bits and hash of each.

    The bits are those of its last character, with ``_UPPER`` if it begins with a
    capital and isn't all in capitals.
    """
    bits, codes = _characters()
    chars = np.frombuffer(text.encode("utf-32-le"), "uint32")
    around = np.zeros(len(chars) + 2, "uint16")
    around[1:-1] = bits[chars]
    before, here, after = around[:-2], around[1:-1], around[2:]
    both = before & after
    word = (here & _LETTER > 0) | (here & _APOSTROPHE > 0) & (both & _LETTER > 0)
    sign, percent = (here & _CURRENCY > 0) & (after & _DIGIT > 0), (here & _PERCENT > 0) & (before & _DIGIT > 0)
    number = (here & _DIGIT > 0) | (here & _JOINER > 0) & (both & _DIGIT > 0) | sign | percent
    stop = (here & _STOP > 0) & ~number

    kind = (word * _LETTER + number * _DIGIT + stop * _STOP).astype("uint16")
    new = stop | sign
    new[:1] = True
    new[1:] |= (kind[1:] != kind[:-1]) | percent[:-1]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(chars))
    filled = kind[start] > 0
    start, end = start[filled], end[filled]

    # the sum of code * base^place over a piece, moved to place 0; all modulo 2^64
    size = 1 << len(chars).bit_length()
    sums, small = np.zeros(len(chars) + 1, "uint64"), np.zeros(len(chars) + 1, "int32")
    np.cumsum(codes[chars] * _powers(_BASE, size)[: len(chars)], out=sums[1:])
    np.cumsum(here & _LOWER > 0, out=small[1:])
    hashes = (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), size)[start]
    capital = (here[start] & _UPPER > 0) & (small[end] > small[start])
    return start, end, kind[start] | capital * np.uint16(_UPPER), hashes


@functools.cache
def _unit_hashes() -> np.ndarray:
    return _pieces(" ".join(UNITS))[-1]


def _parts(text: str) -> Iterator[tuple[int, str]]:
    """A text in parts cut at spaces, each with its place."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + _PART_CHARS)
        end = len(text) if end < 0 else end
        yield at, text[at:end]
        at = end


def template(text: str) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hashes of a text's tokens as written, and its readings as a template.

    A reading has hashes of template tokens, and the span (start, end) behind each: empty for ordinary words.

    A name is a capitalised word that doesn't start a sentence and isn't all in
    capitals.  A unit counts only right after a number.  A second reading takes
    capitalised words that start a sentence as names too.  A third has no names,
    so that it is the same for a text in lower case or all in capitals.
    """
    found = [(start + at, end + at, bits, hashes) for at, part in _parts(text or " ") for start, end, bits, hashes in [_pieces(part)]]
    start, end, bits, hashes = map(np.concatenate, zip(*found, strict=True))
    before = np.full(len(bits), _STOP, "uint16")
    before[1:] = bits[:-1]
    tokens = bits & _STOP == 0
    start, end, bits, hashes, before = (column[tokens] for column in (start, end, bits, hashes, before))

    number = bits & _DIGIT > 0
    unit = (before & _DIGIT > 0) & ~number
    unit[unit] = np.isin(hashes[unit], _unit_hashes())
    written = hashes.copy()
    hashes[number], hashes[unit] = _PLACEHOLDERS["number"], _PLACEHOLDERS["unit"]
    capital = (bits & _UPPER > 0) & ~unit
    readings = []
    for name in (capital & (before & _STOP == 0), capital, np.zeros(len(capital), bool)):
        words = np.where(name, np.uint64(_PLACEHOLDERS["name"]), hashes)
        readings.append((words, np.column_stack([start, np.where(number | unit | name, end, start)])))
    return written, readings


def _windows(words: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of template tokens that lie in one text, given each token's text: first token, number in its text, hash.

    A text shorter than a window is a single one.
    """
    place, begins = np.arange(len(words)), np.diff(of, prepend=-1) != 0
    kept, mixed = begins.copy(), np.zeros(len(words), "uint64")
    for i in range(min(WINDOW, len(words))):
        head = len(words) - i
        inside = of[i:] == of[:head]
        step = (mixed[:head] ^ words[i:]) * np.uint64(_BASE)
        step ^= step >> np.uint64(29)
        mixed[:head] = np.where(inside, step, mixed[:head])
        if i == WINDOW - 1:
            kept[:head] |= inside
    number = place - np.maximum.accumulate(np.where(begins, place, 0))
    return place[kept], number[kept], mixed[kept]


def _bare(spans: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of the windows with these tokens hold placeholders alone."""
    ordinary = np.concatenate([[0], np.cumsum(spans[:, 0] == spans[:, 1])])
    return ordinary[end] == ordinary[first]


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``_PART_CHARS`` characters, or are a single longer text."""
    low = size = 0
    for high, text in enumerate(texts, 1):
        size += len(text)
        if size >= _PART_CHARS or high == len(texts):
            yield low, high
            low, size = high, 0


def _window_rows(texts: DataFrame, key: str, keep: Broadcast | None = None) -> DataFrame:
    """Windows of every text: key, hash, at (which window) and slots, the values behind the window's tokens.

    A window that reads differently with names at sentence starts has another row, marked ``names_first``, and so has
    one that reads differently without names.  Windows of placeholders alone have the hash of their values; ``bare``
    marks all rows of a window whose first reading is such a one.
    ``keep``: a bit filter; windows that don't pass it are left out.
    """

    def windows(keys: pa.Array, texts: list[str]) -> list[pa.RecordBatch]:
        joined = "\n".join(texts)  # a line's end also ends a sentence
        written, readings = template(joined)
        of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), readings[0][1][:, 0], "right")
        starts, _, by_value = _windows(written, of)
        ends = np.minimum(starts + WINDOW, np.searchsorted(of, of[starts], "right"))
        parts, plain, bare = [], None, None
        for reading, (tokens, spans) in enumerate(readings):
            first, at, hashes = _windows(tokens, of)
            valued = _bare(spans, starts, ends)
            hashes = np.where(valued, by_value, hashes)
            if reading == 0:
                plain, bare = hashes, valued
            wanted = np.full(len(hashes), True) if reading == 0 else hashes != plain
            if keep is not None:
                wanted &= passes(keep, hashes)
            first, at, hashes, marks = first[wanted], at[wanted], hashes[wanted], bare[wanted]
            slots = [
                [joined[a:b] for a, b in spans[i : i + WINDOW][of[i : i + WINDOW] == of[i]].tolist()] for i in first.tolist()
            ]
            parts.append(
                pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(of[first])).cast(pa.int64()),
                        pa.array(hashes.view("int64")),
                        pa.array(at.astype("int32")),
                        pa.array(slots, pa.list_(pa.string())),
                        pa.array(np.full(len(first), reading == 1)),
                        pa.array(marks),
                    ],
                    [key, "hash", "at", "slots", "names_first", "bare"],
                )
            )
        return parts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in _groups(texts):
                yield from windows(batch.column(0).slice(low, high - low), texts[low:high])

    return texts.mapInArrow(cut, f"{key} long, {_WINDOWS}")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6) -> DataFrame:
    """Documents (doc_id, text) that hold benchmark items (item_id, text), verbatim or with other values.

    One row per pair: doc_id, item_id, share (of the item's template windows
    that the document has) and verbatim (whether all values are the item's
    own, in whatever case).  A pair counts if the share reaches ``min_share`` and each of the
    item's values stands for one value throughout.  Windows of placeholders alone
    have no part in the share; an item that has no others must be verbatim.
    Items without words or numbers match nothing.  An item shorter than a window
    must be a document's whole text.  Rows with the same doc_id count as one
    document.  Rows with the same item_id are versions of one item: its nth window
    is held if the document has that of any version.
    """
    windows = _window_rows(benchmark.select(F.col("item_id").cast("long"), whole_text("text")), "item_id")
    all_bare = F.min("bare").over(Window.partitionBy("item_id"))
    items = saved(windows.withColumn("counts", ~F.col("bare") | all_bare), "benchmark_windows")
    keep = bit_filter(items, F.col("hash"))
    found = _window_rows(docs.select(F.col("doc_id").cast("long"), whole_text("text")), "doc_id", keep).drop("bare")
    found = saved(found, "document_windows")  # few of all windows, used twice

    counted, valued = (F.when(F.col("counts") == kind, F.col("at")) for kind in (True, False))
    sizes = items.groupBy("item_id").agg(F.countDistinct(counted).alias("windows"), F.countDistinct(valued).alias("rows_of_values"))
    wanted = items.select(
        "item_id",
        "hash",
        "counts",
        F.col("at").alias("item_at"),
        F.col("slots").alias("item_slots"),
        F.col("names_first").alias("item_first"),
    )
    pairs = found.join(wanted, "hash").withColumn("plain", ~(F.col("names_first") | F.col("item_first")))
    # a pair may count by its plain windows alone, or with those that have names at sentence starts
    plain_at = F.when(F.col("plain") & F.col("counts"), F.col("item_at"))
    counted_at, valued_at = (F.when(F.col("counts") == kind, F.col("item_at")) for kind in (True, False))
    shares = (
        pairs.groupBy("doc_id", "item_id")
        .agg(
            F.size(F.collect_set(plain_at)).alias("plain_held"),
            F.size(F.collect_set(counted_at)).alias("held"),
            F.size(F.collect_set(valued_at)).alias("held_values"),
        )
        .join(sizes, "item_id")
        .where(F.col("held") >= min_share * F.col("windows"))
    )
    # copies of one item in a document may differ in values, so each is judged by where it starts
    own, low, high = F.col("item_slots"), F.col("low"), F.col("high")
    plain_low, plain_high = F.col("plain_low"), F.col("plain_high")
    plain_slots = F.when(F.col("plain"), F.col("v.slots"))
    values = (
        pairs.where("counts")
        .withColumn("start", F.col("at") - F.col("item_at"))
        .select("doc_id", "item_id", "start", "plain", F.explode(F.arrays_zip("item_slots", "slots")).alias("v"))
        .withColumn("v", F.struct(F.lower("v.item_slots").alias("item_slots"), F.lower("v.slots").alias("slots")))
        .where("v.item_slots != ''")
        .groupBy("doc_id", "item_id", "start", "v.item_slots")
        .agg(
            F.min("v.slots").alias("low"),
            F.max("v.slots").alias("high"),
            F.min(plain_slots).alias("plain_low"),
            F.max(plain_slots).alias("plain_high"),
        )
        .groupBy("doc_id", "item_id", "start")
        .agg(
            F.min(low == high).alias("consistent"),
            F.min((low == own) & (high == own)).alias("verbatim"),
            F.min(plain_low == plain_high).alias("plain_consistent"),
        )
        .groupBy("doc_id", "item_id")
        .agg(*(F.max(name).alias(name) for name in ("consistent", "verbatim", "plain_consistent")))
    )
    judged = shares.join(values, ["doc_id", "item_id"], "left")  # templates without placeholders have no values
    yes = F.lit(True)
    all_count = F.coalesce("consistent", yes)
    plain_count = (F.col("plain_held") >= min_share * F.col("windows")) & F.coalesce("plain_consistent", yes)
    return judged.where(all_count | plain_count).select(
        "doc_id",
        "item_id",
        (F.when(all_count, F.col("held")).otherwise(F.col("plain_held")) / F.col("windows")).alias("share"),
        (F.coalesce("verbatim", yes) & (F.col("held_values") == F.col("rows_of_values"))).alias("verbatim"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    mark = fresh_name(docs, "leaked_id")
    leaked = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias(mark)).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked[mark], "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item; see ``benchmark_matches`` for the columns."""
    return benchmark_matches(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
