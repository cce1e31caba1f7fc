"""Finding stretches of a text that repeat with a period, and collapsing them to their first period.

Every run of repeats has a Lyndon root: a piece of one period that is smaller
than all its rotations, by the usual or by the reversed order of words.  Such a
root is the longest Lyndon word at its start, and ends where the next smaller
suffix begins.  So each word of a text gives two candidates, which are extended
both ways by longest common extensions: forwards in a suffix tree of the text,
backwards in one of its reversal.

Runs of enough words repeat strings of a known width.  Trees are only built for
the stretches of a text where every string of that width comes again nearby;
no run reaches out of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import fresh_name, whole_text

MIN_WORDS = 24
MIN_REPEATS = 3
MAX_CUTS = 16  # times that a stretch is cut down before trees are built for what is left

_MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


class SuffixTree:
    """A suffix tree of numbers from 1 on, made for longest common extensions in constant time.

    ``order`` lists the suffixes as an Euler tour meets their leaves.  The
    lowest common ancestor of two leaves is the highest node that the tour
    passes between them; ``highest`` has that depth for every two successive
    leaves, in a sparse table of range minima.
    """

    def __init__(self, numbers: list[int]):
        self.size = len(numbers)
        self.children, self.depths, self.suffixes = _ukkonen([*numbers, 0])
        self.order, between = self._tour(reverse=False)
        self.rank = np.empty(self.size + 1, "int64")
        self.rank[self.order] = np.arange(self.size + 1)
        self.highest = [between]
        width = 1
        while 2 * width <= len(between):
            last = self.highest[-1]
            self.highest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _tour(self, reverse: bool) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the depth at which the tour turns before each (0 before the first).

        ``reverse`` turns the order of numbers round, but the text's end stays before all of them.
        """
        base = self.size + 2
        edges = np.fromiter(self.children, "int64", len(self.children))
        child = np.fromiter(self.children.values(), "int64", len(edges))
        parent, number = np.divmod(edges, base)
        if reverse:
            number = np.where(number > 0, base - number, 0)
        by_parent = np.lexsort((-number, parent))  # the last child of each goes first on the stack
        parent, child = parent[by_parent], child[by_parent]
        starts = np.searchsorted(parent, np.arange(len(self.depths) + 1)).tolist()
        child, depths, suffixes = child.tolist(), self.depths, self.suffixes
        order, between = [], []
        stack, turn = [(0, 0)], 0
        while stack:
            node, turned = stack.pop()
            if turned >= 0:
                turn = turned
            suffix = suffixes[node]
            if suffix >= 0:
                order.append(suffix)
                between.append(turn)
                continue
            depth = depths[node]
            kids = child[starts[node] : starts[node + 1]]
            first = kids.pop()
            stack.extend([(kid, depth) for kid in kids])
            stack.append((first, -1))  # down to the first child the tour doesn't turn
        return np.array(order, "int64"), np.array(between, "int32")

    def reversed_rank(self) -> np.ndarray:
        rank = np.empty(self.size + 1, "int64")
        rank[self._tour(reverse=True)[0]] = np.arange(self.size + 1)
        return rank

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two different places have in common, for arrays of places."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype("float64"))[1] - 1
        found = np.empty(len(a), "int64")
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.highest[k]
            found[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return found


def _ukkonen(numbers: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Suffix tree of a sequence whose last number occurs once, built from left to right.

    Returns the children by ``node * (len(numbers) + 1) + first number``, and for
    each node its depth and, for leaves, the suffix that it ends (else -1).
    """
    size = len(numbers)
    base = size + 1
    children: dict[int, int] = {}
    begin, stop, link, suffix = [0], [0], [0], [-1]  # node 0 is the root
    node = edge = length = waiting = 0
    for at, number in enumerate(numbers):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * base + numbers[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begin)
                grown = node
            else:
                span = stop[child] - begin[child]
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                middle = begin[child] + length
                if numbers[middle] == number:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                grown = len(begin)
                children[key] = grown
                begin.append(begin[child])
                stop.append(middle)
                link.append(0)
                suffix.append(-1)
                begin[child] = middle
                children[grown * base + numbers[middle]] = child
                children[grown * base + number] = grown + 1
            begin.append(at)
            stop.append(size)  # leaves reach to the end
            link.append(0)
            suffix.append(at - waiting + 1)
            if unlinked:
                link[unlinked] = grown
            unlinked = grown
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    depths = [0] * len(begin)
    # a node's parent may be younger than itself, so depths go down from the root
    below: dict[int, list[int]] = {}
    for key, child in children.items():
        if suffix[child] < 0:
            below.setdefault(key // base, []).append(child)
    stack = [0]
    while stack:
        parent = stack.pop()
        for child in below.get(parent, ()):
            depths[child] = depths[parent] + stop[child] - begin[child]
            stack.append(child)
    return children, depths, suffix


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the empty last one, where the next smaller suffix starts."""
    ranks = rank.tolist()
    found = [len(ranks)] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        own, j = ranks[i], i + 1
        while ranks[j] > own:
            j = found[j]
        found[i] = j
    return np.array(found[:-1], "int64")


def all_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """(start, length, period) of every run of a sequence that is long enough, by start and period."""
    numbers: dict = {}
    sequence = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    size = len(sequence)
    if size < min_words:
        return []
    tree = SuffixTree(sequence)
    starts = np.tile(np.arange(size), 2)
    ends = np.concatenate([_next_smaller(tree.rank), _next_smaller(tree.reversed_rank())])
    after = tree.common(starts, ends)
    del tree
    # a root that isn't repeated at least in part before or after itself can't be in a long run
    back = SuffixTree(sequence[::-1])
    before = np.zeros(2 * size, "int64")
    inner = np.flatnonzero(starts > 0)
    before[inner] = back.common(size - starts[inner], size - ends[inner])
    periods = ends - starts
    first, length = starts - before, before + periods + after
    long_enough = length >= np.maximum(min_words, min_repeats * periods)
    runs = np.unique(np.stack([first, periods, length], 1)[long_enough], axis=0)
    return [(start, long, period) for start, period, long in runs.tolist()]


def repeating_stretches(
    words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[tuple[int, int]]:
    """Where (start, end) a sequence can have runs: no run that is long enough reaches out of a stretch.

    Each string of up to ``length - 2 * period + 1`` words in a run comes again one
    period later or earlier inside the run.
    """
    width = 1 << ((-(-min_words * (min_repeats - 2) // min_repeats) + 1).bit_length() - 1)
    if len(words) < min_words:
        return []
    strings = np.fromiter(map(hash, words), "int64", len(words)).view("uint64")
    step = 1
    while step < width:
        strings = (strings[:-step] * _MIX + strings[step:]) * _MIX
        strings ^= strings >> np.uint64(29)
        step *= 2
    order = np.argsort(strings, kind="stable")
    same = np.flatnonzero(strings[order[1:]] == strings[order[:-1]])
    if not len(same):
        return []
    distance = np.full(len(strings), len(words))
    gap = order[same + 1] - order[same]
    distance[order[same + 1]] = gap
    distance[order[same]] = np.minimum(distance[order[same]], gap)
    found, open_ = [], [(0, len(strings), 0)]
    while open_:
        start, end, cuts = open_.pop()
        near = np.flatnonzero(distance[start:end] * min_repeats <= end - start + width - 1) + start
        if len(near) == end - start or cuts == MAX_CUTS:
            found.append((start, end + width - 1))
        elif len(near):
            pieces = np.split(near, np.flatnonzero(np.diff(near) > 1) + 1)
            open_ += [(int(p[0]), int(p[-1]) + 1, cuts + 1) for p in pieces if len(p) + width - 1 >= min_words]
    return sorted(found)


def text_runs(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """``all_runs`` of a text's words, looking only where there can be any."""
    return sorted(
        ((first + start, length, period)
         for first, end in repeating_stretches(words, min_words, min_repeats)
         for start, length, period in all_runs(words[first:end], min_words, min_repeats)),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, "int64")
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(text: str | Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """Struct of ``runs`` (start, length, period in words, by start and period) and ``collapsed`` text.

    A run is a longest stretch whose words repeat with its smallest period, at
    least ``min_repeats`` times and over ``min_words`` words.  Words are parted
    by ASCII white space and compared exactly.  The collapsed text joins the
    words left by single spaces.  Null, empty and blank texts have no runs and
    collapse to the empty text.
    """
    if min_repeats < 2 or min_words < 1:
        raise ValueError("runs need at least two repeats and one word")

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        ends, rows, left = [0], [], []
        for value in texts:
            words = value.as_py().encode().split()
            runs = text_runs(words, min_words, min_repeats)
            rows += runs
            ends.append(len(rows))
            left.append(b" ".join(collapsed(words, runs)))
        columns = [pa.array([run[i] for run in rows], pa.int64()) for i in range(3)]
        runs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(left, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"],
        )

    return find(whole_text(text))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with the runs in ``text`` collapsed to one period each; texts without runs stay as they are."""
    name = fresh_name(docs, "runs_found")
    found = docs.withColumn(name, find_runs("text"))
    changed = F.when(F.size(f"{name}.runs") > 0, F.col(f"{name}.collapsed")).otherwise(F.col("text"))
    return found.withColumn("text", changed).select(*docs.columns)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of runs, the one with most repeats, and digests of runs and collapsed text.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (thousandths
    of a repeat, rounded down) of the run with most repeats, the first of equal
    ones, or null; runs_sha256 of a line ``start,length,period`` for each run;
    collapsed_sha256.
    """
    found = docs.select("doc_id", find_runs("text").alias("found")).select("doc_id", "found.*")
    most = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("repeats"),
                (-r["start"]).alias("start"),
                (-r["period"]).alias("period"),
                r["length"].alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
