"""Token counts that follow edits: only what an edit touches is encoded again.

A document's text is cut into short pieces at places where the tokenizer never
merges across, and a segment tree keeps the characters and tokens of every
range of pieces.  An edit finds its pieces by the sums on its way down, encodes
them again with a piece of context on either side, and corrects the sums above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import _encoder, encode_text, split_safely

PIECE_CHARS = 256
TREE = "struct<chars:array<int>,tokens:array<int>>"
RESULT = f"struct<text:string,tree:{TREE},tokens:long,encoded_chars:long>"


class CountTree:
    """Sums of characters and tokens over the pieces of one text.

    Both arrays are complete binary trees: node 1 is the root, nodes 2i and
    2i+1 are the children of node i, and the last half are the pieces.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_pieces(cls, chars: list[int], tokens: list[int]) -> CountTree:
        leaves = 1 << max(0, len(chars) - 1).bit_length()
        trees = []
        for values in (chars, tokens):
            tree = np.zeros(2 * leaves, "int32")
            tree[leaves : leaves + len(values)] = values
            for level in range(leaves.bit_length() - 2, -1, -1):
                first = 1 << level
                tree[first : 2 * first] = tree[2 * first : 4 * first].reshape(-1, 2).sum(axis=1)
            trees.append(tree)
        return cls(*trees)

    @property
    def leaves(self) -> int:
        return len(self.chars) // 2

    def piece_at(self, char: int) -> tuple[int, int]:
        """The piece that holds a character, and where that piece starts.  The end of the text is in the last piece."""
        node, start = 1, 0
        char = min(char, int(self.chars[1]) - 1)
        while node < self.leaves:
            node *= 2
            if char - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, chars: list[int], tokens: list[int]) -> None:
        """Set the pieces from ``first`` on and correct the sums above them."""
        for tree, values in ((self.chars, chars), (self.tokens, tokens)):
            low, high = self.leaves + first, self.leaves + first + len(values) - 1
            tree[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                tree[low : high + 1] = tree[2 * low : 2 * high + 2].reshape(-1, 2).sum(axis=1)


def build_tree(encoder, text: str) -> CountTree:
    pieces = list(split_safely(text, PIECE_CHARS))
    return CountTree.of_pieces([len(p) for p in pieces], [len(encode_text(encoder, p)) for p in pieces])


def apply_edit(encoder, text: str, tree: CountTree, start: int, length: int, new: str) -> tuple[str, CountTree, int]:
    """The edited text, its tree, and how many characters were encoded for it."""
    start = max(0, min(start, len(text)))
    end = min(len(text), start + max(0, length))
    edited = text[:start] + new + text[end:]
    if not text:
        return edited, build_tree(encoder, edited), len(edited)
    # one character further on either side reaches into the neighbouring piece
    # where the edit touches a cut, and the cuts beyond that piece stay as they are
    low, at = tree.piece_at(max(0, start - 1))
    if low:
        low, at = tree.piece_at(max(0, at - 1))
    high, high_at = tree.piece_at(end)
    stop = high_at + int(tree.chars[tree.leaves + high])
    if stop < len(text):
        high, high_at = tree.piece_at(stop)
        stop = high_at + int(tree.chars[tree.leaves + high])
    touched = edited[at : stop + len(edited) - len(text)]
    room = high - low + 1
    pieces = list(split_safely(touched, PIECE_CHARS)) if touched else []
    chars, tokens = [len(p) for p in pieces], [len(encode_text(encoder, p)) for p in pieces]
    if len(pieces) <= room:
        spare = [0] * (room - len(pieces))
        tree.replace(low, chars + spare, tokens + spare)
    else:  # more pieces than before: the tree gets a new shape, but the other pieces keep their counts
        old = [sums[tree.leaves :].tolist() for sums in (tree.chars, tree.tokens)]
        merged = [a[:low] + b + a[high + 1 :] for a, b in zip(old, (chars, tokens), strict=True)]
        kept = [i for i, n in enumerate(merged[0]) if n]
        tree = CountTree.of_pieces(*([values[i] for i in kept] for values in merged))
    return edited, tree, len(touched)


class EditedCounts:
    """Keeps token counts of documents up to date while they are edited."""

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())

    def tree(self, text: str | Column) -> Column:
        """Count tree of a text, to be stored beside it.  A null text has no tree."""
        ranks = self._ranks

        @F.arrow_udf(TREE)
        def build(texts: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            trees = [None if t is None else build_tree(encoder, t) for t in texts.to_pylist()]
            return _tree_array(trees)

        return build.asNondeterministic()(text)  # else built again for every use

    def edited(self, text: str | Column, tree: str | Column, edits: str | Column) -> Column:
        """Apply edits (start, length, text) in order: struct of the new text, tree, tokens and characters encoded.

        Each edit replaces ``length`` characters from ``start`` by its text;
        positions beyond the text's end mean its end.  Null edits change
        nothing, and a null text stays null with no tokens.
        """
        ranks = self._ranks

        @F.arrow_udf(RESULT)
        def edit(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            new_texts, new_trees, work = [], [], []
            for text, tree, changes in zip(texts.to_pylist(), _trees(trees), edits.to_pylist(), strict=True):
                encoded = 0
                for change in changes or [] if text is not None else []:
                    text, tree, n = apply_edit(
                        encoder, text, tree, change["start"] or 0, change["length"] or 0, change["text"] or ""
                    )
                    encoded += n
                new_texts.append(text)
                new_trees.append(tree)
                work.append(encoded)
            return pa.StructArray.from_arrays(
                [
                    pa.array(new_texts, pa.string()),
                    _tree_array(new_trees),
                    pa.array([0 if t is None else int(t.tokens[1]) for t in new_trees], pa.int64()),
                    pa.array(work, pa.int64()),
                ],
                ["text", "tree", "tokens", "encoded_chars"],
            )

        return edit.asNondeterministic()(text, tree, edits)


def _tree_array(trees: list[CountTree | None]) -> pa.Array:
    kind = pa.list_(pa.int32())
    columns = [pa.array([None if t is None else getattr(t, name) for t in trees], kind) for name in ("chars", "tokens")]
    return pa.StructArray.from_arrays(columns, ["chars", "tokens"], mask=pa.array([t is None for t in trees]))


def _trees(column: pa.Array) -> list[CountTree | None]:
    chars, tokens = column.field("chars"), column.field("tokens")
    ends = chars.offsets.to_numpy()
    all_chars, all_tokens = chars.values.to_numpy().copy(), tokens.values.to_numpy().copy()
    return [
        CountTree(all_chars[a:b], all_tokens[a:b]) if b > a else None for a, b in zip(ends, ends[1:], strict=False)
    ]


def edited_token_counts(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token counts of documents (doc_id, text, edits) before and after their edits.

    Columns: doc_id, n_tokens, edited_tokens, edited_chars (length of the
    edited text) and encoded_chars (how much of it was encoded for the edits).
    """
    counts = EditedCounts(docs.sparkSession, rank_path)
    trees = docs.withColumn("tree", counts.tree("text"))
    after = trees.withColumn("after", counts.edited("text", "tree", "edits"))
    return after.select(
        "doc_id",
        F.coalesce(F.col("tree.tokens")[1], F.lit(0)).cast("long").alias("n_tokens"),
        F.col("after.tokens").alias("edited_tokens"),
        F.coalesce(F.length("after.text"), F.lit(0)).cast("long").alias("edited_chars"),
        F.col("after.encoded_chars").alias("encoded_chars"),
    )
