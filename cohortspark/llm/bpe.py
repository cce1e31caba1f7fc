"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

The rank file is read once where the job starts and sent to the executors, so
they need no copy of it.  Each Python worker builds the encoder once.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, whole_text

RANK_FILE = "byte_bpe_50k.tiktoken"

# How the byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts longer than this many characters are encoded in parts.
PART_CHARS = 65_536

# No match of the split pattern goes on from a visible character into white space.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
# The tokenizer's regex engine overflows its stack on runs of about a million white-space characters.
_LONG_SPACE = regex.compile(r"\s{10000,}")


@functools.lru_cache(maxsize=4)
def _encoder(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_safely(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text only where the split pattern always ends a match, so parts encode like the whole."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> list[int]:
    """Token ids of one whole text, without special tokens."""
    if len(text) <= part_chars:
        return encoder.encode_ordinary(text)
    ids: list[int] = []
    for part in split_safely(text, part_chars):
        done = 0
        for run in _LONG_SPACE.finditer(part):
            # the last white-space character before a word belongs to the next match
            end = run.end() if run.end() == len(part) else run.end() - 1
            ids += encoder.encode_ordinary(part[done : run.start()])
            ids += encoder._encode_single_piece(part[run.start() : end])
            done = end
        ids += encoder.encode_ordinary(part[done:])
    return ids


class ByteBpe:
    """Encodes text columns to token ids and decodes ids back to the exact bytes.

    A null text encodes to null, the empty text to no ids; null ids decode to
    null.  Any text survives the round trip byte for byte.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        with open(rank_path, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: str | Column) -> Column:
        """``array<int>`` of token ids."""
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            ids = [None if t is None else np.array(encode_text(encoder, t), "int32") for t in texts.to_pylist()]
            return pa.array(ids, pa.list_(pa.int32()))

        # Spark would otherwise encode again for every use of the ids
        return encode.asNondeterministic()(text)

    def decode(self, ids: str | Column) -> Column:
        """``binary``: the bytes that the ids stand for, whether or not they are valid UTF-8."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode(batch: pa.Array) -> pa.Array:
            encoder = _encoder(ranks.value)
            ids, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            texts = [encoder.decode_bytes(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
            return pa.array(texts, pa.binary(), mask=batch.is_null().to_numpy(zero_copy_only=False))

        return decode(ids)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every whole text, decode it again, and give digests of both: equal digests, equal ids or bytes.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded bytes).  A null text counts as empty.
    """
    bpe = ByteBpe(docs.sparkSession, rank_path)
    encoded = docs.select("doc_id", bpe.encode(whole_text("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode("ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids and the decoded bytes of every document."""
    return token_digests(corpus_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
