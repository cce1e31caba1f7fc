"""Fingerprints of documents that add up: a homomorphic hash of the multiset of their paragraphs.

Each paragraph hashes to a wide vector of small numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, modulo a power of two.  The
order of paragraphs doesn't matter, inserting or deleting one adds or subtracts
its vector, and the angle between two fingerprints estimates how much of two
documents is the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .tables import whole_text

# Line breaks end a paragraph.  So does a mark followed by white space: paragraphs
# are short then, and a small edit changes a small part of the fingerprint.
PARAGRAPH_END = r"\n+|(?<=[^\p{L}\p{N}\s])\s+"

# Longer paragraphs are cut after words whose hash ends in four zeros, so that an edit changes only the pieces around
# it, and what is still longer is cut at this length.  Scripts without spaces count each letter as a word.
LONGEST = 512
WORD_START = r"(?<=\s)(?=\S)|(?=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"

# Each 64-bit hash gives 60 one-bit numbers.  Three of them are summed in one
# long, 20 bits apart, modulo 2^60.
HASHES = 2
SHIFTS = 20
ONES = 1 | 1 << 20 | 1 << 40
MODULUS_MASK = (1 << 60) - 1
FIELD = (1 << 20) - 1


def _pieces(paragraph: Column) -> Column:
    """A paragraph, or if it is long, its pieces."""
    words = F.transform(
        F.split(paragraph, WORD_START),
        lambda w: F.when(F.xxhash64(w).bitwiseAND(F.lit(15)) == 0, F.concat(w, F.lit("\n"))).otherwise(w),
    )
    cut = F.regexp_replace(F.array_join(words, ""), f"([^\n]{{{LONGEST}}})", "$1\n")
    return F.when(F.length(paragraph) > LONGEST, F.array_remove(F.split(cut, "\n"), "")).otherwise(F.array(paragraph))


def fingerprint(text: str | Column) -> Column:
    """``array<long>``: the number of paragraphs (pieces of long ones), then the summed vectors.

    A null or empty text gives all zeros.
    """
    paragraphs = F.flatten(F.transform(F.array_remove(F.split(whole_text(text), PARAGRAPH_END), ""), _pieces))
    hashes = F.transform(
        paragraphs, lambda p: F.struct(*(F.xxhash64(F.lit(seed), p).alias(f"h{seed}") for seed in range(HASHES)))
    )

    def summed(all_hashes: Column, seed: int, shift: int) -> Column:
        return F.aggregate(
            all_hashes,
            F.lit(0).cast("long"),
            lambda total, h: (total + F.shiftrightunsigned(h[f"h{seed}"], shift).bitwiseAND(F.lit(ONES))).bitwiseAND(
                F.lit(MODULUS_MASK)
            ),
        )

    # the lambda variable holds the hashes, so they are made once for all sums
    return F.transform(
        F.array(hashes),
        lambda h: F.array(
            F.size(h).cast("long"), *(summed(h, seed, shift) for seed in range(HASHES) for shift in range(SHIFTS))
        ),
    )[0]


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of a text with the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS_MASK)))


def without(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` after the paragraphs of ``b``, all of them in ``a``, are deleted."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS_MASK)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share, 0 to 1, of paragraphs that two fingerprints have in common; 1 for equal ones.

    The estimate is a cosine with a standard error of at most 0.09.
    """

    def centred(print_: Column) -> Column:
        """Heads minus tails of each one-bit number."""
        fields = F.flatten(
            F.transform(
                F.slice(print_, 2, HASHES * SHIFTS),
                lambda v: F.array(*(F.shiftright(v, at).bitwiseAND(F.lit(FIELD)) for at in (0, 20, 40))),
            )
        )
        return F.transform(
            F.array(F.struct(fields.alias("fields"), print_[0].alias("n"))),
            lambda p: F.transform(p.fields, lambda ones: (2 * ones - p.n).cast("double")),
        )[0]

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    def cosine(pair: Column) -> Column:
        lengths = F.sqrt(dot(pair.a, pair.a) * dot(pair.b, pair.b))
        return F.when(lengths > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(pair.a, pair.b) / lengths))).otherwise(0.0)

    estimate = F.transform(F.array(F.struct(centred(a).alias("a"), centred(b).alias("b"))), cosine)[0]
    return F.when(a == b, 1.0).otherwise(estimate)


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, 15 for each number."""
    return F.array_join(F.transform(print_, lambda v: F.lower(F.lpad(F.hex(v), 15, "0"))), "")
