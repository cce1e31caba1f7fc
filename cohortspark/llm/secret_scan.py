"""Finding secrets in texts: known forms by pattern, unknown ones by how random they look.

Long tokens go through a battery of randomness tests, each compared with what
ordinary words and numbers of the same length would give.  A false-discovery
procedure per length band turns the evidence into a decision, so that a huge
number of short ordinary tokens neither hides nor creates findings.  All of it
is Spark column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import corpus_table, fresh_name, whole_text


@dataclass(frozen=True)
class SecretKind:
    """A kind of secret: its pattern, and how long the given group of a match must be to count."""

    name: str
    pattern: str
    min_chars: int
    group: int = 0


# A shorter hex or access match never hides a longer one, so their least length is part of the pattern.
KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretKind("hex", r"[0-9a-f]{32,}", 32),
)

# Tokens that the randomness tests look at.
CANDIDATE = SecretKind("random", r"[A-Za-z0-9+/_-]{20,}", 20)

# Inferred encodings, the first that fits: pattern, letters in the alphabet, and the chance that two letters
# of an ordinary word or number in that alphabet are equal.
ENCODINGS = (
    ("^[0-9]+$", 10, 0.20),
    ("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.12),
    ("^([a-z]+|[A-Z]+)$", 26, 0.067),
    ("^[A-Z2-7]+$", 32, 0.067),
    ("^([a-z0-9]+|[A-Z0-9]+)$", 36, 0.06),
    ("", 64, 0.055),
)
# In ordinary tokens one letter in ten is of another class (digit, upper or lower case) than the one before,
# and the classes of neighbours correlate by 0.7.
ORDINARY_SWITCHES = 0.1
ORDINARY_CORRELATION = 0.7
# Tokens of a single class have no such changes.  In words, four letters in seven are a vowel after a consonant or
# the reverse; in random letters, fewer than one in three.
ORDINARY_VOWEL_SWITCHES = 0.57

SPANS = "array<struct<start:int,end:int,value:string>>"


def match_spans(text: Column, kind: SecretKind) -> Column:
    """Code-point spans (start, end, value) of a kind's leftmost non-overlapping matches in a text."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)  # what stands before each match, and after the last

    def add(found: Column, pair: Column) -> Column:
        start = found.at + F.length(pair.gap)
        end = start + F.length(pair.match)
        span = F.struct(start.alias("start"), end.alias("end"), pair.match.alias("value"))
        return F.struct(
            F.coalesce(end, found.at).alias("at"),
            F.when(pair.match.isNull(), found.spans).otherwise(F.array_append(found.spans, span)).alias("spans"),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    pairs = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    spans = F.aggregate(pairs, none, add, lambda found: found.spans)
    long_enough = F.filter(
        spans, lambda s: F.length(F.regexp_extract(s.value, kind.pattern, kind.group)) >= kind.min_chars
    )
    return F.when(text.rlike(kind.pattern), long_enough).otherwise(F.array().cast(SPANS))


def randomness(token: Column) -> Column:
    """How many standard deviations a token is more random than ordinary ones; length raises the evidence.

    Combines three tests: letter counts against a uniform alphabet
    (chi-squared), runs of one class of letters, and the correlation of
    neighbouring classes.  In tokens of letters of one case the classes are
    vowels and consonants, and digits alone have no runs test.  For both, the
    last test looks at places in the alphabet and only counts against sequences
    such as ``abcd`` or ``1234``.
    """
    digits, one_case = token.rlike("^[0-9]+$"), token.rlike("^([a-z]+|[A-Z]+)$")
    alphabet, equal = F.lit(ENCODINGS[-1][1]), F.lit(ENCODINGS[-1][2])
    for pattern, letters, chance in reversed(ENCODINGS[:-1]):
        fits = token.rlike(pattern)
        alphabet, equal = F.when(fits, letters).otherwise(alphabet), F.when(fits, chance).otherwise(equal)
    classes = F.translate(
        F.regexp_replace(F.regexp_replace(token, "[a-z]", "a"), "[A-Z]", "A"), "0123456789+/_-", "00000000000000"
    )
    vowels = F.regexp_replace(F.regexp_replace(F.lower(token), "[^aeiou]", "0"), "[aeiou]", "a")
    classes = F.when(one_case, vowels).otherwise(classes)
    parts = F.struct(
        F.split(token, "").alias("letters"),
        F.transform(F.split(classes, ""), lambda c: F.when(c == "a", 2).when(c == "A", 1).otherwise(0)).alias("classes"),
        F.length(token).cast("double").alias("n"),
        alphabet.cast("double").alias("k"),
        equal.alias("equal"),
        digits.alias("digits"),
        one_case.alias("one_case"),
    )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def evidence(t: Column) -> Column:
        squares = total(
            F.transform(
                F.array_distinct(t.letters), lambda c: F.pow(F.size(t.letters) - F.size(F.array_remove(t.letters, c)), 2.0)
            )
        )
        chi2 = squares * t.k / t.n - t.n
        extra = (t.n - 1) * (t.k * t.equal - 1)  # by how much an ordinary token's chi-squared exceeds a random one's
        uniform = (t.k - 1 + extra - chi2) / F.sqrt(2 * (t.k - 1 + 2 * extra))

        def neighbours(values: Column, compare: Callable[[Column, Column], Column]) -> Column:
            return total(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), compare))

        usual = F.when(t.one_case, ORDINARY_VOWEL_SWITCHES).otherwise(ORDINARY_SWITCHES)
        switches = neighbours(t.classes, lambda a, b: (a != b).cast("double"))
        runs = (switches - usual * (t.n - 1)) / F.sqrt(usual * (1 - usual) * (t.n - 1))

        single = t.digits | t.one_case
        places = F.when(single, F.transform(t.letters, F.ascii)).otherwise(t.classes)
        mean = total(F.transform(places, lambda c: c.cast("double"))) / t.n
        spread = total(F.transform(places, lambda c: F.pow(c - mean, 2.0)))
        together = neighbours(places, lambda a, b: (a - mean) * (b - mean))
        correlation = F.when(spread > 0, F.greatest(F.lit(-0.9), together / spread)).otherwise(0.99)
        usual = F.when(single, 0.0).otherwise(math.atanh(ORDINARY_CORRELATION))
        serial = (usual - F.atanh(F.least(correlation, F.lit(0.99)))) * F.sqrt(t.n - 3)
        ordered = F.least(serial, F.lit(0.0))
        return (
            F.when(t.digits, uniform + ordered)
            .when(t.one_case, (uniform - runs + ordered) / math.sqrt(2))
            .otherwise((uniform + runs + serial) / math.sqrt(3))
        )

    return F.transform(F.array(parts), evidence)[0]


def _candidates(text: Column) -> Column:
    return F.transform(
        match_spans(text, CANDIDATE),
        lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), randomness(s.value).alias("z")),
    )


def _band(start: Column, end: Column) -> Column:
    """Length band of a token: 20 to 31 characters, 32 to 63, 64 to 127, and so on."""
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def discovery_limits(docs: DataFrame, text: str = "text", rate: float = 0.01) -> dict[int, float]:
    """For each length band, the least evidence at which at most ``rate`` of the findings are expected to be false.

    This is the Benjamini-Hochberg procedure on evidence in steps of a tenth
    of a standard deviation.  Bands without findings are left out.
    """
    tokens = docs.select(F.explode(_candidates(whole_text(text))).alias("t"))
    steps = tokens.groupBy(
        _band(F.col("t.start"), F.col("t.end")).alias("band"),
        F.least(F.floor(F.col("t.z") * 10), F.lit(300)).alias("step"),
    ).agg(F.count("*").alias("n"))
    above = Window.partitionBy("band").orderBy(F.desc("step"))
    z = F.greatest(F.col("step") / 10, F.lit(0.0))
    tail = 0.5 * F.exp(-0.717 * z - 0.416 * z * z)  # of the normal distribution
    judged = steps.withColumn("found", F.sum("n").over(above)).withColumn("all", F.sum("n").over(Window.partitionBy("band")))
    limits = judged.where((F.col("step") > 0) & (tail * F.col("all") <= rate * F.col("found"))).groupBy("band").agg(
        F.min("step").alias("step")
    )
    return {row.band: row.step / 10 for row in limits.collect()}  # one row per length band


def _labelled(spans: Column, order: int, kind: str) -> Column:
    """Spans as structs that sort by start, then by the order of their kinds."""
    return F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), F.lit(order).alias("order"), s.end.alias("end"), F.lit(kind).alias("kind"))
    )


def secret_spans(text: str | Column, limits: dict[int, float]) -> tuple[Column, Column]:
    """Two columns of spans (start, end, kind): those of the known forms, sorted, and those of random tokens."""
    full = whole_text(text)
    known = F.flatten(F.array(*(_labelled(match_spans(full, kind), i, kind.name) for i, kind in enumerate(KINDS))))
    known = F.array_sort(known)
    never = F.lit(float("inf"))
    random = F.filter(
        _candidates(full),
        lambda t: t.z
        >= F.coalesce(*(F.when(_band(t.start, t.end) == band, at) for band, at in limits.items()), never),
    )
    return known, _labelled(random, len(KINDS), CANDIDATE.name)


def with_secrets(
    docs: DataFrame, limits: dict[int, float], text: str = "text", names: tuple[str, str] = ("known_secrets", "secrets")
) -> DataFrame:
    """Add two columns: sorted spans of the known forms, and of all findings.

    A random token that overlaps a known secret is not listed again.  A null
    or empty text has no spans.  Columns that have one of the ``names`` are replaced.
    """
    known, added = secret_spans(text, limits)
    # the spans are found once and then compared, so each step is a column of its own
    both = fresh_name(docs, "found_secrets")
    found = docs.withColumn(both, F.explode(F.array(F.struct(known.alias("known"), added.alias("added")))))
    known, added = F.col(f"{both}.known"), F.col(f"{both}.added")
    new = F.filter(added, lambda a: ~F.exists(known, lambda k: (k.start < a.end) & (a.start < k.end)))
    return (
        found.withColumns({names[0]: known, names[1]: F.array_sort(F.concat(known, new))})
        .drop(both)
    )


def redacted(text: str | Column, spans: str | Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or group of overlapping spans, replaced by a mark."""
    full = whole_text(text)

    def cut(done: Column, span: Column) -> Column:
        fresh = span.start >= done.at
        piece = F.concat(F.substring(full, done.at + 1, span.start - done.at), F.lit(mark))
        return F.struct(
            F.when(fresh, F.concat(done.text, piece)).otherwise(done.text).alias("text"),
            F.greatest(done.at, span.end).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(
        spans, start, cut, lambda done: F.concat(done.text, F.substring(full, done.at + 1, F.length(full)))
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (a digest of the
    known forms' kind:start:end list) and spans (that list with the random
    tokens added).
    """
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, discovery_limits(docs))
    kinds = F.transform("known_secrets", lambda s: s.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind.name))).cast("long").alias(f"n_{kind.name}") for kind in KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(F.col("known_secrets")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
