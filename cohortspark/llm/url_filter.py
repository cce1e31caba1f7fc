"""Allowing and blocking urls by host and path rules, and by what their redirects and canonical links lead to.

Urls that redirect to each other, or name each other as canonical, are aliases:
the connected components of those links.  A block of one alias holds for all of
them, but not for a url that a rule allows by itself.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected
from .tables import corpus_table, fresh_name, saved

RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*(\?[^#]*)"
_SCHEME = r"(?s)^(.*?)://"


def _part(url: str | Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def url_host(url: str | Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(_part(url, _HOST), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _part(url, _PATH)


def _address(url: str | Column) -> Column:
    """Host, path and query: what tells urls apart; null without ``://``."""
    address = F.concat(url_host(url), url_path(url), _part(url, _QUERY))
    return F.when(F.contains(F.col(url) if isinstance(url, str) else url, F.lit("://")), address)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules (``allow`` or ``block``, then host and path in one) as a table: verdict, rule, rule_host, rule_path."""
    rows = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    table = spark.range(1).select(F.inline(rows.cast("array<struct<verdict: string, rule: string>>")))
    host = F.substring_index("rule", "/", 1)
    return table.select(
        "verdict", "rule", host.alias("rule_host"), F.substr("rule", F.length(host) + 1).alias("rule_path")
    )


def ruled(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct places (host, path) that a rule fits, with the longest such ``rule`` and its ``verdict``.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    Of two equal rules the one that allows counts.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    found = places.select("host", "path").distinct().withColumn("rule_host", F.explode(parents)).join(rules, "rule_host")
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allowed"), "rule", "verdict"))
    return (
        found.where(F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links from pages (url, html) to the urls that they name as canonical or send the reader on to: url, target."""
    html = F.regexp_replace("html", "(?s)<!--.*?-->", "")
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    tag = F.col("tag")
    canonical = F.when(
        tag.rlike(r"""(?i)\srel\s*=\s*["']?canonical\b"""), F.regexp_extract(tag, r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1)
    )
    refresh = F.when(
        tag.rlike(r"""(?i)\shttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    )
    named = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    links = (
        pages.where(F.col("html").rlike("(?i)canonical|refresh") & F.contains("url", F.lit("://")))
        .select("url", F.explode(tags).alias("tag"))
        .select("url", named.alias("named"))
        .where("named != ''")
    )
    scheme, host, folder = _part("url", _SCHEME), url_host("url"), F.regexp_replace(url_path("url"), "[^/]*$", "")
    target = (
        F.when(F.contains("named", F.lit("://")), F.col("named"))
        .when(F.startswith("named", F.lit("//")), F.concat(scheme, F.lit(":"), "named"))
        .when(F.startswith("named", F.lit("/")), F.concat(scheme, F.lit("://"), host, "named"))
        .otherwise(F.concat(scheme, F.lit("://"), host, F.when(folder == "", "/").otherwise(folder), "named"))
    )
    return links.select("url", target.alias("target"))


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Addresses (``address``) of all urls in links (url, target) with an alias, or themselves, blocked by a rule."""
    ends = links.select(_address("url").alias("source"), _address("target").alias("target")).where("source != target").distinct()
    places = links.select(F.explode(F.array("url", "target")).alias("url")).select(
        _address("url").alias("address"), url_host("url").alias("host"), url_path("url").alias("path")
    )
    numbered = saved(
        places.where("address is not null").distinct().withColumn("id", F.monotonically_increasing_id()), "linked_urls"
    )
    number = numbered.select("address", "id")
    pairs = (
        ends.join(number.toDF("source", "a"), "source").join(number.toDF("target", "b"), "target").select("a", "b")
    )
    members = numbered.join(connected(pairs), "id", "left").withColumn("root", F.coalesce("root", "id"))
    blocked = ruled(numbered, rules).where("verdict = 'block'").select("host", "path")
    roots = members.join(blocked, ["host", "path"]).select("root").distinct()
    return members.join(roots, "root", "left_semi").select("address")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to pages (url), from links (url, target) between urls and a table of rules.

    The longest rule that fits a url decides on it, and ``rule`` names it.  Urls
    without a rule are blocked if an alias is, and else allowed.  Null urls and
    those without ``://`` have an empty host and path, no aliases, and are
    allowed.  Every row stays, repeated ones too; columns with the names of new
    ones are replaced.
    """
    kept = pages.drop("host", "path", "rule", "verdict")
    address, alias = fresh_name(kept, "address"), fresh_name(kept, "blocked_alias")
    placed = kept.withColumns({"host": url_host("url"), "path": url_path("url"), address: _address("url")})
    aliases = blocked_aliases(links, rules).withColumnRenamed("address", address).withColumn(alias, F.lit("block"))
    judged = placed.join(ruled(placed, rules), ["host", "path"], "left").join(aliases, address, "left")
    verdict = F.coalesce("verdict", F.col(alias), F.lit("allow"))
    return judged.select(*kept.columns, "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by ``RULES`` and the pages' own links: page_id, host, path, rule, verdict."""
    pages = corpus_table(spark, data_dir, "pages")
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages), rule_table(spark, RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")
