"""Run detection, ranked search and url judging against plain versions, on small rows with nulls, empty texts, ties and repeats."""

import math
import random
import re
from collections import Counter

import pytest

from cohortspark.llm import periodic_runs, ranked_search, url_filter


# ---- runs of repeats -------------------------------------------------------
def plain_runs(words, min_words, min_repeats):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)  # smaller periods come first
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (6, 3), (2, 2), (9, 4)])
def test_runs_match_a_search_of_all_periods(min_words, min_repeats):
    pick = random.Random(min_words)
    for _ in range(400):
        size, kinds = pick.randint(0, 70), pick.randint(1, 4)
        words = [b"%d" % pick.randrange(kinds) for _ in range(size)]
        if size and pick.random() < 0.7:
            start = pick.randrange(size)
            period = pick.randint(1, size - start)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        expected = plain_runs(words, min_words, min_repeats)
        assert periodic_runs.all_runs(words, min_words, min_repeats) == expected
        assert periodic_runs.text_runs(words, min_words, min_repeats) == expected


def test_runs_collapse_to_their_first_period(spark):
    line = "please rate this answer now"
    texts = [None, "", " \n ", "one", f"intro {' '.join([line] * 9)} outro", "x " * 5000, "Été déjà"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs_found string")
    rows = {r.doc_id: r for r in periodic_runs.without_repeats(docs).collect()}
    assert [rows[i].text for i in range(4)] == texts[:4]
    assert rows[4].text == f"intro {line} outro"
    assert rows[5].text == "x"
    assert {r.runs_found for r in rows.values()} == {"kept"}
    summary = {r.doc_id: r for r in periodic_runs.run_summary(docs).collect()}
    assert (summary[4].n_runs, summary[4].start, summary[4].length, summary[4].period) == (1, 1, 45, 5)
    assert summary[4].exponent_milli == 9000
    assert (summary[0].n_runs, summary[0].start) == (0, None)
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


def test_a_long_text_of_one_passage():
    passage = [b"%d" % i for i in range(7001)]
    assert periodic_runs.text_runs((passage * 15)[:100_000]) == [(0, 100_000, 7001)]


# ---- ranked search ---------------------------------------------------------
def plain_ranking(docs, queries, count):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)

    held = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    merged = {}
    for item, text in queries:
        merged.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in merged.items():
        scored = []
        for doc_id, counts in held:
            longer = 50 + 50 * sum(counts.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 20 * longer))
                for t in wanted & counts.keys()
            )
            if score:
                scored.append((-score, doc_id))
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:count])]
    return sorted(found, key=repr)


@pytest.mark.parametrize(("block", "pass_terms"), [(1 << 21, 1 << 17), (40, 25)])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, block, pass_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(ranked_search, "OPENED_AT_ONCE", 8)
    pick = random.Random(7)
    words = ["Été", "b2", "C", "dd", "x-y", "😀", "No.", "é", "İs", *(f"w{i}" for i in range(40))]

    def text(size):
        return " ".join(words[min(int(pick.expovariate(0.12)), len(words) - 1)] for _ in range(size))

    docs = [(i, text(pick.choice([1, 5, 30]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! ..."), (303, docs[0][1]), (304, docs[0][1]), (305, text(4000))]
    queries = [(i, text(8)) for i in range(12)] + [(20, None), (21, ""), (22, "absent"), (3, text(3)), (None, "b2 C")]
    ranked = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(queries, "item_id long, text string"),
        count=10,
    )
    assert sorted(map(tuple, ranked.collect()), key=repr) == plain_ranking(docs, queries, 10)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0


# ---- urls ------------------------------------------------------------------
@pytest.fixture(scope="module")
def rules(spark):
    return url_filter.rule_table(spark, url_filter.RULES)


def verdicts(spark, urls, links, rules):
    pages = spark.createDataFrame([(u, "kept", "old") for u in urls], "url string, address string, Verdict string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(links, "url string, target string"), rules)
    assert found.columns == ["url", "address", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == len(urls) and {r.address for r in rows} == {"kept"}
    return {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_longest_rule_decides(spark, rules):
    urls = ["http://A.Example.NET/en/1?q#f", "http://example.net/EN/", "http://example.net", "ftp://x.org/fr/a://b.net/",
            "http://notexample.com/de/", "http://m.example.com/de/", "http://net?x=/", "mail to x", "", None, None]
    found = verdicts(spark, urls, [], rules)
    assert found["http://A.Example.NET/en/1?q#f"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found["http://example.net/EN/"] == ("example.net", "/EN/", "net/", "block")
    assert found["http://example.net"] == ("example.net", "", None, "allow")  # the rule's path is missing
    assert found["ftp://x.org/fr/a://b.net/"] == ("x.org", "/fr/a://b.net/", "org/fr/", "allow")
    assert found["http://notexample.com/de/"][2:] == (None, "allow")
    assert found["http://m.example.com/de/"][2:] == ("example.com/de/", "block")
    assert found["http://net?x=/"] == ("net", "", None, "allow")
    assert found["mail to x"] == found[""] == found[None] == ("", "", None, "allow")


def test_blocks_reach_aliases_but_not_allowed_urls(spark, rules):
    chain = [f"https://site.info/{i}" for i in range(40)]
    links = list(zip(chain, chain[1:])) + [("https://SITE.info/39#end", "http://bad.net/"), ("http://ok.org/fr/1", chain[3])]
    links += [("http://calm.info/a", "http://calm.info/b"), (None, chain[0]), ("nowhere", chain[0]), (chain[0], chain[0])]
    links += [(f"http://many.info/{i}", "http://hub.info/") for i in range(500)]  # one url with many aliases
    urls = [*chain, "http://ok.org/fr/1", "http://calm.info/a", "http://many.info/7", "http://site.info/5?p=1", "nowhere"]
    found = verdicts(spark, urls, links, rules)
    assert {found[u][3] for u in chain} == {"block"}
    assert {found[u][3] for u in urls[len(chain):]} == {"allow"}


def test_pages_name_their_links(spark):
    html = (
        '<LINK href="z" rel=canonical><!-- <link rel=canonical href=no> --><link rel="icon" href="i">'
        '<meta http-equiv="refresh" content="0; URL=//c.d/?a&amp;b">'
    )
    pages = spark.createDataFrame(
        [("http://a.b/x/y?q#f", html), ("https://a.b", '<link rel="canonical" href="q">'), ("https://a.b/c/", None),
         (None, html), ("https://e.f/1", '<link rel="canonical" href="/2">')], "url string, html string",
    )
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {
        ("http://a.b/x/y?q#f", "http://a.b/x/z"), ("http://a.b/x/y?q#f", "http://c.d/?a&b"), ("https://a.b", "https://a.b/q"),
        ("https://e.f/1", "https://e.f/2"),
    }
