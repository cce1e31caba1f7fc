"""Each operator against a plain version of it, on small rows that include nulls, empty texts, ties and repeats."""

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortspark.llm import (
    bpe,
    fingerprints,
    language_model,
    quality_rules,
    secret_scan,
    sharding,
    shingle_join,
    templates,
    token_edits,
    warc,
)

DOCS = "doc_id long, text string, source string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def prose(seed, words=60):
    """Made-up prose of a small vocabulary."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "to", "mi", "re", "su"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "  \n ", "one", prose(1), prose(1), prose(2), prose(3, 3000), "ÉTÉ 😀 déjà\t12", "a" * 70_000]
    return spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], DOCS)


def encoder():
    with open(RANKS, "rb") as file:
        return bpe._encoder(file.read())


def test_parts_encode_like_the_whole_text():
    for text in (prose(4, 400), "it's 12 o'clock!!\n\n  then   we'll　go " * 30, "x" * 500, ""):
        assert bpe.encode_text(encoder(), text, part_chars=20) == encoder().encode_ordinary(text)


def test_a_long_run_of_white_space_encodes_and_decodes():
    text = "a" + " " * 1_500_000 + "b\n"
    assert encoder().decode(bpe.encode_text(encoder(), text)) == text


def test_token_digests_match_direct_encoding(docs):
    for row in bpe.token_digests(docs, RANKS).join(docs, "doc_id").collect():
        ids = encoder().encode_ordinary(row["text"] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_counts_follow_random_edits():
    pick, text = random.Random(5), prose(5, 500)
    tree = token_edits.build_tree(encoder(), text)
    for _ in range(200):
        start, length = pick.randint(0, len(text) + 5), pick.choice([0, 1, 7, 900])
        new = pick.choice(["", " ", "x", "\n\n", prose(pick.random(), 80)])
        text, tree, _ = token_edits.apply_edit(encoder(), text, tree, start, length, new)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoder().encode_ordinary(text)))


def test_edited_counts_of_null_and_empty_texts(docs):
    edits = F.array(F.struct(F.lit(0).alias("start"), F.lit(2).alias("length"), F.lit("new ").alias("text")))
    rows = {r.doc_id: r for r in token_edits.edited_token_counts(docs.withColumn("edits", edits), RANKS).collect()}
    assert (rows[0].edited_tokens, rows[0].edited_chars) == (0, 0)
    assert rows[1].edited_tokens == len(encoder().encode_ordinary("new "))
    assert len(rows) == docs.count()


def test_rules_tell_shouting_from_prose(spark):
    rows = [(i, prose(i, 40).upper() if i % 3 == 0 else prose(i, 40), "web") for i in range(90)]
    texts = spark.createDataFrame(rows, DOCS)
    labels = texts.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    rules = quality_rules.fit_rules(texts, labels)
    for row in texts.where("doc_id >= 60").select("doc_id", rules.score("text").alias("score")).collect():
        assert (row.score > 0.5) == (row.doc_id % 3 != 0)
    assert spark.range(1).select(rules.score(F.lit(None).cast("string"))).first()[0] is not None


def test_rules_without_labels_score_one_half(spark, docs):
    rules = quality_rules.fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(rules.score("text")).collect()} == {0.5}


def test_secret_spans_and_redaction(spark):
    # made-up credentials
    token, random_key = "0123456789abcdef" * 3, "aZ3kQ9xT7mB2vL8pR4wY6nC1dF5gH0jSq8Ue2Xo"
    texts = [f"Password: hunter2hunter2, ok {token}", f"key {random_key} end", "AKIA" + "A1" * 8, "token = short", None, "", "mi" * 30]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limits = secret_scan.discovery_limits(rows)
    found = secret_scan.with_secrets(rows, limits)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert spans[0] == [("assign", 0, 24), ("hex", 29, 77)]
    assert spans[1] == [("random", 4, 4 + len(random_key))]
    assert spans[2] == [("access", 0, 20)]
    assert spans[3] == spans[4] == spans[5] == spans[6] == []
    clean = {r.doc_id: r[1] for r in found.select("doc_id", secret_scan.redacted("text", "secrets")).collect()}
    assert clean[0] == "[SECRET], ok [SECRET]" and clean[1] == "key [SECRET] end" and clean[3] == texts[3]


def test_shards_fit_unless_they_hold_one_key(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") == 7, 5000).otherwise(F.col("id") % 50).alias("size"))
    placed = sharding.assign_shards(rows, ["id"], F.col("size"), 2000)
    shards = placed.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("shard_rows").alias("rows")).collect()
    assert sum(s.n for s in shards) == 3000 and all(s["size"] <= 2000 or s.n == 1 for s in shards)
    assert all(s.n == s["rows"] for s in shards)
    assert not any(a.shard != b.shard and a.shard.startswith(b.shard) for a in shards for b in shards)


def test_tasks_get_even_shares_of_the_shards(spark):
    rows = spark.range(3000).withColumn("size", F.when(F.col("id") == 7, 5000).otherwise(F.col("id") % 90))
    placed = sharding.assign_shards(rows, ["id"], F.col("size"), 2000)
    parts = sharding.by_task(placed, placed).withColumn("part", F.spark_partition_id())
    sizes = [r["size"] for r in parts.groupBy("part").agg(F.sum("size").alias("size")).collect()]
    # a task takes up its share and at most one shard more: 2000, or the one large key
    assert len(sizes) >= 30 and max(sizes) <= 2000 + 5000 and sorted(sizes)[-2] <= 2000 + 2000
    assert parts.where("part != shard_task").isEmpty()
    assert parts.groupBy("shard").agg(F.countDistinct("part").alias("n")).where("n > 1").isEmpty()


def test_sharding_an_empty_table(spark):
    assert sharding.assign_shards(spark.range(0), ["id"], F.lit(1), 10).count() == 0


def test_fingerprints_ignore_order_and_follow_insertions(spark):
    a, b, c = (prose(i, 10) for i in range(3))
    rows = spark.createDataFrame([(f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{b}", c)], "x string, y string, part string, rest string")
    x, y, part, rest = (fingerprints.fingerprint(n) for n in rows.columns)
    row = rows.select(x == y, fingerprints.combined(part, rest) == x, fingerprints.without(x, rest) == part, part == x).first()
    assert tuple(row) == (True, True, True, False)
    near = rows.select(fingerprints.likeness(x, part), fingerprints.likeness(part, rest), fingerprints.likeness(x, y)).first()
    assert near[0] > 0.6 and near[1] < 0.4 and near[2] == 1


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "http://c\r\nX: y", None), (4, "u", ""), (5, "u", "é" * 9000), (5, "u", "other")]
    folder = f"file://{tmp_path}/archive"
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(frame, folder, file_bytes=100, shard_bytes=5000)
    assert manifest.agg(F.sum("records")).first()[0] == len(pages) and manifest.count() > 2
    rows = warc.read_archives(spark, folder).collect()
    found = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert [f[:3] for f in found] == [
        (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None), (5, "response", None)
    ]
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert {r.payload_digest for r in rows if r.page_id < 3} == {digest}


def test_benchmark_items_are_found_with_other_values(spark):
    question = "A train leaves Lyon with 120 people and after 3 hours there are 120 people still waiting for it at the station."
    changed = question.replace("120", "450").replace("Lyon", "Turin").replace("3", "7")
    mixed = question.replace("120", "450", 1)
    texts = [question, f"{prose(1)}. {changed} {prose(2)}", f"{prose(3)}. {mixed}", prose(4), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in templates.benchmark_matches(docs, items).collect()}
    assert found == {(0, 9, True), (1, 9, False)}
    assert {r.doc_id for r in templates.without_benchmark(docs, items).collect()} == {2, 3, 4}


def test_components_match_brute_force(spark):
    pick, rows = random.Random(3), []
    for group in range(12):
        words = prose(group, pick.choice([3, 5, 12, 80, 200])).split()
        for _ in range(pick.randint(1, 12)):
            copy = list(words)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = prose(pick.random(), 1)
            rows.append(" ".join(copy))
    passage = prose(99, 100)
    rows += [f"{passage} {prose(100 + i, 4 + i)}" for i in range(24)]  # from similar texts to mere bearers of one passage
    rows += [None, "", " \n", rows[0].upper()]
    sets = [set(shingle_join.shingles(t or "").tolist()) for t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(docs).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_the_language_model_is_a_distribution_and_learns(spark):
    np = language_model.np
    grams, _ = language_model.text_grams([b"abracadabra", b"", b"abrasive"], 3)
    counts = Counter(grams.view("int64").tolist())
    contexts = [int.from_bytes(context) << 8 for context in (b"rab", b"zzz", b"\0\0a")]
    for context in contexts:
        counts.update({context | byte: 0 for byte in range(256)})
    items, n = np.array(sorted(counts)), np.array([counts[i] for i in sorted(counts)])
    trees = [language_model.ContextTree(items, n, 3, decision) for decision in range(8)]
    short = language_model.short_estimates(sum(tree.sums() for tree in trees))
    chance = dict(zip(items.tolist(), np.prod([tree.chances(short) for tree in trees], axis=0).tolist(), strict=True))
    for context in contexts:
        assert sum(chance[context | byte] for byte in range(256)) == pytest.approx(1)
    assert chance[contexts[0] | ord("r")] > 0.1 > chance[contexts[1] | ord("q")]
    rows = [(i, prose(i), "web") for i in range(30)] + [(30, None, "web"), (31, "%$# " * 60, "web")]
    scores = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") < 20).collect()
    by_id = {r.doc_id: r for r in scores}
    assert len(by_id) == 32 and by_id[30].n_tokens == 1
    assert by_id[25].score / len(rows[25][1]) > by_id[31].score / len(rows[31][1])


def test_scores_do_not_depend_on_how_many_strings_are_shared(spark, monkeypatch):
    rows = spark.createDataFrame([(i, prose(i), "web") for i in range(12)] + [(12, None, "web"), (13, "%$# " * 60, "web")], DOCS)

    def scores():
        return {r.doc_id: tuple(r) for r in language_model.score_texts(rows, F.col("doc_id") < 9).collect()}

    whole = scores()
    monkeypatch.setattr(language_model, "MAX_GRAMS", 50)
    monkeypatch.setattr(language_model, "MAX_WORDS", 5)
    joined = scores()
    assert len(joined) == 14
    assert all(joined[i] == pytest.approx(whole[i], rel=1e-5) for i in whole)


def test_the_language_model_uses_six_bytes_of_context(spark):
    rows = [(i, "pabcdex " * 40 + "qabcdey " * 40, "web") for i in range(4)] + [(4, "pabcdex", "web"), (5, "pabcdey", "web")]
    by_id = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") < 4).collect()}
    assert by_id[4] > by_id[5] + 1


def test_random_tokens_of_one_class_are_found(spark):
    pick = random.Random(5)
    alphabets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    keys = ["".join(pick.choice(letters) for _ in range(100)) for letters in alphabets for _ in range(5)]  # made-up keys
    plain = [prose(i, 60).replace(" ", "")[:100] for i in range(5)] + [(letters * 10)[:100] for letters in alphabets] + ["10" * 50, "a" * 100]
    rows = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + plain)], "doc_id long, text string")
    _, by_randomness = secret_scan.secret_spans("text", secret_scan.discovery_limits(rows))
    found = rows.select("doc_id", by_randomness.alias("spans")).where(F.size("spans") > 0)
    assert {r.doc_id for r in found.collect()} == set(range(len(keys)))


def test_benchmark_items_are_found_with_other_names_at_sentence_starts(spark):
    question = "Tom has 5 apples. Tom gives 2 apples to Ann. Tom buys 3 more apples at the market. How many apples does Tom have now?"
    texts = [question, question.replace("Tom", "Max").replace("Ann", "Eva"), question.replace("Tom", "Max", 2).replace("Tom", "Leo")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert {(r.doc_id, r.share, r.verbatim) for r in templates.benchmark_matches(docs, items).collect()} == {(0, 1.0, True), (1, 1.0, False)}


def test_benchmark_items_are_found_in_other_cases(spark):
    question = "The night train from Lyon to Paris leaves at 9 with Marie on board. When does she reach Nice if the trip takes 7 hours?"
    docs = spark.createDataFrame([(0, question.lower()), (1, question.upper()), (2, question.title())], "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert {(r.doc_id, r.share, r.verbatim) for r in templates.benchmark_matches(docs, items).collect()} == {(i, 1.0, True) for i in range(3)}


def test_rows_of_numbers_match_by_their_values(spark):
    def row(seed, size=40):
        return " ".join(str(random.Random(seed + i).randrange(10**6)) for i in range(size))

    question = "Find the mean and the median of these measured values: {} and say which of both is the larger one."
    texts = [question.format(row(1)), question.format(row(900)), row(5000, 20_000), f"{row(7000, 300)} {row(300)} {row(8000, 300)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(8, question.format(row(1))), (9, row(300)), (10, "7")], "item_id long, text string")
    found = {tuple(r) for r in templates.benchmark_matches(docs, items).select("doc_id", "item_id", "verbatim").collect()}
    assert found == {(0, 8, True), (1, 8, False), (3, 9, True)}


@pytest.mark.parametrize("max_bytes", [4000, 1 << 30])
def test_shards_hold_the_whole_documents(spark, tmp_path, monkeypatch, max_bytes):
    rows = [(i, prose(i, 20) if i % 9 else None, "web") for i in range(200)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(sharding, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    listed = sharding.document_shards(spark, str(tmp_path), max_bytes).collect()
    assert sorted((r.doc_id, r.text_bytes) for r in listed) == [(i, len(t or "")) for i, t, _ in rows]
    assert all(r.shard_bytes <= max_bytes for r in listed) and (len({r.shard for r in listed}) > 1) == (max_bytes == 4000)
    stored = spark.read.parquet(f"{tmp_path}/document_shards").select("doc_id", "text", "source").collect()
    assert sorted(map(tuple, stored)) == rows


def test_an_edit_changes_little_of_a_text_without_punctuation(spark):
    pick = random.Random(8)
    words = ["".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(4000)]  # made-up words
    texts = [" ".join(words), "same " * 3000, "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(6000))]
    rows = spark.createDataFrame([(t, "new " + t[: len(t) * 3 // 4] + prose(1, 300)) for t in texts], "x string, y string")
    near = rows.select(fingerprints.likeness(fingerprints.fingerprint("x"), fingerprints.fingerprint("y"))).collect()
    assert all(r[0] > 0.5 for r in near)


def test_columns_with_the_names_of_added_ones_survive(spark):
    rows = spark.createDataFrame(
        [(i, prose(i), "kept", "old", "kept") for i in range(40)], "doc_id long, text string, cell_0 string, Shard string, found_secrets string"
    )
    placed = sharding.assign_shards(rows, ["doc_id"], F.length("text"), 2000)
    assert placed.columns == ["doc_id", "text", "cell_0", "found_secrets", "shard", "shard_bytes", "shard_rows", "shard_task"]
    assert placed.where("cell_0 = 'kept' and shard_bytes <= 2000").count() == 40
    marked = secret_scan.with_secrets(rows, {}, names=("a", "b"))
    assert marked.columns == [*rows.columns, "a", "b"] and marked.where("found_secrets = 'kept'").count() == 40


def test_archives_are_read_back_by_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.b/{i}", prose(i, 400)) for i in range(60)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    warc.write_archives(pages, folder, file_bytes=1000, shard_bytes=20_000)
    back = warc.read_archives(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    assert len(back) == 60 and len({r.task for r in back}) > 4
