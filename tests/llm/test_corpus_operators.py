"""Corpus operators against plain versions of what they compute."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import exact_dedup, near_duplicates, personal_data, secrets, sharding, url_filter
from logweave.llm.components import connected_components
from logweave.llm.decontamination import benchmark_passages, without_spans
from logweave.llm.language import detect_language, fit_languages
from logweave.llm.mixing import mix_sources
from logweave.llm.quality import fit_quality, quality_score
from logweave.llm.words import ALNUM, NOT_SPACE, split_words


@pytest.mark.parametrize("block", [3, 64, 4096])
def test_exact_duplicates(documents, block):
    got = exact_dedup.exact_duplicates(documents, block_chars=block).collect()
    texts = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in documents.collect()]
    groups = defaultdict(list)
    for i, t in texts:
        groups[t].append(i)
    want = Counter((i, min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


@pytest.mark.parametrize("most", [1, 7, 50])
@pytest.mark.parametrize("kind", [NOT_SPACE, ALNUM])
def test_long_texts_have_the_same_words_in_parts(prose, most, kind):
    texts = ["", prose(3, 40), "joined", "x" * 120, " - ", "\u00e9t\u00e9 " * 9, "", prose(4, 9)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    whole, parts = split_words(data, offsets, kind, len(data)), split_words(data, offsets, kind, most)
    for x, y in zip(vars(whole).values(), vars(parts).values()):
        assert x.tolist() == y.tolist()


def brute_components(rows, size, percent):
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {(i, len(sets[i]), part[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, documents, prose, size, percent):
    base, rows = prose(9, 120).split(), []
    for i in range(60):  # a chain: each text changes one more word
        base[(i * 7) % 120] = f"w{i}"
        rows.append((100 + i, " ".join(base)))
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = near_duplicates.near_duplicates(docs, size=size, percent=percent).collect()
    assert {tuple(r) for r in got} == brute_components(docs.collect(), size, percent)


@pytest.mark.parametrize("size,percent,worth", [(4, 85, 4), (4, 80, 0), (1, 50, 0)])
def test_near_duplicates_among_few_distinct_ngrams(spark, monkeypatch, size, percent, worth):
    monkeypatch.setattr(near_duplicates, "WORTH_DIVIDING", worth)
    draw, texts = random.Random(size), ["a", "a b", "a b c", "b"]
    for _ in range(110):
        words = draw.choices("abc" if size > 1 else "abcdefgh", k=draw.randint(1, 45) if size > 1 else draw.randint(1, 5))
        texts += [" ".join(words), " ".join(words + ["a"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, size=size, percent=percent).collect()
    assert {tuple(r) for r in got} == brute_components(docs.collect(), size, percent)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(90, 80), (90, 90), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(71)}, 80: 80, 90: 80}


@pytest.mark.parametrize("together", [1000, 7, 1])
def test_benchmark_passages(spark, documents, prose, together):
    passage = " ".join(prose(2, 9000).split()[4000:4025])
    items = spark.createDataFrame([("i1", passage), ("i2", "Bb-b?"), ("i3", None), ("i4", "A")], "item_id string, text string")
    rows = benchmark_passages(documents, items, together=together).select(
        "doc.doc_id", "hits.*", without_spans(F.col("doc.text"), F.col("hits.spans")).alias("rest")).collect()
    assert len(rows) == documents.count()
    got = {r.doc_id: (r.n_hit, r.items) for r in rows if r.n_hit}
    assert got == {3: (1, ["i4"]), 4: (1, ["i4"]), 8: (25, ["i1"])}
    assert {r.doc_id: r.rest for r in rows}[4] == " b"
    assert len({r.doc_id: r.rest for r in rows}[8].split()) == 9000 - 25
    none = benchmark_passages(documents, items.limit(0)).select("hits.*").collect()
    assert len(none) == len(rows) and not any(r.n_hit or r.items or r.spans for r in none)


def test_shards_are_even_and_gapless(documents, spark, prose):
    texts = [(i, prose(i % 150, 5 + i % 40)) for i in range(900)] + [(1000 + i, "same words") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = sharding.shard_documents(docs, 6).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 6 and max(size.values()) <= 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(documents, 3).count() == documents.count()


def test_few_shards_of_a_given_capacity(spark, prose):
    docs = spark.createDataFrame([(i, prose(i % 300, 5 + i % 90)) for i in range(900)] + [(1000, prose(1, 3000))], "doc_id long, text string")
    size = Counter()
    for r in sharding.shard_documents(docs, capacity=12_000).collect():
        size[r.shard] += r.size
    # One document is larger than a shard by itself.
    assert sorted(s > 12_000 for s in size.values()) == [False] * (len(size) - 1) + [True]
    assert len(size) <= 2 + (sum(size.values()) - max(size.values())) / 12_000 * 1.02


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_mix_reaches_its_targets(spark, prose):
    docs = spark.createDataFrame([(i, prose(i, 20), ("a", "b", None)[min(2, i % 10)]) for i in range(1000)],
                                 "doc_id long, text string, source string")
    rows = mix_sources(docs, weights=(5, 2, 1)).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert target == {"a": 6000, "b": 6000, None: pytest.approx(8000)}
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert sorted(rows, key=str) == sorted(mix_sources(docs, weights=(5, 2, 1)).collect(), key=str)


def test_mix_draws_long_documents_more_often(spark, prose):
    rows = [(i, prose(i, 40 if i % 2 else 10), "a") for i in range(800)] + [(1000 + i, prose(i, 40), "b") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = Counter(r.size for r in mix_sources(docs, weights=(1, 1)).where("source = 'a' and copies = 1").collect())
    # 12,000 of 20,000 words at four times the probability: 282 long and 71 short ones on average.
    assert abs(drawn[40] - 282) < 20 and abs(drawn[10] - 71) < 30


def test_aliases_share_decisions_and_allow_wins(spark):
    pages = spark.createDataFrame([
        (1, "http://mirror.test/a", '<link rel="canonical" href="https://bad.test/x/1">'), (2, "http://mirror.test/b", None),
        (3, "http://c.test/#top", '<meta http-equiv="refresh" content="0; url=/ok">'), (4, "http://c.test/ok?q=1", None), (5, None, None),
        (6, "HTTP://Sub.BAD.test/x/2?utm_source=a", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test", "/x/", "block"), ("c.test", "/ok", "allow"), ("c.test", "/", "block")],
                                  "host string, path string, decision string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {1: (None, "block"), 2: (None, "allow"), 3: ("c.test/", "block"), 4: ("c.test/ok", "allow"), 5: (None, "allow"),
                   6: ("bad.test/x/", "block")}


def test_relative_links_and_letter_case_reach_aliases(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = spark.createDataFrame([
        (1, "http://a.test/bad/home.html", None), (2, "http://b.test/bad/x?id=3", None), (3, "http://Mirror.test/a", None),
        (4, "http://a.test/go", refresh.format("bad/home.html")), (5, "http://a.test/in/deep/page", '<link rel=canonical href="../../bad/./home.html">'),
        (6, "http://b.test/bad/x", refresh.format("?id=3")), (7, "http://mirror.test/a", '<link rel="canonical" href="HTTP://B.test/bad/x?id=3">'),
        (8, "http://c.test", refresh.format("home.html")), (9, "http://c.test/home.html", refresh.format("//A.test/bad/home.html")),
        (10, "http://d.test/", refresh.format("mailto:a")), (11, "http://d.test/mailto:a", refresh.format("/bad?u=http://a.test/bad/home.html"))],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("a.test", "/bad/home", "block"), ("b.test", "/bad/x", "block")], "host string, path string, decision string")
    got = {r.page_id for r in url_filter.filter_urls(pages, rules).where("verdict = 'block'").collect()}
    assert got == set(range(1, 10))


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    text = "a@b.c@d.e, 300.1.1.1, 1.2.3.4, 4111 1111-1111 1111, +49 (30) 12-34-56"
    assert [(k, text[a:b]) for k, a, b in personal_data.patterns(text)] == [
        ("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 12-34-56")]


def test_numbers_are_found_again_in_another_form(spark):
    # Made-up numbers.
    texts = ["Call +49 30 1234 5678 today, or dial 030 1234 5678, please.", "(017) 555-7713 is the same as +1 17 555-7713",
             "card 4111 1111 1111 1111, then 4111.1111.1111.1111", "+49 30 1234 5678 in 2019 100 200 and 1234 5679"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.fit_personal_data(docs), docs).alias("f")).collect()
    assert {r.doc_id: [(x.kind, texts[r.doc_id][x.start:x.end]) for x in r.f if not x.base] for r in found} == {
        0: [("phone", "030 1234 5678")], 1: [("phone", "(017) 555-7713")], 2: [("card", "4111.1111.1111.1111")], 3: []}


def test_secrets_and_random_strings(spark, documents):
    # Made-up credentials.
    key = "x7Gq9ZpLw2Kd81VnQ4Tb0RmE"
    docs = spark.createDataFrame([(1, f"Password = 'abcd1234' and {key}"), (2, None), (3, "token=short")], "doc_id long, text string")
    found = docs.select("doc_id", secrets.secrets(F.col("text"), secrets.fit_secrets(documents), docs).alias("f")).collect()
    assert {r.doc_id: [x.kind for x in r.f] for r in found} == {1: ["assign", "random"], 2: [], 3: []}


def test_language_and_quality_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.col("doc_id") % 5 == 0
    language = fit_languages(docs.where(~held))
    quality = fit_quality(docs, labels.where(~held))
    rows = docs.where(held).join(labels, "doc_id", "left").select(
        "lang", "quality", detect_language(F.col("text"), language, docs)["lang"].alias("found"),
        (quality_score(F.col("text"), quality, docs) >= 0.3).cast("int").alias("good")).toPandas()
    known = rows[rows.quality.notna()]
    assert (rows.lang == rows.found).mean() > 0.95 and (known.quality == known.good).mean() > 0.95


def test_pipeline_stages_take_odd_and_empty_tables(spark, documents, tmp_path):
    spark.createDataFrame([("i", "made up words " * 5)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (documents, documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            assert name == "sharding" or out.columns == docs.columns
            assert out.count() <= 3 * docs.count()


def test_pipeline_stages_judge_rows_and_not_ids(spark, prose, tmp_path):
    one, two, three, four = (prose(seed, 60) for seed in (21, 22, 23, 24))
    rows = [(7, one), (7, one), (3, two), (9, two), (9, three), (None, four), (None, four), (None, one)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path))
    want = Counter([(7, one), (3, two), (9, three), (None, four)])
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == want
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.mixed(spark, kept, str(tmp_path)).collect()) == want
