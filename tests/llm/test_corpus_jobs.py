"""The corpus jobs over a folder of made-up tables, against plain versions of what they return."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from logweave.llm import corpus_jobs

# Made-up fragments of addresses, numbers and credentials, whole and broken.
FRAGMENTS = ["a.b+c@", "mail@x", ".example", ".test", "@", "10.1", ".2.3", ".256", ".9", "4111 1111", "-1111-1111", "4111111111111111", " ", " ",
             "+49", " (30) ", "12-34", "5", "token", "Secret", "api_key", '"', "' : ", "=", ": ", "abcd1234", "x/y+z==", "AKIA", "ABCDEFGH2345", "0123abcd" * 3,
             "ffff0000", "é", "\n", "G", "password"]


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """Made-up tables with null, empty, long and repeated texts, tied ids, and columns named like results."""
    draw, root = random.Random(3), str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", " \n", "A", "a b", prose(2, 9000), prose(1, 80), prose(1, 80)]
    texts += ["".join(draw.choice(FRAGMENTS) for _ in range(draw.randrange(40))) for _ in range(400)]
    texts += [prose(100 + i, 30 + i) for i in range(60)] + [prose(7, 12) + "! " + prose(2, 9000).upper()[:400]]
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "x", "y", "z")[i % 4], "clash", -1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found string, size int").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, len(texts), 2)] + [(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [("b2", prose(2, 9000)[1000:1600]), ("b10", "A"), ("none", None), ("blank", "?!"), ("b3", prose(7, 12)), ("b2", prose(1, 80)), (None, "a b")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, {i: t or "" for i, t in enumerate(texts)}, items


def digest(spans, order):
    return hashlib.sha256(",".join("%s:%d:%d" % s for s in sorted(spans, key=order)).encode()).hexdigest()


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal_data(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15)}
    return [(k, *m.span()) for k, (rule, fits) in rules.items() for m in re.finditer(rule, text) if fits(m)]


def plain_secrets(text):
    name = "(" + "|".join("".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in n)
                          for n in ("password", "passwd", "secret", "token", "api_?key")) + ")"
    rules = {"assign": (name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    return [(k, *m.span()) for k, (rule, fits) in rules.items() for m in re.finditer(rule, text) if fits(m)]


@pytest.mark.parametrize("job,plain,kinds,by_kind", [
    (corpus_jobs.found_personal_data, plain_personal_data, ["email", "ip", "card", "phone"], True),
    (corpus_jobs.found_secrets, plain_secrets, ["assign", "access", "hex"], False)])
def test_pattern_spans(spark, folder, job, plain, kinds, by_kind):
    root, texts, _ = folder
    order = (lambda s: (kinds.index(s[0]), s[1])) if by_kind else (lambda s: (s[1], kinds.index(s[0])))
    seen, rows = Counter(), job(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        spans = plain(texts[r.doc_id])
        assert r.base_sha256 == digest(spans, order), texts[r.doc_id]
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert {"%s:%d:%d" % s for s in spans} <= set(r.spans.split(","))
        seen.update(s[0] for s in spans)
    assert set(seen) == set(kinds)


def test_benchmark_overlap(spark, folder):
    root, texts, items = folder
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(str(name) if name else "null")
    for r in corpus_jobs.benchmark_overlap(spark, root).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if (w := tuple(own[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_shards_and_mix(spark, folder):
    root, texts, _ = folder
    slots = defaultdict(list)
    for r in corpus_jobs.balanced_shards(spark, root).collect():
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())

    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    rows = corpus_jobs.mixed_sources(spark, root).collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    total = {s: sum(r.size for r in rows if r.source == s) for s in sources}
    weight, target = dict(zip(sources, (5, 2, 1, 5))), {}
    while len(target) < len(sources):  # share again what lies above three times a source
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(w for o, w in weight.items() if o not in target) for s in sources if s not in target}
        target |= {s: 3 * total[s] for s in share if share[s] > 3 * total[s]} or share
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == total[r.source] and r.taken in [k * r.size for k in range(4)]
        assert r.target == pytest.approx(target[r.source])
    for s in sources:
        assert abs(sum(r.taken for r in rows if r.source == s) - target[s]) <= max(r.size for r in rows if r.source == s) / 2


def test_learnt_jobs_score_every_text(spark, folder):
    root, texts, _ = folder
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n
    quality = corpus_jobs.document_quality(spark, root).collect()
    assert sorted(r.doc_id for r in quality) == sorted(texts)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality)
    languages = corpus_jobs.document_languages(spark, root).collect()
    assert sorted(r.doc_id for r in languages) == sorted(texts)
    for r in languages:
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id])), texts[r.doc_id]


def test_page_rules(spark, tmp_path):
    urls = ["http://example.org/es/a", "https://A.Example.ORG/en/10?x", "http://example.org/en/2", "http://x.org", "http://com/de/", "http://a.com/de/1#f",
            "http://a.com/fr/de/", "http://notcom/de/", None, "", "no address", "ftp://a.net/de/", "http://a.com/de/1#f"]
    spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string").write.parquet(f"{tmp_path}/pages.parquet")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    rows = corpus_jobs.judged_pages(spark, str(tmp_path)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fitting = [x for x in rules if ("." + host).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fitting, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best[0] + best[1])
        assert r.verdict == (best[2] if best else "allow")
