"""Whitening, clustering and packing against plain versions of what they compute."""

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import corpus_jobs
from logweave.llm.clustering import cluster_vectors
from logweave.llm.packing import best_fit, pack_sequences
from logweave.llm.tokens import token_pieces
from logweave.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, centroid int"


def made_up_vectors(size, many=300):
    """Made-up vectors with copies, repeated and null ids, nulls, non-finite entries and another length."""
    draw = random.Random(size)
    rows = [(i, [draw.gauss(0.1 * (i % 4), 0.05 + 0.03 * d) for d in range(size)], "clash", 1) for i in range(many)]
    rows += [(many + i, rows[5][1], "clash", 1) for i in range(60)] + [rows[7], (None, rows[8][1], "clash", 1)]
    wrong = [None, [None] + [0.0] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1), [0.5], []]
    return rows + [(900 + i, v, "clash", 1) for i, v in enumerate(wrong)], rows


def test_whitening(spark):
    table, kept = made_up_vectors(6)
    got = whiten(spark.createDataFrame(table, SCHEMA), components=3).collect()
    whole = lambda v: tuple(math.floor(256 * float(np.float32(c))) for c in v)
    fit = sorted({whole(r[1]) for r in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    x = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(x.T @ x / n)
    assert len(got) == 3 * len(kept) and {r.n for r in got} == {n}
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9
    by_id = {r[0]: whole(r[1]) for r in kept}
    for c in (1, 2, 3):
        rows = [r for r in got if r.component == c]
        want = np.array([np.array(by_id[r.vec_id]) - np.array(sums) / n for r in rows]) @ vectors[:, -c] / math.sqrt(values[-c])
        found = np.array([r.whitened for r in rows])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-9
        assert all(r.explained == pytest.approx(values[-c] / values.sum()) for r in rows)
        assert all(r.deviation == sum((n * a - s) ** 2 for a, s in zip(by_id[r.vec_id], sums)) for r in rows)


def test_whitening_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whiten(flat).count() == whiten(flat.limit(0)).count() == 0
    assert {r.component for r in whiten(line).collect()} == {1}


def test_rotated_cholesky_factor_gives_small_eigenvalues(spark):
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(7, 7)))[0]
    want = np.array([1e6, 1e3, 1e3, 1.0, 1e-2, 1e-5, 0.0])
    f = pivoted_cholesky(basis * want @ basis.T)
    assert f.shape[1] in (6, 7)
    found = np.sort((orthogonal_columns(f) ** 2).sum(0))[::-1][:6]
    assert np.allclose(found, want[:6], rtol=1e-4)


def plain_clusters(rows, clusters, rounds, size):
    kept = [(i, [math.floor(1024 * float(np.float32(c))) for c in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    draw = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=draw)[:clusters]]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for turn in range(rounds + 1):
        found = [(i, *min((far(v, c), k) for k, c in enumerate(centroids)), v) for i, v in kept]
        if turn < rounds:
            for k in range(len(centroids)):
                members = [v for *_, c, v in found if c == k]
                if members:
                    centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, k, d, tuple(centroids[k])) for i, d, k, _ in found]


@pytest.mark.parametrize("clusters,many", [(5, 300), (8, 3)])
def test_clusters_equal_a_plain_walk(spark, clusters, many):
    table, _ = made_up_vectors(4, max(many, 9))
    table = table if many > 8 else table[:3]
    got = cluster_vectors(spark.createDataFrame(table, SCHEMA), clusters=clusters, rounds=6, size=4).collect()
    want = plain_clusters(table, clusters, 6, 4)
    assert sorted((str(r.vec_id), r.cluster, r.distance, tuple(r.centroid)) for r in got) == sorted((str(i), *rest) for i, *rest in want)
    total = defaultdict(int)
    for _, k, d, _ in want:
        total[k] += d
    assert all((r.cluster_inertia, r.inertia) == (total[r.cluster], sum(total.values())) for r in got)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


ODD_TEXT = ["a", "b ", "  ", " ", "\n", "\t", " ", " ", "　", "é", "ß ", "世", "界 ", "😀", "'s", "1", "2 ", "!", "\x0b", "\x85", "× ", "Ж", "\x1c", "\x00"]


@pytest.fixture(scope="module")
def texts(prose):
    """Made-up texts of all kinds of white space, letters and lengths."""
    draw = random.Random(1)
    odd = ["".join(draw.choice(ODD_TEXT) for _ in range(draw.randrange(30))) for _ in range(2000)]
    return odd + [None, "", "<|endoftext|>", " " * 50_000, "ab" * 50_000, prose(1, 3000), prose(1, 3000)]


def test_pieces_hold_the_ids_of_whole_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, -1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids int, piece string")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    got = defaultdict(list)
    for r in token_pieces(docs, most=500).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) and r.start == len(sum(got[r.doc_id], [])) and r.piece == len(got[r.doc_id])
        got[r.doc_id].append(ids)
    for i, text in enumerate(texts):
        assert sum(got[i], []) == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(ids) == 500 for ids in got[i][1:]) and len(got[i][0]) <= 500


@pytest.mark.parametrize("group_items", [20, 1 << 18])
def test_sequences_are_full_and_gapless(spark, group_items):
    draw = random.Random(2)
    sizes = [draw.choice([1, 3, 40, 90, 100]) if draw.random() < 0.5 else draw.randrange(1, 101) for _ in range(1500)]
    items = spark.createDataFrame([(i, s, "clash") for i, s in enumerate(sizes)], "item long, length int, offset string")
    rows = pack_sequences(items, capacity=100, group_items=group_items).collect()
    assert sorted(r.item for r in rows) == list(range(1500))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, sizes[r.item]))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 100
    together = best_fit(np.array(sorted(sizes, reverse=True)), 100)[0].max() + 1
    assert len(sequences) == together if group_items > 1500 else len(sequences) <= 1.05 * together
    assert pack_sequences(items.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(items, capacity=99)


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, rooms = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert (bins.tolist(), offsets.tolist(), rooms.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], [0, 0])


def test_jobs_over_tables(spark, texts, tmp_path):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and max(r.offset + r.length for r in rows) <= 2048
    made_up, _ = made_up_vectors(64, 40)
    spark.createDataFrame(made_up, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    for r in corpus_jobs.clustered_embeddings(spark, str(tmp_path)).collect():
        assert len(r.centroid_sha256) == 64
    assert corpus_jobs.whitened_embeddings(spark, str(tmp_path)).where(F.col("identity_error") > 1e-4).count() == 0
