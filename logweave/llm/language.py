"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters. A
multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule, whose elastic-net penalty keeps most weights at
zero, and a temperature fitted on rows kept out of the training turns its
outputs into probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import release_memory, releasing
from logweave.llm.words import text_slices

BUCKETS = 1 << 16
#: About so many texts of each language are used to fit the weights.
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            small = c.lower()
            table[i] = ord(small) if len(small) == 1 else i
    return table


def text_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, n-gram buckets, offsets, has a letter) for runs of texts.

    Everything between two words counts as one kind of character. A text of
    n characters has 3 * n n-grams; the last ones are filled up with that kind.
    """
    table = letter_table()
    for first, data, offsets in text_slices(texts):
        starts = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))[offsets]
        chars = table[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        letters = np.append(0, np.cumsum(chars > 0))[starts]
        one = chars * np.uint32(0x9E3779B1)
        after = np.append(chars[1:], np.uint32(0))
        after[starts[1:][starts[1:] > 0] - 1] = 0
        two = one + after * np.uint32(0x85EBCA77)
        third = np.append(after[1:], np.uint32(0))
        third[starts[1:][starts[1:] > 0] - 1] = 0
        three = two + third * np.uint32(0xC2B2AE3D)
        grams = np.stack([one, two ^ np.uint32(0x27D4EB2F), three ^ np.uint32(0x165667B1)], axis=1)
        grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
        yield first, grams.ravel(), starts * 3, np.diff(letters) > 0


@dataclass
class LanguageModel:
    """Weights per bucket and language, with the IDF factors and the temperature worked in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the language or -1 for unknown, its probability)."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.languages:
            return best, score
        for first, grams, offsets, known in text_ngrams(texts):
            at = np.flatnonzero(known)
            if not len(at):
                continue
            # An end mark before a text without letters keeps its n-grams out of the sum before it.
            cuts = np.minimum(np.stack([offsets[at], offsets[at + 1]], axis=1).ravel(), len(grams))
            sums = np.stack([np.add.reduceat(np.append(w[grams], 0), cuts)[::2] for w in self.weights], axis=1)
            outputs = sums / np.diff(offsets)[at, None] + self.bias
            odds = np.exp(outputs - outputs.max(axis=1, keepdims=True))
            best[first + at] = odds.argmax(axis=1)
            score[first + at] = 1 / odds.sum(axis=1)
        return best, score


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, over all documents, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(BUCKETS, np.int64), 0
        seen = np.zeros(BUCKETS, bool)
        for batch in batches:
            for _, grams, offsets, _ in text_ngrams(batch.column(0)):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    seen[grams[a:b]] = True
                    total += seen
                    seen[:] = False
                docs += len(offsets) - 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(total[held], docs))], ["bucket", "docs"])

    found = docs.mapInArrow(releasing(count), "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(BUCKETS + 1)  # the last one, also -1, has the number of documents
    out[found["bucket"].to_numpy()] = found["docs"].to_numpy()
    return out[:-1], int(out[-1])


def sample_vectors(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, buckets, shares of the text's n-grams) of the sampled texts."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for _, grams, offsets, _ in text_ngrams(batch.column("text")):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    held, times = np.unique(grams[a:b], return_counts=True)
                    buckets.append(held.astype(np.int32))
                    shares.append((times / max(1, b - a)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                ["lang", "buckets", "shares"])

    found = docs.select("doc_id", "lang", "text").mapInArrow(releasing(vectors), "lang string, buckets array<int>, shares array<float>").toArrow()
    return [(lang.as_py(), b.values.to_numpy(), v.values.to_numpy()) for lang, b, v in zip(*found.columns)]


def train(vectors: list[tuple[int, np.ndarray, np.ndarray]], languages: int, rounds: int = 4, rate: float = 0.5,
          l1: float = 0.002, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader over the (language, buckets, values) vectors; the last bucket is the bias."""
    z, n = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        part = z[at]
        return np.where(np.abs(part) <= l1, 0.0, (np.sign(part) * l1 - part) / ((1 + np.sqrt(n[at])) / rate + l2))

    random = np.random.default_rng(3)
    for _ in range(rounds):
        for i in random.permutation(len(vectors)):
            language, buckets, values = vectors[i]
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            outputs = x @ w
            p = np.exp(outputs - outputs.max())
            p /= p.sum()
            p[language] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def temperature(outputs: np.ndarray, language: np.ndarray) -> float:
    """The divisor of the outputs at which held-back labels are likeliest."""
    def loss(t: float) -> float:
        o = outputs / t
        o = o - o.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(o).sum(axis=1)) - o[np.arange(len(o)), language]))

    return min(np.geomspace(0.05, 20, 121), key=loss) if len(outputs) else 1.0


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from the texts with a language; IDF covers all of them, weights about ``sample`` a language.

    Texts are sampled by a hash of their id, so reruns agree. Without any
    labelled text the model knows no language.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    docs = docs.where("lang is not null and text is not null")
    count = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(count)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    frequency, total = document_frequencies(docs.select("text"))
    idf = (np.log((1 + total) / (1 + frequency)) + 1)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / count[k]))]), F.col("lang"))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # Shares are scaled to the size that the update rule's learning rate suits.
    vectors = [(languages.index(k), b, 100 * v * idf[b]) for k, b, v in sample_vectors(drawn) if len(b)]
    held, used = vectors[::5], [v for i, v in enumerate(vectors) if i % 5]
    weights, bias = train(used or held, len(languages))
    outputs = np.array([v @ weights[b] + bias for _, b, v in held]).reshape(-1, len(languages))
    t = temperature(outputs, np.array([k for k, _, _ in held], np.int64))
    return LanguageModel(languages, np.ascontiguousarray((100 * idf[:, None] * weights / t).T, np.float32), bias / t)


def detect_language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct (lang, score): the likeliest known language and its probability.

    Null texts and texts without a letter get "und" with score 0.
    ``docs`` only names the session that the model is sent to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(returnType="struct<lang: string, score: double>")
    def detect(texts: pa.Array) -> pa.Array:
        best, score = shared.value.predict(texts)
        release_memory()
        names = pa.array([*shared.value.languages, UNKNOWN])
        return pa.StructArray.from_arrays([names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(score)], ["lang", "score"])

    return detect(text)
