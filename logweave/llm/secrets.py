"""Secrets in texts: passwords, tokens and keys.

Fixed patterns find assignments, access keys and long hexadecimal strings.
For other strings two character Markov models are compared, one of random
strings and one of ordinary identifiers and words. A string is added when its
characters follow each other clearly more as in random ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.vectors import summed
from logweave.llm.words import text_slices

KINDS = ("assign", "access", "hex", "random")
#: Shorter strings are not judged by the models.
SHORTEST = 20
#: Least mean log-likelihood ratio of a character.
LEAST = 0.5

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
STRING = re.compile(r"[A-Za-z0-9+/_=-]+")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODE = np.full(256, -1)
CODE[list(ALPHABET.encode())] = np.arange(len(ALPHABET))
#: Alphabets of usual keys: hexadecimal, capitals with digits, base 62 and base 64.
KEY_ALPHABETS = (ALPHABET[52:62] + "abcdef", ALPHABET[:26] + ALPHABET[52:62], ALPHABET[:62], ALPHABET[:64])

Span = tuple[str, int, int]


def patterns(text: str) -> list[Span]:
    """What the fixed patterns find, by start and kind."""
    found = []
    small = text.lower() if ":" in text or "=" in text else ""
    if any(name in small for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def pair_counts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How often each character follows each other one between neighbouring ``edges`` of the bytes."""
    codes = CODE[data]
    inner = (codes[:-1] >= 0) & (codes[1:] >= 0)
    inner[edges[(edges > 0) & (edges < len(data))] - 1] = False
    pairs = codes[:-1][inner] * len(ALPHABET) + codes[1:][inner]
    return np.bincount(pairs, minlength=len(ALPHABET) ** 2)


def pairs_of(strings: list[str]) -> np.ndarray:
    """``pair_counts`` of separate strings."""
    return pair_counts(np.frombuffer("\n".join(strings).encode(), np.uint8), np.zeros(0, np.int64))


def log_transitions(pairs: np.ndarray) -> np.ndarray:
    return np.log((pairs + 0.5) / (pairs + 0.5).sum(axis=1, keepdims=True))


def random_strings(many: int = 8000, length: int = 40) -> list[str]:
    """Random keys over the usual alphabets."""
    draw = np.random.default_rng(11)
    return ["".join(draw.choice(list(KEY_ALPHABETS[i % len(KEY_ALPHABETS)]), length)) for i in range(many)]


def known_and_other_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Character pairs within what the fixed patterns find, assignments aside, and in all other strings."""
    found = np.zeros((2, len(ALPHABET) ** 2), np.int64)
    texts = batch.column(0)
    for _, data, offsets in text_slices(texts):
        found[1] += pair_counts(data, offsets)
    for _, text in telling_texts(texts):
        spans = patterns(text)
        found[0] += pairs_of([text[a:b] for kind, a, b in spans if kind != "assign"])
        # One character more on each side: a pair across the border belongs to no other string.
        taken: list[list[int]] = []
        for a, b in sorted((max(0, a - 1), b + 1) for _, a, b in spans):
            if taken and a < taken[-1][1] - 1:
                taken[-1][1] = max(taken[-1][1], b)
            else:
                taken.append([a, b])
        found[1] -= pairs_of([text[a:b] for a, b in taken])
    return found


def fit_secrets(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The table of log-likelihood ratios of character pairs.

    Labelled samples are the secrets that the fixed patterns find in all
    documents, together with generated keys, against all other strings there.
    Tasks count into a table of fixed size, which Spark adds up.
    """
    shape = (len(ALPHABET), len(ALPHABET))
    secret, usual = summed(docs.select(text_col), known_and_other_pairs, (2, shape[0] * shape[1]), "int64")
    return log_transitions((secret + pairs_of(random_strings())).reshape(shape)) - log_transitions(usual.reshape(shape))


def random_runs(text: str, ratios: np.ndarray) -> Iterator[Span]:
    """Long strings with a digit and a letter that look random."""
    for m in STRING.finditer(text):
        word = m[0]
        if len(word) >= SHORTEST and any(c.isdigit() for c in word) and any(c.isalpha() for c in word):
            codes = CODE[np.frombuffer(word.encode(), np.uint8)]
            if ratios[codes[:-1], codes[1:]].mean() >= LEAST:
                yield "random", *m.span()


def telling_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """The texts with a colon, an equals sign or a long run of key characters; no other text can hold a secret."""
    for first, data, offsets in text_slices(texts):
        other = np.flatnonzero(CODE[data] < 0)
        edge = np.unique(np.concatenate([other, offsets]))
        long = edge[:-1][np.diff(edge) >= 16]
        marks = np.sort(np.append(long, np.flatnonzero((data == 0x3A) | (data == 0x3D))))
        for i in np.flatnonzero(np.diff(np.searchsorted(marks, offsets))).tolist():
            yield first + i, data[offsets[i]:offsets[i + 1]].tobytes().decode()


FOUND = "array<struct<kind: string, start: int, end: int>>"


def secrets(text: Column, ratios: np.ndarray, docs: DataFrame) -> Column:
    """Spans of secrets by start and kind, in characters, end exclusive.

    Kind "random" comes from the models and never overlaps the others, which
    depend on the fixed patterns alone. Null and empty texts have none.
    ``docs`` only names the session that the table is sent to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf(returnType=FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        for i, text in telling_texts(texts):
            known = patterns(text)
            taken = sorted((a, b) for _, a, b in known)
            ends = np.maximum.accumulate([b for _, b in taken]) if taken else np.zeros(0)
            starts = np.array([a for a, _ in taken])
            for span in random_runs(text, shared.value):
                before = np.searchsorted(starts, span[2])
                if not before or ends[before - 1] <= span[1]:
                    known.append(span)
            found[i] = sorted(known, key=lambda s: (s[1], KINDS.index(s[0])))
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)
