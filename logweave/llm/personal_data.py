"""Personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones. A skip-chain conditional random
field then labels the words with digits or an @ that the patterns left over:
each word has a potential for every kind from its shape, neighbouring words
share a potential, and so do distant words with the same letters and digits.
Loopy message passing makes the labels of a document agree, so that a number
that is spelt out once is also found where it is written in another way.
Neighbouring words that together repeat a known number are one word here.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
#: About so many documents are used to fit the field.
SAMPLE = 20_000
#: A word is added from this probability of its kind on.
SURE = 0.95
#: Added values have at least so many letters and digits.
SHORTEST = 7

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\s]+")
TELLING = re.compile(r"[0-9@]")
#: A word that can be part of a number written with blanks.
NUMERIC = re.compile(r"[\"'(\[<{+]*[0-9][0-9()./+-]*[\"')\]>},;:.!?]*")
#: No number has more digits.
LONGEST = 19
#: A phone number may return without so many first digits, its country code.
COUNTRY = 3

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(NUMBER.findall(text))


def emails(text: str) -> Iterator[Span]:
    """A match starts at the first character of the run before an @, but not before the last match ends."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield "email", start, free
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def numbers(text: str) -> Iterator[Span]:
    """IP addresses, cards and phones; a match that fails its check still takes its place."""
    free = dict.fromkeys(KINDS, 0)
    for run in NUMBER.finditer(text):
        at = run.start()
        if at >= free["ip"] and (m := IP.match(text, at)):
            free["ip"] = m.end()
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                yield "ip", at, m.end()
        if at >= free["card"] and (m := CARD.match(text, at)):
            free["card"] = m.end()
            if 16 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                yield "card", at, m.end()
        if at > free["phone"] and text[at - 1] == "+" and (m := PHONE.match(text, at - 1)):
            free["phone"] = m.end()
            if 8 <= len(digits_of(m[0])) <= 15:
                yield "phone", at - 1, m.end()


def patterns(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    return sorted([*emails(text), *numbers(text)], key=lambda s: (KINDS.index(s[0]), s[1]))


def shape(word: str) -> list[float]:
    """Measures of a word that tell the kinds apart."""
    digits, letters = sum(c.isdigit() for c in word), sum(c.isalpha() for c in word)
    dots, dashes = word.count("."), word.count("-")
    many = len(word)
    return [1, "@" in word, "@" in word and "." in word[word.find("@"):], digits / many, letters / many, letters == 0,
            dots == 3 and letters == 0, dots == 1, dots == 0, dashes > 0, "(" in word or ")" in word, word[0] == "+",
            digits >= 7, digits >= 13, 4 <= digits < 13, digits < 4, min(many, 24) / 24]


def number_key(text: str) -> str:
    """The digits of a number without leading zeros and a (0) within."""
    return digits_of(text.replace("(0)", "")).lstrip("0")


def repeated_numbers(text: str, words: list[tuple[int, int, int]], known: list[Span]) -> dict[int, tuple[int, tuple[int, int]]]:
    """Words that write a known card or phone number in another way.

    ``words`` are (start, end, kind), and those with a kind are left out. Maps the first
    word of each repeat to its last one and to the known number's start and end.
    """
    keys: dict[str, tuple[int, int]] = {}
    for kind, start, end in known:
        if kind in ("card", "phone"):
            key = number_key(text[start:end])
            for cut in range(COUNTRY + 1 if kind == "phone" else 1):
                if len(short := key[cut:].lstrip("0")) >= SHORTEST:
                    keys.setdefault(short, (start, end))
    found: dict[int, tuple[int, tuple[int, int]]] = {}
    free = 0
    for last in range(len(words) if keys else 0):
        best, first = None, last
        while first >= free and not words[first][2] and NUMERIC.fullmatch(text, *words[first][:2]):
            start, end = words[first][0], words[last][1]
            if end - start > 3 * LONGEST or first < last and (
                    text[words[first][1] - 1] in ",;:!?" or text[words[first][1]:words[first + 1][0]].strip() not in ("", "-", "/")):
                break
            if (key := number_key(text[start:end])) in keys:
                best = first, keys[key]
            first -= 1
        if best:
            found[best[0]] = last, best[1]
            free = last + 1
    return found


class Sites:
    """The words with a digit or @ of some texts, as the nodes of one graph."""

    def __init__(self):
        self.text: list[int] = []
        self.span: list[tuple[int, int]] = []
        self.shapes: list[list[float]] = []
        self.kind: list[int] = []
        self.edges: tuple[list, list] = ([], [])  # between neighbours, between alike words
        self.repeats: list[tuple[int, int]] = []  # from a known number to the same one written in another way

    def add(self, number: int, text: str, known: list[Span]) -> None:
        taken, at = sorted((a, b, KINDS.index(k) + 1) for k, a, b in known), 0
        words, places = [], []
        for place, word in enumerate(WORD.finditer(text)):
            if not TELLING.search(word[0]):
                continue
            while at < len(taken) and taken[at][1] <= word.start():
                at += 1
            words.append((*word.span(), taken[at][2] if at < len(taken) and taken[at][0] < word.end() else 0))
            places.append(place)
        repeats, origins, until = repeated_numbers(text, words, known), [], -1
        first, last = len(self.text), {}
        for i, (start, end, kind) in enumerate(words):
            if i <= until:
                continue
            node = len(self.text)
            until, origin = repeats.get(i, (i, None))
            end = words[until][1]
            # A repeat is judged by how the known number is written.
            looks = origin or (start, end)
            self.kind.append(kind)
            self.text.append(number)
            self.span.append((start, end))
            self.shapes.append(shape(text[looks[0]:looks[1]]))
            if last.get("place") == places[i] - 1:
                self.edges[0].append((node - 1, node))
            last["place"] = places[until]
            if origin:
                origins.append((origin[0], node))
                continue
            key = "".join(c for c in text[start:end].lower() if c.isalnum())
            if len(key) >= SHORTEST:
                if key in last:
                    self.edges[1].append((last[key], node))
                last[key] = node
        starts = [start for start, _ in self.span[first:]]
        self.repeats += [(first + bisect_right(starts, origin) - 1, node) for origin, node in origins]


def propagate(own: np.ndarray, edges: list[np.ndarray], bonds: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Probabilities of each node's labels after loopy message passing."""
    source = np.concatenate([np.concatenate([e[:, 0], e[:, 1]]) for e in edges])
    target = np.concatenate([np.concatenate([e[:, 1], e[:, 0]]) for e in edges])
    back = np.concatenate([np.roll(np.arange(2 * len(e)), len(e)) + 2 * at for e, at in zip(edges, (0, len(edges[0])))])
    bond = np.concatenate([np.repeat(np.stack([b, b.T]), len(e), axis=0) for e, b in zip(edges, bonds)])
    sent = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(rounds if len(source) else 0):
        out = (belief[source] - sent[back])[:, :, None] + bond
        out = np.logaddexp.reduce(out, axis=1)
        sent = 0.5 * sent + 0.5 * (out - out.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def fit_potentials(kinds: np.ndarray, shapes: np.ndarray, links: list[np.ndarray], steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Shape weights by softmax regression, bonds from how often linked words have each pair of labels."""
    labels = len(KINDS) + 1
    if not len(kinds):
        return np.zeros((shapes.shape[1], labels)), np.zeros((2, labels, labels))
    x, y = shapes, np.eye(labels)[kinds]
    w = np.zeros((x.shape[1], labels))
    for _ in range(steps):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        w += 1.0 * (x.T @ (y - p / p.sum(axis=1, keepdims=True)) / len(x) - 1e-4 * w)
    bonds = []
    for edges in links:
        table = np.full((labels, labels), 0.5) + np.eye(labels)
        np.add.at(table, (kinds[edges[:, 0]], kinds[edges[:, 1]]), 1)
        table /= table.sum()
        bonds.append(np.clip(np.log(table / table.sum(axis=1, keepdims=True) / table.sum(axis=0, keepdims=True)), -3, 3))
    return w, np.array(bonds)


def telling_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """The texts that hold a digit or @; no other text can hold personal data."""
    for first, data, offsets in text_slices(texts):
        marks = np.flatnonzero(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))
        for i in np.flatnonzero(np.diff(np.searchsorted(marks, offsets))).tolist():
            yield first + i, data[offsets[i]:offsets[i + 1]].tobytes().decode()


def fit_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                      sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Fits the field to what the fixed patterns find in about ``sample`` documents, drawn by a hash of their id."""
    share = min(1.0, sample / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30)).select(text_col)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites = Sites()
            for i, text in telling_texts(batch.column(0)):
                sites.add(i, text, patterns(text))
            for known, again in sites.repeats:  # the patterns miss these, but they are of the same kind
                sites.kind[again] = sites.kind[known]
            sites.edges[1].extend(sites.repeats)
            columns = sites.kind, np.ravel(sites.shapes), np.ravel(sites.edges[0]), np.ravel(sites.edges[1])
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(kind)) for x, kind in zip(
                columns, (pa.int32(), pa.float64(), pa.int64(), pa.int64()))], ["kind", "shapes", "near", "alike"])

    found = drawn.mapInArrow(observe, "kind array<int>, shapes array<double>, near array<long>, alike array<long>").toArrow()
    kinds, shapes, edges = [np.zeros(0, int)], [np.zeros((0, len(shape("0"))))], ([], [])
    for kind, measures, *links in zip(*found.columns):
        at = sum(map(len, kinds))
        kinds.append(kind.values.to_numpy())
        shapes.append(measures.values.to_numpy().reshape(len(kinds[-1]), -1) if len(kinds[-1]) else shapes[0])
        for held, new in zip(edges, links):
            held.append(new.values.to_numpy().astype(np.int64).reshape(-1, 2) + at)
    none = [np.zeros((0, 2), np.int64)]
    return fit_potentials(np.concatenate(kinds), np.concatenate(shapes), [np.concatenate(none + e) for e in edges])


def added_spans(sites: Sites, texts: dict[int, str], model: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, Span]]:
    """(text, span) of words that no pattern covers but the field is sure of."""
    weights, bonds = model
    own = np.array(sites.shapes, float) @ weights
    # What the patterns found is certain.
    kind = np.array(sites.kind)
    known = np.flatnonzero(kind)
    own[known] -= 50
    own[known, kind[known]] += 50
    near, alike = sites.edges
    belief = propagate(own, [np.array(e, np.int64).reshape(-1, 2) for e in (near, alike + sites.repeats)], bonds)
    best = belief.argmax(axis=1)
    for i in np.flatnonzero((kind == 0) & (best > 0) & (belief.max(axis=1) >= SURE)).tolist():
        start, end = sites.span[i]
        word = texts[sites.text[i]][start:end]
        start += len(word) - len(word.lstrip("\"'(<[{,;:"))
        end -= len(word) - len(word.rstrip("\"')>]},;:.!?"))
        core = texts[sites.text[i]][start:end]
        if core.count(")") > core.count("(") and start > sites.span[i][0]:  # the area code of a number
            start -= 1
        if sum(c.isalnum() for c in word) >= SHORTEST and start < end:
            yield sites.text[i], (KINDS[best[i] - 1], start, end)


FOUND = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def personal_data(text: Column, model: tuple[np.ndarray, np.ndarray], docs: DataFrame) -> Column:
    """Spans of personal data by kind and start, in characters, end exclusive.

    ``base`` marks those of the fixed patterns; they never depend on the
    model. Null and empty texts have none. ``docs`` only names the session
    that the model is sent to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(returnType=FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[tuple[Span, bool]]] = [[] for _ in range(len(texts))]
        sites, held = Sites(), {}

        def settle() -> None:
            for i, span in added_spans(sites, held, shared.value) if sites.text else ():
                found[i].append((span, False))

        for i, text in telling_texts(texts):
            known = patterns(text)
            found[i] += [(s, True) for s in known]
            sites.add(i, text, known)
            held[i] = text
            if len(sites.text) > 20_000:
                settle()
                sites, held = Sites(), {}
        settle()
        rows = [[{"kind": k, "start": a, "end": b, "base": base} for (k, a, b), base in
                 sorted(x, key=lambda s: (KINDS.index(s[0][0]), s[0][1]))] for x in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])))

    return find(text)
