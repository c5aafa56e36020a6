"""Benchmark decontamination: test phrases looked up in an index of the training texts.

Each batch of texts is a shard with an FM-index of its own: the sorted
suffixes' preceding words, kept in a wavelet matrix that counts any word up
to any place in a few steps. A phrase is searched from its last word to its
first, all phrases of a shard at once. Matches are located by walking from
them to the nearest sampled suffix position. The words that any match covers
are merged into spans to remove.

Words that no test phrase holds cannot be part of a match. They only
separate runs of words that can, and runs shorter than the shortest phrase
are left out, so the index stays much smaller than the text.

Test phrases are made by Spark and searched in blocks of a fixed size. Every
block but the last leaves only the places it found, which the last one merges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import clearing, numbered, release_memory, releasing, small_batches, written
from logweave.llm.words import ALNUM, split_words, text_slices

WINDOW = 10
SAMPLE_EVERY = 16

#: Each task holds this many phrases at a time, which takes about 100 bytes each.
SEARCHED_TOGETHER = 1 << 19

#: Symbols of a shard: its end, the gap between runs of words, and the first word.
END, GAP, FIRST_WORD = 0, 1, 2


@dataclass
class Phrases:
    """Distinct windows: symbols from last word to first (0 pads), lengths, and the items that hold each."""

    vocabulary: np.ndarray
    reversed: np.ndarray
    length: np.ndarray
    names: np.ndarray
    owners: np.ndarray  # numbers of names, by phrase
    first: np.ndarray  # each phrase's first owner, one more entry than phrases

    def items(self, phrase: int) -> list[str]:
        return self.names[self.owners[self.first[phrase]:self.first[phrase + 1]]].tolist()


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(words, item) of each distinct window, as word hashes from last to first.

    An item with fewer words than ``window`` is one window, one without words none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, ALNUM)
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    if a == b:
                        continue
                    own = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], min(window, b - a))[:, ::-1]
                    for at in range(0, len(own), 1 << 14):
                        part = own[at:at + (1 << 14)]
                        ends = np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]
                        item = pa.array([batch.column("item")[first + i].as_py()] * len(part), pa.string())
                        yield pa.RecordBatch.from_arrays(
                            [pa.ListArray.from_arrays(pa.array(ends), pa.array(part.ravel().view(np.int64))), item], ["words", "item"])

    return benchmark.mapInArrow(releasing(cut), "words array<long>, item string").distinct()


def phrases(windows: pa.Table, window: int) -> Phrases:
    """The searchable form of one block of windows."""
    words = windows["words"].combine_chunks()
    item = windows["item"].combine_chunks().dictionary_encode()
    length = np.diff(words.offsets.to_numpy())
    vocabulary, symbol = np.unique(words.flatten().to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(length), window), np.int32)
    table[np.arange(window) < length[:, None]] = symbol + FIRST_WORD
    order = np.lexsort(table.T)
    new = np.flatnonzero(np.append(True, (table[order[1:]] != table[order[:-1]]).any(axis=1))[:len(order)])
    return Phrases(vocabulary, table[order[new]], length[order[new]].astype(np.int64), np.array(item.dictionary.to_pylist(), object),
                   item.indices.to_numpy()[order], np.append(new, len(order)))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank, reach = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        key = rank * (n + 1)
        key[:-reach or None] += rank[reach:] + 1 if reach < n else 0
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        if new[-1] == n - 1:
            return order
        rank[order] = new
        reach *= 2


class ShardIndex:
    """FM-index of one shard's symbols, of which END is the last and occurs once."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.before = np.searchsorted(np.sort(symbols), np.arange(symbols.max() + 2))
        last = symbols[order - 1]
        self.depth = int(symbols.max()).bit_length()
        self.ones, self.zeros = [], []
        for level in range(self.depth - 1, -1, -1):
            bit = (last >> level) & 1
            self.ones.append(np.append(0, np.cumsum(bit)))
            self.zeros.append(len(last) - int(self.ones[-1][-1]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the first ``upto`` suffixes."""
        start, end = np.zeros_like(upto), upto
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbol >> (self.depth - 1 - level)) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def preceding(self, row: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[row + 1] - ones[row]
            symbol = symbol * 2 + bit
            row = np.where(bit == 1, zeros + ones[row], row - ones[row])
        return symbol

    def find(self, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of every phrase."""
        which = np.arange(len(wanted.length))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.sampled))
        for step in range(wanted.reversed.shape[1]):
            on = (step < wanted.length[which]) & (wanted.reversed[which, step] < len(self.before) - 1)
            gone = (step < wanted.length[which]) & ~on
            symbol = wanted.reversed[which[on], step].astype(np.int64)
            low[on] = self.before[symbol] + self.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.rank(symbol, high[on])
            stay = (high > low) & ~gone
            which, low, high = which[stay], low[stay], high[stay]
        many = high - low
        phrase = np.repeat(which, many)
        row = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        place, steps = np.full(len(row), -1), np.zeros(len(row), np.int64)
        open_ = np.arange(len(row))
        while len(open_):
            known = self.sampled[row[open_]] >= 0
            done = open_[known]
            place[done] = self.sampled[row[done]] + steps[done]
            open_ = open_[~known]
            symbol = self.preceding(row[open_])
            row[open_] = self.before[symbol] + self.rank(symbol, row[open_])
            steps[open_] += 1
        return place


def search(texts: pa.Array, earlier: pa.Array, wanted: Phrases) -> pa.StructArray:
    """What each text of a shard shares with the phrases, together with what ``earlier`` blocks found in it."""
    n_words, n_hit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    items: dict[int, set[str]] = {}
    hits: dict[int, np.ndarray] = {}
    for i in np.flatnonzero(earlier.is_valid().to_numpy(zero_copy_only=False)).tolist():
        before = earlier[i].as_py()
        items[i] = set(before["items"])
        hits[i] = np.concatenate([np.arange(s["first_word"], s["last_word"] + 1) for s in before["spans"]])
    shortest = int(wanted.length.min()) if len(wanted.length) else 0
    runs, owners, places = [], [], []
    for first, data, offsets in text_slices(texts):
        words = split_words(data, offsets, ALNUM)
        n_words[first:first + len(offsets) - 1] = np.diff(words.first)
        if not shortest or not len(words.hashes):
            continue
        at = np.minimum(np.searchsorted(wanted.vocabulary, words.hashes), len(wanted.vocabulary) - 1)
        known = wanted.vocabulary[at] == words.hashes
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        # A run ends at an unknown word and at the end of a text.
        edge = np.append(True, (owner[1:] != owner[:-1]) | ~known[1:] | ~known[:-1])
        run = np.cumsum(edge) - 1
        keep = np.flatnonzero(known & (np.bincount(run)[run] >= shortest))
        if not len(keep):
            continue
        gap = np.flatnonzero(np.append(True, run[keep][1:] != run[keep][:-1]))
        runs.append(np.insert(at[keep] + FIRST_WORD, gap, GAP))
        owners.append(np.insert(owner[keep] + first, gap, -1))
        places.append(np.insert(keep - words.first[owner[keep]], gap, -1))
    if runs:
        owner, place = np.concatenate(owners), np.concatenate(places)
        phrase, start = ShardIndex(np.append(np.concatenate(runs), END)).find(wanted)
        cover = np.zeros(len(owner) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + wanted.length[phrase], -1)
        hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        for i, p in set(zip(owner[start].tolist(), phrase.tolist())):
            items.setdefault(i, set()).update(wanted.items(p))
        found, at = np.unique(owner[hit], return_index=True)
        for i, own in zip(found.tolist(), np.split(place[hit], at[1:])):
            hits[i] = np.append(hits.get(i, own[:0]), own)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for i, own in hits.items():
        own = np.unique(own)
        n_hit[i], spans[i] = len(own), word_spans(texts[i].as_py(), own)
    names = [sorted(items.get(i, ())) for i in range(len(texts))]
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(n_hit), pa.array(names, pa.list_(pa.string())),
         pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names]),
         pa.array(spans, pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "end", "first_word", "last_word")])))],
        ["n_words", "n_hit", "items", "items_sha256", "spans"])


def word_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of adjacent hit words: their characters (end exclusive) and first and last word."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = split_words(data, np.array([0, len(data)]), ALNUM)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    cut = np.flatnonzero(np.diff(hit) > 1)
    return [{"start": int(chars[words.begin[a]]), "end": int(chars[words.end[b]]), "first_word": int(a), "last_word": int(b)}
            for a, b in zip(hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)])]


SPANS = "array<struct<start: int, end: int, first_word: int, last_word: int>>"
FINDINGS = f"struct<n_words: bigint, n_hit: bigint, items: array<string>, items_sha256: string, spans: {SPANS}>"
EARLIER = f"struct<spans: {SPANS}, items: array<string>>"


@clearing
def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, together: int = SEARCHED_TOGETHER) -> DataFrame:
    """(doc, hits): each document with all its columns, and what its text shares with the test items.

    Words are lower-cased runs of letters, digits and non-ASCII characters.
    A word is hit when an occurrence of ``window`` consecutive words of an
    item covers it; an item with fewer words counts as a whole, one without
    words never. Null and empty texts have no words. ``hits.items`` are the
    distinct ids with an occurrence, as sorted strings (a null id is "null"),
    and ``hits.spans`` the characters and words of each run of hit words.
    Repeated documents and items are judged like single ones; without any
    item nothing is hit.

    The documents are read once for every ``together`` windows of the items.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"), F.col(item_text).alias("text"))
    windows = written(item_windows(items, window), "windows")
    blocks = max(1, -(-windows.count() // together))
    block = F.pmod(F.xxhash64("words", "item"), F.lit(blocks))

    def found(text: Column, earlier: Column, number: int) -> Column:
        with small_batches(docs.sparkSession):
            rows = windows.where(block == number).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(phrases(rows, window))

        @F.arrow_udf(returnType=FINDINGS)
        def hits(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            result = search(texts, earlier, shared.value)
            release_memory()
            return result

        # So declared, it runs once for a row even where the result is filtered.
        return hits.asNondeterministic()(text, earlier)

    nothing = F.lit(None).cast(EARLIER)
    if blocks == 1:
        return docs.select(F.struct("*").alias("doc"), found(F.col(text_col), nothing, 0).alias("hits"))
    docs = numbered(docs)
    text = F.col("doc")[text_col]
    parts = [written(docs.select("row", found(text, nothing, i).alias("hits")).where("hits.n_hit > 0").select("row", "hits.spans", "hits.items"),
                     "passages") for i in range(1, blocks)]
    earlier = reduce(DataFrame.union, parts).groupBy("row").agg(
        F.struct(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")).alias("earlier"))
    return docs.join(written(earlier, "earlier", lasting=True), "row", "left").select("doc", found(text, F.col("earlier"), 0).alias("hits"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the given character spans cut out."""
    def part(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.try_element_at(spans, i)["end"])
        end = F.coalesce(F.try_element_at(spans, i + 1)["start"], F.length(text))
        return F.substring(text, start + 1, end - start)

    whole = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), part), "")
    return F.when(F.size(spans) > 0, whole).otherwise(text)
