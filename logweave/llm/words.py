"""Word and shingle hashes of whole batches of texts, in vectorised numpy.

Texts are handled as the UTF-8 bytes of an Arrow string column. Word rules
are byte tables: every byte outside ASCII belongs to a multi-byte letter
and so to a word in each rule used here.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The work on so many bytes takes up to about 60 times as much; longer texts are worked on in parts.
SLICE_BYTES = 1 << 18

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but space, tab, LF, VT, FF and CR.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of digits, letters and non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TURN = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: hash, first byte, end byte, and per text its first word."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more entry than texts


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of texts of about ``most`` bytes.

    A text is never cut; null counts as empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def words_of_part(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    inside = kind[data]
    n = len(data)
    if not n or not inside.any():
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < n]
    opens[heads] = inside[heads]
    begin = np.flatnonzero(opens)
    at = np.flatnonzero(inside)
    head = np.flatnonzero(opens[at])
    length = np.diff(np.append(head, len(at)))
    place = np.arange(len(at)) - np.repeat(head, length)
    value = _BYTE[LOWER[data[at]]] * _PLACE[place & 4095]
    if length.max() > 4096:
        value = mix(value + (place >> 12).astype(np.uint64))
    hashes = mix(np.add.reduceat(value, head) + length.astype(np.uint64))
    return Words(hashes, begin, begin + length, np.searchsorted(begin, offsets))


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, most: int = SLICE_BYTES) -> Words:
    """Lower-cased words of the texts that ``offsets`` cut ``data`` into.

    Long data are worked on in parts of about ``most`` bytes that end where a word does.
    """
    if len(data) <= 2 * most:
        return words_of_part(data, offsets, kind)
    parts, at = [], 0
    while at < len(data):
        to = at + most
        while to < len(data) and kind[data[to:to + most]].all():
            to += most
        to = min(len(data), to + int(np.argmin(kind[data[to:to + most]])) if to < len(data) else to)
        inner = offsets[np.searchsorted(offsets, at, side="right"):np.searchsorted(offsets, to)]
        words = words_of_part(data[at:to], np.concatenate([[at], inner, [to]]) - at, kind)
        parts.append((words.hashes, words.begin + at, words.end + at))
        at = to
    hashes, begin, end = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, begin, end, np.searchsorted(begin, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of the whole text when it is shorter."""
    if len(words) < size:
        if not len(words):
            return words
        turns = _TURN[:len(words)]
        return mix(np.atleast_1d((words * turns).sum(dtype=np.uint64)) + np.uint64(len(words)))
    many = len(words) - size + 1
    total = np.full(many, size, np.uint64)
    for i in range(size):
        total += words[i:i + many] * _TURN[i]
    return mix(total)


def set_hash(hashes: np.ndarray) -> int:
    """One signed 64-bit hash of a set of hashes."""
    total = np.atleast_1d(mix(hashes ^ _TURN[0]).sum(dtype=np.uint64)) + np.uint64(len(hashes))
    return int(mix(total).view(np.int64)[0])
