"""Texts as token ids, cut into pieces that fit a training sequence.

A byte-level tokenizer always starts a new token where a blank follows a
character that is not white space. Texts repeat their words, so a batch of
texts is cut at such places, each distinct stretch between them is tokenized
once, and the ids are put together again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import releasing

#: Where the tokenizer separates words. Possessive repeats take runs of any length without recursion.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Ends each document.
END = 0


class Tokenizer:
    """Token ids of whole batches of texts, from a file of ranked tokens."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.bytes_of = np.zeros(max(tokens.values()) + 1, np.int64)
        self.bytes_of[list(tokens.values())] = [len(token) for token in tokens]

    def ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode("utf-8"), disallowed_special=())

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each ended by ``END``; offsets of the texts among them); null counts as empty."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        cut = cuts(data, offsets)
        # A text's first stretch need not start with a blank and its last may end with one,
        # so only those between two cuts of a text are put side by side.
        inner = np.searchsorted(offsets, cut[:-1], side="right") == np.searchsorted(offsets, cut[1:], side="right")
        begin, end = cut[:-1][inner], cut[1:][inner]
        known, first, size = self.distinct_stretches(data, begin, end)
        around = np.flatnonzero(np.diff(np.searchsorted(cut, offsets)) > 0)
        low, high = np.searchsorted(cut, offsets[around]), np.searchsorted(cut, offsets[around + 1]) - 1
        whole = np.setdiff1d(np.arange(len(texts)), around, assume_unique=True)
        edges = sorted([(int(offsets[i]), int(offsets[i + 1])) for i in whole]
                       + list(zip(offsets[around].tolist(), cut[low].tolist())) + list(zip(cut[high].tolist(), offsets[around + 1].tolist())))
        own = [self.ids(data[a:b].tobytes()) for a, b in edges if a < b]
        own_size = np.array([len(ids) for ids in own], np.int64)
        # All stretches in the order of the texts, each as a run of known ids.
        pool = np.concatenate([known, *own, np.zeros(0, np.uint32)])
        at = np.concatenate([begin, np.array([a for a, b in edges if a < b], np.int64)])
        first = np.concatenate([first, len(known) + np.cumsum(own_size) - own_size])
        size = np.concatenate([size, own_size])
        order = np.argsort(at, kind="stable")
        at, first, size = at[order], first[order], size[order]
        before = np.append(0, np.cumsum(size))
        ids = pool[np.repeat(first - before[:-1], size) + np.arange(before[-1])]
        ends = before[np.searchsorted(at, offsets)]
        return np.insert(ids, ends[1:], END), ends + np.arange(len(offsets))

    def distinct_stretches(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all distinct stretches; the first id and the number of ids of each given stretch)."""
        if not len(begin):
            return np.zeros(0, np.uint32), begin, begin
        # Neighbouring cuts share an edge; what lies between two texts is a stretch of its own and dropped.
        edges = np.sort(np.concatenate([begin, end]), kind="stable")
        edges = edges[np.append(True, edges[1:] > edges[:-1])]
        rows = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = rows.take(pa.array(np.searchsorted(edges, begin))).dictionary_encode()
        distinct, code = coded.dictionary, coded.indices.to_numpy()
        limits = np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1]
        known = self.ids(distinct.buffers()[2].to_pybytes()[:limits[-1]])
        place = np.searchsorted(np.append(0, np.cumsum(self.bytes_of[known])), limits)
        return known, place[:-1][code], np.diff(place)[code]


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of blanks that surely follow a character of the same text that is not white space.

    In UTF-8 all white space outside ASCII starts with the bytes C2, E1, E2
    or E3, so a character with another first byte is safe.
    """
    blank = np.flatnonzero(data[offsets[0]:offsets[-1]] == 0x20) + offsets[0]
    blank = blank[~np.isin(blank, offsets)]
    before = [data[np.maximum(blank - back, 0)] for back in (1, 2, 3)]
    safe = (before[0] > 0x20) & (before[0] < 0x7F)
    safe |= (before[0] >= 0x80) & (before[1] >= 0xC3) & (before[1] < 0xE0)
    safe |= (before[0] >= 0x80) & (before[1] >= 0x80) & (before[1] < 0xC0) & (before[2] >= 0xE4) & (before[2] < 0xF0)
    return blank[safe]


def piece_starts(offsets: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, first id) of each piece; a document's first piece takes what the full ones leave."""
    length = np.diff(offsets)
    pieces = -(-length // most)
    document = np.repeat(np.arange(len(length)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = length - (pieces - 1) * most
    return document, offsets[:-1][document] + np.where(number > 0, first[document] + (number - 1) * most, 0)


def token_pieces(docs: DataFrame, ranks_file: str | None = None, most: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with at most ``most`` token ids.

    A document is its text's ids and one id ``END``, which is all that null and
    empty texts have. Only documents longer than ``most`` are cut: into full
    pieces, but for the first. Ids are those of the tokenizer for the whole
    text; they are 32-bit unsigned little-endian numbers one after the other.
    Every row of a repeated or null id is cut by itself. Other columns are not
    read. Strings that name special tokens are ordinary text. ``ranks_file``
    lists a byte-level tokenizer's tokens by rank; the default is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.

    Returns doc_id, piece, start, length, ids.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            ids, offsets = tokenizer.batch(batch.column("text"))
            document, first = piece_starts(offsets, most)
            start = first - offsets[:-1][document]
            edges = np.append(first, offsets[-1:]) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
            number = np.arange(len(document)) - np.searchsorted(document, document)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(number.astype(np.int32)), pa.array(start),
                 pa.array(np.diff(edges) // 4), packed.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        releasing(cut), f"doc_id {id_type}, piece int, start long, length long, ids binary")
