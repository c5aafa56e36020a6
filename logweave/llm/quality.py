"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either are measures of the line and of
the lines around it, and a bonus for lines that agree with their neighbour. The
forward-backward pass gives every line its probability of being good, and
their mean, weighted by length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import NOT_SPACE, split_words, text_slices

#: About so many labelled documents are used to fit the field.
SAMPLE = 3000

#: Byte classes measured as shares of a line.
KINDS = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "blank": [0x20, 0x09], "wide": range(0x80, 0x100),
    "stop": b".,;:?!'\"", "mark": b"!#$%&*+=<>@\\^_`{|}~/", "bar": b"|", "shout": b"!",
}
_SHARES = np.zeros((len(KINDS), 256), np.float32)
for _row, _bytes in zip(_SHARES, KINDS.values()):
    _row[list(_bytes)] = 1


def line_measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first line of each text, length of each line, measures of each line).

    Every text has at least one line; a line's length counts its line feed or the text's end.
    """
    # One end mark after each text keeps empty texts and lines apart.
    marked = np.insert(data, offsets[1:], 0x0A)
    ends = np.flatnonzero(marked == 0x0A)
    first = np.append(0, np.searchsorted(ends, offsets[1:] + np.arange(len(offsets) - 1)) + 1)
    starts = np.append(0, ends[:-1] + 1)
    length = (ends - starts + 1).astype(np.float64)
    shares = [np.add.reduceat(row[marked], starts) / length for row in _SHARES]

    words = split_words(marked, np.append(starts, len(marked)), NOT_SPACE)
    many = np.diff(words.first)
    line = np.repeat(np.arange(len(starts)), many)
    order = np.lexsort((words.hashes, line))
    fresh = np.append(True, (np.diff(words.hashes[order]) != 0) | (np.diff(line[order]) != 0))[:len(line)]
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1]))[:len(line)]
    per = np.maximum(many, 1)
    count = lambda w: np.bincount(line, weights=w, minlength=len(starts))
    # With chance repeats of common words, long lines have fewer distinct words: the square root allows for it.
    distinct = count(fresh) / per
    measures = [*shares, distinct, distinct * np.sqrt(per) / 10, count(again) / per, np.log1p(many) / 5, np.log(length) / 5,
                count(words.end - words.begin) / per / 10, many == 0, np.ones(len(starts))]
    return first, length, np.stack(measures, axis=1)


def with_neighbours(first: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Each line's measures, then those of the line before and after it; zeros beyond a text's ends."""
    before, after = np.roll(measures, 1, axis=0), np.roll(measures, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([measures, before, after], axis=1)


def passed(odds: np.ndarray, bond: float) -> np.ndarray:
    """What a line with these log odds of being good tells its neighbour."""
    return np.logaddexp(odds + bond, 0) - np.logaddexp(odds, bond)


def messages(first: np.ndarray, odds: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each line from the lines up to it, and from those down to it, itself included."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, end, size = first[:-1][order], first[1:][order] - 1, size[order]
    down, up = odds.copy(), odds.copy()
    for i in range(1, size.max(initial=0)):
        on = np.searchsorted(-size, -i, side="left")
        at = start[:on] + i
        down[at] += passed(down[at - 1], bond)
        at = end[:on] - i
        up[at] += passed(up[at + 1], bond)
    return down, up


def fit_field(first: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bond that make the lines' labels likeliest, by gradient steps on all of them."""
    label = np.repeat(good, np.diff(first)).astype(float)
    share = np.repeat(1 / np.diff(first), np.diff(first))  # each document counts the same
    inner = np.setdiff1d(np.arange(1, len(lines)), first)
    theta = np.zeros(lines.shape[1] + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds, bond = lines @ theta[:-1], theta[-1]
        down, up = messages(first, odds, bond)
        slope = lines.T @ (share * (label - 1 / (1 + np.exp(-np.clip(down + up - odds, -500, 500)))))
        a, b = down[inner - 1], up[inner]
        agree = np.logaddexp(a + b + bond, bond)
        alike = np.exp(agree - np.logaddexp(agree, np.logaddexp(a, b)))
        slope = np.append(slope, np.sum(share[inner] * (1 - alike))) / (len(first) - 1) - penalty * theta
        slope[-1] -= 0.02 * bond
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
                sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Fits the field on about ``sample`` of the documents that ``labels`` marks 0 or 1, drawn by a hash of their id.

    A document's lines take its label. Without labels every line is as likely good as bad.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                first, _, found = line_measures(data, offsets)
                found = found.astype(np.float32)
                rows = [found[a:b].ravel() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, len(rows)), pa.array(rows, pa.list_(pa.float32()))], ["label", "lines"])

    width = line_measures(np.zeros(0, np.uint8), np.zeros(2, np.int64))[2].shape[1]
    # About ``sample`` rows are broadcast, so the texts stay where they are.
    found = docs.join(F.broadcast(drawn), "doc_id").select("label", "text").mapInArrow(measure, "label int, lines array<float>").toArrow()
    rows = [(label.as_py(), lines.values.to_numpy().reshape(-1, width)) for label, lines in zip(*found.columns)]
    if not rows:
        return np.zeros(3 * width), 0.0
    first = np.append(0, np.cumsum([len(x) for _, x in rows]))
    return fit_field(first, with_neighbours(first, np.concatenate([x for _, x in rows])), np.array([k for k, _ in rows]))


def quality_score(text: Column, model: tuple[np.ndarray, float], docs: DataFrame) -> Column:
    """The text's quality from 0 to 1. Null and empty texts count as one empty line.

    ``docs`` only names the session that the model is sent to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(returnType="double")
    def score(texts: pa.Array) -> pa.Array:
        weights, bond = shared.value
        out = np.zeros(len(texts))
        for at, data, offsets in text_slices(texts):
            first, length, measures = line_measures(data, offsets)
            odds = with_neighbours(first, measures) @ weights
            down, up = messages(first, odds, bond)
            good = 1 / (1 + np.exp(-np.clip(down + up - odds, -500, 500)))
            out[at:at + len(offsets) - 1] = np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])
        return pa.array(out)

    return score(text)
