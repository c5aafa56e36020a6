"""Whitening of embeddings: their strongest directions, each scaled to unit variance.

The centred scatter of the distinct vectors is factored by Cholesky with
pivoting, which also tells its rank. One-sided Jacobi rotations then make the
columns of that factor orthogonal: their squared norms are the eigenvalues
of the covariance, and the normalised columns are its components. The
covariance is never diagonalised itself, which keeps small eigenvalues exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import releasing, written
from logweave.llm.vectors import as_matrix, summed, whole_numbers

#: Sums of squares are exact in a long below this estimate.
FITS_LONG = 9.2e18


@dataclass
class Whitening:
    """Mean as ``centre + rest / n``, and the strongest components with their variances."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest / self.n) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T = a`` and as many columns as ``a`` has rank; triangular in the order of its pivots."""
    f, left = np.zeros_like(a), a.diagonal().copy()
    least = len(a) * np.finfo(float).eps * left.max(initial=0)
    for k in range(len(a)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return f[:, :k]
        f[:, k] = (a[:, pivot] - f[:, :k] @ f[pivot, :k]) / np.sqrt(left[pivot])
        left -= f[:, k] ** 2
        left[pivot] = 0
    return f


def orthogonal_columns(f: np.ndarray) -> np.ndarray:
    """``f`` after rotations of its columns, pair by pair, until all are orthogonal.

    In each step every column has one partner, as in a round-robin
    tournament, so half the columns are rotated at once.
    """
    w = np.hstack([f, np.zeros((len(f), f.shape[1] % 2))])
    order, half = np.arange(w.shape[1]), w.shape[1] // 2
    turned = half > 0
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            a, b = w[:, i], w[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            on = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if on.any():
                turned = True
                ratio = np.where(on, bb - aa, 0) / np.where(on, 2 * ab, 1)
                tan = np.where(on, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cos = 1 / np.hypot(1, tan)
                w[:, i], w[:, j] = cos * (a - tan * b), cos * (b + tan * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return w


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """The whitening of the table's ``x``, whole-number vectors of one length; None without any variance.

    Vectors are centred by their mean rounded to whole numbers before they are
    multiplied. Products and sums are then exact up to 2^53, and the half unit
    that is left of the mean is taken off at the end.
    """
    total = summed(vectors, lambda b: np.append(as_matrix(b.column("x")).sum(0), b.num_rows), (size + 1,), "int64")
    n, sums = int(total[-1]), total[:-1]
    if not n:
        return None
    centre = (2 * sums + n) // (2 * n)

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        x = (as_matrix(batch.column("x")) - centre).astype(float)
        return x.T @ x

    rest = sums - n * centre
    covariance = (summed(vectors, scatter, (size, size), "float64") - np.outer(rest, rest / n)) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns ** 2).sum(0)
    strongest = np.argsort(-variances, kind="stable")[:components]
    strongest = strongest[variances[strongest] > 0]
    if not len(strongest):
        return None
    found = variances[strongest]
    return Whitening(n, centre, rest, columns[:, strongest] / np.sqrt(found), found, found / covariance.trace())


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened table is from the identity, in its worst entry."""
    def products(batch: pa.RecordBatch) -> np.ndarray:
        w = np.column_stack([fit.project(as_matrix(batch.column("x"))), np.ones(batch.num_rows)])
        return w.T @ w

    many = len(fit.variances)
    means = summed(vectors, products, (many + 1, many + 1), "float64") / fit.n
    return float(np.abs(means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1]) - np.eye(many)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector and component, with the vector's whitened value there.

    Vector components count as ``floor(scale * component)``. Mean and
    covariance are over distinct vectors, so copies have no weight. Null
    vectors and those with a null or non-finite component are left out, as
    are vectors of another length than most distinct ones have. Every row of
    a repeated or null id is kept. There are fewer components when the
    vectors span fewer dimensions, and no rows if all are equal. Other columns
    are not read.

    ``deviation`` is the squared distance from the mean times n^2, null where
    that exceeds a long. ``explained`` is the component's share of the
    variance. ``identity_error`` is the same in all rows.

    Returns vec_id, component, n, deviation, whitened, explained, identity_error.
    """
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(
        vectors.schema[id_col].dataType.simpleString())
    rows = vectors.select(F.col(id_col).alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("x")).where("x is not null")
    distinct = written(rows.select("x").distinct(), "distinct")
    commonest = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = commonest["size"] if commonest else 0
    distinct = distinct.where(F.size("x") == size)
    fit = fit_whitening(distinct, size, components) if size else None
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, fit)
    many = len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x")) if batch.num_rows else np.zeros((0, size), np.int64)
            away = fit.n * (x - fit.centre) - fit.rest
            fits = (away.astype(float) ** 2).sum(1) < FITS_LONG
            deviation = pa.array((away ** 2).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(x)), many)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), fit.n)), deviation.take(pa.array(each)), pa.array(fit.project(x).ravel()),
                 pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == size).mapInArrow(releasing(project), schema)
