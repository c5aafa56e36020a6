"""Embeddings as whole-number vectors, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import releasing, small_batches

#: Larger components count as this large, so that squares of differences stay exact.
LARGEST = 1 << 27


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * component)`` of each component; null if any is null or not finite, or the vector is."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(float(-LARGEST))), F.lit(float(LARGEST)))))
    return F.when(finite, whole)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of one length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(df: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], dtype: str) -> np.ndarray:
    """The sum over all rows of an array that ``of_batch`` works out for a batch of them.

    Each task adds up its own batches and Spark adds up the tasks cell by
    cell, so the caller gets one array whatever the number of rows and tasks.
    ``dtype`` is ``int64`` or ``float64``.
    """
    sql_type = {"int64": "long", "float64": "double"}[dtype]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += of_batch(batch)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(total.ravel()[cells])], ["cell", "part"])

    with small_batches(df.sparkSession):
        cells = df.mapInArrow(releasing(add), f"cell long, part {sql_type}").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    out = np.zeros(shape, dtype)
    out.ravel()[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return out
