"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import new_work_dir, remove_own_dir

#: Python tasks get at most so many rows and about so many bytes at a time.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 2000,
                "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}
#: A job whose result is written reads its shuffled rows once, so they are removed with it.
ONE_RUN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

#: Tables written by the operators that are running, the innermost one last.
_passing: list[list[str]] = []


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Jobs run inside have these settings."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def small_batches(spark: SparkSession):
    """Jobs run inside hand rows to Python in small batches.

    Rows with whole texts or n-gram sets are wide: at the usual number of
    rows a batch, the copies on both sides fill a small executor.
    """
    return settings(spark, BATCH_LIMITS)


def release_memory() -> None:
    """Gives the system back what this process's allocators keep for reuse.

    Python workers outlive their tasks. What they keep is missing in the
    executor beside them, also in stages that run no Python.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The task, which releases its memory after its last batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def clearing(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The operator, which removes its intermediate tables when it returns or fails.

    What its result still reads must have been written as ``lasting``.
    """
    @functools.wraps(operator)
    def run(*args, **options) -> DataFrame:
        _passing.append([])
        try:
            return operator(*args, **options)
        finally:
            for path in _passing.pop():
                remove_own_dir(SparkSession.active(), path)

    return run


def written(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Writes ``df`` as Parquet under the shared folder and returns that table.

    Fixes values that a repeated task could compute differently, cuts the
    lineage, and gives the optimizer true sizes, so that it broadcasts
    small tables and splits skewed joins of large ones. Inside an operator
    that is ``clearing`` the table ends with it; a ``lasting`` one ends with the
    operator around that one, if there is any.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with settings(df.sparkSession, BATCH_LIMITS | ONE_RUN):
        df.write.parquet(path)
    owners = _passing[:-1] if lasting else _passing
    if owners:
        owners[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, row): each document with a number of its own, as ids may be null or repeated.

    The number is the row's place in the files of the table, so the texts are
    not copied to fix it. Documents that are not a table in files are written first.
    """
    try:
        places = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return numbered(written(docs, "documents", lasting=True))
    files = places.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("number"))
    row = F.col("number") * F.lit(1 << 40) + F.col("place")
    return places.join(written(files, "files", lasting=True), "file").select("doc", row.alias("row"))
