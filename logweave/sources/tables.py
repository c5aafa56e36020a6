"""Input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spreads rows over the session's cores when the scan gives fewer splits.

    A single large row group or a few gzip files would otherwise leave the
    line parsing to a few tasks. Inputs that already have at least one
    split per core are returned unchanged, so large inputs pay no shuffle.
    With ``keys``, which should name each row, rows are hashed on those
    columns. Without, they are dealt by their place in the split: this reads
    no further column, but is only safe right after a file scan, where a
    repeated task meets the rows in the same order. Equal rows are spread in
    both cases.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    if keys:
        return df.repartition(target, *keys)
    return (df.withColumn("_place", F.monotonically_increasing_id())
            .repartition(target, "_place").drop("_place"))


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows from a copy in the shared folder, for jobs that read them several times."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
