"""The result store: six Parquet tables linked by run_id.

A store is a folder holding ``<table>.parquet`` for each table. Runs are
appended; nothing is updated in place. Removing a run writes a new store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.schemas import REFUSED_RESULTS, STORE_TABLES

#: Beside the tables: results that the constraints do not admit, with the rule they break.
REFUSED = "refused_results"
SCHEMAS = STORE_TABLES | {REFUSED: REFUSED_RESULTS}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def store_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_store_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One store table with its stored columns; empty if it was never written."""
    schema = SCHEMAS[name]
    if not store_exists(spark, root, name):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_store_table(df: DataFrame, root: str, name: str) -> None:
    schema = SCHEMAS[name]
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    out.write.mode("append").parquet(table_path(root, name))


def read_run_results(spark: SparkSession, root: str, run_id: str) -> dict[str, DataFrame]:
    """Everything stored for one run, in report order.

    Keys: ``run`` (its record), ``malformed`` (its summary), ``q1``, ``q2``,
    ``q3`` (result rows, ordered as the report prints them).
    """
    def of(name):
        return read_store_table(spark, root, name).where(F.col("run_id") == run_id)
    return {
        "run": of("etl_runs"),
        "malformed": of("malformed_record_summary"),
        "q1": of("q1_daily_traffic").orderBy("log_date", "status_code"),
        "q2": of("q2_top_resources").orderBy(F.desc("request_count"), "resource_path"),
        "q3": of("q3_hourly_errors").orderBy("log_date", "log_hour"),
    }
