"""Log files that may be delivered again: the latest delivery of each file counts.

Every delivery adds two folders below the store: its valid records, and its
traffic per file, date and status. The second one is written last and makes
the delivery count. Nothing else is rewritten, so files that were not delivered
again stay as they are, and daily traffic is a sum over small rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.parsing import parse_logs
from logweave.schemas import RECORD_COLUMNS
from logweave.sources.snapshots import finished_folders, write_folder

TRAFFIC = "file_name string, log_date string, status_code int, request_count long, total_bytes long, delivery long"


def _latest(spark: SparkSession, store: str, upto: int | None = None) -> DataFrame:
    """Traffic rows of each file's latest delivery, of those up to number ``upto``."""
    found = {n: paths[0] for n, paths in finished_folders(spark, os.path.join(store, "traffic"), "delivery").items()
             if upto is None or n <= upto}
    if not found:
        return spark.createDataFrame([], TRAFFIC)
    rows = spark.read.schema(TRAFFIC).parquet(*found.values())
    latest = rows.groupBy("file_name").agg(F.max("delivery").alias("delivery"))
    return rows.join(latest, ["file_name", "delivery"])


def delivered_traffic(spark: SparkSession, store: str, upto: int | None = None) -> DataFrame:
    """Daily traffic over the latest delivery of every file."""
    return (_latest(spark, store, upto).where("log_date is not null").groupBy("log_date", "status_code")
            .agg(F.sum("request_count").alias("request_count"), F.sum("total_bytes").alias("total_bytes")))


def delivered_records(spark: SparkSession, store: str) -> DataFrame:
    """The valid records of every file's latest delivery, with their file name."""
    counting = finished_folders(spark, os.path.join(store, "traffic"), "delivery")
    folders = [paths[0] for n, paths in finished_folders(spark, os.path.join(store, "records"), "delivery").items() if n in counting]
    latest = _latest(spark, store).select("file_name", "delivery").distinct()
    return spark.read.parquet(*folders).join(latest, ["file_name", "delivery"]).select("file_name", *RECORD_COLUMNS)


def deliver_files(lines: DataFrame, store: str) -> DataFrame:
    """Takes in whole log files, replacing earlier deliveries of the same files.

    ``lines`` has file_name and raw_line. A file without a valid line replaces
    its earlier records by none. If the job stops halfway the delivery does not
    count, and delivering again repairs it. One delivery runs at a time.

    Returns the figures of daily traffic that changed, 0 standing for none.
    """
    spark = lines.sparkSession
    begun = [n for part in ("records", "traffic") for n in finished_folders(spark, os.path.join(store, part), "delivery")]
    number = max(begun, default=-1) + 1
    delivery = F.lit(number).cast("long").alias("delivery")
    parsed = parse_logs(lines.select("file_name", "raw_line")).where("is_valid").select("file_name", *RECORD_COLUMNS, delivery)
    records = spark.read.schema(parsed.schema).parquet(write_folder(parsed, os.path.join(store, "records"), "delivery", number))
    counted = records.groupBy("file_name", "log_date", "status_code").agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("bytes_transferred").alias("total_bytes"))
    # A file without a valid line has one row without a date.
    traffic = lines.select("file_name").distinct().join(counted, "file_name", "left")
    write_folder(traffic.select("*", delivery), os.path.join(store, "traffic"), "delivery", number)

    def state(upto: int, tag: str) -> DataFrame:
        return delivered_traffic(spark, store, upto).select(
            "log_date", "status_code", F.col("request_count").alias(f"requests_{tag}"), F.col("total_bytes").alias(f"bytes_{tag}"))

    figures = ["requests_before", "requests_after", "bytes_before", "bytes_after"]
    both = state(number - 1, "before").join(state(number, "after"), ["log_date", "status_code"], "full")
    return both.select("log_date", "status_code", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures]).where(
        "requests_before <> requests_after or bytes_before <> bytes_after")
