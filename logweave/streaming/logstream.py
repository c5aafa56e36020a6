"""Log files arriving in a folder, processed as a stream that survives restarts.

Each function runs the stream over whatever files are present and not yet
processed (``availableNow``), then stops; calling it again with the same
checkpoint continues where it left off. Progress and aggregation state
live in the checkpoint; the outputs are written so that a replayed
micro-batch cannot double count:

* staged records and quarantined rejects go through the file sink, whose
  commit log makes each micro-batch visible exactly once;
* running aggregates are kept in Spark's state store and every changed
  key is written per micro-batch to a folder with its epoch's number; a
  replayed micro-batch adds an identical one, and readers take one folder
  per epoch. The current value of a key is its row in the newest
  epoch. ``merge_changes`` folds these changes into one snapshot, so that
  readers of a long-running stream open that and the few changes since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import ratio_half_even
from logweave.operators import quality, traffic
from logweave.operators.parsing import parse_logs
from logweave.schemas import QUARANTINE, RECORD_COLUMNS
from logweave.sources.logfiles import latin1_text, plain_path, qualify
from logweave.sources.snapshots import current_version, finished_folders, remove_written, write_folder

DAILY_KEYS = ("log_date", "status_code")
HOURLY_KEYS = ("log_date", "log_hour", "host")

def stream_lines(spark: SparkSession, log_dir: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``log_dir`` (any depth) as Latin-1 lines with their relative path.

    Files count as new whatever their age. ``files_per_trigger`` bounds a
    micro-batch; without it everything that has arrived is one.
    """
    root = qualify(spark, log_dir).rstrip("/") + "/"
    source = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    raw = source.load(log_dir)
    path = plain_path("_metadata.file_path")
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 20)).otherwise(path)
    return raw.select(rel.alias("file_name"), latin1_text().alias("raw_line"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def incremental_ingest(spark: SparkSession, log_dir: str, table_path: str,
                       checkpoint: str) -> DataFrame:
    """Appends valid records of newly arrived files to the staged table; returns the table."""
    parsed = parse_logs(stream_lines(spark, log_dir))
    valid = parsed.where("is_valid").select("file_name", *RECORD_COLUMNS)
    _run(valid.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(table_path))
    return spark.read.parquet(table_path)


def streaming_quarantine(spark: SparkSession, log_dir: str, quarantine_path: str,
                         checkpoint: str) -> DataFrame:
    """Appends classified rejects of newly arrived files to the quarantine."""
    parsed = parse_logs(stream_lines(spark, log_dir))
    rejects = quality.classify_malformed(parsed.where(~F.col("is_valid")))
    out = rejects.select(F.col("file_name").alias("file"), "reason", "raw_line",
                         F.lit(None).cast("int").alias("batch_id"))
    _run(out.writeStream.format("json").option("ignoreNullFields", "false")
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(quarantine_path))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in QUARANTINE.fields
                       if f.name != "line_number")
    return spark.read.schema(schema).json(quarantine_path).select(
        "file", "reason", "raw_line", "batch_id")


def _current_state(spark: SparkSession, changelog: str, keys: Sequence[str]) -> tuple[DataFrame | None, int]:
    """(each key's newest row with its epoch, the last epoch); None while nothing has been stored."""
    snapshot = current_version(spark, changelog)
    merged = snapshot[0] if snapshot else -1
    changes = {e: paths for e, paths in finished_folders(spark, changelog, "epoch").items() if e > merged}
    # A replayed micro-batch wrote the same rows twice; one of its folders counts.
    folders = ([snapshot[1]] if snapshot else []) + [paths[0] for paths in changes.values()]
    if not folders:
        return None, merged
    rows = spark.read.parquet(*folders)
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v")).select(*keys, "v.*")
    return newest, max([merged, *changes])


def merge_changes(spark: SparkSession, changelog: str, keys: Sequence[str]) -> None:
    """Folds the changes that a stream has stored so far into one snapshot.

    ``keys`` are those of the stream's aggregate, ``DAILY_KEYS`` or
    ``HOURLY_KEYS``. Readers switch to the snapshot at once when it is
    complete. If the merge stops before, they still read the changes, and the
    next merge starts anew. Without new changes nothing is written. What was
    merged is removed as far as this process wrote it; folders of earlier
    processes are no longer read and may be deleted at any time. Read results
    anew after a merge, as those from before it refer to removed files.
    """
    before = current_version(spark, changelog)
    state, last = _current_state(spark, changelog, keys)
    if state is not None and (before is None or last > before[0]):
        write_folder(state, changelog, "version", last)
    merged = current_version(spark, changelog)
    if merged:
        old = [p for e, paths in finished_folders(spark, changelog, "epoch").items() if e <= merged[0] for p in paths]
        old += [p for paths in finished_folders(spark, changelog, "version").values() for p in paths if p != merged[1]]
        remove_written(spark, old)


def _run_aggregate(agg: DataFrame, changelog: str, checkpoint: str) -> None:
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_folder(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), changelog, "epoch", epoch_id)

    _run(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())


def stored_state(spark: SparkSession, changelog: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Each key's current row; an empty table while nothing has been stored."""
    state, _ = _current_state(spark, changelog, keys)
    return spark.createDataFrame([], schema) if state is None else state.drop("epoch")


def streaming_daily_traffic(spark: SparkSession, log_dir: str, changelog: str,
                            checkpoint: str) -> DataFrame:
    """Running requests and bytes per (date, status); returns the current totals.

    No watermark: late lines always count toward their own date. Without any
    log file yet the result is empty.
    """
    records = parse_logs(stream_lines(spark, log_dir)).where("is_valid")
    agg = (records.groupBy("log_date", "status_code")
           .agg(F.count(F.lit(1)).alias("request_count"),
                F.sum("bytes_transferred").alias("total_bytes")))
    _run_aggregate(agg, changelog, checkpoint)
    return stored_daily_traffic(spark, changelog)


def stored_daily_traffic(spark: SparkSession, changelog: str) -> DataFrame:
    """Daily traffic as the stream has stored it so far."""
    state = stored_state(spark, changelog, DAILY_KEYS,
                         "log_date string, status_code int, request_count long, total_bytes long")
    return (state.select("log_date", "status_code", "request_count",
                         F.col("total_bytes").cast("long").alias("total_bytes"))
            .orderBy("log_date", "status_code"))


def streaming_hourly_errors(spark: SparkSession, log_dir: str, changelog: str,
                            checkpoint: str) -> DataFrame:
    """Running hourly errors with exact distinct error hosts; returns the current figures.

    The state is keyed by (date, hour, host) with request and error counts,
    so a distinct count is exact without holding host sets per hour; the
    per-hour figures are a batch aggregation over the current state.
    """
    records = parse_logs(stream_lines(spark, log_dir)).where("is_valid")
    agg = (records.groupBy("log_date", "log_hour", "host")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(traffic.is_error()).alias("errors")))
    _run_aggregate(agg, changelog, checkpoint)
    return stored_hourly_errors(spark, changelog)


def stored_hourly_errors(spark: SparkSession, changelog: str) -> DataFrame:
    """Hourly errors as the stream has stored them so far."""
    state = stored_state(spark, changelog, HOURLY_KEYS,
                         "log_date string, log_hour int, host string, requests long, errors long")
    hourly = (state.groupBy("log_date", "log_hour")
              .agg(F.sum("errors").alias("error_count"),
                   F.sum("requests").alias("total_requests"),
                   F.count_if(F.col("errors") > 0).alias("distinct_error_hosts")))
    return (hourly.where(F.col("error_count") > 0)
            .select("log_date", "log_hour", F.col("error_count").cast("long"),
                    F.col("total_requests").cast("long"),
                    ratio_half_even("error_count", "total_requests", 6).alias("error_rate"),
                    F.col("distinct_error_hosts").cast("long"))
            .orderBy("log_date", "log_hour"))
