"""The end-to-end job: read log files, parse, quarantine, stage, query, store.

Three run shapes share one plan:

* ``standard``  -- classified rejects, Q3 with error hours only, timed run.
* ``all_hours`` -- Q3 keeps hours without errors, rejects filed as unknown,
  runtime stored as 0; batch size -1 means one batch per file.
* ``tsv_batches`` -- valid records go through one tab-separated file per
  batch and the queries read those files back; impossible times become an
  empty date and hour -1 and are dropped by the queries' key checks.

Lines are parsed once: one write of the parsed lines (partitioned by
validity, so each side is read by partition pruning) feeds the
quarantine, the staged records and all queries.

Real logs hold lines with impossible dates or endless paths. Results made
from them break the store's constraints; such rows are set aside beside the
store, with their values and the broken rule, and everything else is stored.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import ratio_half_even
from logweave.operators import batching, quality, store_views, traffic
from logweave.operators.constraints import broken_rule, check_run_names
from logweave.operators.parsing import parse_logs
from logweave.schemas import RECORD, RECORD_COLUMNS, STORE_WRITE_ORDER
from logweave.session import path_exists, remove_own_dir
from logweave.sources import quarantine as qsink
from logweave.sources import store as store_io
from logweave.sources import tsv
from logweave.sources.logfiles import scan_logs_with_position
from logweave.sources.tables import spread

QUERY_NAMES = ("q1", "q2", "q3")
DEFAULT_LABELS = {"standard": "mongodb", "all_hours": "mapreduce", "tsv_batches": "pig"}


def select_queries(names: str | Sequence[str] | None) -> list[str]:
    """Query names, case ignored and repeats dropped; empty or ``all`` means all three."""
    if names is None:
        return list(QUERY_NAMES)
    if isinstance(names, str):
        names = [n for n in names.replace(",", " ").split()]
    chosen = [n.strip().lower() for n in names]
    for k in chosen:
        if k != "all" and k not in QUERY_NAMES:
            raise ValueError(f"unknown query {k!r}; choose from q1, q2, q3 or all")
    if "all" in chosen:
        return list(QUERY_NAMES)
    return [q for q in QUERY_NAMES if q in chosen] or list(QUERY_NAMES)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stage_records(records: DataFrame, path: str) -> DataFrame:
    """Writes records once (replacing earlier content) and reads them back typed."""
    records.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(path)
    return records.sparkSession.read.schema(RECORD).parquet(path)


def run_record(stats: DataFrame, batches: DataFrame, run_id: str, label: str,
               batch_size: int, started_at: dt.datetime, completed_at: dt.datetime,
               runtime_zero: bool = False) -> DataFrame:
    """The etl_runs row from parse statistics and batch statistics.

    ``stats`` has total_lines and parsed_ok; ``batches`` has total_batches.
    Stored times are cut to whole seconds; the runtime keeps three places.
    """
    s = started_at.replace(microsecond=0)
    c = completed_at.replace(microsecond=0)
    runtime = 0.0 if runtime_zero else (completed_at - started_at).total_seconds()
    avg = F.coalesce(ratio_half_even("parsed_ok", "total_batches", 2), F.lit(0.0))
    return stats.crossJoin(batches).select(
        F.lit(run_id).alias("run_id"), F.lit(label).alias("pipeline"),
        F.lit(int(batch_size)).cast("int").alias("batch_size"),
        F.col("total_lines").cast("long").alias("total_records"),
        (F.col("total_lines") - F.col("parsed_ok")).cast("long").alias("malformed_records"),
        F.col("total_batches").cast("int").alias("num_batches"),
        avg.cast("decimal(12,2)").alias("avg_batch_size"),
        F.lit(round(runtime, 3)).cast("decimal(12,3)").alias("runtime_seconds"),
        F.lit(s).cast("timestamp").alias("started_at"),
        F.lit(c).cast("timestamp").alias("completed_at"))


def write_result_store(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Appends one run's rows to the store tables, the run record last.

    Missing or empty tables write nothing. Returns rows appended per table.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in STORE_WRITE_ORDER:
        df = tables.get(name)
        n = 0
        if df is not None:
            df = df.cache()
            n = df.count()
            if n:
                store_io.append_store_table(df, root, name)
            df.unpersist()
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def purge_run(spark: SparkSession, root: str, run_id: str, out_root: str) -> DataFrame:
    """Writes a copy of the store without one run's rows; returns rows removed per table.

    Results of the run that were set aside are left out of the copy as well.
    """
    counts = []
    refused = store_io.read_store_table(spark, root, store_io.REFUSED).where(F.col("run_id") != run_id)
    if not refused.isEmpty():
        refused.write.mode("errorifexists").parquet(store_io.table_path(out_root, store_io.REFUSED))
    for name in STORE_WRITE_ORDER:
        df = store_io.read_store_table(spark, root, name)
        removed = df.where(F.col("run_id").eqNullSafe(F.lit(run_id))).count()
        df.where(~F.col("run_id").eqNullSafe(F.lit(run_id))).write.mode("errorifexists") \
            .parquet(store_io.table_path(out_root, name))
        counts.append((name, removed))
    return spark.createDataFrame(counts, "table_name string, rows_removed long")


def _calendar_time(ts: str):
    """Date and hour of time text when it is a real calendar time, else '' and -1."""
    t = F.try_to_timestamp(F.substring(F.col(ts), 1, 20), F.lit("dd/MMM/yyyy:HH:mm:ss"))
    return (F.coalesce(F.date_format(t, "yyyy-MM-dd"), F.lit("")),
            F.coalesce(F.hour(t), F.lit(-1)).cast("int"))


def check_new_run(spark: SparkSession, store_root: str, run_id: str, label: str) -> None:
    """Refuses a run that the store could not hold or already holds, before anything is written."""
    check_run_names(run_id, label)
    if path_exists(spark, store_io.table_path(store_root, "etl_runs")):
        runs = store_io.read_store_table(spark, store_root, "etl_runs")
        if not runs.where(F.col("run_id") == run_id).isEmpty():
            raise ValueError(f"run {run_id!r} is already stored; nothing was written")


def checked_result(result: DataFrame, path: str) -> DataFrame:
    """The result, worked out once into ``path``, with the first store constraint each row breaks."""
    stored = [{"distinct_hosts": "distinct_host_count"}.get(c, c) for c in result.columns]
    result.toDF(*stored).withColumn("rule", broken_rule(stored)).toDF(*result.columns, "rule") \
        .write.mode("overwrite").parquet(path)
    return result.sparkSession.read.parquet(path)


def refused_rows(checked: DataFrame, run_id: str, label: str, query: str) -> DataFrame:
    """The rows that break a constraint, as the store keeps them aside."""
    values = [c for c in checked.columns if c != "rule"]
    return checked.where("rule is not null").select(
        F.lit(run_id).alias("run_id"), F.lit(label).alias("pipeline"), F.lit(query).alias("query_name"),
        "rule", F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("result"))


def run_pipeline(spark: SparkSession, paths: Sequence[str], store_root: str, work_root: str,
                 run_id: str, label: str | None = None, batch_size: int = 50000,
                 queries: str | Sequence[str] | None = None, names: Sequence[str] | None = None,
                 quarantine_path: str | None = None, keep_staged: bool = False,
                 mode: str = "standard") -> DataFrame:
    """Runs one load and returns its stored run record.

    ``paths`` are log files in input order, ``names`` the file names to
    record for them. Rejects are appended to ``quarantine_path`` (if given),
    valid records staged under ``work_root``, results and statistics
    appended to the store at ``store_root``, with the run record last. Result
    rows that the store's constraints do not admit go to its table
    ``refused_results`` instead. A run id that is stored already, or an id or
    label that is too long, is an error before anything is read or written.
    """
    if mode not in DEFAULT_LABELS:
        raise ValueError(f"unknown mode {mode!r}")
    chosen = select_queries(queries)
    label = label or DEFAULT_LABELS[mode]
    by_file = mode == "all_hours" and batch_size == -1
    if not by_file and (batch_size is None or batch_size < 1):
        raise ValueError(f"batch size must be at least 1, got {batch_size!r}")
    check_new_run(spark, store_root, run_id, label)
    started = _now()
    # Working folders that this run creates, and so may remove afterwards.
    made = [os.path.join(work_root, d) for d in ("parsed_lines", "staged", "batches", "results")]
    made = [d for d in made if not path_exists(spark, d)]
    # One parse of every line, written once.
    lines = spread(scan_logs_with_position(spark, paths, names), "file_name", "line_number")
    parsed = parse_logs(lines)
    parsed = parsed.withColumn("reason", F.when(~F.col("is_valid"),
                                                quality.reject_reason("raw_line")))
    if mode != "standard":
        parsed = parsed.withColumn("reason", F.when(~F.col("is_valid"), F.lit("unknown")))
    parsed = parsed.withColumn("raw_line", F.when(~F.col("is_valid"), F.col("raw_line")))
    lines_path = os.path.join(work_root, "parsed_lines")
    side = F.when(F.col("is_valid"), F.lit("record")).otherwise(F.lit("reject"))
    parsed.withColumn("side", side).write.mode("overwrite").partitionBy("side") \
        .parquet(lines_path)
    try:
        staged_all = spark.read.parquet(lines_path)
        rejects = staged_all.where(F.col("side") == "reject")
        records = staged_all.where(F.col("side") == "record").select(
            "file_name", "line_number", *RECORD_COLUMNS)
        stats = quality.parse_stats(staged_all)
        valid_n = stats.select(F.col("parsed_ok").alias("valid"))

        if by_file:
            batched = batching.batch_by_file(records)
            meta = batching.batch_metadata_rows(batched, -1)
        else:
            meta = batching.fixed_batch_metadata(spark, valid_n, batch_size)
        batches = meta.agg(F.count(F.lit(1)).alias("total_batches"))

        if mode == "tsv_batches":
            tsv_path = os.path.join(work_root, "batches")
            dated = records.withColumns(dict(zip(("log_date", "log_hour"),
                                                 _calendar_time("timestamp"))))
            # Staging of a fresh run replaces the previous run's batch files.
            tsv.write_batch_tsv(batching.batch_fixed(dated, batch_size), tsv_path,
                                mode="overwrite")
            # The batch files are read back once; every query reads the typed rows.
            staged = os.path.join(work_root, "staged")
            tsv.scan_records_tsv(spark, tsv_path).write.mode("overwrite").parquet(staged)
            query_rows = spark.read.parquet(staged)
        else:
            query_rows = stage_records(records, os.path.join(work_root, "staged"))

        results = {}
        if "q1" in chosen:
            src = traffic.drop_missing_keys(query_rows, "q1") if mode == "tsv_batches" \
                else query_rows
            results["q1"] = traffic.daily_traffic(src)
        if "q2" in chosen:
            src = traffic.drop_missing_keys(query_rows, "q2") if mode == "tsv_batches" \
                else query_rows
            results["q2"] = traffic.top_resources(src)
        if "q3" in chosen:
            src = traffic.drop_missing_keys(query_rows, "q3") if mode == "tsv_batches" \
                else query_rows
            results["q3"] = (traffic.hourly_errors_all_hours(src) if mode == "all_hours"
                             else traffic.hourly_errors(src))
        checked = {q: checked_result(df, os.path.join(work_root, "results", q))
                   for q, df in results.items()}
        if quarantine_path:
            qsink.write_quarantine(rejects, quarantine_path)
        tagged = {q: store_views.tag_results(df.where("rule is null"), run_id, label, q)
                  for q, df in checked.items()}
        for q, df in checked.items():
            refused = refused_rows(df, run_id, label, q)
            if not refused.isEmpty():
                store_io.append_store_table(refused, store_root, store_io.REFUSED)
        summary = quality.malformed_summary(rejects)
        children = {
            "batch_metadata": meta.select(F.lit(run_id).alias("run_id"),
                                          F.lit(label).alias("pipeline"), "*"),
            "q1_daily_traffic": tagged.get("q1"),
            "q2_top_resources": tagged.get("q2"),
            "q3_hourly_errors": tagged.get("q3"),
            "malformed_record_summary": summary.select(
                F.lit(run_id).alias("run_id"), F.lit(label).alias("pipeline"), "*"),
        }
        write_result_store({k: v for k, v in children.items() if v is not None}, store_root)
        completed = _now()
        record = run_record(stats, batches, run_id, label,
                            -1 if by_file else batch_size, started, completed,
                            runtime_zero=mode != "standard")
        store_io.append_store_table(record, store_root, "etl_runs")
        out = store_io.read_store_table(spark, store_root, "etl_runs").where(
            F.col("run_id") == run_id)
        return out
    finally:
        if not keep_staged:
            for d in made:
                remove_own_dir(spark, d)
