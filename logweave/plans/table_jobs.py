"""Jobs over a folder of tables (``<folder>/<name>.parquet``).

Each function takes (spark, folder) and returns the job's DataFrame,
reading the raw log lines, the record feed or the result store found
there. Jobs that write (sinks, staging, store updates) write under a
fresh folder in the session's shared working root.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import batching, feed, parsing, pseudonyms, quality, store_views, traffic, visits
from logweave.plans import etl, migration, unified
from logweave.schemas import RECORD_COLUMNS, STORE_TABLES
from logweave.session import new_work_dir, remove_own_dir
from logweave.sources import quarantine as qsink
from logweave.sources import store as store_io
from logweave.sources import tsv
from logweave.sources.tables import read_table, spread, written_once

# Parameters of the example jobs over the stored tables.
EXAMPLE_RUN_ID = "00000000-0000-4000-8000-000000000001"
EXAMPLE_LABEL = "mongodb"
EXAMPLE_LABELS = ["pig", "mapreduce", "mongodb", "hive"]
EXAMPLE_STARTED = dt.datetime(2026, 7, 1, 12, 0, 0)
EXAMPLE_COMPLETED = dt.datetime(2026, 7, 1, 12, 9, 30, 250000)
POSITION = ["file_name", "line_number"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "access_lines"))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_logs(lines(spark, folder))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid parsed records with their line position."""
    return parsing.valid_records(lines(spark, folder))


def rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with their reason."""
    p = parsed_lines(spark, folder)
    return quality.classify_malformed(p.where(~F.col("is_valid")).select(*POSITION, "raw_line"))


def store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: store_io.read_store_table(spark, folder, n) for n in STORE_TABLES}


# --- parsing ---------------------------------------------------------------

def parse_logs(spark, folder):
    return parsed_lines(spark, folder).select(*POSITION, "is_valid", *RECORD_COLUMNS)


def derive_date_hour(spark, folder):
    valid = records(spark, folder).select(*POSITION, "timestamp")
    return parsing.derive_date_hour(valid, "timestamp").select(*POSITION, "log_date", "log_hour")


def split_request(spark, folder):
    # parse_logs applies split_request to each line's request text.
    return records(spark, folder).select(*POSITION, "http_method", "resource_path",
                                         "protocol_version")


def coerce_status_bytes(spark, folder):
    fields = parsing.line_fields(lines(spark, folder)).where("shape_ok")
    return parsing.coerce_status_bytes(fields).select(
        *POSITION, "status_code", "bytes_transferred", "numbers_ok")


def split_valid(spark, folder):
    return parsed_lines(spark, folder).select(
        *POSITION, F.when(F.col("is_valid"), "record").otherwise("reject").alias("side"))


def classify_malformed(spark, folder):
    return rejects(spark, folder).select(*POSITION, "reason", "raw_line")


def filter_errors(spark, folder):
    return traffic.filter_errors(records(spark, folder)).select(
        *POSITION, "host", "log_date", "log_hour", "status_code")


# --- traffic ---------------------------------------------------------------

def daily_traffic(spark, folder):
    return traffic.daily_traffic(records(spark, folder))


def resource_stats(spark, folder):
    return traffic.resource_stats(records(spark, folder))


def top_resources(spark, folder):
    return traffic.top_resources(records(spark, folder))


def rank_resources(spark, folder):
    return traffic.rank_resources(traffic.top_resources(records(spark, folder)))


def hourly_totals(spark, folder):
    return traffic.hourly_totals(records(spark, folder))


def hourly_error_counts(spark, folder):
    return traffic.hourly_error_counts(records(spark, folder))


def hourly_errors(spark, folder):
    return traffic.hourly_errors(records(spark, folder))


def hourly_errors_all_hours(spark, folder):
    return traffic.hourly_errors_all_hours(records(spark, folder))


def join_hourly_errors(spark, folder):
    r = records(spark, folder)
    return traffic.join_hourly_errors(traffic.hourly_error_counts(r), traffic.hourly_totals(r))


def distinct_error_hosts(spark, folder):
    return traffic.distinct_error_hosts(records(spark, folder))


def frequent_visitors(spark, folder):
    return traffic.frequent_visitors(records(spark, folder))


def approx_resource_stats(spark, folder):
    return traffic.approx_resource_stats(records(spark, folder))


def approx_hourly_errors(spark, folder):
    return traffic.approx_hourly_errors(records(spark, folder))


def status_class_traffic(spark, folder):
    return traffic.status_class_traffic(records(spark, folder))


def host_case_variants(spark, folder):
    return traffic.host_case_variants(records(spark, folder))


# --- visitors --------------------------------------------------------------

def visitor_sessions(spark, folder):
    return visits.visitor_sessions(records(spark, folder))


def navigation_steps(spark, folder):
    return visits.navigation_steps(records(spark, folder))


def request_bursts(spark, folder):
    return visits.request_bursts(records(spark, folder))


def broken_paths(spark, folder):
    return visits.broken_paths(records(spark, folder))


def unique_visitors(spark, folder):
    return visits.unique_visitors(records(spark, folder))


def visitor_path_tfidf(spark, folder):
    return visits.path_tfidf(records(spark, folder))


def pseudonymized_records(spark, folder, secret: bytes | None = None):
    """Records with pseudonyms for hosts, from a written copy; without a secret, under one that nobody knows."""
    shared = pseudonyms.pseudonymized_records(records(spark, folder), secret or secrets.token_bytes(32))
    return written_once(shared.select(*POSITION, *RECORD_COLUMNS), "shared")


# --- quality ---------------------------------------------------------------

def parse_stats(spark, folder):
    return quality.parse_stats(parsed_lines(spark, folder))


def file_record_counts(spark, folder):
    return quality.file_record_counts(parsed_lines(spark, folder))


def malformed_summary(spark, folder):
    # Counts and samples are read from one copy, so that lines are parsed once.
    return quality.malformed_summary(written_once(rejects(spark, folder), "rejects"))


def malformed_rollup(spark, folder):
    return quality.malformed_rollup(read_table(spark, folder, "malformed_record_summary"))


def top_malformed_reasons(spark, folder):
    return quality.top_malformed_reasons(rejects(spark, folder))


def malformed_samples(spark, folder):
    p = parsed_lines(spark, folder)
    return quality.malformed_samples(p.where(~F.col("is_valid")).select(*POSITION, "raw_line"))


def rejects_by_file(spark, folder):
    p = parsed_lines(spark, folder)
    p = p.withColumn("reason", F.when(~F.col("is_valid"), quality.reject_reason("raw_line")))
    return quality.rejects_by_file(p)


def repeated_line_report(spark, folder):
    return quality.repeated_line_report(parsed_lines(spark, folder))


def late_line_report(spark, folder):
    return quality.late_line_report(records(spark, folder))


# --- batching --------------------------------------------------------------

def batch_fixed(spark, folder, size: int = batching.DEFAULT_BATCH_SIZE):
    return batching.batch_fixed(records(spark, folder).select(*POSITION), size).select(
        *POSITION, "ordinal", "batch_id")


def batch_by_file(spark, folder):
    positions = written_once(records(spark, folder).select(*POSITION), "positions")
    return batching.batch_by_file(positions).select(
        *POSITION, "batch_id")


def batch_adaptive(spark, folder):
    r = records(spark, folder).select(*POSITION, "host", "resource_path")
    return batching.batch_adaptive(r).select(*POSITION, "batch_id")


def batch_progress(spark, folder):
    return batching.batch_progress(parsed_lines(spark, folder).select(*POSITION, "is_valid"))


def batch_metadata_rows(spark, folder, size: int = batching.DEFAULT_BATCH_SIZE):
    valid = records(spark, folder).agg(F.count(F.lit(1)).alias("valid"))
    return batching.fixed_batch_metadata(spark, valid, size)


def batch_summary(spark, folder, size: int = batching.DEFAULT_BATCH_SIZE):
    valid = records(spark, folder).agg(F.count(F.lit(1)).alias("valid"))
    return batching.fixed_batch_summary(valid, size)


def batch_throughput(spark, folder):
    return batching.batch_throughput(read_table(spark, folder, "batch_timings"))


def resume_from_batch(spark, folder, last_batch_id: int = 0,
                      size: int = batching.DEFAULT_BATCH_SIZE):
    r = records(spark, folder)
    b = batching.batch_fixed(r, size)
    return batching.resume_from_batch(b, last_batch_id).select(
        *POSITION, "batch_id", "host", "log_date", "log_hour", "http_method",
        "resource_path", "protocol_version", "status_code", "bytes_transferred")


def run_record(spark, folder, size: int = batching.DEFAULT_BATCH_SIZE):
    stats = written_once(quality.parse_stats(parsed_lines(spark, folder)), "stats")
    batches = batching.fixed_batch_summary(
        stats.select(F.col("parsed_ok").alias("valid")), size).select("total_batches")
    return etl.run_record(stats, batches, EXAMPLE_RUN_ID, EXAMPLE_LABEL, size,
                          EXAMPLE_STARTED, EXAMPLE_COMPLETED)


# --- record feed -----------------------------------------------------------

def normalize_records(spark, folder):
    return feed.normalize_records(read_table(spark, folder, "record_feed"))


def drop_missing_keys(spark, folder, query: str = "q1"):
    return traffic.drop_missing_keys(normalize_records(spark, folder), query)


def feed_daily_traffic(spark, folder):
    return traffic.daily_traffic(drop_missing_keys(spark, folder, "q1"))


def feed_top_resources(spark, folder):
    kept = drop_missing_keys(spark, folder, "q2")
    return traffic.top_k(traffic.resource_stats(kept, keep_empty=True), 20,
                         "request_count", "resource_path")


def unified_records(spark, folder):
    """Log lines and record feed in one table below a fresh folder."""
    root = new_work_dir(spark, "unified")
    return unified.load_unified_records(lines(spark, folder), read_table(spark, folder, "record_feed"),
                                        f"{root}/records", f"{root}/quarantine")


def dedupe_feed(spark, folder):
    return feed.dedupe_feed(read_table(spark, folder, "record_feed"))


# --- result store ----------------------------------------------------------

def tag_results(spark, folder):
    return store_views.tag_results(traffic.hourly_errors(records(spark, folder)),
                                   EXAMPLE_RUN_ID, EXAMPLE_LABEL, "q3")


def check_constraints(spark, folder):
    return store_views.check_constraints(store(spark, folder))


def traffic_totals(spark, folder):
    return traffic.traffic_totals(read_table(spark, folder, "q1_daily_traffic"))


def overall_error_rate(spark, folder):
    return traffic.overall_error_rate(read_table(spark, folder, "q3_hourly_errors"))


def latest_run(spark, folder):
    return store_views.latest_run(store_io.read_store_table(spark, folder, "etl_runs"))


def run_history(spark, folder):
    return store_views.run_history(store_io.read_store_table(spark, folder, "etl_runs"))


def compare_runs(spark, folder):
    return store_views.compare_runs(spark, store_io.read_store_table(spark, folder, "etl_runs"),
                                    EXAMPLE_LABELS)


def run_report(spark, folder):
    return store_views.run_report(store(spark, folder))


def read_run_results(spark, folder):
    """The latest run's stored record, summary and results, one row per stored row."""
    latest = store_views.overall_latest(
        store_views.latest_run(store_io.read_store_table(spark, folder, "etl_runs")))
    run_id = latest.select("run_id").first()
    parts = store_io.read_run_results(spark, folder, run_id[0] if run_id else "")
    out = None
    for i, (part, df) in enumerate(parts.items()):
        rows = df.select(F.lit(i + 1).alias("part_order"), F.lit(part).alias("part"),
                         "run_id", F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def traffic_history(spark, folder):
    return store_views.traffic_history(read_table(spark, folder, "etl_runs"), read_table(spark, folder, "q1_daily_traffic"))


def _two_latest_runs(spark, folder) -> tuple[str, str]:
    latest = store_views.latest_run(store_io.read_store_table(spark, folder, "etl_runs"))
    ids = [r.run_id for r in latest.orderBy(F.desc("started_at"), "run_id").limit(2).collect()]
    ids = ids + [""] * (2 - len(ids))
    return ids[0], ids[1]


def result_agreement(spark, folder):
    run_a, run_b = _two_latest_runs(spark, folder)
    return store_views.result_agreement(read_table(spark, folder, "q1_daily_traffic"),
                                        run_a, run_b)


def purge_run(spark, folder):
    """Removes the newest run from a copy of the store written to a fresh folder."""
    latest = store_views.overall_latest(
        store_views.latest_run(store_io.read_store_table(spark, folder, "etl_runs")))
    row = latest.select("run_id").first()
    return etl.purge_run(spark, folder, row[0] if row else "", new_work_dir(spark, "store"))


def migrate_store(spark, folder):
    """Moves the stored tables into strictly typed ones in a fresh folder."""
    out = new_work_dir(spark, "migrated")
    return migration.migrate_store(store(spark, folder), f"{out}/store", f"{out}/refused")


# --- sinks -----------------------------------------------------------------

def stage_records(spark, folder, keep: bool = False):
    path = new_work_dir(spark, "staged")
    staged = etl.stage_records(records(spark, folder), path)
    if keep:
        return staged
    # The rows read back outlive the table: a reliable checkpoint in the
    # shared folder keeps them recoverable after the table is removed.
    kept = staged.checkpoint(eager=True)
    remove_own_dir(spark, path)
    return kept


def write_batch_tsv(spark, folder, size: int = batching.DEFAULT_BATCH_SIZE):
    b = batching.batch_fixed(records(spark, folder), size)
    return tsv.write_batch_tsv(b, new_work_dir(spark, "batches"))


def scan_records_tsv(spark, folder, size: int = batching.DEFAULT_BATCH_SIZE):
    path = new_work_dir(spark, "batches")
    tsv.write_batch_tsv(batching.batch_fixed(records(spark, folder), size), path)
    return tsv.scan_records_tsv(spark, path)


def export_results(spark, folder):
    return tsv.export_results(traffic.daily_traffic(records(spark, folder)),
                              new_work_dir(spark, "export"))


def scan_results_tsv(spark, folder):
    path = new_work_dir(spark, "export")
    tsv.export_results(traffic.daily_traffic(records(spark, folder)), path)
    return tsv.scan_results_tsv(spark, path, "q1")


def write_quarantine(spark, folder):
    return qsink.write_quarantine(rejects(spark, folder), new_work_dir(spark, "quarantine"))


def write_result_store(spark, folder):
    # Every table is made from one parse; only rejects keep their line.
    raw = F.when(~F.col("is_valid"), F.col("raw_line"))
    p = written_once(parsed_lines(spark, folder).withColumn("raw_line", raw), "parsed")
    r, bad = parsing.split_valid(p)
    bad = quality.classify_malformed(bad.select(*POSITION, "raw_line"))
    stats = quality.parse_stats(p)
    meta = batching.fixed_batch_metadata(spark, stats.select(F.col("parsed_ok").alias("valid")),
                                         batching.DEFAULT_BATCH_SIZE)
    tags = [F.lit(EXAMPLE_RUN_ID).alias("run_id"), F.lit(EXAMPLE_LABEL).alias("pipeline")]
    tables = {
        "batch_metadata": meta.select(*tags, "*"),
        "q1_daily_traffic": store_views.tag_results(traffic.daily_traffic(r), EXAMPLE_RUN_ID,
                                                    EXAMPLE_LABEL, "q1"),
        "q2_top_resources": store_views.tag_results(traffic.top_resources(r), EXAMPLE_RUN_ID,
                                                    EXAMPLE_LABEL, "q2"),
        "q3_hourly_errors": store_views.tag_results(traffic.hourly_errors(r), EXAMPLE_RUN_ID,
                                                    EXAMPLE_LABEL, "q3"),
        "malformed_record_summary": quality.malformed_summary(bad)
        .select(*tags, "*"),
        "etl_runs": etl.run_record(stats, meta.agg(F.count(F.lit(1)).alias("total_batches")),
                                   EXAMPLE_RUN_ID, EXAMPLE_LABEL, batching.DEFAULT_BATCH_SIZE,
                                   EXAMPLE_STARTED, EXAMPLE_COMPLETED),
    }
    return etl.write_result_store(tables, new_work_dir(spark, "store"))

