"""Views over the result store: tagging, constraint checks, run lookups, reports.

Store tables grow with every run, and one label can hold most runs, so
run lookups are built from aggregations (partial per partition) and small
broadcast joins rather than windows partitioned by label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import is_calendar_date
from logweave.operators.constraints import row_rules

RUN_FIELDS = ["run_id", "pipeline", "batch_size", "total_records", "malformed_records",
              "num_batches", "avg_batch_size", "runtime_seconds", "started_at", "completed_at"]


def _stored_date(c: str):
    return F.when(is_calendar_date(c), F.to_date(F.col(c), "yyyy-MM-dd"))


def tag_results(result: DataFrame, run_id: str, label: str, query_name: str) -> DataFrame:
    """Adds run tags, renames to stored names and casts to stored types."""
    q = query_name.lower()
    tags = [F.lit(run_id).alias("run_id"), F.lit(label).alias("pipeline"),
            F.lit(q).alias("query_name")]
    if q == "q1":
        return result.select(*tags, _stored_date("log_date").alias("log_date"),
                             F.col("status_code").try_cast("smallint").alias("status_code"),
                             F.col("request_count").cast("long").alias("request_count"),
                             F.col("total_bytes").cast("long").alias("total_bytes"))
    if q == "q2":
        return result.select(*tags, "resource_path",
                             F.col("request_count").cast("long").alias("request_count"),
                             F.col("total_bytes").cast("long").alias("total_bytes"),
                             F.col("distinct_hosts").try_cast("int")
                             .alias("distinct_host_count"))
    if q == "q3":
        return result.select(*tags, _stored_date("log_date").alias("log_date"),
                             F.col("log_hour").try_cast("smallint").alias("log_hour"),
                             F.col("error_count").cast("long").alias("error_request_count"),
                             F.col("total_requests").cast("long").alias("total_request_count"),
                             F.col("error_rate").try_cast("decimal(10,6)").alias("error_rate"),
                             F.col("distinct_error_hosts").try_cast("int")
                             .alias("distinct_error_hosts"))
    raise ValueError(f"unknown query {query_name!r}")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule): one conditional-count pass per table.

    Orphans are an anti join against the distinct run ids of ``etl_runs``.
    """
    parts = []
    run_ids = tables["etl_runs"].select("run_id").where(F.col("run_id").isNotNull()).distinct()
    for name, df in tables.items():
        rules = row_rules(df.columns)
        agg = df.agg(*[F.count_if(cond).alias(r) for r, cond in rules.items()],
                     F.count("run_id").alias("_rows"),
                     F.countDistinct("run_id").alias("_ids"))
        stacked = [F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"),
                            F.col(r).cast("long").alias("violations")) for r in rules]
        if name == "etl_runs":
            stacked.append(F.struct(F.lit(name).alias("table_name"),
                                    F.lit("duplicate_run_id").alias("rule"),
                                    (F.col("_rows") - F.col("_ids")).cast("long").alias("violations")))
        parts.append(agg.select(F.inline(F.array(*stacked))))
        if name != "etl_runs":
            orphans = df.join(run_ids, "run_id", "left_anti").agg(
                F.count(F.lit(1)).cast("long").alias("violations"))
            parts.append(orphans.select(F.lit(name).alias("table_name"),
                                        F.lit("orphan").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "rule")


def latest_run(runs: DataFrame) -> DataFrame:
    """Newest run per label: latest start, then smallest id, then latest completion."""
    per_run = runs.where("pipeline is not null").groupBy("pipeline", "run_id").agg(
        F.max("started_at").alias("newest"),
        F.max_by(F.struct(*[c for c in RUN_FIELDS if c != "pipeline"]),
                 F.struct("completed_at", "started_at", "total_records")).alias("r"))
    first = F.struct(-F.unix_micros("newest"), F.col("run_id").isNull(), F.col("run_id"))
    best = (per_run.where("newest is not null").groupBy("pipeline")
            .agg(F.min_by("r", first).alias("r")).where("r.run_id is not null"))
    return best.select("pipeline", "r.run_id", "r.started_at", "r.completed_at",
                       "r.total_records", "r.malformed_records", "r.num_batches",
                       "r.avg_batch_size", "r.runtime_seconds")


def overall_latest(latest: DataFrame) -> DataFrame:
    """The single newest run among per-label latest runs, by the same rules."""
    return latest.orderBy(F.desc("started_at"), "run_id", F.desc("completed_at")).limit(1)


def run_history(runs: DataFrame, label: str | None = None) -> DataFrame:
    if label is not None:
        runs = runs.where(F.col("pipeline") == label)
    return runs.select(*RUN_FIELDS).orderBy(F.desc("started_at"))


def compare_runs(spark: SparkSession, runs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One row per requested label, in request order, with its latest run."""
    wanted = spark.createDataFrame([(i + 1, lab) for i, lab in enumerate(labels)],
                                   "position int, pipeline string")
    latest = latest_run(runs)
    return (wanted.join(latest, "pipeline", "left")
            .select("position", "pipeline", F.col("run_id").isNotNull().alias("found"),
                    "run_id", "total_records", "num_batches", "avg_batch_size",
                    "runtime_seconds", "malformed_records")
            .orderBy("position"))


def run_report(tables: dict[str, DataFrame], run_id: str | None = None,
               label: str | None = None) -> DataFrame:
    """Report header for one run: record, folded malformed counts, totals, error rate."""
    runs = tables["etl_runs"]
    if run_id is not None:
        chosen = runs.where(F.col("run_id") == run_id).select("run_id").distinct()
    else:
        latest = latest_run(runs)
        if label is not None:
            latest = latest.where(F.col("pipeline") == label)
        chosen = overall_latest(latest).select("run_id")
    record = (runs.join(F.broadcast(chosen), "run_id", "left_semi").groupBy("run_id")
              .agg(F.max_by(F.struct(*[c for c in RUN_FIELDS if c != "run_id"]),
                            F.struct("completed_at", "started_at")).alias("r"))
              .select("run_id", "r.*"))
    summary = (tables["malformed_record_summary"]
               .join(F.broadcast(chosen), "run_id", "left_semi").groupBy("run_id")
               .agg(F.max_by(F.struct("total_malformed", "empty_line_count",
                                      "bad_timestamp_count", "bad_status_count",
                                      "truncated_count", "missing_brackets_count",
                                      "missing_quotes_count", "bad_bytes_count",
                                      "unknown_count"), F.col("total_malformed")).alias("m")))
    q1 = (tables["q1_daily_traffic"].join(F.broadcast(chosen), "run_id", "left_semi")
          .groupBy("run_id").agg(F.sum("request_count").alias("total_requests"),
                                 F.sum("total_bytes").alias("total_bytes")))
    q3 = (tables["q3_hourly_errors"].join(F.broadcast(chosen), "run_id", "left_semi")
          .groupBy("run_id").agg(F.sum("error_request_count").alias("error_requests"),
                                 F.sum("total_request_count").alias("hour_requests")))
    j = record.join(summary, "run_id", "left").join(q1, "run_id", "left") \
        .join(q3, "run_id", "left")

    def z(c):
        return F.coalesce(c, F.lit(0)).cast("long")
    other = (z(F.col("m.missing_brackets_count")) + z(F.col("m.missing_quotes_count"))
             + z(F.col("m.bad_bytes_count")) + z(F.col("m.unknown_count")))
    err, hours = z(F.col("error_requests")), z(F.col("hour_requests"))
    return j.select(
        "run_id", "pipeline", "total_records", "malformed_records", "num_batches",
        "avg_batch_size", "runtime_seconds", "started_at",
        z(F.col("m.total_malformed")).alias("total_malformed"),
        z(F.col("m.empty_line_count")).alias("empty_lines"),
        z(F.col("m.bad_timestamp_count")).alias("bad_timestamps"),
        z(F.col("m.bad_status_count")).alias("bad_status"),
        z(F.col("m.truncated_count")).alias("truncated"),
        other.alias("other"),
        z(F.col("total_requests")).alias("total_requests"),
        z(F.col("total_bytes")).alias("total_bytes"),
        err.alias("error_requests"), hours.alias("hour_requests"),
        F.when(hours > 0, err * F.lit(100.0) / hours).otherwise(F.lit(0.0))
        .alias("error_rate_pct"))


def result_agreement(q1_stored: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Dates and statuses where two runs' stored daily traffic differs."""
    def side(run, tag):
        return (q1_stored.where(F.col("run_id") == run)
                .groupBy(F.col("log_date").cast("string").alias("log_date"),
                         F.col("status_code").cast("int").alias("status_code"))
                .agg(F.sum("request_count").alias(f"requests_{tag}"),
                     F.sum("total_bytes").alias(f"bytes_{tag}")))
    j = side(run_a, "a").join(side(run_b, "b"), ["log_date", "status_code"], "full")
    differs = (~F.col("requests_a").eqNullSafe(F.col("requests_b"))
               | ~F.col("bytes_a").eqNullSafe(F.col("bytes_b")))
    return (j.where(differs)
            .select("log_date", "status_code", "requests_a", "requests_b", "bytes_a", "bytes_b")
            .orderBy("log_date", "status_code"))


def traffic_history(runs: DataFrame, q1_stored: DataFrame) -> DataFrame:
    """Daily traffic over all runs: each date has the figures of the newest run that covers it.

    Runs overlap in dates. A date is taken from one run as a whole, so its
    figures always belong together.
    """
    started = runs.groupBy("run_id").agg(F.max("started_at").alias("started"))
    stored = (q1_stored.groupBy("run_id", "log_date", "status_code")
              .agg(F.sum("request_count").alias("request_count"), F.sum("total_bytes").alias("total_bytes"))
              .join(started, "run_id"))
    newest = F.struct(-F.unix_micros("started"), "run_id")
    chosen = stored.groupBy("log_date").agg(F.min_by("run_id", newest).alias("run_id"))
    return stored.join(chosen, ["log_date", "run_id"]).select("log_date", "status_code", "request_count", "total_bytes", "run_id")
