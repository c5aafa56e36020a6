"""The traffic questions: daily traffic, top resources, hourly errors.

All are hash aggregations with map-side partial aggregation. Exact
distinct counts are planned by Spark as a (key, host) pre-aggregation
followed by a count per key, so a hot host or a hot path sends at most
one row per distinct pair per partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.columns import ratio_half_even

ERROR_LO, ERROR_HI = 400, 599


def is_error(lo: int = ERROR_LO, hi: int = ERROR_HI):
    return F.col("status_code").between(lo, hi)


def filter_errors(records: DataFrame, lo: int = ERROR_LO, hi: int = ERROR_HI) -> DataFrame:
    """Records whose status lies in [lo, hi]."""
    return records.where(is_error(lo, hi))


def drop_missing_keys(records: DataFrame, query: str) -> DataFrame:
    """Drops records that lack the keys ``query`` groups on.

    q1 and q3 need a non-empty ``log_date`` and a status; q2 needs a
    non-empty ``resource_path`` and a host. Whitespace-only values stay.
    """
    q = query.lower()
    if q in ("q1", "q3"):
        return records.where((F.col("log_date") != "") & F.col("status_code").isNotNull())
    if q == "q2":
        return records.where((F.col("resource_path") != "") & F.col("host").isNotNull())
    raise ValueError(f"unknown query {query!r}; expected q1, q2 or q3")


def daily_traffic(records: DataFrame) -> DataFrame:
    """Q1: requests and bytes per (log_date, status_code), in key order."""
    return (records.groupBy("log_date", "status_code")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("long")
                 .alias("total_bytes"))
            .orderBy("log_date", "status_code"))


def resource_stats(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Requests, bytes and exact distinct hosts per resource path."""
    if not keep_empty:
        records = records.where(F.col("resource_path") != "")
    return (records.groupBy("resource_path")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("long")
                 .alias("total_bytes"),
                 F.countDistinct("host").alias("distinct_hosts")))


def top_k(stats: DataFrame, k: int, count_col: str, key_col: str) -> DataFrame:
    """First k rows by count descending, ties by key ascending (a top-k, not a sort)."""
    return stats.orderBy(F.desc(count_col), F.asc(key_col)).limit(k)


def top_resources(records: DataFrame, k: int = 20) -> DataFrame:
    """Q2: the k most requested non-empty paths."""
    return top_k(resource_stats(records), k, "request_count", "resource_path")


def rank_resources(top: DataFrame) -> DataFrame:
    """Numbers the (already limited) top paths 1..n; ties get distinct ranks."""
    w = Window.orderBy(F.desc("request_count"), F.asc("resource_path"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def hourly_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("log_date", "log_hour").agg(
        F.count(F.lit(1)).alias("total_requests"))


def hourly_error_counts(records: DataFrame) -> DataFrame:
    return (filter_errors(records).groupBy("log_date", "log_hour")
            .agg(F.count(F.lit(1)).alias("error_count"),
                 F.countDistinct("host").alias("distinct_error_hosts")))


def _hourly(records: DataFrame, distinct_hosts) -> DataFrame:
    err = is_error()
    return (records.groupBy("log_date", "log_hour")
            .agg(F.count_if(err).alias("error_count"),
                 F.count(F.lit(1)).alias("total_requests"),
                 distinct_hosts(F.when(err, F.col("host"))).alias("distinct_error_hosts"))
            .select("log_date", "log_hour", "error_count", "total_requests",
                    F.coalesce(ratio_half_even("error_count", "total_requests", 6),
                               F.lit(0.0)).alias("error_rate"),
                    "distinct_error_hosts"))


def hourly_errors_all_hours(records: DataFrame) -> DataFrame:
    """Q3 for every hour with traffic; zeros where nothing failed."""
    return _hourly(records, F.countDistinct).orderBy("log_date", "log_hour")


def hourly_errors(records: DataFrame) -> DataFrame:
    """Q3: hours with at least one error, with rate and exact distinct error hosts.

    One aggregation over the records (no join): conditional count, total
    count and a distinct count of error hosts.
    """
    return (_hourly(records, F.countDistinct).where(F.col("error_count") > 0)
            .orderBy("log_date", "log_hour"))


def join_hourly_errors(errors: DataFrame, totals: DataFrame) -> DataFrame:
    """Q3 assembled from hourly error counts and hourly totals.

    Both inputs are already one row per hour, so the join is small; the
    optimizer may broadcast whichever side is small enough.
    """
    j = errors.join(totals, ["log_date", "log_hour"], "left")
    total = F.coalesce("total_requests", "error_count")
    return (j.select("log_date", "log_hour", "error_count", total.alias("total_requests"),
                     ratio_half_even("error_count", total, 6).alias("error_rate"),
                     "distinct_error_hosts")
            .orderBy("log_date", "log_hour"))


def distinct_error_hosts(records: DataFrame) -> DataFrame:
    return filter_errors(records).select("log_date", "log_hour", "host").distinct()


def frequent_visitors(records: DataFrame, k: int = 20) -> DataFrame:
    """The k hosts with most requests, with bytes and exact distinct paths."""
    stats = (records.groupBy("host")
             .agg(F.count(F.lit(1)).alias("request_count"),
                  F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("long")
                  .alias("total_bytes"),
                  F.countDistinct("resource_path").alias("distinct_paths")))
    return top_k(stats, k, "request_count", "host")


def _clamped_estimate(est, upper):
    return F.least(F.greatest(est, F.lit(1)), upper).cast("long")


def approx_resource_stats(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """resource_stats with a HyperLogLog++ distinct host estimate.

    Exact counts and bytes; the distinct estimate needs no (path, host)
    shuffle, only a fixed-size sketch per path and partition.
    """
    return (records.where(F.col("resource_path") != "").groupBy("resource_path")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("long")
                 .alias("total_bytes"),
                 F.approx_count_distinct("host", rsd).alias("_est"))
            .select("resource_path", "request_count", "total_bytes",
                    _clamped_estimate(F.col("_est"), F.col("request_count"))
                    .alias("distinct_hosts")))


def approx_hourly_errors(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """hourly_errors with a HyperLogLog++ distinct error host estimate."""
    err = is_error()
    return (records.groupBy("log_date", "log_hour")
            .agg(F.count_if(err).alias("error_count"),
                 F.count(F.lit(1)).alias("total_requests"),
                 F.approx_count_distinct(F.when(err, F.col("host")), rsd).alias("_est"))
            .where(F.col("error_count") > 0)
            .select("log_date", "log_hour", "error_count", "total_requests",
                    ratio_half_even("error_count", "total_requests", 6).alias("error_rate"),
                    _clamped_estimate(F.col("_est"), F.col("error_count"))
                    .alias("distinct_error_hosts"))
            .orderBy("log_date", "log_hour"))


def traffic_totals(q1_stored: DataFrame) -> DataFrame:
    """Grand totals of stored daily traffic per run."""
    return q1_stored.groupBy("run_id").agg(
        F.coalesce(F.sum("request_count"), F.lit(0)).cast("long").alias("total_requests"),
        F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"))


def overall_error_rate(q3_stored: DataFrame) -> DataFrame:
    """Error percentage per run as a ratio of sums over stored hourly rows."""
    agg = q3_stored.groupBy("run_id").agg(
        F.coalesce(F.sum("error_request_count"), F.lit(0)).cast("long").alias("total_errors"),
        F.coalesce(F.sum("total_request_count"), F.lit(0)).cast("long")
        .alias("total_requests"))
    return agg.withColumn(
        "error_rate_pct",
        F.coalesce(F.try_divide(F.col("total_errors") * F.lit(100.0), F.col("total_requests")),
                   F.lit(0.0)))


def status_class_traffic(records: DataFrame) -> DataFrame:
    """Requests and bytes per date and status class; statuses outside 200-599 are ``other``."""
    status = F.col("status_code")
    known = F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))
    name = F.when(status.between(200, 599), known).otherwise("other")
    return records.groupBy("log_date", name.alias("status_class")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("long").alias("total_bytes"))


def host_case_variants(records: DataFrame) -> DataFrame:
    """Hosts written in more than one letter case, with their spellings and requests.

    Requests are first counted per spelling, so a busy host is one row per
    partition in the shuffle.
    """
    spelt = records.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return (spelt.groupBy(F.lower("host").alias("host_lower"))
            .agg(F.sort_array(F.collect_list("host")).alias("spellings"),
                 F.sum("n").alias("request_count"))
            .where(F.size("spellings") > 1))
