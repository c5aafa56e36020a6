"""Records delivered by an older producer under alias field names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.columns import strip_ws

# Alias names per field, in order of preference.
ALIASES = {
    "host": ["host", "ip"],
    "http_method": ["method", "http_method"],
    "resource_path": ["url", "resource_path"],
    "protocol": ["protocol"],
    "status_code": ["status", "status_code"],
    "bytes_transferred": ["size", "bytes", "bytes_transferred"],
}
NUMERIC = {"status_code": "int", "bytes_transferred": "long"}
FEED_TIME_FORMAT = "d/MMM/yyyy:H:m:s"


def _first_present(df: DataFrame, field: str):
    names = [n for n in ALIASES[field] if n in df.columns]
    if field in NUMERIC:
        vals = [F.nullif(F.col(n).cast(NUMERIC[field]), F.lit(0)) for n in names]
        default = F.lit(0).cast(NUMERIC[field])
    else:
        vals = [F.nullif(F.col(n).cast("string"), F.lit("")) for n in names]
        default = F.lit("")
    return F.coalesce(*vals, default)


def normalize_records(df: DataFrame) -> DataFrame:
    """One eight-column record per input row, taking the first usable alias.

    A datetime ``timestamp_dt`` wins over text; text is read from its first
    20 characters as ``DD/Mon/YYYY:HH:MM:SS`` (month in any case, real
    calendar times only). Missing time gives log_date '' and log_hour -1.
    """
    ts_dt = F.col("timestamp_dt") if "timestamp_dt" in df.columns else F.lit(None)
    if "timestamp" in df.columns:
        text = F.nullif(strip_ws(F.substring(F.col("timestamp"), 1, 20)), F.lit(""))
        parsed = F.try_to_timestamp(text, F.lit(FEED_TIME_FORMAT))
    else:
        parsed = F.lit(None).cast("timestamp")
    date_of = F.coalesce(F.date_format(ts_dt, "yyyy-MM-dd"),
                         F.date_format(parsed, "yyyy-MM-dd"), F.lit(""))
    hour_of = F.coalesce(F.hour(ts_dt), F.hour(parsed), F.lit(-1)).cast("int")
    keep = ["feed_id"] if "feed_id" in df.columns else []
    return df.select(
        *keep,
        _first_present(df, "host").alias("host"),
        date_of.alias("log_date"),
        hour_of.alias("log_hour"),
        _first_present(df, "http_method").alias("http_method"),
        _first_present(df, "resource_path").alias("resource_path"),
        _first_present(df, "protocol").alias("protocol"),
        _first_present(df, "status_code").alias("status_code"),
        _first_present(df, "bytes_transferred").alias("bytes_transferred"),
    )


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per delivery id; re-sent copies are identical, so any copy will do.

    ``dropDuplicates`` on the id pre-aggregates per partition before the
    shuffle, so a delivery re-sent many times costs one row per partition.
    """
    return feed.dropDuplicates(["feed_id"])
