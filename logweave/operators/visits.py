"""What visitors do over time: visits, click paths, bursts, and paths that broke.

A visitor is a host. All files form one history, ordered by instant, then
file, then line. Only requests with a real calendar time take part.

One host may send a large share of all requests. Requests are therefore
first counted per host and second, which no host can exceed, and sequences are
followed in parts of time that hand on to each other or overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.parsing import timed_records
from logweave.operators.traffic import is_error
from logweave.sources.tables import written_once

IDLE_SECONDS = 1800
DAY = 86400


def part_of(seconds: int) -> Column:
    return F.floor(F.col("at") / seconds)


def visitor_sessions(records: DataFrame, idle_seconds: int = IDLE_SECONDS, part_seconds: int = DAY) -> DataFrame:
    """Visits: a host's requests without more than ``idle_seconds`` between one and the next.

    Each host's seconds are cut at idle gaps within parts of ``part_seconds``.
    The pieces of visits found there are then put together over the borders of
    parts; a host has few of them, however many requests it sent.
    """
    place = F.struct("file_name", "line_number")
    seconds = timed_records(records).groupBy("host", "at").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes_transferred").alias("bytes"), F.count_if(is_error()).alias("errors"),
        F.min_by("resource_path", place).alias("entry"), F.max_by("resource_path", place).alias("exit"))

    def numbered(df: DataFrame, groups: list[str], start: str, end: str) -> DataFrame:
        """Adds ``visit``, which rises by one wherever an idle gap lies before a row."""
        order = Window.partitionBy(*groups).orderBy(start)
        gap = F.col(start) - F.lag(end).over(order) > idle_seconds
        return df.withColumn("_gap", gap.cast("int")).withColumn("visit", F.coalesce(F.sum("_gap").over(order), F.lit(0)))

    def merged(df: DataFrame, groups: list[str], start: str, end: str) -> DataFrame:
        return numbered(df, groups, start, end).groupBy(*groups, "visit").agg(
            F.min(start).alias("started"), F.max(end).alias("ended"), F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"), F.sum("errors").alias("errors"),
            F.min_by("entry", start).alias("entry"), F.max_by("exit", start).alias("exit"))

    pieces = merged(seconds.withColumn("part", part_of(part_seconds)), ["host", "part"], "at", "at").drop("part", "visit")
    visits = merged(pieces, ["host"], "started", "ended")
    return visits.select("host", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
                         F.col("requests").alias("request_count"), F.col("bytes").alias("total_bytes"),
                         F.col("errors").alias("error_count"), F.col("entry").alias("entry_path"), F.col("exit").alias("exit_path"))


def navigation_steps(records: DataFrame, idle_seconds: int = IDLE_SECONDS, part_seconds: int = 4 * 3600) -> DataFrame:
    """How often visitors went from one path directly to the next within a visit.

    ``share`` is the part of all steps from that path which led to this one.
    A part of time borrows the requests of the ``idle_seconds`` before it, so
    each step is found within one part. Steps are first counted per host, then
    per pair of paths, so a popular pair is spread over its hosts.
    """
    requests = timed_records(records).select("host", "at", "file_name", "line_number", "resource_path", part_of(part_seconds).alias("own"))
    parts = requests.withColumn("part", F.explode(F.sequence("own", F.floor((F.col("at") + idle_seconds) / part_seconds))))
    order = Window.partitionBy("host", "part").orderBy("at", "file_name", "line_number")
    steps = parts.withColumns({"from_path": F.lag("resource_path").over(order), "from_at": F.lag("at").over(order)})
    steps = steps.where((F.col("own") == F.col("part")) & (F.col("at") - F.col("from_at") <= idle_seconds))
    pairs = (steps.groupBy("from_path", F.col("resource_path").alias("to_path"), "host").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("from_path", "to_path").agg(F.sum("n").alias("step_count"), F.count(F.lit(1)).alias("visitor_count")))
    totals = pairs.groupBy(F.col("from_path").alias("_from")).agg(F.sum("step_count").alias("_all"))
    return pairs.join(totals, F.col("from_path") == F.col("_from")).select(
        "from_path", "to_path", "step_count", "visitor_count", (F.col("step_count") / F.col("_all")).alias("share"))


def request_bursts(records: DataFrame, window_seconds: int = 60, part_seconds: int = DAY) -> DataFrame:
    """The most requests each host sent within any ``window_seconds``, and when first.

    A window that holds the most requests can start at one of them. A part of
    time borrows the first seconds of the next one, so windows reach over its end.
    What a window holds is the difference of two running totals: adding up each
    window by itself takes longer the more seconds of it have requests.
    """
    seconds = timed_records(records).groupBy("host", "at").agg(F.count(F.lit(1)).alias("requests"))
    own, behind = part_of(part_seconds), F.floor((F.col("at") - window_seconds + 1) / part_seconds)
    parts = seconds.withColumn("own", own).withColumn("part", F.explode(F.array_distinct(F.array(own, behind))))
    order = Window.partitionBy("host", "part").orderBy("at")

    def total(ahead: int) -> Column:
        return F.sum("requests").over(order.rangeBetween(Window.unboundedPreceding, ahead))

    found = parts.withColumn("held", total(window_seconds - 1) - total(0) + F.col("requests")).where("own = part")
    peak = F.max(F.struct("held", (-F.col("at")).alias("sooner")))
    return found.groupBy("host").agg(F.sum("requests").alias("request_count"), peak.alias("peak")).select(
        "host", "request_count", F.col("peak.held").alias("peak_requests"), F.timestamp_seconds(-F.col("peak.sooner")).alias("peak_start"))


def broken_paths(records: DataFrame) -> DataFrame:
    """Paths that worked once and have only failed since their last success.

    Everything after a path's last success is an error by itself, so the
    requests need no order: errors are compared with that one moment.
    """
    requests = timed_records(records).where("resource_path <> ''").select(
        "resource_path", "host", is_error().alias("error"), F.struct("at", "file_name", "line_number").alias("moment"))
    worked = requests.where("not error").groupBy(F.col("resource_path").alias("path")).agg(F.max("moment").alias("last"))
    since = requests.where("error").join(worked, F.col("resource_path") == F.col("path")).where("moment > last")
    return since.groupBy("resource_path").agg(
        F.timestamp_seconds(F.first("last.at")).alias("last_success_at"), F.timestamp_seconds(F.min("moment.at")).alias("broken_since"),
        F.count(F.lit(1)).alias("error_count"), F.countDistinct("host").alias("distinct_hosts"))


def unique_visitors(records: DataFrame) -> DataFrame:
    """Exact visitors per day, week, month and overall, and how many of them came for the first time.

    Dates count as written; impossible ones take no part. A host is one row
    per day from the first step on, however many requests it sent.
    """
    day = F.try_to_date("log_date", "yyyy-MM-dd")
    days = records.groupBy("host", "log_date").agg(F.count(F.lit(1)).alias("n")).withColumn("day", day)
    days = days.where((F.date_format("day", "yyyy-MM-dd") == F.col("log_date")) & (F.col("log_date") >= "0001"))
    days = days.withColumn("first", F.min("day").over(Window.partitionBy("host")))
    periods = [("day", F.col("day")), ("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")), ("all", F.lit(None).cast("date"))]
    spread = days.select("host", "n", "day", "first", F.inline(F.array(
        *[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in periods])))
    hosts = spread.groupBy("period", "start", "host").agg(F.sum("n").alias("n"), F.min("day").alias("day"), F.min("first").alias("first"))
    return hosts.groupBy("period", "start").agg(
        F.coalesce("start", F.min("day")).alias("period_start"), F.sum("n").alias("request_count"),
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("first") >= F.coalesce("start", "first")).alias("new_visitors")).drop("start")


def path_tfidf(records: DataFrame) -> DataFrame:
    """How typical each path is of each host that requested it.

    ``tfidf`` is the host's requests for the path times ln(hosts / hosts that
    requested the path); hosts are those with a non-empty path. Requests are
    counted per host and path first, and these pairs written once. The hosts
    of a path are counted there and joined back, so a path that everybody
    requests never gathers in one task: the join splits such a key.
    """
    requests = records.where("resource_path <> ''")
    pairs = written_once(requests.groupBy("host", "resource_path").agg(F.count(F.lit(1)).alias("request_count")), "pairs")
    paths = pairs.groupBy("resource_path").agg(F.count(F.lit(1)).alias("host_count"))
    hosts = pairs.agg(F.countDistinct("host").alias("hosts"))
    return (pairs.join(paths, "resource_path").crossJoin(hosts)
            .select("host", "resource_path", "request_count", "host_count",
                    (F.col("request_count") * F.ln(F.col("hosts") / F.col("host_count"))).alias("tfidf")))
