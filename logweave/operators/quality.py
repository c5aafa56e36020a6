"""Reject classification and data-quality figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions import patterns as P
from logweave.operators.parsing import timed_records
from logweave.schemas import REASONS, SUMMARY_COUNT_COLUMNS

REASON_NAMES = [r for r, _ in REASONS]
#: Lines of a file that are compared in one group.
RANGE_LINES = 1 << 18


def reject_reason(line_col: str = "raw_line"):
    """The first of eight reasons that applies to the unstripped line."""
    raw = F.col(line_col)
    # Between the first [ and the first ] of the line; empty if that ] comes first.
    opened, closed = F.locate("[", raw), F.locate("]", raw)
    ts = F.substring(raw, opened + 1, F.greatest(closed - opened - 1, F.lit(0)))
    after = F.substring_index(raw, '"', -1)
    toks = F.regexp_extract_all(after, F.lit(f"({P.TOKEN})"), F.lit(1))
    status_tok = F.try_element_at(toks, F.lit(1))
    bytes_tok = F.try_element_at(toks, F.lit(2))
    return (
        F.when(C.is_blank(raw), "empty_line")
        .when(~raw.contains("[") | ~raw.contains("]"), "missing_brackets")
        .when(~raw.contains('"'), "missing_quotes")
        .when(~C.time_shape_ok(ts), "bad_timestamp")
        .when(C.token_count(raw) < 7, "truncated")
        .when(status_tok.isNull() | C.parse_integer(status_tok, "int").isNull(),
              "bad_status_code")
        .when(bytes_tok.isNull() | C.parse_bytes(bytes_tok).isNull(), "bad_bytes_field")
        .otherwise("unknown")
    )


def classify_malformed(rejects: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Adds ``reason`` to each rejected line (a valid line would be ``unknown``)."""
    return rejects.withColumn("reason", reject_reason(line_col))


def parse_stats(parsed: DataFrame) -> DataFrame:
    """One row: total_lines, parsed_ok, malformed, parse_rate (6 places, 0.0 if empty)."""
    agg = parsed.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("parsed_ok"),
    )
    return agg.select(
        "total_lines", "parsed_ok",
        (F.col("total_lines") - F.col("parsed_ok")).alias("malformed"),
        F.coalesce(C.ratio_half_even("parsed_ok", "total_lines", 6), F.lit(0.0))
        .alias("parse_rate"),
    )


def file_record_counts(parsed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Valid records per file, 0 for files with none.

    ``files`` lists (file_idx, file_name); by default the distinct file
    names of ``parsed``, numbered in ascending order.
    """
    counts = parsed.groupBy("file_name").agg(F.count_if("is_valid").alias("valid_records"))
    if files is None:
        files = counts.select(
            F.row_number().over(Window.orderBy("file_name")).cast("int").alias("file_idx"),
            "file_name")
    return (files.join(counts, "file_name", "left")
            .select("file_idx", "file_name",
                    F.coalesce("valid_records", F.lit(0)).cast("long").alias("valid_records")))


def _first_rejects(rejects: DataFrame, n: int, order=("file_name", "line_number")):
    return rejects.orderBy(*order).limit(n)


def malformed_summary(classified: DataFrame, sample_size: int = 5,
                      order=("file_name", "line_number")) -> DataFrame:
    """One row: total, eight zero-filled reason counts and the first lines as JSON.

    Counts are one pass of conditional counts; the sample is a top-n by
    input order, so only ``sample_size`` lines ever leave their partitions.
    """
    counts = classified.agg(
        F.count(F.lit(1)).alias("total_malformed"),
        *[F.count_if(F.col("reason") == r).alias(c) for r, c in REASONS],
    )
    sample = (_first_rejects(classified, sample_size, order)
              .agg(F.array_sort(F.collect_list(F.struct(*order, "raw_line"))).alias("s"))
              .select(F.to_json(F.coalesce(F.transform("s", lambda x: x["raw_line"]),
                                           F.array().cast("array<string>")))
                      .alias("sample_lines")))
    return counts.crossJoin(sample).select("total_malformed", *SUMMARY_COUNT_COLUMNS,
                                           "sample_lines")


def malformed_rollup(summary: DataFrame) -> DataFrame:
    """Report view: counts folded into five groups plus three 80-character samples."""
    # As an element, text after the array makes a second element or the whole invalid.
    wrapped = F.from_json(F.concat(F.lit("["), "sample_lines", F.lit("]")), "array<array<string>>")
    decoded = F.when(F.size(wrapped) == 1, wrapped[0])
    samples = F.coalesce(decoded, F.array().cast("array<string>"))
    return summary.select(
        "run_id", "pipeline", "total_malformed",
        F.col("empty_line_count").alias("empty_lines"),
        F.col("bad_timestamp_count").alias("bad_timestamps"),
        F.col("bad_status_count").alias("bad_status"),
        F.col("truncated_count").alias("truncated"),
        (F.col("missing_brackets_count") + F.col("missing_quotes_count")
         + F.col("bad_bytes_count") + F.col("unknown_count")).alias("other"),
        F.transform(F.slice(samples, 1, 3), lambda s: F.substring(s, 1, 80)).alias("samples"),
    )


def top_malformed_reasons(classified: DataFrame, n: int = 5) -> DataFrame:
    """The n most frequent reasons (all eight take part, zeros included)."""
    counts = classified.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REASON_NAMES])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("reject_count"))
        for r in REASON_NAMES])))
    w = Window.orderBy(F.desc("reject_count"), "reason")
    return (stacked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("rank", "reason", "reject_count"))


def malformed_samples(rejects: DataFrame, n: int = 10, width: int | None = 120,
                      line_col: str = "raw_line") -> DataFrame:
    """The first n rejects in input order, cut to ``width`` characters."""
    top = _first_rejects(rejects, n)
    sample = F.col(line_col) if width is None else F.substring(line_col, 1, width)
    w = Window.orderBy("file_name", "line_number")
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "file_name", "line_number", sample.alias("sample"))


def rejects_by_file(parsed_classified: DataFrame) -> DataFrame:
    """Reject counts per (file, reason) and their share of the file's lines.

    ``parsed_classified`` holds every line with ``is_valid`` and a
    ``reason`` (null for valid lines). One aggregation over lines per
    (file, reason) followed by a window over that small result.
    """
    per = (parsed_classified.groupBy("file_name", "reason")
           .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("file_name")
    return (per.withColumn("lines", F.sum("n").over(w))
            .where(F.col("reason").isNotNull())
            .select("file_name", "reason", F.col("n").alias("rejects"),
                    (F.col("n") / F.col("lines")).alias("share")))


def _line_ranges(lines: DataFrame, range_lines: int) -> DataFrame:
    return lines.withColumn("part", F.floor((F.col("line_number") - 1) / range_lines))


def repeated_line_report(parsed: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Per file, lines that exactly repeat the line before them: a sign of re-sent data.

    ``repeated_records`` are those that traffic figures count again. Lines are
    compared and counted per range of a file's lines, so that no task holds a
    whole file. A range's first line is compared with the last one of the range
    before, when each range is a single row.
    """
    lines = _line_ranges(parsed.select("file_name", "line_number", "raw_line", "is_valid"), range_lines)
    order = Window.partitionBy("file_name", "part").orderBy("line_number")
    lines = lines.withColumns({"again": F.col("raw_line") == F.lag("raw_line").over(order),
                               "first": F.row_number().over(order) == 1, "last": F.lead(F.lit(False), 1, True).over(order)})
    ranges = lines.groupBy("file_name", "part").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("again").alias("repeated"), F.count_if(F.col("again") & F.col("is_valid")).alias("records"),
        F.max(F.when(F.col("first"), F.col("raw_line"))).alias("head"), F.bool_or(F.col("first") & F.col("is_valid")).alias("valid_head"),
        F.max(F.when(F.col("last"), F.col("raw_line"))).alias("tail"))
    again = F.col("head") == F.lag("tail").over(Window.partitionBy("file_name").orderBy("part"))
    return ranges.withColumn("again", again).groupBy("file_name").agg(
        F.sum("lines").alias("total_lines"), (F.sum("repeated") + F.count_if("again")).alias("repeated_lines"),
        (F.sum("records") + F.count_if(F.col("again") & F.col("valid_head"))).alias("repeated_records"))


def late_line_report(records: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Per file and day, lines earlier than the line before them, and how late they are.

    Sizes the lateness that a streaming job must allow for. Lines without a
    real calendar time are passed over. Times are compared as instants, with
    their offsets taken off; the delay is against the latest instant so far
    in the file. Lines are compared and counted per range of a file's lines.
    What earlier ranges add is worked out when a range is one row per day: its
    first line may be late too, and its earliest late line lies furthest
    behind their latest instant.
    """
    timed = _line_ranges(timed_records(records).select("file_name", "line_number", "log_date", "at"), range_lines)
    order = Window.partitionBy("file_name", "part").orderBy("line_number", "at")
    seen = timed.withColumns({"before": F.lag("at").over(order), "after": F.lead("at").over(order),
                              "latest": F.max("at").over(order.rowsBetween(Window.unboundedPreceding, -1))})
    at, late = F.col("at"), F.col("at") < F.col("before")
    ranges = seen.groupBy("file_name", "part", "log_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late"), F.max(F.when(late, F.col("latest") - at)).alias("delay"),
        F.min(F.when(late, at)).alias("earliest"), F.max("at").alias("latest"),
        F.max(F.when(F.col("before").isNull(), at)).alias("head"), F.max(F.when(F.col("after").isNull(), at)).alias("tail"))
    earlier = Window.partitionBy("file_name").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({"latest": F.max("latest").over(earlier),
                                 "late_head": F.when(F.col("head") < F.last("tail", ignorenulls=True).over(earlier), F.col("head"))})
    delay = F.greatest("delay", F.col("latest") - F.least("earliest", "late_head"))
    return ranges.groupBy("file_name", "log_date").agg(
        F.sum("lines").alias("timed_lines"), (F.sum("late") + F.count("late_head")).alias("late_lines"),
        F.coalesce(F.max(delay), F.lit(0)).cast("long").alias("max_delay_seconds"))
