"""Turning raw log lines into typed records.

Every rule is a built-in column expression. The line pattern is evaluated
once per line: its capture groups come back as one array, and a generator
(``inline`` of a one-element array) sits between that array and its uses,
so the optimizer cannot copy the regex into each filter or projection
that reads a field. The request is split by a plain projection instead,
so queries that never read method, path or protocol skip its regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions import patterns as P
from logweave.schemas import RECORD_COLUMNS


def _barrier(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Project ``exprs`` behind a generator so later plans reuse, not repeat, them."""
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def _item(arr: Column, i: int) -> Column:
    return F.try_element_at(arr, F.lit(i))


def line_fields(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Adds the outer fields of the stripped line, or nulls when its shape is wrong.

    Columns added: ``shape_ok``, ``host``, ``time_text``, ``request``,
    ``status_text``, ``bytes_text``.
    """
    keep = lines.columns
    # A match becomes " host status bytes time]request". Stripped text never starts with a
    # space, so nothing else does; a plain-text separator keeps the rewritten line cheap to split.
    found = F.regexp_replace(C.strip_ws(line_col), P.LINE_SHAPE, " $1 $6 $7 $4]$5")
    staged = _barrier(lines, keep, _f=F.split(found, " ", 5))
    f = F.col("_f")
    ok = (F.size(f) == 5) & (_item(f, 1) == "")
    time = F.substring_index(_item(f, 5), "]", 1)
    return staged.select(
        *keep,
        ok.alias("shape_ok"),
        F.when(ok, _item(f, 2)).alias("host"),
        F.when(ok, time).alias("time_text"),
        F.when(ok, F.substr(_item(f, 5), F.length(time) + 2)).alias("request"),
        F.when(ok, _item(f, 3)).alias("status_text"),
        F.when(ok, _item(f, 4)).alias("bytes_text"),
    )


def derive_date_hour(df: DataFrame, time_col: str = "timestamp", shape_ok: Column | None = None) -> DataFrame:
    """Adds ``log_date`` (YYYY-MM-DD as written) and ``log_hour`` from time text.

    No zone conversion and no calendar check: ``31/Feb/2026:25:00:99`` gives
    ``2026-02-31`` and 25. Text that lacks the time shape gives nulls;
    ``shape_ok`` tells which text has it, where that is already known.
    """
    t = F.col(time_col)
    ok = C.time_shape_ok(t) if shape_ok is None else shape_ok
    return df.withColumns({
        "log_date": F.when(ok, C.log_date_of_time(t)),
        "log_hour": F.when(ok, C.log_hour_of_time(t)),
    })


def split_request(df: DataFrame, request_col: str = "request") -> DataFrame:
    """Adds ``http_method``, ``resource_path`` and ``protocol_version``.

    ``METHOD PATH`` or ``METHOD PATH PROTOCOL`` with single spaces split into
    fields; anything else is method ``UNKNOWN`` with the whole request as path.
    """
    req = F.col(request_col)
    # A match becomes ["", method, path, protocol]; anything else stays one
    # element. Each output reads the array once, so Spark evaluates the regex
    # once when several fields are used and drops it when none is.
    parts = F.split(F.regexp_replace(req, P.REQUEST_SHAPE,
                                     P.FIELD_SEP + P.FIELD_SEP.join(["$1", "$2", "$3"])),
                    P.FIELD_SEP, -1)
    staged = df.withColumn("_rq", parts)
    rq = F.col("_rq")
    return staged.withColumns({
        "http_method": F.coalesce(_item(rq, 2), F.when(req.isNotNull(), F.lit("UNKNOWN"))),
        "resource_path": F.coalesce(_item(rq, 3), req),
        "protocol_version": F.coalesce(_item(rq, 4), F.when(req.isNotNull(), F.lit(""))),
    }).drop("_rq")


def coerce_status_bytes(df: DataFrame, status_col: str = "status_text",
                        bytes_col: str = "bytes_text") -> DataFrame:
    """Adds integer ``status_code`` and ``bytes_transferred`` and ``numbers_ok``.

    Status follows Python's int() text rules and must fit an int; bytes is
    ``-`` (zero) or such an integer fitting a long. Failures give null.
    """
    status = C.parse_integer(status_col, "int")
    nbytes = C.parse_bytes(bytes_col)
    return df.withColumns({
        "status_code": status,
        "bytes_transferred": nbytes,
    }).withColumn("numbers_ok", F.col("status_code").isNotNull()
                  & F.col("bytes_transferred").isNotNull())


def parse_logs(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Raw lines to the nine record fields plus ``is_valid``.

    Keeps the input columns. A line is valid when its stripped text has the
    Common Log Format shape, its time has the ``DD/Mon/YYYY:HH:MM:SS +ZZZZ``
    shape, and status and bytes are integers; otherwise all nine fields are
    null.

    What decides on validity is worked out behind a generator, since every
    filter and column that depends on it would otherwise repeat its patterns.
    """
    keep = lines.columns
    fields = line_fields(lines, line_col)
    df = _barrier(coerce_status_bytes(fields), fields.columns, status_code=F.col("status_code"),
                  bytes_transferred=F.col("bytes_transferred"), time_ok=C.time_shape_ok("time_text"))
    df = df.withColumn("timestamp", F.col("time_text"))
    df = derive_date_hour(df, "timestamp", F.col("time_ok"))
    df = split_request(df, "request")
    valid = F.col("shape_ok") & F.col("status_code").isNotNull() & F.col("bytes_transferred").isNotNull() & F.col("time_ok")
    return df.select(
        *keep,
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
        *[F.when(valid, F.col(c)).alias(c) for c in RECORD_COLUMNS],
    )


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two complementary filters over one parse: (valid records, rejects)."""
    return parsed.where(F.col("is_valid")), parsed.where(~F.col("is_valid"))


def valid_records(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parsed valid records, without the validity flag or the raw line."""
    parsed = parse_logs(lines, line_col)
    return parsed.where("is_valid").drop("is_valid", line_col)


def timed_records(records: DataFrame) -> DataFrame:
    """Records with a real calendar time, which is added as seconds since 1970 UTC in ``at``.

    The time is worked out behind a generator: the filter on it would
    otherwise repeat every pattern behind each of its parts, for every line.
    """
    at = C.instant("timestamp", "log_date", "log_hour")
    return _barrier(records, records.columns, at=at).where("at is not null")
