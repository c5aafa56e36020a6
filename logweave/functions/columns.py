"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions import patterns as P


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove whitespace (Python's definition) from both ends."""
    return F.btrim(col_of(c), F.lit(P.WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or whitespace only."""
    return col_of(c).rlike(rf"^{P.WS}*\z")


def token_count(c: Column | str) -> Column:
    """Number of whitespace-separated tokens (Python's str.split())."""
    return F.regexp_count(col_of(c), F.lit(P.TOKEN))


def nth_token(c: Column | str, n: int) -> Column:
    """The n-th (1-based) whitespace-separated token, or null when missing."""
    return F.regexp_extract_all(col_of(c), F.lit(f"({P.TOKEN})"), F.lit(1)).getItem(n - 1)


def parse_integer(c: Column | str, type_name: str) -> Column:
    """Integer text by Python's int() rules, null when malformed or too large."""
    c = col_of(c)
    digits = F.replace(c, F.lit("_"), F.lit(""))
    return F.when(c.rlike(P.INTEGER_SHAPE), digits.try_cast(type_name))


def parse_bytes(c: Column | str) -> Column:
    """Bytes field: ``-`` means 0, otherwise an integer fitting a long."""
    c = col_of(c)
    return F.when(c == "-", F.lit(0).cast("long")).otherwise(parse_integer(c, "long"))


def time_shape_ok(c: Column | str) -> Column:
    return col_of(c).rlike(P.TIME_SHAPE)


def month_number(mon: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in P.MONTHS]), mon).cast("int")


def log_date_of_time(c: Column | str) -> Column:
    """YYYY-MM-DD as written in DD/Mon/YYYY:..., with no zone shift or calendar check."""
    c = col_of(c)
    return F.concat_ws(
        "-",
        F.substring(c, 8, 4),
        F.lpad(month_number(F.substring(c, 4, 3)).cast("string"), 2, "0"),
        F.substring(c, 1, 2),
    )


def log_hour_of_time(c: Column | str) -> Column:
    return F.substring(col_of(c), 13, 2).cast("int")


def ratio_half_even(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den rounded to ``places`` decimals, half to even on the exact fraction.

    Decimal integers decide ties exactly rather than on the nearest double,
    and hold any pair of longs. Null (not an error) when den is 0.
    """
    num, den = col_of(num).cast("decimal(20,0)"), col_of(den).cast("decimal(20,0)")
    den = F.nullif(den, F.lit(0).cast("decimal(20,0)"))
    scale = 10 ** places
    scaled = (num * F.lit(scale).cast("decimal(10,0)")).cast("decimal(30,0)")
    r = scaled % den
    # (scaled - r) is an exact multiple of den, so the division is exact.
    q = ((scaled - r) / den).cast("long")
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 != 0))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(den != 0, rounded / F.lit(float(scale)))


def is_calendar_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD."""
    c = col_of(c)
    d = F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & d.isNotNull() & (
        F.date_format(d, "yyyy-MM-dd") == c)



def instant(time: Column | str, log_date: Column | str, log_hour: Column | str) -> Column:
    """Seconds since 1970 UTC of valid time text; null unless it is a real calendar time.

    The offset is taken off as written. Years from 0001, hours to 23, minutes and seconds to 59 are real.
    """
    time, log_date, log_hour = col_of(time), col_of(log_date), col_of(log_hour)

    def part(start: int) -> Column:
        return F.substring(time, start, 2).try_cast("int")

    offset = part(23) * 3600 + part(25) * 60
    offset = F.when(F.substring(time, 22, 1) == "-", -offset).otherwise(offset)
    written = log_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (log_date >= "0001")
    days = F.unix_date(F.when(written, log_date.try_cast("date")))
    seconds = days.cast("long") * 86400 + log_hour * 3600 + part(16) * 60 + part(19) - offset
    return F.when(log_hour.between(0, 23) & (part(16) < 60) & (part(19) < 60), seconds)
