"""What the result store demands of a row, as conditions that mark the rows breaking it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.columns import is_calendar_date

#: Columns that may be null, and those that may be in the table of batches.
OPTIONAL = {"sample_lines"}
OPTIONAL_IN_BATCHES = {"started_at", "completed_at"}
MAX_LENGTH = {"run_id": 64, "pipeline": 32, "query_name": 16, "resource_path": 2048}
#: Bits of the whole numbers that the store declares narrower than they are computed.
BITS = {"status_code": 16, "log_hour": 16, "distinct_host_count": 32, "distinct_error_hosts": 32}


def _any(conditions: Iterable[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def row_rules(columns: list[str]) -> dict[str, Column]:
    """Rule name to the condition of breaking it, for a table with these columns, in order of precedence."""
    optional = OPTIONAL | (OPTIONAL_IN_BATCHES if "batch_id" in columns else set())
    rules = {
        "null_required": _any(F.col(c).isNull() for c in columns if c not in optional),
        "too_long": _any(F.length(c) > most for c, most in MAX_LENGTH.items() if c in columns),
    }
    if "log_date" in columns:
        real = F.coalesce(is_calendar_date(F.col("log_date").cast("string")), F.lit(False))
        rules["bad_date"] = F.col("log_date").isNotNull() & ~real
    narrow = [c for c in BITS if c in columns]
    if narrow:
        rules["out_of_range"] = _any(
            ~F.col(c).between(-(1 << BITS[c] - 1), (1 << BITS[c] - 1) - 1) for c in narrow)
    return rules


def broken_rule(columns: list[str]) -> Column:
    """The first rule that the row breaks by itself, or null."""
    return F.coalesce(*[F.when(broken, F.lit(rule)) for rule, broken in row_rules(columns).items()])


def check_run_names(run_id: str, label: str) -> None:
    """Refuses a run whose id or label the store could not hold."""
    for name, value in (("run_id", run_id), ("pipeline", label)):
        if not value or len(value) > MAX_LENGTH[name]:
            raise ValueError(f"{name} must have 1 to {MAX_LENGTH[name]} characters, got {value!r}")
