"""One records table from log lines and the older producer's record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.feed import dedupe_feed, normalize_records
from logweave.operators.parsing import parse_logs
from logweave.operators.quality import classify_malformed
from logweave.schemas import RECORD_COLUMNS
from logweave.sources.quarantine import quarantine_rows
from logweave.sources.snapshots import replace_table
from logweave.sources.tables import written_once

COLUMNS = ["source"] + [c for c in RECORD_COLUMNS if c != "timestamp"]


def load_unified_records(lines: DataFrame, feed: DataFrame, table_root: str, quarantine_root: str) -> DataFrame:
    """Loads both sources into the table at ``table_root`` and returns it.

    ``source`` tells log lines (``log``) from deliveries (``feed``). A delivery
    that was sent again counts once; nothing else is matched or dropped.
    Rejected lines go to ``quarantine_root`` with their reason. Each load
    replaces both tables whole, and readers switch over when it is complete.
    """
    raw = F.when(~F.col("is_valid"), F.col("raw_line"))
    parsed = written_once(parse_logs(lines).withColumn("raw_line", raw), "parsed")
    logged = parsed.where("is_valid").withColumn("source", F.lit("log"))
    delivered = normalize_records(dedupe_feed(feed)).withColumnRenamed("protocol", "protocol_version").withColumn("source", F.lit("feed"))
    replace_table(quarantine_rows(classify_malformed(parsed.where(~F.col("is_valid")))), quarantine_root)
    return replace_table(logged.select(*COLUMNS).unionByName(delivered.select(*COLUMNS)), table_root)
