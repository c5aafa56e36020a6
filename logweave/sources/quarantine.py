"""The quarantine: rejected lines as JSON lines, appended per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.schemas import QUARANTINE


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejects in quarantine form: file, line_number, batch_id (null), reason, raw_line."""
    line = F.col("line_number").cast("long") if "line_number" in classified.columns \
        else F.lit(None).cast("long")
    return classified.select(F.col("file_name").alias("file"), line.alias("line_number"),
                             F.lit(None).cast("int").alias("batch_id"), "reason", "raw_line")


def write_quarantine(classified: DataFrame, path: str | None,
                     limit: int | None = None) -> DataFrame | None:
    """Appends rejects to ``path`` as JSON lines, nulls written; none if no path.

    With ``limit``, only the first rejects in (file, line) order are
    written (a top-n, so only ``limit`` rows leave their partitions).
    Returns the whole quarantine read back.
    """
    if path is None:
        return None
    rows = quarantine_rows(classified)
    if limit is not None:
        rows = rows.orderBy("file", "line_number").limit(int(limit))
    rows.write.mode("append").option("ignoreNullFields", "false").json(path)
    return read_quarantine(classified.sparkSession, path)


def read_quarantine(spark, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).json(path)
