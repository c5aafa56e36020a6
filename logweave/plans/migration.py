"""Moving an append-only result store into tables that keep its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.constraints import broken_rule
from logweave.schemas import STORE_WRITE_ORDER, STRICT_TABLES
from logweave.sources.store import table_path
from logweave.sources.tables import written_once

MOVED = "moved"


def one_row_per_run(runs: DataFrame) -> DataFrame:
    """Marks all but the earliest completed row of each run id as ``duplicate_run_id``.

    ``runs`` has a ``rule`` that earlier checks found. Rows are told apart by a
    number of their own, so a run id that was logged very often is a few
    pre-aggregated rows in the shuffle and not one large group.
    """
    numbered = written_once(runs.withColumn("_row", F.monotonically_increasing_id()), "runs")
    first = (numbered.where("rule is null").groupBy("run_id")
             .agg(F.min_by("_row", F.struct("completed_at", "_row")).alias("_row"))
             .select("_row", F.lit(True).alias("_first")))
    rule = F.coalesce("rule", F.when(F.col("_first").isNull(), F.lit("duplicate_run_id")))
    return numbered.join(first, "_row", "left").withColumn("rule", rule).drop("_row", "_first")


def without_orphans(rows: DataFrame, moved_runs: DataFrame) -> DataFrame:
    """Marks rows whose run was not moved as ``orphan``, unless they break an earlier rule."""
    known = moved_runs.select("run_id", F.lit(True).alias("_known"))
    rule = F.coalesce("rule", F.when(F.col("_known").isNull(), F.lit("orphan")))
    return rows.join(known, "run_id", "left").withColumn("rule", rule).drop("_known")


def migrate_store(tables: dict[str, DataFrame], out_root: str, quarantine_path: str) -> DataFrame:
    """Writes the six store tables with their declared types, without rows that break a constraint.

    A row is refused for the first rule it breaks: a missing value, a text that
    is too long, an impossible date, a number out of range, a run id that an
    earlier completed run already has, or a run that was not moved. Refused
    rows are appended to ``quarantine_path`` as JSON lines with their table
    and reason. Rows of a run only move if the run does, and the table of runs
    is written last, so a run that a reader finds there is complete. The
    source is only read; ``out_root`` must not hold these tables yet.

    Returns rows per table and outcome, ``moved`` or the reason of refusal.
    """
    spark = tables["etl_runs"].sparkSession
    checked = {name: df.withColumn("rule", broken_rule(df.columns)) for name, df in tables.items()}
    checked["etl_runs"] = written_once(one_row_per_run(checked["etl_runs"]), "checked")
    moved_runs = checked["etl_runs"].where("rule is null")
    counts = []
    for name in STORE_WRITE_ORDER:
        rows = checked[name]
        if name != "etl_runs":
            rows = written_once(without_orphans(rows, moved_runs), "checked")
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STRICT_TABLES[name]]
        rows.where("rule is null").select(*typed).write.parquet(table_path(out_root, name))
        values = F.to_json(F.struct(*[f.name for f in STRICT_TABLES[name]]), {"ignoreNullFields": "false"})
        (rows.where("rule is not null").select(F.lit(name).alias("table_name"), F.col("rule").alias("reason"), values.alias("row"))
         .write.mode("append").json(quarantine_path))
        found = {r.rule or MOVED: r["count"] for r in rows.groupBy("rule").count().collect()}
        counts += [(name, outcome, n) for outcome, n in ({MOVED: 0} | found).items()]
    return spark.createDataFrame(counts, "table_name string, outcome string, row_count long")
