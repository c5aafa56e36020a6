"""Reproducible batches over records in input order.

Input order is (file_name, line_number). Running counts in that order are
computed without a global sort into one task: lines are cut into chunks
of at most ``chunk_rows`` consecutive line numbers of one file; a window
numbers rows inside each chunk (a bounded group), a small table of chunk
totals is prefix-summed, and the two are joined on the chunk key. The
join reuses the window's hash partitioning, so the large side is not
shuffled twice. Results do not depend on how the input is partitioned.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.columns import ratio_half_even
from logweave.session import shared_root

DEFAULT_BATCH_SIZE = 50000
DEFAULT_CHUNK_ROWS = 1 << 20
#: Neighbouring chunks whose tables of batch starts are combined at a time.
CHUNKS_TOGETHER = 64
#: Batch ids made from one row at a time.
IDS_TOGETHER = 1 << 16


def int_div(a: Column, b: int | Column) -> Column:
    """Floor division of non-negative longs, exact (no floating point)."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("long")


def ordered_running_sum(df: DataFrame, weight: Column | None = None, out: str = "running",
                        order=("file_name", "line_number"),
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Adds ``out`` = sum of ``weight`` over all rows up to and including this one.

    ``weight`` must be non-negative; with no weight every row counts 1,
    which gives a 1-based ordinal.
    """
    file_col, line_col = order
    w_expr = F.lit(1).cast("long") if weight is None else weight.cast("long")
    keyed = df.withColumns({"_chunk": int_div(F.col(line_col) - 1, chunk_rows),
                            "_w": w_expr})
    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(line_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = keyed.withColumn("_local", F.sum("_w").over(in_chunk))
    # Weights are non-negative counts, so a chunk's total is its largest
    # running sum. Taking it from the windowed rows lets both branches share
    # one exchange, so the input is read and parsed once.
    totals = numbered.groupBy(file_col, "_chunk").agg(F.max("_local").alias("_n"))
    # One row per chunk: bounded by lines / chunk_rows, so one ordered task is fine.
    before = Window.orderBy(file_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(file_col, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # A null-safe join infers no not-null filters, so both branches keep the
    # same plan below the window and share its exchange.
    o = offsets.withColumnsRenamed({file_col: "_of", "_chunk": "_oc"})
    cond = numbered[file_col].eqNullSafe(o["_of"]) & numbered["_chunk"].eqNullSafe(o["_oc"])
    return (numbered.join(o, cond)
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_chunk", "_w", "_local", "_offset", "_of", "_oc"))


def _check_size(size: int) -> None:
    if size is None or int(size) < 1:
        raise ValueError(f"batch size must be at least 1, got {size!r}")


def batch_fixed(records: DataFrame, size: int = DEFAULT_BATCH_SIZE,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Adds ``ordinal`` (1..V in input order) and ``batch_id`` = (ordinal-1) div size + 1."""
    _check_size(size)
    numbered = ordered_running_sum(records, out="ordinal", chunk_rows=chunk_rows)
    return numbered.withColumn("batch_id",
                               (int_div(F.col("ordinal") - 1, int(size)) + 1).cast("int"))


def batch_by_file(records: DataFrame) -> DataFrame:
    """One batch per file with valid records, ids 1..n in ascending file order.

    The file list (one row per file) is numbered in one ordered task and
    joined back; every file is its own batch.
    """
    files = records.select("file_name").distinct()
    numbered = files.select("file_name", F.row_number().over(Window.orderBy("file_name"))
                            .cast("int").alias("batch_id"))
    return records.join(numbered, "file_name")


def batch_metadata_rows(batched: DataFrame, size: int) -> DataFrame:
    """One row per batch: id, configured size, records in it; batch times are null."""
    return (batched.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int")
                                            .alias("records_in_batch"))
            .select("batch_id", F.lit(int(size)).cast("int").alias("batch_size_config"),
                    "records_in_batch",
                    F.lit(None).cast("timestamp").alias("started_at"),
                    F.lit(None).cast("timestamp").alias("completed_at"))
            .orderBy("batch_id"))


def fixed_batch_metadata(spark, valid_count: int | Column, size: int) -> DataFrame:
    """Metadata rows of fixed batches from the record count alone.

    Every batch but the last is full, so no record needs a batch id.
    """
    _check_size(size)
    counts = valid_count if isinstance(valid_count, DataFrame) else spark.range(1).select(
        F.lit(int(valid_count)).cast("long").alias("valid"))
    nb = counts.where("valid > 0").select(
        "valid", int_div(F.col("valid") + F.lit(size - 1), size).alias("nb"))
    # In two steps, so that no array grows with the number of batches by itself.
    starts = nb.select("valid", "nb", F.explode(F.sequence(
        F.lit(1).cast("long"), F.greatest("nb", F.lit(1)), F.lit(IDS_TOGETHER).cast("long"))).alias("start"))
    ids = starts.select("valid", F.explode(F.sequence(
        F.col("start"), F.least("nb", F.col("start") + F.lit(IDS_TOGETHER - 1)))).alias("b"))
    return (ids.select(F.col("b").cast("int").alias("batch_id"),
                       F.lit(int(size)).cast("int").alias("batch_size_config"),
                       F.least(F.lit(size).cast("long"),
                               F.col("valid") - (F.col("b") - 1) * F.lit(size))
                       .cast("int").alias("records_in_batch"),
                       F.lit(None).cast("timestamp").alias("started_at"),
                       F.lit(None).cast("timestamp").alias("completed_at"))
            .orderBy("batch_id"))


def fixed_batch_summary(counts: DataFrame, size: int) -> DataFrame:
    """``batch_summary`` of fixed batches from the record count (column ``valid``) alone."""
    _check_size(size)
    batches = int_div(F.col("valid") + F.lit(size - 1), size).cast("int")
    return counts.select("valid", batches.alias("total_batches")).select(
        "total_batches", F.col("total_batches").alias("non_empty_batches"),
        F.coalesce(ratio_half_even("valid", "total_batches", 2), F.lit(0.0)).alias("avg_batch_size"))


def batch_summary(batched: DataFrame) -> DataFrame:
    """One row: total_batches, non_empty_batches, avg_batch_size (2 places, 0.0 if none)."""
    per = batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.count(F.lit(1)).cast("int").alias("total_batches"),
                  F.count_if(F.col("n") > 0).cast("int").alias("non_empty_batches"),
                  F.coalesce(F.sum("n"), F.lit(0)).alias("records"))
    return agg.select("total_batches", "non_empty_batches",
                      F.coalesce(ratio_half_even("records", "total_batches", 2), F.lit(0.0))
                      .alias("avg_batch_size"))


def batch_throughput(timings: DataFrame) -> DataFrame:
    """Per run: total time (4 places), peak records/s (2 places), slowest timed batch."""
    rate = F.when(F.col("wall_time_seconds") > 0,
                  F.col("record_count") / F.col("wall_time_seconds")).otherwise(F.lit(0.0))
    timed = F.col("wall_time_seconds") > 0
    slowest = F.min_by(F.col("batch_id"),
                       F.when(timed, F.struct(rate.alias("r"), F.col("batch_id").alias("b"))))
    return (timings.groupBy("run_id")
            .agg(F.bround(F.sum("wall_time_seconds"), 4).alias("total_time"),
                 F.bround(F.max(rate), 2).alias("peak_rate"),
                 slowest.alias("_slowest"))
            .select("run_id", "total_time", "peak_rate",
                    F.coalesce(F.col("_slowest"), F.lit(0)).cast("int")
                    .alias("slowest_batch_id")))


def resume_from_batch(batched: DataFrame, last_batch_id: int = 0) -> DataFrame:
    """Batches after ``last_batch_id``; ids are those of the full input."""
    return batched.where(F.col("batch_id") > int(last_batch_id))


def batch_progress(parsed: DataFrame, size: int = DEFAULT_BATCH_SIZE,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per fixed batch: last position reached and running parsed / malformed totals.

    A running count of valid lines over all lines places every reject
    between two valid records; it counts toward the batch whose last
    record follows it, and trailing rejects toward the final batch.
    """
    _check_size(size)
    run = ordered_running_sum(parsed, F.col("is_valid").cast("int"), "valid_upto",
                              chunk_rows=chunk_rows)
    run = run.withColumn("batch_id", F.when(
        F.col("is_valid"), int_div(F.col("valid_upto") - 1, size) + 1).otherwise(
        int_div(F.col("valid_upto"), size) + 1).cast("int"))
    # One pass over the lines into one row per (batch, file); the file list,
    # the batch count and each batch's last record all come from this table.
    pb = (run.groupBy("batch_id", "file_name")
          .agg(F.count_if("is_valid").alias("v"), F.count_if(~F.col("is_valid")).alias("r"),
               F.max(F.when(F.col("is_valid"), F.col("line_number"))).alias("last_line")))
    files = pb.select("file_name").distinct().select(
        "file_name", F.row_number().over(Window.orderBy("file_name")).cast("int")
        .alias("file_idx"))
    nb = pb.agg(int_div(F.coalesce(F.sum("v"), F.lit(0)) + F.lit(size - 1), size).cast("int")
                .alias("nb"))
    per = (pb.groupBy("batch_id")
           .agg(F.max_by(F.struct(F.col("file_name"), F.col("last_line").alias("line_number")),
                         F.when(F.col("v") > 0, F.col("file_name"))).alias("last"),
                F.sum("v").alias("valid_n"), F.sum("r").alias("reject_n")))
    # Rejects after the last valid record fall past the final batch; fold them in.
    per = per.crossJoin(nb).withColumn("bid", F.least(F.col("batch_id"), F.col("nb")))
    per = (per.groupBy("bid").agg(
        F.max_by("last", F.when(F.col("last").isNotNull(), F.col("batch_id"))).alias("last"),
        F.sum("valid_n").alias("valid_n"), F.sum("reject_n").alias("reject_n"))
        .where(F.col("bid") >= 1))
    cum = Window.orderBy("bid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per.select(
        F.col("bid").cast("int").alias("last_batch_id"),
        F.col("last.file_name").alias("file_name"),
        F.col("last.line_number").alias("last_file_line"),
        F.sum("valid_n").over(cum).cast("long").alias("total_parsed"),
        F.sum("reject_n").over(cum).cast("long").alias("total_malformed"))
    return (out.join(files, "file_name", "left")
            .select("last_batch_id", F.col("file_idx").alias("last_file_index"),
                    "last_file_line", "total_parsed", "total_malformed")
            .orderBy("last_batch_id"))


def record_weight() -> Column:
    """Estimated memory weight of a record: path and host lengths plus 64."""
    return (F.length("resource_path") + F.length("host") + F.lit(64)).cast("long")


def batch_adaptive(records: DataFrame, max_bytes: int = 52428800, max_records: int = 200000,
                   chunk_records: int | None = None, together: int = CHUNKS_TOGETHER) -> DataFrame:
    """Batches that close at ``max_records`` records or at ``max_bytes`` of weight.

    Where a batch starts depends on all batches before it. To find the starts
    in a fixed number of passes, records are cut into chunks in input order:

    1. Each chunk works out, for every record at which a batch can first
       start in it, where the first batch after the chunk starts and how many
       start inside. Neighbouring answers are alike and stored as runs.
    2. The tables of ``together`` neighbouring chunks are combined into one of
       the same kind, and these again, until one is left.
    3. Back from there to the single chunks, each table tells where the first
       batch starts in the next one. No task reads the tables of all chunks.
    4. Each chunk numbers its records from its now known first start.
    """
    if max_records < 1 or max_bytes < 1 or together < 2:
        raise ValueError("caps must be at least 1, and chunks together at least 2")
    # A batch then never skips a whole chunk.
    chunk = max(chunk_records or max(4 * max_records, 1 << 16), max_records)
    shared_root(records.sparkSession)
    # Written once: all steps below read the same numbers.
    numbered = ordered_running_sum(records.withColumn("w", record_weight()),
                                   out="ordinal").checkpoint(eager=True)
    place = F.col("ordinal") - 1
    rows = numbered.select("ordinal", "w", int_div(place, chunk).alias("chunk"))
    # The records after a chunk tell where its last batch ends.
    ahead = rows.where((F.col("chunk") > 0) & (F.pmod(place, chunk) < max_records)).withColumn(
        "chunk", F.col("chunk") - 1)

    # Defined inside so they travel with the task rather than by module import.
    def next_starts(weights: np.ndarray) -> np.ndarray:
        """For a batch that starts at each row, the row at which the next one starts."""
        total = np.append(0, np.cumsum(weights))
        full = np.searchsorted(total, total[:-1] + max_bytes, side="left")
        by_count = np.arange(len(weights)) + max_records
        return np.where(full <= len(weights), np.minimum(full, by_count), by_count)

    def exits(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ordinal")
        number, first = int(pdf["chunk"].iloc[0]), int(pdf["ordinal"].iloc[0])
        size = min(chunk, len(pdf))
        leave = next_starts(pdf["w"].to_numpy())[:size].tolist()
        starts = [1] * size
        for i in range(size - 1, -1, -1):
            if leave[i] < size:
                starts[i] = starts[leave[i]] + 1
                leave[i] = leave[leave[i]]
        many = min(size, max_records)
        leave, starts = np.array(leave[:many]), np.array(starts[:many])
        # In a run the exit stays the same or moves along with the entry.
        step, same = np.diff(leave), np.diff(starts) == 0
        heads, moves, at = [], [], 0
        breaks = {k: np.append(np.flatnonzero((step != k) | ~same), many - 1) for k in (0, 1)}
        while at < many:
            ends = [int(breaks[k][np.searchsorted(breaks[k], at)]) for k in (0, 1)]
            heads.append(at)
            moves.append(int(ends[1] > ends[0]))
            at = max(ends) + 1
        return pd.DataFrame({"chunk": number, "entry": first + np.array(heads), "upto": first + np.append(heads[1:], many) - 1,
                             "leave": first + leave[heads], "moves": moves, "starts": starts[heads]})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        """One table for neighbouring ones: where a batch that starts in the first leaves the last."""
        tables = [list(t.itertuples(index=False)) for _, t in pdf.sort_values(["chunk", "entry"]).groupby("chunk")]
        found = [[r.entry, r.upto, r.leave, r.moves, r.starts] for r in tables[0]]
        for table in tables[1:]:
            heads, merged = [r.entry for r in table], []
            for entry, upto, leave, moves, starts in found:
                while entry <= upto:
                    run = table[bisect.bisect_right(heads, leave) - 1]
                    # A run that moves along may meet several runs of the next table.
                    end = min(upto, entry + run.upto - leave) if moves and leave <= run.upto else upto
                    piece = [entry, end, run.leave + run.moves * (leave - run.entry), moves * run.moves, starts + run.starts]
                    last = merged[-1] if merged else None
                    if last and last[3:] == piece[3:] and last[2] + last[3] * (entry - last[0]) == piece[2]:
                        last[1] = end
                    else:
                        merged.append(piece)
                    entry, leave = end + 1, leave + moves * (end + 1 - entry)
            found = merged
        out = pd.DataFrame(found, columns=["entry", "upto", "leave", "moves", "starts"])
        out.insert(0, "chunk", int(pdf["above"].iloc[0]))
        return out

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        """The first start in each of the neighbouring chunks, from that in the first of them."""
        entry, before, found = int(pdf["first"].iloc[0]), int(pdf["so_far"].iloc[0]), []
        for chunk, table in pdf.sort_values(["chunk", "entry"]).groupby("chunk"):
            found.append((chunk, entry, before))
            run = table.iloc[max(0, int(np.searchsorted(table["entry"], entry, side="right")) - 1)]
            entry, before = int(run["leave"] + run["moves"] * (entry - run["entry"])), before + int(run["starts"])
        return pd.DataFrame(found, columns=["chunk", "first", "so_far"])

    def number_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ordinal")
        following = next_starts(pdf["w"].to_numpy())
        at, starts = int(pdf["first"].iloc[0] - pdf["ordinal"].iloc[0]), np.zeros(len(pdf), np.int64)
        while at < len(pdf):
            starts[at] = 1
            at = int(following[at])
        return pd.DataFrame({"ordinal": pdf["ordinal"], "batch_id": pdf["so_far"] + np.cumsum(starts)})

    table = "chunk long, entry long, upto long, leave long, moves long, starts long"
    levels = [rows.unionByName(ahead).groupBy("chunk").applyInPandas(exits, table).checkpoint(eager=True)]
    above = int_div(F.col("chunk"), together).alias("above")
    while not levels[-1].where("chunk > 0").isEmpty():
        levels.append(levels[-1].select("*", above).groupBy("above").applyInPandas(combine, table).checkpoint(eager=True))
    firsts = records.sparkSession.createDataFrame([(0, 1, 0)], "chunk long, first long, so_far long")
    for level in reversed(levels[:-1]):
        known = firsts.withColumnRenamed("chunk", "above")
        firsts = (level.select("*", above).join(known, "above").groupBy("above")
                  .applyInPandas(follow, "chunk long, first long, so_far long").checkpoint(eager=True))
    ids = rows.join(firsts, "chunk").groupBy("chunk").applyInPandas(number_rows, "ordinal long, batch_id int")
    return numbered.join(ids, "ordinal").drop("w", "ordinal")
