"""Tab-separated batch files and delimited query results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import parse_integer
from logweave.schemas import TSV_COLUMNS, TSV_RECORD

# Characters that would end a field or a line, and how they are written. The
# backslash comes first when writing; a null field is written as \\N.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
NULL = "\\N"
#: Stands for an escaped backslash while reading; Latin-1 text cannot hold it.
HELD = "\uE000"


def escaped(c: str) -> Column:
    out = F.col(c).cast("string")
    for raw, written in ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(written))
    return F.coalesce(out, F.lit(NULL))


def unescaped(field: Column) -> Column:
    out = F.replace(field, F.lit(ESCAPES[0][1]), F.lit(HELD))
    for raw, written in ESCAPES[1:]:
        out = F.replace(out, F.lit(written), F.lit(raw))
    # Few fields hold a backslash, and only those need the replacements.
    held = F.when(field != NULL, F.replace(out, F.lit(HELD), F.lit(ESCAPES[0][0])))
    return F.when(F.contains(field, F.lit(ESCAPES[0][0])), held).otherwise(field)


def typed_lines(lines: DataFrame, layout: list[tuple[str, str]], *keep: str) -> DataFrame:
    """Fields of the lines with the right number of them and readable numbers."""
    ok, typed = F.size("fields") == len(layout), []
    for i, (name, kind) in enumerate(layout):
        value = unescaped(F.try_element_at("fields", F.lit(i + 1)))
        if kind != "string":
            value = value.try_cast(kind) if kind == "double" else parse_integer(value, kind)
            ok = ok & value.isNotNull()
        typed.append(value.alias(name))
    # Behind a generator, so that a line is split once and not for every use of a field.
    fields = F.inline(F.array(F.struct(F.split("value", "\t", -1).alias("fields"))))
    return lines.select(fields, *keep).where(ok).select(*typed, *keep)


def write_batch_tsv(batched: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes one tab-separated text file per batch under ``path/batch_id=N``.

    Batches are hash-partitioned on their id so each batch is written by
    exactly one task (a batch is bounded by its configured size). An
    existing ``path`` is an error unless ``mode`` says otherwise. Returns
    the lines written per batch, counted from the files themselves.
    """
    if "protocol" not in batched.columns:
        batched = batched.withColumnRenamed("protocol_version", "protocol")
    line = F.concat_ws("\t", *[escaped(c) for c in TSV_COLUMNS]).alias("value")
    (batched.select(line, "batch_id").repartition("batch_id").write.mode(mode)
     .partitionBy("batch_id").text(path))
    spark = batched.sparkSession
    written = spark.read.text(path)
    return (written.groupBy(F.col("batch_id").cast("int").alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("rows_written")).orderBy("batch_id"))


def scan_records_tsv(spark: SparkSession, path: str, keep_batch: bool = False) -> DataFrame:
    """Reads batch files with the declared eight-column schema.

    Lines with the wrong field count or a non-integer number are dropped.
    """
    lines = spark.read.text(path)
    keep = ["batch_id"] if keep_batch and "batch_id" in lines.columns else []
    return typed_lines(lines, [(f.name, f.dataType.simpleString()) for f in TSV_RECORD], *keep)


def export_results(result: DataFrame, path: str, sep: str = "\t") -> DataFrame:
    """Writes a result as delimited text, one line per row, no header.

    Returns the written lines read back.
    """
    result.select(F.concat_ws(sep, *[escaped(c) for c in result.columns]).alias("value")) \
        .write.mode("errorifexists").text(path)
    spark = result.sparkSession
    return spark.read.text(path).select(F.col("value").alias("line"))


# Field layouts of stored result part files: (name, type) in order.
RESULT_LAYOUTS = {
    "q1": [("log_date", "string"), ("status_code", "int"), ("request_count", "long"),
           ("total_bytes", "long")],
    "q2": [("resource_path", "string"), ("request_count", "long"), ("total_bytes", "long"),
           ("distinct_hosts", "long")],
    "q3": [("log_date", "string"), ("log_hour", "int"), ("error_count", "long"),
           ("total_requests", "long"), ("error_rate", "double"),
           ("distinct_error_hosts", "long")],
}


def scan_results_tsv(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Reads result part files, keeping lines with the right field count and numbers."""
    return typed_lines(spark.read.text(path), RESULT_LAYOUTS[query.lower()])
