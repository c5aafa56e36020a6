"""Declared schemas: log records, their tab-separated form and the result store."""

from pyspark.sql import types as T

RECORD_FIELDS = [
    ("host", T.StringType()),
    ("timestamp", T.StringType()),
    ("log_date", T.StringType()),
    ("log_hour", T.IntegerType()),
    ("http_method", T.StringType()),
    ("resource_path", T.StringType()),
    ("protocol_version", T.StringType()),
    ("status_code", T.IntegerType()),
    ("bytes_transferred", T.LongType()),
]
RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]
RECORD = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])

# The batch-file form: no raw timestamp, protocol under a shorter name.
TSV_RECORD = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("log_hour", T.IntegerType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("resource_path", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("bytes_transferred", T.LongType()),
])
TSV_COLUMNS = [f.name for f in TSV_RECORD.fields]

QUARANTINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_line", T.StringType()),
])

REASONS = [
    # Reject reasons in the order they are tested, with their summary columns.
    ("empty_line", "empty_line_count"),
    ("missing_brackets", "missing_brackets_count"),
    ("missing_quotes", "missing_quotes_count"),
    ("bad_timestamp", "bad_timestamp_count"),
    ("truncated", "truncated_count"),
    ("bad_status_code", "bad_status_count"),
    ("bad_bytes_field", "bad_bytes_count"),
    ("unknown", "unknown_count"),
]

# Result store tables and their columns, as stored.
ETL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("malformed_records", T.LongType()),
    T.StructField("num_batches", T.IntegerType()),
    T.StructField("avg_batch_size", T.DecimalType(12, 2)),
    T.StructField("runtime_seconds", T.DecimalType(12, 3)),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
])
BATCH_METADATA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("batch_size_config", T.IntegerType()),
    T.StructField("records_in_batch", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
])
Q1_STORED = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
])
Q2_STORED = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("resource_path", T.StringType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
    T.StructField("distinct_host_count", T.LongType()),
])
Q3_STORED = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("log_hour", T.IntegerType()),
    T.StructField("error_request_count", T.LongType()),
    T.StructField("total_request_count", T.LongType()),
    T.StructField("error_rate", T.DecimalType(10, 6)),
    T.StructField("distinct_error_hosts", T.LongType()),
])
# Reason counts in the order the summary stores them.
SUMMARY_COUNT_COLUMNS = [
    "empty_line_count", "missing_brackets_count", "missing_quotes_count",
    "bad_timestamp_count", "bad_status_count", "bad_bytes_count",
    "truncated_count", "unknown_count",
]
MALFORMED_SUMMARY = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("pipeline", T.StringType()),
     T.StructField("total_malformed", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in SUMMARY_COUNT_COLUMNS]
    + [T.StructField("sample_lines", T.StringType())]
)

STORE_TABLES = {
    "etl_runs": ETL_RUNS,
    "batch_metadata": BATCH_METADATA,
    "q1_daily_traffic": Q1_STORED,
    "q2_top_resources": Q2_STORED,
    "q3_hourly_errors": Q3_STORED,
    "malformed_record_summary": MALFORMED_SUMMARY,
}
# Children are written before the run record, which is written last.
STORE_WRITE_ORDER = ["batch_metadata", "q1_daily_traffic", "q2_top_resources",
                     "q3_hourly_errors", "malformed_record_summary", "etl_runs"]

# The same tables with the types that the store's constraints declare.
STRICT_TYPES = {"log_date": T.DateType(), "status_code": T.ShortType(), "log_hour": T.ShortType(),
                "distinct_host_count": T.IntegerType(), "distinct_error_hosts": T.IntegerType()}
STRICT_TABLES = {
    name: T.StructType([T.StructField(f.name, STRICT_TYPES.get(f.name, f.dataType)) for f in table.fields])
    for name, table in STORE_TABLES.items()
}

# Results that a run computed but that the store's constraints do not admit.
REFUSED_RESULTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("result", T.StringType()),
])
