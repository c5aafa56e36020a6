"""Reference SQL (DuckDB) for batching in input order (batch size 50000)."""

from logweave.operators.parsing_sql import PARSED_LINES_CTE
from logweave.operators.sql_common import ratio_half_even_sql

SIZE = 50000

_NUMBERED = f"""WITH {PARSED_LINES_CTE}, numbered AS (
  SELECT *, row_number() OVER (ORDER BY file_name, line_number) AS ordinal FROM records),
batched AS (SELECT *, CAST((ordinal - 1) // {SIZE} + 1 AS INTEGER) AS batch_id FROM numbered)"""

BATCH_FIXED_SQL = f"""{_NUMBERED}
SELECT file_name, line_number, ordinal, batch_id FROM batched"""

BATCH_BY_FILE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, CAST(dense_rank() OVER (ORDER BY file_name) AS INTEGER)
  AS batch_id
FROM records"""

BATCH_METADATA_ROWS_SQL = f"""{_NUMBERED}
SELECT batch_id, {SIZE} AS batch_size_config, CAST(count(*) AS INTEGER) AS records_in_batch,
  CAST(NULL AS TIMESTAMP) AS started_at, CAST(NULL AS TIMESTAMP) AS completed_at
FROM batched GROUP BY batch_id ORDER BY batch_id"""

BATCH_SUMMARY_SQL = f"""{_NUMBERED}, per AS (SELECT batch_id, count(*) AS n FROM batched
  GROUP BY batch_id)
SELECT CAST(count(*) AS INTEGER) AS total_batches,
  CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS non_empty_batches,
  coalesce({ratio_half_even_sql("coalesce(sum(n), 0)", "count(*)", 2)}, 0.0) AS avg_batch_size
FROM per"""

RESUME_FROM_BATCH_SQL = f"""{_NUMBERED}
SELECT file_name, line_number, batch_id, host, log_date, log_hour, http_method, resource_path,
  protocol_version, status_code, bytes_transferred
FROM batched WHERE batch_id > 0"""

BATCH_PROGRESS_SQL = f"""WITH {PARSED_LINES_CTE},
files AS (SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS file_idx
          FROM (SELECT DISTINCT file_name FROM parsed)),
ordered AS (SELECT file_name, line_number, is_valid,
  sum(CASE WHEN is_valid THEN 1 ELSE 0 END) OVER (ORDER BY file_name, line_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS valid_upto FROM parsed),
nb AS (SELECT (count(*) FILTER (WHERE is_valid) + {SIZE} - 1) // {SIZE} AS nb FROM parsed),
tagged AS (SELECT o.*, least(CASE WHEN is_valid THEN (valid_upto - 1) // {SIZE} + 1
                             ELSE valid_upto // {SIZE} + 1 END, nb.nb) AS bid
           FROM ordered o, nb),
per AS (SELECT bid, max(file_name) FILTER (WHERE is_valid) AS lf,
        count(*) FILTER (WHERE is_valid) AS v, count(*) FILTER (WHERE NOT is_valid) AS r
        FROM tagged WHERE bid >= 1 GROUP BY bid),
last_line AS (SELECT p.bid, max(t.line_number) AS ll FROM per p JOIN tagged t
              ON t.bid = p.bid AND t.is_valid AND t.file_name = p.lf GROUP BY p.bid)
SELECT CAST(bid AS INTEGER) AS last_batch_id, f.file_idx AS last_file_index,
  ll AS last_file_line,
  CAST(sum(v) OVER (ORDER BY bid) AS BIGINT) AS total_parsed,
  CAST(sum(r) OVER (ORDER BY bid) AS BIGINT) AS total_malformed
FROM per JOIN last_line USING (bid) LEFT JOIN files f ON f.file_name = per.lf ORDER BY bid"""

BATCH_THROUGHPUT_SQL = """WITH t AS (SELECT run_id, batch_id, wall_time_seconds,
  CASE WHEN wall_time_seconds > 0 THEN record_count / wall_time_seconds ELSE 0.0 END AS rate
  FROM batch_timings)
SELECT run_id, round_even(sum(wall_time_seconds), 4) AS total_time,
  round_even(max(rate), 2) AS peak_rate,
  CAST(coalesce(arg_min(batch_id, CASE WHEN wall_time_seconds > 0 THEN (rate, batch_id) END),
                0) AS INTEGER) AS slowest_batch_id
FROM t GROUP BY run_id"""
