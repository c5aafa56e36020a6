"""Reference SQL (DuckDB) for what the sinks write and read back."""

from logweave.operators.parsing_sql import PARSED_LINES_CTE
from logweave.operators.quality_sql import REJECT_REASON_SQL

STAGE_RECORDS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT host, "timestamp", log_date, log_hour, http_method, resource_path, protocol_version,
  status_code, bytes_transferred FROM records"""

SCAN_RECORDS_TSV_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT host, log_date, log_hour, http_method, resource_path, protocol_version AS protocol,
  status_code, bytes_transferred FROM records"""

WRITE_BATCH_TSV_SQL = f"""WITH {PARSED_LINES_CTE}, b AS (
  SELECT CAST((row_number() OVER (ORDER BY file_name, line_number) - 1) // 50000 + 1
    AS INTEGER) AS batch_id FROM records)
SELECT batch_id, count(*) AS rows_written FROM b GROUP BY batch_id ORDER BY batch_id"""

EXPORT_RESULTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT log_date || chr(9) || CAST(status_code AS VARCHAR) || chr(9)
  || CAST(count(*) AS VARCHAR) || chr(9)
  || CAST(CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS VARCHAR) AS line
FROM records GROUP BY log_date, status_code"""

WRITE_QUARANTINE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name AS file, line_number, CAST(NULL AS INTEGER) AS batch_id,
  {REJECT_REASON_SQL} AS reason, raw_line
FROM parsed WHERE NOT is_valid"""
