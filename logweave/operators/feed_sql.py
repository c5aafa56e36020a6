"""Reference SQL (DuckDB) for the alias-named record feed."""

from logweave.operators.parsing_sql import PARSED_LINES_CTE

_TEXT_TIME = "try_strptime(trim(substr(\"timestamp\", 1, 20)), '%d/%b/%Y:%H:%M:%S')"

NORMALIZED_CTE = f"""normalized AS (
  SELECT feed_id,
    coalesce(nullif(host, ''), nullif(ip, ''), '') AS host,
    coalesce(strftime(timestamp_dt, '%Y-%m-%d'), strftime({_TEXT_TIME}, '%Y-%m-%d'), '')
      AS log_date,
    CAST(coalesce(hour(timestamp_dt), hour({_TEXT_TIME}), -1) AS INTEGER) AS log_hour,
    coalesce(nullif(method, ''), nullif(http_method, ''), '') AS http_method,
    coalesce(nullif(url, ''), nullif(resource_path, ''), '') AS resource_path,
    coalesce(nullif(protocol, ''), '') AS protocol,
    coalesce(nullif(status, 0), nullif(status_code, 0), 0) AS status_code,
    CAST(coalesce(nullif(size, 0), nullif(bytes, 0), nullif(bytes_transferred, 0), 0)
      AS BIGINT) AS bytes_transferred
  FROM record_feed)"""

NORMALIZE_RECORDS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM normalized"

DROP_MISSING_KEYS_SQL = f"""WITH {NORMALIZED_CTE}
SELECT * FROM normalized WHERE log_date <> '' AND status_code IS NOT NULL"""

FEED_DAILY_TRAFFIC_SQL = f"""WITH {NORMALIZED_CTE}
SELECT log_date, status_code, count(*) AS request_count,
  CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS total_bytes
FROM normalized WHERE log_date <> '' AND status_code IS NOT NULL
GROUP BY log_date, status_code ORDER BY log_date, status_code"""

FEED_TOP_RESOURCES_SQL = f"""WITH {NORMALIZED_CTE}
SELECT resource_path, count(*) AS request_count,
  CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS total_bytes,
  count(DISTINCT host) AS distinct_hosts
FROM normalized WHERE resource_path <> '' AND host IS NOT NULL
GROUP BY resource_path ORDER BY request_count DESC, resource_path LIMIT 20"""

DEDUPE_FEED_SQL = "SELECT DISTINCT ON (feed_id) * FROM record_feed"

UNIFIED_RECORDS_SQL = f"""WITH {PARSED_LINES_CTE}, {NORMALIZED_CTE}
SELECT 'log' AS source, host, log_date, log_hour, http_method, resource_path, protocol_version, status_code, bytes_transferred FROM records
UNION ALL SELECT 'feed', * EXCLUDE (feed_id) FROM (SELECT DISTINCT ON (feed_id) * FROM normalized)"""
