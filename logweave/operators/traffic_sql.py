"""Reference SQL (DuckDB) for the traffic questions."""

from logweave.operators.parsing_sql import PARSED_LINES_CTE
from logweave.operators.sql_common import ratio_half_even_sql

DAILY_TRAFFIC_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT log_date, status_code, count(*) AS request_count,
  CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS total_bytes
FROM records GROUP BY log_date, status_code ORDER BY log_date, status_code"""

RESOURCE_STATS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT resource_path, count(*) AS request_count,
  CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS total_bytes,
  count(DISTINCT host) AS distinct_hosts
FROM records WHERE resource_path <> '' GROUP BY resource_path"""

TOP_RESOURCES_SQL = f"""{RESOURCE_STATS_SQL}
ORDER BY request_count DESC, resource_path LIMIT 20"""

RANK_RESOURCES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY request_count DESC,
  resource_path) AS INTEGER) AS rank, * FROM ({TOP_RESOURCES_SQL})"""

HOURLY_TOTALS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT log_date, log_hour, count(*) AS total_requests FROM records GROUP BY log_date, log_hour"""

HOURLY_ERROR_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT log_date, log_hour, count(*) AS error_count, count(DISTINCT host) AS distinct_error_hosts
FROM records WHERE status_code BETWEEN 400 AND 599 GROUP BY log_date, log_hour"""

_HOURLY = f"""WITH {PARSED_LINES_CTE}, _h AS (
  SELECT log_date, log_hour,
    count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS error_count,
    count(*) AS total_requests,
    count(DISTINCT CASE WHEN status_code BETWEEN 400 AND 599 THEN host END)
      AS distinct_error_hosts
  FROM records GROUP BY log_date, log_hour)
SELECT log_date, log_hour, error_count, total_requests,
  coalesce({ratio_half_even_sql("error_count", "total_requests", 6)}, 0.0) AS error_rate,
  distinct_error_hosts
FROM _h"""

HOURLY_ERRORS_SQL = f"""{_HOURLY} WHERE error_count > 0 ORDER BY log_date, log_hour"""

HOURLY_ERRORS_ALL_HOURS_SQL = f"""{_HOURLY} ORDER BY log_date, log_hour"""

JOIN_HOURLY_ERRORS_SQL = HOURLY_ERRORS_SQL

DISTINCT_ERROR_HOSTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT DISTINCT log_date, log_hour, host FROM records WHERE status_code BETWEEN 400 AND 599"""

FREQUENT_VISITORS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT host, count(*) AS request_count,
  CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS total_bytes,
  count(DISTINCT resource_path) AS distinct_paths
FROM records GROUP BY host ORDER BY request_count DESC, host LIMIT 20"""

TRAFFIC_TOTALS_SQL = """SELECT run_id, CAST(coalesce(sum(request_count), 0) AS BIGINT)
  AS total_requests, CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS total_bytes
FROM q1_daily_traffic GROUP BY run_id"""

OVERALL_ERROR_RATE_SQL = """SELECT run_id, total_errors, total_requests,
  CASE WHEN total_requests = 0 THEN 0.0 ELSE total_errors * 100.0 / total_requests END
    AS error_rate_pct
FROM (SELECT run_id, CAST(coalesce(sum(error_request_count), 0) AS BIGINT) AS total_errors,
  CAST(coalesce(sum(total_request_count), 0) AS BIGINT) AS total_requests
  FROM q3_hourly_errors GROUP BY run_id)"""

STATUS_CLASS_TRAFFIC_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT log_date, CASE WHEN status_code BETWEEN 200 AND 299 THEN '2xx'
    WHEN status_code BETWEEN 300 AND 399 THEN '3xx' WHEN status_code BETWEEN 400 AND 499 THEN '4xx'
    WHEN status_code BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END AS status_class,
  count(*) AS request_count, CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS total_bytes
FROM records GROUP BY ALL"""

HOST_CASE_VARIANTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT lower(host) AS host_lower, list_sort(list(DISTINCT host)) AS spellings,
  count(*) AS request_count
FROM records GROUP BY lower(host) HAVING count(DISTINCT host) > 1"""
