"""Reference SQL (DuckDB) for visits, click paths, bursts, broken paths and unique visitors."""

from logweave.operators.parsing_sql import PARSED_LINES_CTE

_REAL_DATE = "strftime(try_strptime(log_date, '%Y-%m-%d'), '%Y-%m-%d') = log_date AND log_date >= '0001'"
_OFFSET = ("(CASE substr(\"timestamp\", 22, 1) WHEN '-' THEN -1 ELSE 1 END) * "
           "(CAST(substr(\"timestamp\", 23, 2) AS BIGINT) * 3600 + CAST(substr(\"timestamp\", 25, 2) AS BIGINT) * 60)")

#: ``timed``: requests with a real calendar time and their seconds since 1970 UTC.
TIMED_CTE = f"""{PARSED_LINES_CTE}, timed AS (
  SELECT *, CAST(epoch(try_strptime(log_date, '%Y-%m-%d')) AS BIGINT) + log_hour * 3600
    + CAST(substr("timestamp", 16, 2) AS BIGINT) * 60 + CAST(substr("timestamp", 19, 2) AS BIGINT) - {_OFFSET} AS sec
  FROM records WHERE {_REAL_DATE} AND log_hour < 24
    AND substr("timestamp", 16, 2) < '60' AND substr("timestamp", 19, 2) < '60')"""

_ORDER = "PARTITION BY host ORDER BY sec, file_name, line_number"

#: ``visited``: timed requests with the number of their visit.
_VISITED = f"""{TIMED_CTE}, gaps AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER ({_ORDER}) > 1800 THEN 1 ELSE 0 END AS gap FROM timed), visited AS (
  SELECT *, sum(gap) OVER ({_ORDER} ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)"""

VISITOR_SESSIONS_SQL = f"""WITH {_VISITED}
SELECT host, make_timestamp(min(sec) * 1000000) AS started_at, make_timestamp(max(sec) * 1000000) AS ended_at,
  count(*) AS request_count, CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS error_count,
  first(resource_path ORDER BY sec, file_name, line_number) AS entry_path,
  last(resource_path ORDER BY sec, file_name, line_number) AS exit_path
FROM visited GROUP BY host, visit"""

NAVIGATION_STEPS_SQL = f"""WITH {_VISITED}, steps AS (
  SELECT host, resource_path AS from_path, lead(resource_path) OVER (
    PARTITION BY host, visit ORDER BY sec, file_name, line_number) AS to_path FROM visited)
SELECT from_path, to_path, count(*) AS step_count, count(DISTINCT host) AS visitor_count,
  count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM steps WHERE to_path IS NOT NULL GROUP BY from_path, to_path"""

REQUEST_BURSTS_SQL = f"""WITH {TIMED_CTE}, held AS (
  SELECT host, sec, count(*) OVER (PARTITION BY host ORDER BY sec RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n FROM timed)
SELECT host, count(*) AS request_count, max(n) AS peak_requests,
  make_timestamp(-max((n, -sec))[2] * 1000000) AS peak_start FROM held GROUP BY host"""

BROKEN_PATHS_SQL = f"""WITH {TIMED_CTE}, paths AS (
  SELECT *, row_number() OVER (PARTITION BY resource_path ORDER BY sec, file_name, line_number) AS n,
    status_code BETWEEN 400 AND 599 AS error FROM timed WHERE resource_path <> ''), worked AS (
  SELECT resource_path, max(n) AS n, max(sec) AS sec FROM paths WHERE NOT error GROUP BY resource_path)
SELECT resource_path, make_timestamp(any_value(w.sec) * 1000000) AS last_success_at, make_timestamp(min(p.sec) * 1000000) AS broken_since,
  count(*) AS error_count, count(DISTINCT host) AS distinct_hosts
FROM paths p JOIN worked w USING (resource_path) WHERE p.n > w.n GROUP BY resource_path"""

UNIQUE_VISITORS_SQL = f"""WITH {PARSED_LINES_CTE}, dated AS (
  SELECT host, CAST(log_date AS DATE) AS day, min(CAST(log_date AS DATE)) OVER (PARTITION BY host) AS first
  FROM records WHERE {_REAL_DATE}), periods AS (
  SELECT 'day' AS period, day AS period_start, * FROM dated
  UNION ALL SELECT 'week', CAST(date_trunc('week', day) AS DATE), * FROM dated
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM dated
  UNION ALL SELECT 'all', (SELECT min(day) FROM dated), * FROM dated)
SELECT period, period_start, count(*) AS request_count, count(DISTINCT host) AS visitors,
  count(DISTINCT host) FILTER (WHERE first >= period_start) AS new_visitors
FROM periods GROUP BY period, period_start"""

VISITOR_PATH_TFIDF_SQL = f"""WITH {PARSED_LINES_CTE}, named AS (SELECT host, resource_path FROM records WHERE resource_path <> ''),
paths AS (SELECT resource_path, count(DISTINCT host) AS host_count FROM named GROUP BY resource_path)
SELECT host, resource_path, count(*) AS request_count, any_value(host_count) AS host_count,
  count(*) * ln((SELECT count(DISTINCT host) FROM named) / any_value(host_count)) AS tfidf
FROM named JOIN paths USING (resource_path) GROUP BY host, resource_path"""

LATE_LINE_REPORT_SQL = f"""WITH {TIMED_CTE}, compared AS (
  SELECT file_name, log_date, sec < lag(sec) OVER (PARTITION BY file_name ORDER BY line_number, sec) AS late,
    max(sec) OVER (PARTITION BY file_name ORDER BY line_number, sec ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sec AS delay
  FROM timed)
SELECT file_name, log_date, count(*) AS timed_lines, count(*) FILTER (WHERE late) AS late_lines,
  coalesce(max(delay) FILTER (WHERE late), 0) AS max_delay_seconds FROM compared GROUP BY file_name, log_date"""
