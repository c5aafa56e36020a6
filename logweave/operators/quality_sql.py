"""Reference SQL (DuckDB) for reject classification and quality figures."""

from logweave.functions.patterns import INTEGER_SHAPE, TIME_SHAPE, TOKEN, WS
from logweave.operators.parsing_sql import PARSED_LINES_CTE
from logweave.operators.sql_common import ratio_half_even_sql

_AFTER_QUOTE = "regexp_extract_all(string_split(raw_line, '\"')[-1], '" + TOKEN + "')"

REJECT_REASON_SQL = f"""CASE
  WHEN regexp_matches(raw_line, '^{WS}*\\z') THEN 'empty_line'
  WHEN NOT contains(raw_line, '[') OR NOT contains(raw_line, ']') THEN 'missing_brackets'
  WHEN NOT contains(raw_line, '"') THEN 'missing_quotes'
  WHEN NOT regexp_matches(substr(raw_line, strpos(raw_line, '[') + 1,
      greatest(strpos(raw_line, ']') - strpos(raw_line, '[') - 1, 0)),
                          '{TIME_SHAPE}') THEN 'bad_timestamp'
  WHEN len(regexp_extract_all(raw_line, '{TOKEN}')) < 7 THEN 'truncated'
  WHEN len({_AFTER_QUOTE}) < 1
    OR NOT regexp_matches({_AFTER_QUOTE}[1], '{INTEGER_SHAPE}')
    OR TRY_CAST(replace({_AFTER_QUOTE}[1], '_', '') AS INTEGER) IS NULL
    THEN 'bad_status_code'
  WHEN len({_AFTER_QUOTE}) < 2
    OR NOT ({_AFTER_QUOTE}[2] = '-' OR (regexp_matches({_AFTER_QUOTE}[2], '{INTEGER_SHAPE}')
        AND TRY_CAST(replace({_AFTER_QUOTE}[2], '_', '') AS BIGINT) IS NOT NULL))
    THEN 'bad_bytes_field'
  ELSE 'unknown' END"""

_CLASSIFIED = f"""WITH {PARSED_LINES_CTE}, classified AS (
  SELECT file_name, line_number, raw_line, {REJECT_REASON_SQL} AS reason
  FROM parsed WHERE NOT is_valid)"""

CLASSIFY_MALFORMED_SQL = f"""{_CLASSIFIED}
SELECT file_name, line_number, reason, raw_line FROM classified"""

PARSE_STATS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT count(*) AS total_lines, count(*) FILTER (WHERE is_valid) AS parsed_ok,
  count(*) FILTER (WHERE NOT is_valid) AS malformed,
  coalesce({ratio_half_even_sql("count(*) FILTER (WHERE is_valid)", "count(*)", 6)}, 0.0)
    AS parse_rate
FROM parsed"""

FILE_RECORD_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS file_idx, file_name,
  count(*) FILTER (WHERE is_valid) AS valid_records
FROM parsed GROUP BY file_name"""

_REASONS = [("empty_line", "empty_line_count"), ("missing_brackets", "missing_brackets_count"),
            ("missing_quotes", "missing_quotes_count"), ("bad_timestamp", "bad_timestamp_count"),
            ("bad_status_code", "bad_status_count"), ("bad_bytes_field", "bad_bytes_count"),
            ("truncated", "truncated_count"), ("unknown", "unknown_count")]

MALFORMED_SUMMARY_SQL = f"""{_CLASSIFIED}
SELECT count(*) AS total_malformed,
  {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {c}" for r, c in _REASONS)},
  (SELECT CAST(to_json(coalesce(list(raw_line ORDER BY file_name, line_number), []))
     AS VARCHAR) FROM (SELECT * FROM classified ORDER BY file_name, line_number LIMIT 5))
    AS sample_lines
FROM classified"""

TOP_MALFORMED_REASONS_SQL = f"""{_CLASSIFIED}, reasons(reason) AS (
  VALUES ('empty_line'), ('missing_brackets'), ('missing_quotes'), ('bad_timestamp'),
         ('truncated'), ('bad_status_code'), ('bad_bytes_field'), ('unknown'))
SELECT CAST(row_number() OVER (ORDER BY reject_count DESC, reason) AS INTEGER) AS rank,
  reason, reject_count
FROM (SELECT r.reason, count(c.reason) AS reject_count FROM reasons r
      LEFT JOIN classified c ON c.reason = r.reason GROUP BY r.reason)
ORDER BY rank LIMIT 5"""

MALFORMED_SAMPLES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY file_name, line_number) AS INTEGER) AS position,
  file_name, line_number, substr(raw_line, 1, 120) AS sample
FROM parsed WHERE NOT is_valid ORDER BY file_name, line_number LIMIT 10"""

REJECTS_BY_FILE_SQL = f"""WITH {PARSED_LINES_CTE},
lines_per_file AS (SELECT file_name, count(*) AS n FROM parsed GROUP BY file_name),
classified AS (SELECT file_name, {REJECT_REASON_SQL} AS reason FROM parsed WHERE NOT is_valid)
SELECT c.file_name, c.reason, count(*) AS rejects, count(*) / any_value(l.n) AS share
FROM classified c JOIN lines_per_file l USING (file_name) GROUP BY c.file_name, c.reason"""

MALFORMED_ROLLUP_SQL = """SELECT run_id, pipeline, total_malformed,
  empty_line_count AS empty_lines, bad_timestamp_count AS bad_timestamps,
  bad_status_count AS bad_status, truncated_count AS truncated,
  missing_brackets_count + missing_quotes_count + bad_bytes_count + unknown_count AS other,
  CASE WHEN json_valid(sample_lines) AND json_type(sample_lines) = 'ARRAY'
       THEN list_transform((CAST(sample_lines AS JSON)::VARCHAR[])[1:3], lambda s: substr(s, 1, 80))
       ELSE [] END AS samples
FROM malformed_record_summary"""

REPEATED_LINE_REPORT_SQL = f"""WITH {PARSED_LINES_CTE}, compared AS (
  SELECT file_name, is_valid, raw_line = lag(raw_line) OVER (PARTITION BY file_name ORDER BY line_number) AS again FROM parsed)
SELECT file_name, count(*) AS total_lines, count(*) FILTER (WHERE again) AS repeated_lines,
  count(*) FILTER (WHERE again AND is_valid) AS repeated_records FROM compared GROUP BY file_name"""
