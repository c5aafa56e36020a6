"""Reference SQL (DuckDB) for the parsing rules, written from the rules alone.

``PARSED_LINES_CTE`` defines a ``parsed`` relation over ``access_lines``
with the same columns as ``parse_logs``; the query constants build on it.
"""

from logweave.functions.patterns import INTEGER_SHAPE, LINE_SHAPE, REQUEST_SHAPE, TIME_SHAPE, WS

_MONTH_LIST = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

PARSED_LINES_CTE = f"""
_stripped AS (
  SELECT file_name, line_number, raw_line,
         regexp_replace(raw_line, '^{WS}+|{WS}+\\z', '', 'g') AS st
  FROM access_lines
), _shape AS (
  SELECT *,
    coalesce(regexp_matches(st, '{LINE_SHAPE}'), false) AS shape_ok,
    regexp_extract(st, '{LINE_SHAPE}', 1) AS h,
    regexp_extract(st, '{LINE_SHAPE}', 4) AS tm,
    regexp_extract(st, '{LINE_SHAPE}', 5) AS rq,
    regexp_extract(st, '{LINE_SHAPE}', 6) AS stt,
    regexp_extract(st, '{LINE_SHAPE}', 7) AS byt
  FROM _stripped
), _typed AS (
  SELECT *,
    CASE WHEN regexp_matches(stt, '{INTEGER_SHAPE}')
         THEN TRY_CAST(replace(stt, '_', '') AS INTEGER) END AS st_code,
    CASE WHEN byt = '-' THEN CAST(0 AS BIGINT)
         WHEN regexp_matches(byt, '{INTEGER_SHAPE}')
         THEN TRY_CAST(replace(byt, '_', '') AS BIGINT) END AS nbytes,
    regexp_matches(tm, '{TIME_SHAPE}') AS time_ok,
    regexp_matches(rq, '{REQUEST_SHAPE}') AS req_ok
  FROM _shape
), parsed AS (
  SELECT file_name, line_number, raw_line,
    coalesce(shape_ok AND time_ok AND st_code IS NOT NULL AND nbytes IS NOT NULL, false)
      AS is_valid,
    h AS host, tm AS "timestamp",
    substr(tm, 8, 4) || '-' || lpad(CAST(list_position({_MONTH_LIST}, substr(tm, 4, 3))
      AS VARCHAR), 2, '0') || '-' || substr(tm, 1, 2) AS log_date,
    TRY_CAST(substr(tm, 13, 2) AS INTEGER) AS log_hour,
    CASE WHEN req_ok THEN regexp_extract(rq, '{REQUEST_SHAPE}', 1) ELSE 'UNKNOWN' END
      AS http_method,
    CASE WHEN req_ok THEN regexp_extract(rq, '{REQUEST_SHAPE}', 2) ELSE rq END
      AS resource_path,
    CASE WHEN req_ok THEN regexp_extract(rq, '{REQUEST_SHAPE}', 3) ELSE '' END
      AS protocol_version,
    st_code AS status_code, nbytes AS bytes_transferred,
    shape_ok, stt, byt
  FROM _typed
), records AS (
  SELECT * FROM parsed WHERE is_valid
)"""

RECORD_FIELDS_SQL = ("host, \"timestamp\", log_date, log_hour, http_method, resource_path, "
                     "protocol_version, status_code, bytes_transferred")

PARSE_LOGS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, is_valid,
  {", ".join(f"CASE WHEN is_valid THEN {c} END AS {c}" for c in
             ["host", '"timestamp"', "log_date", "log_hour", "http_method", "resource_path",
              "protocol_version", "status_code", "bytes_transferred"])}
FROM parsed"""

DERIVE_DATE_HOUR_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, log_date, log_hour FROM records"""

SPLIT_REQUEST_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, http_method, resource_path, protocol_version FROM records"""

COERCE_STATUS_BYTES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, status_code, bytes_transferred,
  status_code IS NOT NULL AND bytes_transferred IS NOT NULL AS numbers_ok
FROM parsed WHERE shape_ok"""

SPLIT_VALID_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, CASE WHEN is_valid THEN 'record' ELSE 'reject' END AS side
FROM parsed"""

FILTER_ERRORS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_number, host, log_date, log_hour, status_code
FROM records WHERE status_code BETWEEN 400 AND 599"""
