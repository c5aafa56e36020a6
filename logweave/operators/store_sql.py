"""Reference SQL (DuckDB) for views over the result store."""

from logweave.operators.traffic_sql import HOURLY_ERRORS_SQL

_LATEST_CTE = """newest AS (SELECT pipeline, max(started_at) AS ms FROM etl_runs GROUP BY pipeline),
cand AS (SELECT r.pipeline, min(r.run_id) AS run_id FROM etl_runs r
         JOIN newest n ON r.pipeline = n.pipeline AND r.started_at = n.ms GROUP BY r.pipeline),
latest AS (SELECT r.* FROM etl_runs r JOIN cand c USING (pipeline, run_id)
           QUALIFY row_number() OVER (PARTITION BY r.pipeline
             ORDER BY r.completed_at DESC, r.started_at DESC, r.total_records DESC) = 1)"""

LATEST_RUN_SQL = f"""WITH {_LATEST_CTE}
SELECT pipeline, run_id, started_at, completed_at, total_records, malformed_records,
  num_batches, avg_batch_size, runtime_seconds FROM latest"""

RUN_HISTORY_SQL = """SELECT run_id, pipeline, batch_size, total_records, malformed_records,
  num_batches, avg_batch_size, runtime_seconds, started_at, completed_at FROM etl_runs"""

COMPARE_RUNS_SQL = f"""WITH {_LATEST_CTE},
wanted(position, pipeline) AS (VALUES (1, 'pig'), (2, 'mapreduce'), (3, 'mongodb'), (4, 'hive'))
SELECT w.position, w.pipeline, l.run_id IS NOT NULL AS found, l.run_id, l.total_records,
  l.num_batches, l.avg_batch_size, l.runtime_seconds, l.malformed_records
FROM wanted w LEFT JOIN latest l USING (pipeline) ORDER BY w.position"""

RUN_REPORT_SQL = f"""WITH {_LATEST_CTE},
chosen AS (SELECT run_id FROM latest ORDER BY started_at DESC, run_id, completed_at DESC LIMIT 1),
rec AS (SELECT r.* FROM etl_runs r JOIN chosen USING (run_id)
        QUALIFY row_number() OVER (ORDER BY completed_at DESC, started_at DESC) = 1),
m AS (SELECT s.* FROM malformed_record_summary s JOIN chosen USING (run_id)
      ORDER BY total_malformed DESC LIMIT 1),
q1 AS (SELECT sum(request_count) AS tr, sum(total_bytes) AS tb
       FROM q1_daily_traffic JOIN chosen USING (run_id)),
q3 AS (SELECT sum(error_request_count) AS er, sum(total_request_count) AS hr
       FROM q3_hourly_errors JOIN chosen USING (run_id))
SELECT rec.run_id, rec.pipeline, rec.total_records, rec.malformed_records, rec.num_batches,
  rec.avg_batch_size, rec.runtime_seconds, rec.started_at,
  coalesce(m.total_malformed, 0) AS total_malformed, coalesce(m.empty_line_count, 0)
    AS empty_lines, coalesce(m.bad_timestamp_count, 0) AS bad_timestamps,
  coalesce(m.bad_status_count, 0) AS bad_status, coalesce(m.truncated_count, 0) AS truncated,
  coalesce(m.missing_brackets_count + m.missing_quotes_count + m.bad_bytes_count
           + m.unknown_count, 0) AS other,
  CAST(coalesce(q1.tr, 0) AS BIGINT) AS total_requests,
  CAST(coalesce(q1.tb, 0) AS BIGINT) AS total_bytes,
  CAST(coalesce(q3.er, 0) AS BIGINT) AS error_requests,
  CAST(coalesce(q3.hr, 0) AS BIGINT) AS hour_requests,
  CASE WHEN coalesce(q3.hr, 0) > 0 THEN q3.er * 100.0 / q3.hr ELSE 0.0 END AS error_rate_pct
FROM rec LEFT JOIN m ON true, q1, q3"""

TAG_RESULTS_SQL = f"""SELECT '00000000-0000-4000-8000-000000000001' AS run_id,
  'mongodb' AS pipeline, 'q3' AS query_name, try_strptime(log_date, '%Y-%m-%d')::DATE AS log_date,
  CAST(log_hour AS SMALLINT) AS log_hour, error_count AS error_request_count,
  total_requests AS total_request_count, CAST(error_rate AS DECIMAL(10,6)) AS error_rate,
  CAST(distinct_error_hosts AS INTEGER) AS distinct_error_hosts
FROM ({HOURLY_ERRORS_SQL})"""

_TABLES = ["etl_runs", "batch_metadata", "q1_daily_traffic", "q2_top_resources",
           "q3_hourly_errors", "malformed_record_summary"]
_CHILDREN = _TABLES[1:]
_REQUIRED = {
    "etl_runs": ["run_id", "pipeline", "batch_size", "total_records", "malformed_records",
                 "num_batches", "avg_batch_size", "runtime_seconds", "started_at",
                 "completed_at"],
    "batch_metadata": ["run_id", "pipeline", "batch_id", "batch_size_config",
                       "records_in_batch"],
    "q1_daily_traffic": ["run_id", "pipeline", "query_name", "log_date", "status_code",
                         "request_count", "total_bytes"],
    "q2_top_resources": ["run_id", "pipeline", "query_name", "resource_path", "request_count",
                         "total_bytes", "distinct_host_count"],
    "q3_hourly_errors": ["run_id", "pipeline", "query_name", "log_date", "log_hour",
                         "error_request_count", "total_request_count", "error_rate",
                         "distinct_error_hosts"],
    "malformed_record_summary": ["run_id", "pipeline", "total_malformed", "empty_line_count",
                                 "missing_brackets_count", "missing_quotes_count",
                                 "bad_timestamp_count", "bad_status_count", "bad_bytes_count",
                                 "truncated_count", "unknown_count"],
}
_LIMITS = {"run_id": 64, "pipeline": 32, "query_name": 16, "resource_path": 2048}
_BAD_DATE = ("log_date IS NOT NULL AND NOT coalesce(regexp_matches(log_date, "
             "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND strftime(try_strptime(log_date, '%Y-%m-%d'), "
             "'%Y-%m-%d') = log_date, false)")
_RANGE = {"q1_daily_traffic": "NOT (status_code BETWEEN -32768 AND 32767)",
          "q2_top_resources": "NOT (distinct_host_count BETWEEN -2147483648 AND 2147483647)",
          "q3_hourly_errors": "NOT (log_hour BETWEEN -32768 AND 32767) OR NOT "
                              "(distinct_error_hosts BETWEEN -2147483648 AND 2147483647)"}


def _rule_rows(t: str) -> list[str]:
    rows = [f"SELECT '{t}' AS table_name, 'null_required' AS rule, count(*) FILTER (WHERE "
            + " OR ".join(f"{c} IS NULL" for c in _REQUIRED[t]) + f") AS violations FROM {t}"]
    cols = [c for c in _LIMITS if c in _REQUIRED[t]]
    rows.append(f"SELECT '{t}', 'too_long', count(*) FILTER (WHERE "
                + " OR ".join(f"coalesce(length({c}) > {_LIMITS[c]}, false)" for c in cols)
                + f") FROM {t}")
    if t in ("q1_daily_traffic", "q3_hourly_errors"):
        rows.append(f"SELECT '{t}', 'bad_date', count(*) FILTER (WHERE {_BAD_DATE}) FROM {t}")
    if t in _RANGE:
        rows.append(f"SELECT '{t}', 'out_of_range', count(*) FILTER (WHERE coalesce({_RANGE[t]}, "
                    f"false)) FROM {t}")
    if t == "etl_runs":
        rows.append("SELECT 'etl_runs', 'duplicate_run_id', count(run_id) - count(DISTINCT run_id)"
                    " FROM etl_runs")
    else:
        rows.append(f"SELECT '{t}', 'orphan', count(*) FROM {t} WHERE run_id IS NULL OR run_id "
                    "NOT IN (SELECT run_id FROM etl_runs WHERE run_id IS NOT NULL)")
    return rows


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(r for t in _TABLES for r in _rule_rows(t))

_TWO_LATEST = f"""WITH {_LATEST_CTE},
two AS (SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id) AS k
        FROM latest QUALIFY k <= 2),
a AS (SELECT log_date, status_code, sum(request_count) AS r, sum(total_bytes) AS b
      FROM q1_daily_traffic WHERE run_id = (SELECT run_id FROM two WHERE k = 1) GROUP BY ALL),
b AS (SELECT log_date, status_code, sum(request_count) AS r, sum(total_bytes) AS b
      FROM q1_daily_traffic WHERE run_id = (SELECT run_id FROM two WHERE k = 2) GROUP BY ALL)"""

RESULT_AGREEMENT_SQL = f"""{_TWO_LATEST}
SELECT coalesce(a.log_date, b.log_date) AS log_date,
  coalesce(a.status_code, b.status_code) AS status_code,
  a.r AS requests_a, b.r AS requests_b, a.b AS bytes_a, b.b AS bytes_b
FROM a FULL JOIN b ON a.log_date = b.log_date AND a.status_code = b.status_code
WHERE a.r IS DISTINCT FROM b.r OR a.b IS DISTINCT FROM b.b"""

PURGE_RUN_SQL = f"""WITH {_LATEST_CTE},
gone AS (SELECT run_id FROM latest ORDER BY started_at DESC, run_id, completed_at DESC LIMIT 1)
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_removed FROM {t} "
    f"WHERE run_id = (SELECT run_id FROM gone)" for t in _TABLES)


def _first_rule(t: str) -> str:
    """CASE with the first rule that a row of ``t`` breaks by itself."""
    cases = [("null_required", " OR ".join(f"{c} IS NULL" for c in _REQUIRED[t])),
             ("too_long", " OR ".join(f"length({c}) > {n}" for c, n in _LIMITS.items() if c in _REQUIRED[t]))]
    if "log_date" in _REQUIRED[t]:
        cases.append(("bad_date", _BAD_DATE))
    if t in _RANGE:
        cases.append(("out_of_range", _RANGE[t]))
    return "CASE " + " ".join(f"WHEN {test} THEN '{rule}'" for rule, test in cases) + " END"


MIGRATE_STORE_SQL = f"""WITH runs AS (SELECT run_id, {_first_rule("etl_runs")} AS rule, row_number() OVER (
    PARTITION BY run_id, {_first_rule("etl_runs")} IS NULL ORDER BY completed_at) AS k FROM etl_runs),
outcomes AS (SELECT 'etl_runs' AS table_name,
    coalesce(rule, CASE WHEN k = 1 THEN 'moved' ELSE 'duplicate_run_id' END) AS outcome FROM runs
""" + "\n".join(
    f"UNION ALL SELECT '{t}', coalesce({_first_rule(t)}, CASE WHEN run_id IN "
    f"(SELECT run_id FROM runs WHERE rule IS NULL) THEN 'moved' ELSE 'orphan' END) FROM {t}"
    for t in _CHILDREN) + ")" + f"""
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
UNION ALL SELECT t, 'moved', 0 FROM (SELECT unnest({_TABLES}) AS t)
WHERE t NOT IN (SELECT table_name FROM outcomes WHERE outcome = 'moved')"""

TRAFFIC_HISTORY_SQL = """WITH started AS (SELECT run_id, max(started_at) AS started FROM etl_runs GROUP BY run_id),
chosen AS (SELECT log_date, run_id FROM q1_daily_traffic JOIN started USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY started DESC, run_id) = 1)
SELECT log_date, status_code, CAST(sum(request_count) AS BIGINT) AS request_count,
  CAST(sum(total_bytes) AS BIGINT) AS total_bytes, run_id
FROM q1_daily_traffic JOIN chosen USING (log_date, run_id) GROUP BY log_date, status_code, run_id"""
