"""Each job agrees with its reference SQL over the sf0.01 and odd tables."""

import os

import pytest
import sqlcheck

from logweave.operators import (batching_sql, feed_sql, parsing_sql, quality_sql, store_sql,
                                 traffic_sql, visits_sql)
from logweave.plans import table_jobs as J
from logweave.sources import sources_sql

CASES = {
    "parse_logs": (J.parse_logs, parsing_sql.PARSE_LOGS_SQL),
    "derive_date_hour": (J.derive_date_hour, parsing_sql.DERIVE_DATE_HOUR_SQL),
    "split_request": (J.split_request, parsing_sql.SPLIT_REQUEST_SQL),
    "coerce_status_bytes": (J.coerce_status_bytes, parsing_sql.COERCE_STATUS_BYTES_SQL),
    "split_valid": (J.split_valid, parsing_sql.SPLIT_VALID_SQL),
    "filter_errors": (J.filter_errors, parsing_sql.FILTER_ERRORS_SQL),
    "daily_traffic": (J.daily_traffic, traffic_sql.DAILY_TRAFFIC_SQL),
    "resource_stats": (J.resource_stats, traffic_sql.RESOURCE_STATS_SQL),
    "top_resources": (J.top_resources, traffic_sql.TOP_RESOURCES_SQL),
    "rank_resources": (J.rank_resources, traffic_sql.RANK_RESOURCES_SQL),
    "hourly_totals": (J.hourly_totals, traffic_sql.HOURLY_TOTALS_SQL),
    "hourly_error_counts": (J.hourly_error_counts, traffic_sql.HOURLY_ERROR_COUNTS_SQL),
    "hourly_errors": (J.hourly_errors, traffic_sql.HOURLY_ERRORS_SQL),
    "hourly_errors_all_hours": (J.hourly_errors_all_hours,
                                traffic_sql.HOURLY_ERRORS_ALL_HOURS_SQL),
    "join_hourly_errors": (J.join_hourly_errors, traffic_sql.JOIN_HOURLY_ERRORS_SQL),
    "distinct_error_hosts": (J.distinct_error_hosts, traffic_sql.DISTINCT_ERROR_HOSTS_SQL),
    "frequent_visitors": (J.frequent_visitors, traffic_sql.FREQUENT_VISITORS_SQL),
    "traffic_totals": (J.traffic_totals, traffic_sql.TRAFFIC_TOTALS_SQL),
    "overall_error_rate": (J.overall_error_rate, traffic_sql.OVERALL_ERROR_RATE_SQL),
    "status_class_traffic": (J.status_class_traffic, traffic_sql.STATUS_CLASS_TRAFFIC_SQL),
    "host_case_variants": (J.host_case_variants, traffic_sql.HOST_CASE_VARIANTS_SQL),
    "classify_malformed": (J.classify_malformed, quality_sql.CLASSIFY_MALFORMED_SQL),
    "parse_stats": (J.parse_stats, quality_sql.PARSE_STATS_SQL),
    "file_record_counts": (J.file_record_counts, quality_sql.FILE_RECORD_COUNTS_SQL),
    "malformed_summary": (J.malformed_summary, quality_sql.MALFORMED_SUMMARY_SQL),
    "top_malformed_reasons": (J.top_malformed_reasons, quality_sql.TOP_MALFORMED_REASONS_SQL),
    "malformed_samples": (J.malformed_samples, quality_sql.MALFORMED_SAMPLES_SQL),
    "rejects_by_file": (J.rejects_by_file, quality_sql.REJECTS_BY_FILE_SQL),
    "malformed_rollup": (J.malformed_rollup, quality_sql.MALFORMED_ROLLUP_SQL),
    "batch_fixed": (J.batch_fixed, batching_sql.BATCH_FIXED_SQL),
    "batch_by_file": (J.batch_by_file, batching_sql.BATCH_BY_FILE_SQL),
    "batch_metadata_rows": (J.batch_metadata_rows, batching_sql.BATCH_METADATA_ROWS_SQL),
    "batch_summary": (J.batch_summary, batching_sql.BATCH_SUMMARY_SQL),
    "resume_from_batch": (J.resume_from_batch, batching_sql.RESUME_FROM_BATCH_SQL),
    "batch_progress": (J.batch_progress, batching_sql.BATCH_PROGRESS_SQL),
    "batch_throughput": (J.batch_throughput, batching_sql.BATCH_THROUGHPUT_SQL),
    "normalize_records": (J.normalize_records, feed_sql.NORMALIZE_RECORDS_SQL),
    "drop_missing_keys": (J.drop_missing_keys, feed_sql.DROP_MISSING_KEYS_SQL),
    "feed_daily_traffic": (J.feed_daily_traffic, feed_sql.FEED_DAILY_TRAFFIC_SQL),
    "feed_top_resources": (J.feed_top_resources, feed_sql.FEED_TOP_RESOURCES_SQL),
    "dedupe_feed": (J.dedupe_feed, feed_sql.DEDUPE_FEED_SQL),
    "latest_run": (J.latest_run, store_sql.LATEST_RUN_SQL),
    "run_history": (J.run_history, store_sql.RUN_HISTORY_SQL),
    "compare_runs": (J.compare_runs, store_sql.COMPARE_RUNS_SQL),
    "run_report": (J.run_report, store_sql.RUN_REPORT_SQL),
    "tag_results": (J.tag_results, store_sql.TAG_RESULTS_SQL),
    "check_constraints": (J.check_constraints, store_sql.CHECK_CONSTRAINTS_SQL),
    "result_agreement": (J.result_agreement, store_sql.RESULT_AGREEMENT_SQL),
    "purge_run": (J.purge_run, store_sql.PURGE_RUN_SQL),
    "visitor_sessions": (J.visitor_sessions, visits_sql.VISITOR_SESSIONS_SQL),
    "navigation_steps": (J.navigation_steps, visits_sql.NAVIGATION_STEPS_SQL),
    "request_bursts": (J.request_bursts, visits_sql.REQUEST_BURSTS_SQL),
    "broken_paths": (J.broken_paths, visits_sql.BROKEN_PATHS_SQL),
    "unique_visitors": (J.unique_visitors, visits_sql.UNIQUE_VISITORS_SQL),
    "visitor_path_tfidf": (J.visitor_path_tfidf, visits_sql.VISITOR_PATH_TFIDF_SQL),
    "unified_records": (J.unified_records, feed_sql.UNIFIED_RECORDS_SQL),
    "traffic_history": (J.traffic_history, store_sql.TRAFFIC_HISTORY_SQL),
    "repeated_line_report": (J.repeated_line_report, quality_sql.REPEATED_LINE_REPORT_SQL),
    "late_line_report": (J.late_line_report, visits_sql.LATE_LINE_REPORT_SQL),
    "migrate_store": (J.migrate_store, store_sql.MIGRATE_STORE_SQL),
    "stage_records": (J.stage_records, sources_sql.STAGE_RECORDS_SQL),
    "scan_records_tsv": (J.scan_records_tsv, sources_sql.SCAN_RECORDS_TSV_SQL),
    "write_batch_tsv": (J.write_batch_tsv, sources_sql.WRITE_BATCH_TSV_SQL),
    "export_results": (J.export_results, sources_sql.EXPORT_RESULTS_SQL),
    "write_quarantine": (J.write_quarantine, sources_sql.WRITE_QUARANTINE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = sqlcheck.duck(folder)
    a, b, same = sqlcheck.compare(job(spark, folder), con, sql)
    assert same, (name, len(a), len(b), sorted(set(a) ^ set(b), key=str)[:5])
