"""Figures that must agree with each other over the whole sf0.01 tables."""

from pyspark.sql import functions as F

from logweave.plans import table_jobs as J


def test_counts_add_up(spark, sf001):
    stats = J.parse_stats(spark, sf001).collect()[0]
    assert stats.parsed_ok + stats.malformed == stats.total_lines == J.lines(spark, sf001).count()
    summary = J.malformed_summary(spark, sf001).collect()[0]
    reasons = sum(v for k, v in summary.asDict().items() if k.endswith("_count"))
    assert reasons == summary.total_malformed == stats.malformed
    q1 = J.daily_traffic(spark, sf001).agg(F.sum("request_count")).first()[0]
    assert q1 == stats.parsed_ok
    meta = J.batch_metadata_rows(spark, sf001, 1000).agg(F.sum("records_in_batch")).first()[0]
    assert meta == stats.parsed_ok
    per_file = J.file_record_counts(spark, sf001).agg(F.sum("valid_records")).first()[0]
    assert per_file == stats.parsed_ok


def test_hourly_forms_agree(spark, sf001):
    q3 = J.hourly_errors(spark, sf001).collect()
    all_hours = J.hourly_errors_all_hours(spark, sf001).where("error_count > 0").collect()
    assert q3 == all_hours
    hosts = J.distinct_error_hosts(spark, sf001).groupBy("log_date", "log_hour").count()
    got = {(r.log_date, r.log_hour): r["count"] for r in hosts.collect()}
    assert got == {(r.log_date, r.log_hour): r.distinct_error_hosts for r in q3}


def test_batches_do_not_depend_on_partitioning(spark, sf001):
    from logweave.operators import batching
    recs = J.records(spark, sf001).select("file_name", "line_number")
    a = batching.batch_fixed(recs.repartition(3), 1000, chunk_rows=500)
    b = batching.batch_fixed(recs.repartition(11, "line_number"), 1000)
    cols = ["file_name", "line_number", "ordinal", "batch_id"]
    assert sorted(map(tuple, a.select(*cols).collect())) == \
        sorted(map(tuple, b.select(*cols).collect()))
