"""Operator cases on small hand-made records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logweave.operators import batching, quality, store_views, traffic
from logweave.plans.etl import select_queries

REC = ("file_name string, line_number long, host string, log_date string, log_hour int, "
       "resource_path string, status_code int, bytes_transferred long")


def recs(spark, rows):
    """Records made up for the test, numbered in one file."""
    return spark.createDataFrame(
        [("f", i + 1, *r) for i, r in enumerate(rows)], REC)


def test_daily_traffic_counts_and_bytes(spark):
    df = recs(spark, [("h", "2026-03-01", 1, "/", 200, b) for b in (17, 0, 4096, 17)])
    assert traffic.daily_traffic(df).collect()[0][2:] == (4, 4130)


def test_top_resources_keeps_twenty(spark):
    df = recs(spark, [("h", "d", 0, f"/p{i}", 200, 1) for i in range(33)])
    assert traffic.top_resources(df).count() == 20


def test_top_resources_ties_by_path(spark):
    df = recs(spark, [("h", "d", 0, p, 200, 1) for p in ["/b", "/a", "/c", "/a", "/b"]])
    top = traffic.top_resources(df, k=2).collect()
    assert [r.resource_path for r in top] == ["/a", "/b"]
    ranks = traffic.rank_resources(traffic.top_resources(df)).collect()
    assert [(r.rank, r.resource_path) for r in ranks] == [(1, "/a"), (2, "/b"), (3, "/c")]


def test_resource_stats_distinct_hosts_and_empty_path(spark):
    df = recs(spark, [(h, "d", 0, "/x", 200, 1) for h in ["ash", "elm", "ash", "oak", "elm"]]
              + [("fir", "d", 0, "", 200, 5)])
    rows = {r.resource_path: r for r in traffic.resource_stats(df).collect()}
    assert rows["/x"].request_count == 5 and rows["/x"].distinct_hosts == 3
    assert "" not in rows
    assert "" in {r.resource_path for r in traffic.resource_stats(df, keep_empty=True).collect()}


def test_hourly_errors_rates_and_hosts(spark):
    one_hour = [("a", "d", 1, "/", s, 1) for s in (204, 410, 302, 503, 429, 206, 200, 304)]
    other = [("a", "d", 2, "/", 200, 1)] * 4 + [("b", "d", 2, "/", 500, 1)]
    third = [(h, "d", 3, "/", 503, 1) for h in ("a", "b", "a")] + [("c", "d", 4, "/", 200, 1)]
    df = recs(spark, one_hour + other + third)
    rows = {r.log_hour: r for r in traffic.hourly_errors(df).collect()}
    assert (rows[1].error_count, rows[1].total_requests, rows[1].error_rate) == (3, 8, 0.375)
    assert rows[2].error_rate == 0.2
    assert rows[3].distinct_error_hosts == 2
    assert 4 not in rows
    all_hours = {r.log_hour: r for r in traffic.hourly_errors_all_hours(df).collect()}
    assert all_hours[4].error_count == 0 and all_hours[4].error_rate == 0.0
    joined = traffic.join_hourly_errors(traffic.hourly_error_counts(df), traffic.hourly_totals(df))
    assert sorted(joined.collect()) == sorted(traffic.hourly_errors(df).collect())


def test_error_range_is_inclusive(spark):
    df = recs(spark, [("h", "d", 0, "/", s, 1) for s in (399, 400, 599, 600)])
    assert sorted(r.status_code for r in traffic.filter_errors(df).collect()) == [400, 599]


def test_rate_rounds_half_to_even(spark):
    # 1/640 = 0.0015625 exactly: half to even gives 0.001562.
    df = recs(spark, [("h", "d", 0, "/", 404, 1)] + [("h", "d", 0, "/", 200, 1)] * 639)
    assert traffic.hourly_errors(df).collect()[0].error_rate == 0.001562


def test_parse_stats_rate_and_empty(spark):
    df = spark.createDataFrame([(True,)] * 3 + [(False,)] * 5, "is_valid boolean")
    assert quality.parse_stats(df).collect()[0].parse_rate == 0.375
    empty = spark.createDataFrame([], "is_valid boolean")
    r = quality.parse_stats(empty).collect()[0]
    assert (r.total_lines, r.parse_rate) == (0, 0.0)


def classified(spark, reasons):
    return spark.createDataFrame([("f", i + 1, f"line {i}", r) for i, r in enumerate(reasons)],
                                 "file_name string, line_number long, raw_line string, "
                                 "reason string")


def test_malformed_summary_empty(spark):
    r = quality.malformed_summary(classified(spark, [])).collect()[0]
    assert r.total_malformed == 0 and json.loads(r.sample_lines) == []
    assert all(r[c] == 0 for c in r.asDict() if c.endswith("_count"))


def test_malformed_summary_counts_and_first_five(spark):
    r = quality.malformed_summary(classified(spark, ["unknown"] * 7 + ["truncated"])).collect()[0]
    assert (r.total_malformed, r.unknown_count, r.truncated_count) == (8, 7, 1)
    assert json.loads(r.sample_lines) == [f"line {i}" for i in range(5)]


def test_top_reasons_order(spark):
    df = classified(spark, ["bad_status_code"] * 5 + ["empty_line"] * 3 + ["missing_brackets"])
    rows = quality.top_malformed_reasons(df).collect()
    assert [r.reason for r in rows[:3]] == ["bad_status_code", "empty_line", "missing_brackets"]
    assert len(rows) == 5 and rows[3].reject_count == 0


def test_samples_first_n(spark):
    df = classified(spark, ["unknown"] * 20)
    rows = quality.malformed_samples(df).collect()
    assert len(rows) == 10 and rows[0].position == 1 and rows[0].line_number == 1


def test_rollup_bad_json(spark):
    rows = [("r", "p", 4, 1, 0, 0, 1, 0, 0, 1, 1, s) for s in
            ['["a", "b", "c", "d"]', None, "[\"cut", "{}", '["a"],"x":1', '["a"],["b"]', '"a"']]
    df = spark.createDataFrame(rows, "run_id string, pipeline string, total_malformed long, "
                               "empty_line_count long, missing_brackets_count long, "
                               "missing_quotes_count long, bad_timestamp_count long, "
                               "bad_status_count long, bad_bytes_count long, "
                               "truncated_count long, unknown_count long, sample_lines string")
    out = quality.malformed_rollup(df).collect()
    assert out[0].samples == ["a", "b", "c"] and out[0].other == 1
    assert [r.samples for r in out[1:]] == [[]] * 6


def positions(spark, per_file):
    rows = [(f, i + 1) for f, n in per_file for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, line_number long")


@pytest.mark.parametrize("n,size,expected", [(12, 4, [4, 4, 4]), (11, 6, [6, 5]), (0, 2, [])])
def test_batch_fixed_sizes(spark, n, size, expected):
    b = batching.batch_fixed(positions(spark, [("a", n)]) if n else
                             spark.createDataFrame([], "file_name string, line_number long"), size)
    counts = [r["count"] for r in b.groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert counts == expected


def test_batch_fixed_rejects_bad_size(spark):
    with pytest.raises(ValueError):
        batching.batch_fixed(positions(spark, [("a", 3)]), 0)


def test_batch_fixed_spans_files_and_ignores_partitioning(spark):
    df = positions(spark, [("b", 4), ("a", 3), ("c", 5)])
    expected = None
    for parts in (1, 3, 7):
        got = sorted(batching.batch_fixed(df.repartition(parts), 5, chunk_rows=2)
                     .select("file_name", "line_number", "ordinal", "batch_id").collect())
        expected = expected or got
        assert got == expected
    order = sorted(expected, key=lambda r: r.ordinal)
    assert [(r.file_name, r.line_number) for r in order[:4]] == [("a", 1), ("a", 2), ("a", 3),
                                                                ("b", 1)]
    assert [r.batch_id for r in order] == [1] * 5 + [2] * 5 + [3] * 2


def test_batch_by_file(spark):
    df = positions(spark, [("x", 2), ("y", 1)])
    got = sorted((r.file_name, r.batch_id) for r in batching.batch_by_file(df).collect())
    assert got == [("x", 1), ("x", 1), ("y", 2)]


def adaptive_model(weights, max_bytes, max_records):
    out, batch, count, total = [], 0, 0, 0
    for w in weights:
        if batch == 0 or count >= max_records or total >= max_bytes:
            batch, count, total = batch + 1, 0, 0
        count += 1
        total += w
        out.append(batch)
    return out


@pytest.mark.parametrize("max_bytes,max_records,chunk,together", [
    (100, 10, None, 64), (10**9, 2, None, 64), (300, 7, 16, 64), (150, 4, 16, 3), (900, 12, 12, 2), (10**9, 7, 9, 2)])
def test_batch_adaptive_equals_sequential_walk(spark, max_bytes, max_records, chunk, together):
    # Path lengths vary so weights (host + path + 64) vary too.
    rows = [("f", i + 1, "h", "/" + "p" * ((i * 37) % 50)) for i in range(120)]
    df = spark.createDataFrame(rows, "file_name string, line_number long, host string, "
                               "resource_path string")
    got = sorted(batching.batch_adaptive(df, max_bytes, max_records, chunk_records=chunk, together=together)
                 .select("line_number", "batch_id").collect())
    weights = [len(r[3]) + len(r[2]) + 64 for r in rows]
    assert [b for _, b in got] == adaptive_model(weights, max_bytes, max_records)


def test_batch_adaptive_byte_cap_example(spark):
    rows = [("f", i + 1, "h", "/" + "x" * 16) for i in range(4)]  # weight 82 each
    df = spark.createDataFrame(rows, "file_name string, line_number long, host string, "
                               "resource_path string")
    got = sorted(batching.batch_adaptive(df, 100, 200000).select("line_number", "batch_id")
                 .collect())
    assert [b for _, b in got] == [1, 1, 2, 2]


def test_batch_summary_and_metadata(spark):
    b = batching.batch_fixed(positions(spark, [("a", 9)]), 4)
    s = batching.batch_summary(b).collect()[0]
    assert (s.total_batches, s.avg_batch_size) == (3, 3.0)
    meta = batching.fixed_batch_metadata(spark, 9, 4).collect()
    assert [m.records_in_batch for m in meta] == [4, 4, 1]
    assert [m.records_in_batch for m in batching.batch_metadata_rows(b, 4).collect()] == [4, 4, 1]
    assert batching.fixed_batch_summary(spark.sql("SELECT 9L AS valid"), 4).collect()[0] == s
    assert batching.fixed_batch_summary(spark.sql("SELECT 0L AS valid"), 4).collect()[0].avg_batch_size == 0.0


def test_metadata_of_many_batches(spark):
    ids = batching.fixed_batch_metadata(spark, 200_001, 2).agg(
        F.count("batch_id"), F.countDistinct("batch_id"), F.max("batch_id"), F.sum("records_in_batch"))
    assert tuple(ids.first()) == (100_001, 100_001, 100_001, 200_001)


def test_resume_keeps_ids(spark):
    b = batching.batch_fixed(positions(spark, [("a", 100)]), 30)
    ids = sorted({r.batch_id for r in batching.resume_from_batch(b, 2).collect()})
    assert ids == [3, 4]
    assert batching.resume_from_batch(b, 4).count() == 0


def test_batch_throughput(spark):
    t = spark.createDataFrame([("r", 1, 10, 1.5), ("r", 2, 20, 0.5), ("z", 1, 5, 0.0)],
                              "run_id string, batch_id int, record_count long, "
                              "wall_time_seconds double")
    rows = {r.run_id: r for r in batching.batch_throughput(t).collect()}
    assert (rows["r"].total_time, rows["r"].peak_rate, rows["r"].slowest_batch_id) == (
        2.0, 40.0, 1)
    assert rows["z"].slowest_batch_id == 0


def test_batch_progress_counts_rejects(spark):
    rows = [("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 4, True), ("b", 1, False),
            ("b", 2, True), ("b", 3, False)]
    df = spark.createDataFrame(rows, "file_name string, line_number long, is_valid boolean")
    got = [tuple(r) for r in batching.batch_progress(df, 2).collect()]
    assert got == [(1, 1, 3, 2, 1), (2, 2, 2, 4, 3)]


@pytest.mark.parametrize("names,expected", [("ALL", ["q1", "q2", "q3"]),
                                            (["q1", "Q2", "q1"], ["q1", "q2"]),
                                            ("", ["q1", "q2", "q3"])])
def test_query_selection(names, expected):
    assert select_queries(names) == expected


def test_unknown_query_name():
    with pytest.raises(ValueError):
        select_queries("q9")


RUNS = ("run_id string, pipeline string, batch_size int, total_records long, "
        "malformed_records long, num_batches int, avg_batch_size double, "
        "runtime_seconds double, started_at timestamp, completed_at timestamp")


def test_latest_run_tie_rules(spark):
    t = dt.datetime(2026, 5, 1, 10, 0, 0)
    rows = [("b", "p", 1, 10, 0, 1, 1.0, 1.0, t, t + dt.timedelta(minutes=1)),
            ("a", "p", 1, 20, 0, 1, 1.0, 1.0, t, t + dt.timedelta(minutes=1)),
            ("a", "p", 1, 30, 0, 1, 1.0, 1.0, t, t + dt.timedelta(minutes=5)),
            ("c", "q", 1, 40, 0, 1, 1.0, 1.0, t - dt.timedelta(days=1), t)]
    runs = spark.createDataFrame(rows, RUNS)
    got = {r.pipeline: r for r in store_views.latest_run(runs).collect()}
    assert got["p"].run_id == "a" and got["p"].total_records == 30
    cmp = store_views.compare_runs(spark, runs, ["q", "hive", "p", "q"]).collect()
    assert [(r.position, r.found, r.run_id) for r in cmp] == [
        (1, True, "c"), (2, False, None), (3, True, "a"), (4, True, "c")]


def test_tag_results_types(spark):
    q3 = spark.createDataFrame([("2026-02-31", 5, 1, 3, 0.333333, 1)],
                               "log_date string, log_hour int, error_count long, "
                               "total_requests long, error_rate double, "
                               "distinct_error_hosts long")
    r = store_views.tag_results(q3, "id", "lab", "q3")
    assert [f.dataType.simpleString() for f in r.schema.fields] == [
        "string", "string", "string", "date", "smallint", "bigint", "bigint",
        "decimal(10,6)", "int"]
    assert r.collect()[0].log_date is None


def test_result_agreement(spark):
    q1 = spark.createDataFrame([("a", "2026-03-01", 200, 5, 10), ("a", "2026-03-01", 200, 1, 1),
                                ("b", "2026-03-01", 200, 6, 11), ("b", "2026-03-02", 404, 1, 1)],
                               "run_id string, log_date string, status_code int, "
                               "request_count long, total_bytes long")
    rows = store_views.result_agreement(q1, "a", "b").collect()
    assert [(r.log_date, r.requests_a) for r in rows] == [("2026-03-02", None)]
    assert store_views.result_agreement(q1, "a", "a").count() == 0


def test_normalize_records(spark):
    from logweave.operators.feed import normalize_records
    # Feed deliveries made up for the test, one per alias combination.
    rows = [(1, None, "1.2.3.4", "07/mar/2026:01:02:03 -0400", None, "", "GET", None, "/a",
             None, 0, 404, None, 0, 7),
            (2, "h", None, "2026-03-07 10:00:00", None, None, None, "", "", "HTTP/1.0", None,
             None, None, None, None),
            (3, "h", None, None, dt.datetime(2026, 3, 8, 23, 5), "G", None, "/b", None, None,
             200, None, 10, 20, 30)]
    schema = ("feed_id long, host string, ip string, timestamp string, "
              "timestamp_dt timestamp_ntz, method string, http_method string, url string, "
              "resource_path string, protocol string, status int, status_code int, size long, "
              "bytes long, bytes_transferred long")
    out = {r.feed_id: r for r in normalize_records(spark.createDataFrame(rows, schema)).collect()}
    assert (out[1].host, out[1].log_date, out[1].log_hour, out[1].status_code,
            out[1].bytes_transferred, out[1].http_method) == ("1.2.3.4", "2026-03-07", 1, 404,
                                                              7, "GET")
    assert (out[2].log_date, out[2].log_hour, out[2].resource_path, out[2].status_code) == (
        "", -1, "", 0)
    assert (out[3].log_date, out[3].log_hour, out[3].bytes_transferred) == ("2026-03-08", 23, 10)
    kept = traffic.drop_missing_keys(normalize_records(spark.createDataFrame(rows, schema)), "q1")
    assert sorted(r.feed_id for r in kept.collect()) == [1, 3]


def test_check_constraints_finds_violations(spark):
    from logweave.schemas import STORE_TABLES
    t = dt.datetime(2026, 5, 1)
    tables = {n: spark.createDataFrame([], s) for n, s in STORE_TABLES.items()}
    tables["etl_runs"] = spark.createDataFrame(
        [("r1", "p", 1, 1, 0, 1, 1.0, 1.0, t, t), ("r1", "p", 1, 1, 0, 1, 1.0, 1.0, t, t)], RUNS)
    tables["q1_daily_traffic"] = spark.createDataFrame(
        [("r1", "p", "q1", "1995-02-31", 200, 1, 1), ("zz", "p", "q1", "2026-03-01", 40000, 1, 1)],
        STORE_TABLES["q1_daily_traffic"])
    tables["q2_top_resources"] = spark.createDataFrame(
        [("r1", "p", "q2", "/" * 2049, 1, 1, 1)], STORE_TABLES["q2_top_resources"])
    got = {(r.table_name, r.rule): r.violations
           for r in store_views.check_constraints(tables).collect()}
    assert len(got) == 23
    assert got[("etl_runs", "duplicate_run_id")] == 1
    assert got[("q1_daily_traffic", "bad_date")] == 1
    assert got[("q1_daily_traffic", "out_of_range")] == 1
    assert got[("q1_daily_traffic", "orphan")] == 1
    assert got[("q2_top_resources", "too_long")] == 1
    assert got[("q3_hourly_errors", "orphan")] == 0


def test_approx_distinct_bounds(spark):
    df = recs(spark, [(f"h{i % 50}", "d", 0, "/x", 404, 1) for i in range(400)])
    r = traffic.approx_resource_stats(df).collect()[0]
    assert abs(r.distinct_hosts - 50) <= 5 and 1 <= r.distinct_hosts <= r.request_count
    e = traffic.approx_hourly_errors(df).collect()[0]
    assert abs(e.distinct_error_hosts - 50) <= 5 and e.error_count == 400


def test_dedupe_feed(spark):
    from logweave.operators.feed import dedupe_feed
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, None)], "feed_id long, host string")
    assert sorted(tuple(r) for r in dedupe_feed(df).collect()) == [(1, "a"), (2, "a"), (3, None)]


def test_frequent_visitors(spark):
    df = recs(spark, [("b", "d", 0, "/1", 200, 1), ("a", "d", 0, "/1", 200, 2),
                      ("a", "d", 0, "/2", 200, 3), ("b", "d", 0, "/1", 200, 4)])
    rows = traffic.frequent_visitors(df, 1).collect()
    assert [(r.host, r.request_count, r.distinct_paths) for r in rows] == [("a", 2, 2)]


def test_overall_error_rate_ratio_of_sums(spark):
    q3 = spark.createDataFrame([("r", 1, 2), ("r", 3, 98), ("z", 0, 0)],
                               "run_id string, error_request_count long, "
                               "total_request_count long")
    got = {r.run_id: r.error_rate_pct for r in traffic.overall_error_rate(q3).collect()}
    assert got == {"r": 4.0, "z": 0.0}
    assert F is not None


def adaptive_batches(spark, lengths, *caps, chunk):
    """Batch ids for paths of the given lengths, and the weights of their records."""
    rows = [("f", i + 1, "h", "x" * n) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "file_name string, line_number long, host string, "
                               "resource_path string")
    got = batching.batch_adaptive(df, *caps, chunk_records=chunk).select("line_number", "batch_id")
    return [b for _, b in sorted(got.collect())], [n + 65 for n in lengths]


def test_batch_adaptive_keeps_phase_over_chunks(spark):
    # Equal weights: the first start decides every later one.
    got, weights = adaptive_batches(spark, [17] * 100, 200, 5, chunk=16)
    assert got == adaptive_model(weights, 200, 5)


def test_batch_adaptive_last_record_past_a_chunk(spark):
    got, weights = adaptive_batches(spark, [1990] + [3] * 40, 2000, 10, chunk=40)
    assert got == adaptive_model(weights, 2000, 10) and got[-1] == 5


def test_no_records_have_no_batches(spark):
    assert batching.fixed_batch_metadata(spark, 0, 4).collect() == []
    assert adaptive_batches(spark, [], 100, 3, chunk=8) == ([], [])


def test_repeated_lines_are_counted_per_file(spark):
    rows = [("a", 1, "x", True), ("a", 3, "x", True), ("a", 4, "x ", True), ("a", 6, "", False),
            ("a", 7, "", False), ("a", 8, "x", True), ("b", 1, "x", True)]
    df = spark.createDataFrame(rows, "file_name string, line_number long, raw_line string, "
                               "is_valid boolean")
    got = sorted(tuple(r) for r in quality.repeated_line_report(df).collect())
    assert got == [("a", 6, 2, 1), ("b", 1, 0, 0)]


def test_late_lines_by_instant(spark):
    # Times made up for the test; the third is later as written but earlier as an instant.
    times = ["04/Mar/2026:10:00:00 +0000", "04/Mar/2026:10:05:00 +0000", "04/Mar/2026:11:03:00 +0100",
             "04/Mar/2026:10:01:00 +0000", "30/Feb/2026:01:00:00 +0000", "04/Mar/2026:10:01:00 +0000",
             "04/Mar/2026:09:00:75 +0000", "05/Mar/2026:00:00:00 -0130"]
    dates = ["2026-03-04"] * 4 + ["2026-02-30"] + ["2026-03-04"] * 2 + ["2026-03-05"]
    rows = [("f", i + 1, t, d, int(t[12:14])) for i, (t, d) in enumerate(zip(times, dates))]
    df = spark.createDataFrame(rows, "file_name string, line_number long, timestamp string, "
                               "log_date string, log_hour int")
    got = sorted(tuple(r) for r in quality.late_line_report(df).collect())
    assert got == [("f", "2026-03-04", 5, 2, 240), ("f", "2026-03-05", 1, 0, 0)]
