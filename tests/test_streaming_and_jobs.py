"""Restartable streams and the end-to-end run, on small made-up log files."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from logweave.operators import traffic
from logweave.operators.parsing import parse_logs
from logweave.plans import etl
from logweave.sources import store
from logweave.streaming import logstream


def line(i, day="01", hour="10", status=200, host=None):
    host = host or f"h{i % 7}"
    return f'{host} - - [{day}/Mar/2026:{hour}:00:0{i % 10} +0000] "GET /p{i % 5} HTTP/1.0" {status} {i}'


# Made-up files: three hosts' logs with errors, rejects, a late line and an impossible date.
FILES = {
    "a/log.1.gz": [line(i, status=404 if i % 4 == 0 else 200) for i in range(30)] + ["", "x y"],
    "b/log.2.gz": [line(i, day="02", hour="11", status=500 if i % 3 == 0 else 200)
                   for i in range(20)] + [line(99, day="01", hour="09", status=503)],
    "c/log.3.gz": [line(i, day="03") for i in range(10)] + ["no brackets here"],
}


def write(root, names):
    for n in names:
        p = os.path.join(root, n)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with gzip.open(p, "wb") as f:
            f.write(("\n".join(FILES[n]) + "\n").encode("latin-1"))


def batch_lines(spark):
    rows = [(n, i + 1, x) for n, xs in FILES.items() for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "file_name string, line_number long, raw_line string")


def run_in_groups(tmp_dir, fn):
    logs = os.path.join(tmp_dir, "logs")
    out = None
    for group in (["a/log.1.gz"], [], ["b/log.2.gz", "c/log.3.gz"]):
        write(logs, group)
        out = fn(logs)
    return out


def test_incremental_ingest_exactly_once(spark, tmp_dir):
    table, ckpt = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "ckpt")
    got = run_in_groups(tmp_dir, lambda logs: logstream.incremental_ingest(
        spark, logs, table, ckpt))
    got = logstream.incremental_ingest(spark, os.path.join(tmp_dir, "logs"), table, ckpt)
    want = parse_logs(batch_lines(spark)).where("is_valid").drop("is_valid", "line_number",
                                                                 "raw_line")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == \
        sorted(map(tuple, want.collect()))


def test_streaming_aggregates_match_batch(spark, tmp_dir):
    recs = parse_logs(batch_lines(spark)).where("is_valid")
    daily = run_in_groups(os.path.join(tmp_dir, "d"), lambda logs: logstream
                          .streaming_daily_traffic(spark, logs, os.path.join(tmp_dir, "dc"),
                                                   os.path.join(tmp_dir, "dk")))
    assert daily.collect() == traffic.daily_traffic(recs).collect()
    hourly = run_in_groups(os.path.join(tmp_dir, "h"), lambda logs: logstream
                           .streaming_hourly_errors(spark, logs, os.path.join(tmp_dir, "hc"),
                                                    os.path.join(tmp_dir, "hk")))
    assert hourly.collect() == traffic.hourly_errors(recs).collect()


def test_streams_without_any_file_are_empty(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "logs"))
    for stream in (logstream.streaming_daily_traffic, logstream.streaming_hourly_errors):
        place = os.path.join(tmp_dir, stream.__name__)
        for _ in range(2):
            assert stream(spark, os.path.join(tmp_dir, "logs"), place, place + "-checkpoint").count() == 0
            logstream.merge_changes(spark, place, logstream.DAILY_KEYS)


def test_merged_changes_keep_every_figure(spark, tmp_dir):
    recs = parse_logs(batch_lines(spark)).where("is_valid")
    places = {"daily": (logstream.streaming_daily_traffic, logstream.stored_daily_traffic, logstream.DAILY_KEYS, traffic.daily_traffic),
              "hourly": (logstream.streaming_hourly_errors, logstream.stored_hourly_errors, logstream.HOURLY_KEYS, traffic.hourly_errors)}
    for name, (stream, stored, keys, plain) in places.items():
        log = os.path.join(tmp_dir, name)
        for group in sorted(FILES):
            write(os.path.join(tmp_dir, name + "-logs"), [group])
            before = stream(spark, os.path.join(tmp_dir, name + "-logs"), log, log + "-checkpoint").collect()
            # A merge that stopped halfway leaves a folder without _SUCCESS.
            os.makedirs(os.path.join(log, "version=999.stopped"))
            for _ in range(2):
                logstream.merge_changes(spark, log, keys)
                assert stored(spark, log).collect() == before
            os.rmdir(os.path.join(log, "version=999.stopped"))
            assert len(os.listdir(log)) == 1
        assert before == plain(recs).collect()


def test_streaming_quarantine(spark, tmp_dir):
    q = run_in_groups(tmp_dir, lambda logs: logstream.streaming_quarantine(
        spark, logs, os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "qk")))
    got = sorted((r.file, r.reason, r.raw_line) for r in q.collect())
    assert got == sorted([("a/log.1.gz", "empty_line", ""), ("a/log.1.gz", "missing_brackets", "x y"),
                          ("c/log.3.gz", "missing_brackets", "no brackets here")])


def run(spark, tmp_dir, names, run_id="run-1", **kw):
    logs = os.path.join(tmp_dir, "logs")
    write(logs, names)
    return etl.run_pipeline(spark, [os.path.join(logs, n) for n in names],
                            os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "work"),
                            run_id, names=names, quarantine_path=os.path.join(tmp_dir, "q"),
                            **kw)


def test_standard_run_stores_everything(spark, tmp_dir):
    names = sorted(FILES)
    rec = run(spark, tmp_dir, names, batch_size=10).collect()[0]
    # 64 lines: 3 rejects, 61 valid records in batches of 10.
    assert (rec.total_records, rec.malformed_records, rec.num_batches) == (64, 3, 7)
    assert float(rec.avg_batch_size) == 8.71 and rec.pipeline == "mongodb"
    root = os.path.join(tmp_dir, "store")
    q1 = store.read_store_table(spark, root, "q1_daily_traffic")
    assert q1.agg(F.sum("request_count")).first()[0] == 61
    assert store.read_store_table(spark, root, "q2_top_resources").count() == 5
    q3 = store.read_store_table(spark, root, "q3_hourly_errors").collect()
    assert all(r.error_request_count > 0 for r in q3)
    assert store.read_store_table(spark, root, "batch_metadata").count() == 7
    m = store.read_store_table(spark, root, "malformed_record_summary").collect()[0]
    assert (m.total_malformed, m.missing_brackets_count, m.empty_line_count) == (3, 2, 1)
    assert spark.read.json(os.path.join(tmp_dir, "q")).count() == 3


def test_results_that_break_a_constraint_are_set_aside(spark, tmp_dir):
    long_path = "/made/up/" + "x" * 2048
    FILES["d/log.4.gz"] = [line(1, day="31").replace("/Mar/", "/Feb/"), line(2, status=99999),
                           line(3).replace("/p3", long_path)]
    assert long_path in FILES["d/log.4.gz"][2]
    try:
        for mode in ("standard", "all_hours", "tsv_batches"):
            root = os.path.join(tmp_dir, mode)
            rec = run(spark, root, ["a/log.1.gz", "d/log.4.gz"], mode=mode).collect()[0]
            assert rec.total_records == len(FILES["a/log.1.gz"]) + 3
            stored = {n: store.read_store_table(spark, os.path.join(root, "store"), n)
                      for n in ("q1_daily_traffic", "q2_top_resources", "q3_hourly_errors", store.REFUSED)}
            refused = stored[store.REFUSED].collect()
            assert {r.run_id for r in refused} == {rec.run_id}
            found = {(r.query_name, r.rule) for r in refused}
            real_only = mode == "tsv_batches"
            dated = {("q1", "bad_date")} | ({("q3", "bad_date")} if mode == "all_hours" else set())
            assert found == {("q1", "out_of_range"), ("q2", "too_long")} | (set() if real_only else dated)
            counted = stored["q1_daily_traffic"].agg(F.sum("request_count")).first()[0]
            aside = sum(json.loads(r.result)["request_count"] for r in refused if r.query_name == "q1")
            assert counted + aside == rec.total_records - rec.malformed_records - real_only
            assert stored["q3_hourly_errors"].count() > 0
    finally:
        del FILES["d/log.4.gz"]


@pytest.mark.parametrize("names", [{"run_id": "r" * 65}, {"label": "l" * 33}])
def test_names_too_long_for_the_store_fail_before_writing(spark, tmp_dir, names):
    with pytest.raises(ValueError):
        run(spark, tmp_dir, ["a/log.1.gz"], **names)
    assert not os.path.exists(os.path.join(tmp_dir, "store")) and not os.path.exists(os.path.join(tmp_dir, "work"))


def test_all_hours_run(spark, tmp_dir):
    rec = run(spark, tmp_dir, sorted(FILES), batch_size=-1, mode="all_hours").collect()[0]
    assert (rec.num_batches, rec.batch_size, rec.pipeline) == (3, -1, "mapreduce")
    root = os.path.join(tmp_dir, "store")
    m = store.read_store_table(spark, root, "malformed_record_summary").collect()[0]
    assert m.unknown_count == m.total_malformed == 3
    q3 = store.read_store_table(spark, root, "q3_hourly_errors")
    assert q3.where("error_request_count = 0").count() > 0


def test_bad_batch_size_and_query(spark, tmp_dir):
    with pytest.raises(ValueError):
        run(spark, tmp_dir, ["a/log.1.gz"], batch_size=0)
    with pytest.raises(ValueError):
        run(spark, tmp_dir, ["a/log.1.gz"], queries="q9")
