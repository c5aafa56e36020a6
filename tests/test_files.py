"""Sources and sinks: log files, batch files, results, quarantine, store."""

import gzip
import json
import os

from pyspark.sql import functions as F

from logweave.operators.parsing import parse_logs
from logweave.plans import etl
from logweave.sources import quarantine, store, tsv

# Made-up log lines for the test, including Latin-1 bytes and blank lines.
LINES_A = [f'h{i} - - [01/Mar/2026:00:00:0{i % 10} +0000] "GET /caf\xe9/{i} HTTP/1.0" 200 {i}'
           for i in range(40)] + ["", "   ", "junk \x85 line"]
LINES_B = [f"plain line {i} \xff" for i in range(30)]


def write_files(root):
    os.makedirs(os.path.join(root, "s1"), exist_ok=True)
    a = os.path.join(root, "s1", "access_log.1.gz")
    with gzip.open(a, "wb") as f:
        f.write(("\n".join(LINES_A) + "\n").encode("latin-1"))
    b = os.path.join(root, "s1", "access_log.2")
    with open(b, "wb") as f:
        f.write(("\r\n".join(LINES_B[:10]) + "\r" + "\n".join(LINES_B[10:]) + "\n")
                .encode("latin-1"))
    e = os.path.join(root, "empty.log")
    open(e, "wb").close()
    return [a, b, e]


def records_df(spark):
    # Made-up records whose text fields hold tabs, quotes, padding and empty strings.
    rows = [("h1", "t", "2026-03-01", 1, "GET", "/a\tb", "HTTP/1.0", 200, 5, 1),
            ("h2", "t", "2026-03-01", 2, "UNKNOWN", 'say "x"', "", 404, 0, 1),
            ("h3", "t", "", -1, "", "", "", 0, -7, 2),
            ("h4", "t", "2026-03-02", 3, "GET", " pad ", "\\N", 200, 1, 2)]
    return spark.createDataFrame(rows, "host string, timestamp string, log_date string, "
                                 "log_hour int, http_method string, resource_path string, "
                                 "protocol_version string, status_code int, "
                                 "bytes_transferred long, batch_id int")


def test_batch_tsv_round_trip(spark, tmp_dir):
    path = os.path.join(tmp_dir, "batches")
    written = tsv.write_batch_tsv(records_df(spark), path).collect()
    assert [(r.batch_id, r.rows_written) for r in written] == [(1, 2), (2, 2)]
    for b in (1, 2):
        files = [f for f in os.listdir(os.path.join(path, f"batch_id={b}")) if f.endswith(".txt")]
        assert len(files) == 1
    back = sorted(tuple(r) for r in tsv.scan_records_tsv(spark, path).collect())
    want = sorted((r.host, r.log_date, r.log_hour, r.http_method, r.resource_path,
                   r.protocol_version, r.status_code, r.bytes_transferred)
                  for r in records_df(spark).collect())
    assert back == want


def test_result_files_skip_bad_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "q1")
    q1 = spark.createDataFrame([("2026-03-01", 200, 3, 10), ("2026-03-02", 404, 1, 0)],
                               "log_date string, status_code int, request_count long, "
                               "total_bytes long")
    lines = tsv.export_results(q1, path).collect()
    assert sorted(r.line for r in lines) == ["2026-03-01\t200\t3\t10", "2026-03-02\t404\t1\t0"]
    spark.createDataFrame([("x\t1\t2",), ("",), ("d\tABC\t1\t2",)], "value string") \
        .write.mode("append").text(path)
    back = sorted(tuple(r) for r in tsv.scan_results_tsv(spark, path, "q1").collect())
    assert back == sorted(tuple(r) for r in q1.collect())


def test_quarantine_appends_json_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "quarantine")
    rej = spark.createDataFrame([("f", 2, "bad", "unknown"), ("f", 1, "worse", "empty_line")],
                                "file_name string, line_number long, raw_line string, "
                                "reason string")
    quarantine.write_quarantine(rej, path)
    out = quarantine.write_quarantine(rej, path, limit=1).collect()
    assert len(out) == 3
    raw = [json.loads(x) for f in os.listdir(path) if f.endswith(".json")
           for x in open(os.path.join(path, f))]
    assert all(set(d) == {"file", "line_number", "batch_id", "reason", "raw_line"} for d in raw)
    assert sum(d["line_number"] == 1 for d in raw) == 2
    assert quarantine.write_quarantine(rej, None) is None


def test_store_write_read_and_purge(spark, tmp_dir, sf001):
    root = os.path.join(tmp_dir, "store")
    src = {n: store.read_store_table(spark, sf001, n) for n in store.STORE_TABLES}
    run_id = src["etl_runs"].orderBy("run_id").first().run_id
    counts = {r.table_name: r.rows_written
              for r in etl.write_result_store(src, root).collect()}
    assert counts["etl_runs"] == src["etl_runs"].count()
    parts = store.read_run_results(spark, root, run_id)
    assert parts["run"].count() >= 1
    out = os.path.join(tmp_dir, "store2")
    removed = {r.table_name: r.rows_removed for r in etl.purge_run(spark, root, run_id, out)
               .collect()}
    for name in store.STORE_TABLES:
        before = store.read_store_table(spark, root, name)
        after = store.read_store_table(spark, out, name)
        assert after.where(F.col("run_id") == run_id).count() == 0
        assert after.count() == before.count() - removed[name]
        assert removed[name] == before.where(F.col("run_id") == run_id).count()


def test_staged_records_replace_earlier_content(spark, tmp_dir):
    path = os.path.join(tmp_dir, "staged")
    lines = spark.createDataFrame(
        [("f", 1, 'h - - [01/Mar/2026:00:00:01 +0000] "GET / HTTP/1.0" 200 1'),
         ("f", 2, 'h - - [01/Mar/2026:00:00:01 +0000] "" 200 1')],
        "file_name string, line_number long, raw_line string")
    recs = parse_logs(lines).where("is_valid")
    etl.stage_records(recs, path).collect()
    again = etl.stage_records(recs.limit(1), path).collect()
    assert len(again) == 1
    both = etl.stage_records(recs, path).collect()
    assert sorted(r.resource_path for r in both) == ["", "/"]


def test_batch_files_keep_breaks_and_skip_bad_numbers(spark, tmp_dir):
    path = os.path.join(tmp_dir, "breaks")
    odd = records_df(spark).withColumn("resource_path", F.lit("/a\tb\nc\rd\\te\\"))
    assert sum(r.rows_written for r in tsv.write_batch_tsv(odd, path).collect()) == 4
    spark.createDataFrame([("h\t2026-03-01\t\tGET\t/\t\t200\t1", 1)], "value string, batch_id int") \
        .write.mode("append").partitionBy("batch_id").text(path)
    back = tsv.scan_records_tsv(spark, path)
    assert back.count() == 4
    assert {r.resource_path for r in back.select("resource_path").collect()} == {"/a\tb\nc\rd\\te\\"}


def test_exported_paths_with_a_tab_come_back(spark, tmp_dir):
    path = os.path.join(tmp_dir, "q2")
    q2 = spark.createDataFrame([("/x\ty", 4, 7, 2)], "resource_path string, request_count long, "
                               "total_bytes long, distinct_hosts long")
    tsv.export_results(q2, path)
    assert tsv.scan_results_tsv(spark, path, "q2").collect() == q2.collect()


def test_batch_lines_are_split_once(spark, tmp_dir):
    path = os.path.join(tmp_dir, "batches")
    tsv.write_batch_tsv(records_df(spark), path)
    plan = tsv.scan_records_tsv(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1
