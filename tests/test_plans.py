"""Physical plans: one line regex per line, no Python in the hot path, pruned scans."""

from pyspark.sql import functions as F

from logweave.functions.patterns import LINE_SHAPE
from logweave.plans import table_jobs as J
from logweave.sources.tables import spread


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_regex_evaluated_once(spark, sf001):
    for job in (J.daily_traffic, J.hourly_errors, J.parse_logs, J.classify_malformed):
        plan = plan_of(job(spark, sf001))
        # The bracketed-time group occurs only in the whole-line pattern.
        assert plan.count(LINE_SHAPE[LINE_SHAPE.index(r"\[("):]) == 1, job.__name__


def test_no_python_in_traffic_queries(spark, sf001):
    for job in (J.daily_traffic, J.top_resources, J.hourly_errors, J.resource_stats,
                J.parse_stats, J.malformed_summary, J.batch_fixed):
        plan = plan_of(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(J.daily_traffic(spark, sf001))
    assert "ReadSchema: struct<raw_line:string>" in plan


def test_jobs_parse_lines_once(spark, sf001):
    for job in (J.malformed_summary, J.batch_by_file, J.batch_summary, J.batch_metadata_rows, J.run_record):
        plan = plan_of(job(spark, sf001))
        # The rest reads a written copy or derives all from one count.
        assert plan.count("access_lines") <= 1, job.__name__


def test_equal_lines_are_spread(spark, tmp_dir):
    # Made up for the test: a file of nothing but blank lines.
    path = f"{tmp_dir}/blank.parquet"
    spark.range(4000).selectExpr("'' AS raw_line", "id AS line_number").coalesce(1).write.parquet(path)
    rows = spread(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()
    cores = spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in rows) == 4000
    assert max(r["count"] for r in rows) < 2 * 4000 / cores


def test_hourly_errors_single_aggregation(spark, sf001):
    plan = plan_of(J.hourly_errors(spark, sf001))
    assert "Expand" not in plan and "Join" not in plan


def test_top_resources_is_top_k(spark, sf001):
    plan = plan_of(J.top_resources(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_record_windows_are_partitioned(spark, sf001):
    plan = plan_of(J.batch_fixed(spark, sf001))
    # Records are numbered in windows partitioned by (file, chunk); the only
    # single-partition exchange feeds the window over per-chunk totals.
    lines = plan.split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles and all("HashAggregate" in lines[i + 1] for i in singles)
    assert "hashpartitioning(file_name" in plan
