"""Moving the result store into tables that keep its constraints."""

import json

from logweave.operators.store_views import check_constraints
from logweave.plans.migration import migrate_store
from logweave.schemas import STORE_TABLES, STRICT_TABLES
from logweave.sources import store


def outcomes(df):
    return {(r.table_name, r.outcome): r.row_count for r in df.collect()}


def test_moved_tables_keep_every_constraint(spark, sf001, tmp_dir):
    source = {n: store.read_store_table(spark, sf001, n) for n in STORE_TABLES}
    counts = outcomes(migrate_store(source, f"{tmp_dir}/new", f"{tmp_dir}/refused"))
    for name, df in source.items():
        assert sum(n for (t, _), n in counts.items() if t == name) == df.count()
        assert spark.read.parquet(f"{tmp_dir}/new/{name}.parquet").schema == STRICT_TABLES[name]
    refused = spark.read.json(f"{tmp_dir}/refused")
    assert outcomes(refused.groupBy("table_name", refused.reason.alias("outcome")).count()
                    .withColumnRenamed("count", "row_count")) == {k: n for k, n in counts.items() if k[1] != "moved"}

    moved = {n: store.read_store_table(spark, f"{tmp_dir}/new", n) for n in STORE_TABLES}
    assert check_constraints(moved).where("violations > 0").count() == 0
    again = outcomes(migrate_store(moved, f"{tmp_dir}/again", f"{tmp_dir}/refused_again"))
    assert again == {k: n for k, n in counts.items() if k[1] == "moved"}


def test_rows_follow_the_run_that_was_moved(spark, tmp_dir):
    def runs(rows):
        return spark.sql("select * from values " + ", ".join(
            f"('{i}', '{label}', 5, 1L, 0L, 1, 1.00BD, 1.000BD, timestamp'{at}', timestamp'{at}')" for i, label, at in rows)
        ).toDF(*STORE_TABLES["etl_runs"].names)

    tables = {n: spark.createDataFrame([], s) for n, s in STORE_TABLES.items()}
    # The first of run "a" to complete has a label that is too long, so the second is moved; no row of run "b" is.
    tables["etl_runs"] = runs([("a", "x" * 33, "2026-01-01"), ("a", "second", "2026-01-02"), ("a", "third", "2026-01-03"),
                               ("b", "x" * 33, "2026-01-01")])
    q1 = [(i, "p", "q1", day, status, 1, 1) for i, day, status in
          [("a", "2026-01-01", 200), ("a", "2026-01-01", 200), ("b", "2026-01-01", 200), ("A", "2026-01-01", 200),
           ("b", "2026-02-30", 200), ("a", "2026-01-01", 40000), (None, "2026-02-30", 200)]]
    tables["q1_daily_traffic"] = spark.createDataFrame(q1, STORE_TABLES["q1_daily_traffic"])
    counts = outcomes(migrate_store(tables, f"{tmp_dir}/new", f"{tmp_dir}/refused"))
    assert {k: n for k, n in counts.items() if n} == {
        ("etl_runs", "moved"): 1, ("etl_runs", "too_long"): 2, ("etl_runs", "duplicate_run_id"): 1,
        ("q1_daily_traffic", "moved"): 2, ("q1_daily_traffic", "orphan"): 2, ("q1_daily_traffic", "bad_date"): 1,
        ("q1_daily_traffic", "out_of_range"): 1, ("q1_daily_traffic", "null_required"): 1}
    assert spark.read.parquet(f"{tmp_dir}/new/etl_runs.parquet").first().pipeline == "second"
    kept = [json.loads(r.row) for r in spark.read.json(f"{tmp_dir}/refused").where("reason = 'out_of_range'").collect()]
    assert [r["status_code"] for r in kept] == [40000]
