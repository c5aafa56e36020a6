"""Log files delivered again replace their earlier version, and nothing else."""

from collections import Counter

from logweave.operators.traffic import daily_traffic
from logweave.operators.parsing import valid_records
from logweave.plans.deliveries import deliver_files, delivered_records, delivered_traffic


def test_latest_delivery_of_each_file_counts(spark, tmp_dir):
    def lines(**files):
        """Made-up files, given as the statuses of their requests; 0 is a broken line."""
        rows = [(f, i + 1, f'h - - [0{s % 3 + 1}/Mar/2026:10:00:00 +0000] "GET /{f} HTTP/1.1" {s} 5' if s else "broken")
                for f, statuses in files.items() for i, s in enumerate(statuses)]
        return spark.createDataFrame(rows, "file_name string, line_number long, raw_line string")

    def check(state):
        records = valid_records(lines(**state))
        stored = delivered_records(spark, tmp_dir)
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, records.select(*stored.columns).collect()))
        assert sorted(delivered_traffic(spark, tmp_dir).collect()) == sorted(daily_traffic(records).collect())

    changed = lambda df: {r.status_code: (r.requests_before, r.requests_after, r.bytes_before, r.bytes_after) for r in df.collect()}
    assert changed(deliver_files(lines(a=[200, 200, 0], b=[404]), tmp_dir)) == {200: (0, 2, 0, 10), 404: (0, 1, 0, 5)}
    check({"a": [200, 200], "b": [404]})
    assert changed(deliver_files(lines(a=[200, 200, 200, 500]), tmp_dir)) == {200: (2, 3, 10, 15), 500: (0, 1, 0, 5)}
    check({"a": [200, 200, 200, 500], "b": [404]})
    assert changed(deliver_files(lines(a=[500, 200, 200, 200]), tmp_dir)) == {}
    # A file that now only holds a broken line has no records left.
    assert changed(deliver_files(lines(b=[0], c=[200]), tmp_dir)) == {404: (1, 0, 5, 0), 200: (3, 4, 15, 20)}
    check({"a": [200, 200, 200, 500], "c": [200]})
