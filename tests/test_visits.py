"""Visits, click paths and line reports against plain walks, with parts so small that most rows lie at a border."""

import datetime as dt
import hashlib
import hmac
import random
import re
from collections import Counter, defaultdict

import pytest

from logweave.functions import patterns
from logweave.operators import pseudonyms, quality, traffic, visits
from logweave.operators.parsing import parse_logs, valid_records
from logweave.plans.unified import load_unified_records
from logweave.sources.snapshots import current_version

START = 1_772_323_200  # midnight, 1 March 2026 UTC


def as_line(host, at, path, status, offset=0):
    """A made-up log line for an instant, written in local time."""
    written = dt.datetime.fromtimestamp(at + offset * 60, dt.timezone.utc)
    sign, minutes = "-" if offset < 0 else "+", abs(offset)
    return (f'{host} - - [{written:%d/%b/%Y:%H:%M:%S} {sign}{minutes // 60:02}{minutes % 60:02}] '
            f'"GET {path} HTTP/1.1" {status} {len(path)}')


@pytest.fixture(scope="module")
def requests():
    """Made-up (file, line number, host, instant, path, status), with gaps around 30 minutes over several days."""
    draw, rows = random.Random(5), []
    for host in ("a", "b", "B"):
        at = START + 86_000
        for _ in range(150):
            at += draw.choice([0, 0, 1, 40, 59, 60, 61, 1799, 1800, 1801, 7000])
            rows.append([draw.choice("xy"), 0, host, at, draw.choice(["/", "/1", "/2", "/3"]), draw.choice([200, 200, 404])])
    draw.shuffle(rows)
    count = Counter()
    for row in rows:
        count[row[0]] += 1
        row[1] = count[row[0]]
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def lines(spark, requests):
    extra = [("x", 1000, as_line("a", START, "/", 200).replace("01/Mar", "31/Feb")), ("x", 1001, "no line"), ("x", 1002, "no line")]
    rows = [(f, n, as_line(h, at, p, s, offset=-150 if f == "x" else 60)) for f, n, h, at, p, s in requests]
    return spark.createDataFrame(rows + extra, "file_name string, line_number long, raw_line string")


def walked(requests):
    """Each visit as its requests in order."""
    found = []
    for host in sorted({r[2] for r in requests}):
        last = None
        for r in sorted((r for r in requests if r[2] == host), key=lambda r: (r[3], r[0], r[1])):
            if last is None or r[3] - last > 1800:
                found.append([])
            found[-1].append(r)
            last = r[3]
    return found


@pytest.mark.parametrize("part_seconds", [7, 3600, 86400])
def test_visits_equal_a_plain_walk(requests, lines, part_seconds):
    got = visits.visitor_sessions(valid_records(lines), part_seconds=part_seconds).collect()
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    assert Counter((r.host, seconds(r.started_at), seconds(r.ended_at), r.request_count, r.total_bytes, r.error_count, r.entry_path, r.exit_path)
                   for r in got) == Counter(
        (v[0][2], v[0][3], v[-1][3], len(v), sum(len(r[4]) for r in v), sum(r[5] >= 400 for r in v), v[0][4], v[-1][4]) for v in walked(requests))
    assert any(b[3] - a[3] == 1800 for v in walked(requests) for a, b in zip(v, v[1:]))


@pytest.mark.parametrize("part_seconds", [7, 60])
def test_steps_equal_a_plain_walk(requests, lines, part_seconds):
    steps, hosts = Counter(), defaultdict(set)
    for visit in walked(requests):
        for a, b in zip(visit, visit[1:]):
            steps[a[4], b[4]] += 1
            hosts[a[4], b[4]].add(a[2])
    got = visits.navigation_steps(valid_records(lines), part_seconds=part_seconds).collect()
    assert {(r.from_path, r.to_path): (r.step_count, r.visitor_count) for r in got} == {k: (n, len(hosts[k])) for k, n in steps.items()}
    assert all(r.share == pytest.approx(r.step_count / sum(n for (a, _), n in steps.items() if a == r.from_path)) for r in got)


@pytest.mark.parametrize("part_seconds", [60, 100, 86400])
def test_bursts_equal_brute_force(requests, lines, part_seconds):
    for r in visits.request_bursts(valid_records(lines), part_seconds=part_seconds).collect():
        at = [q[3] for q in requests if q[2] == r.host]
        held = {t: sum(t <= u < t + 60 for u in at) for t in at}
        first = min(t for t, n in held.items() if n == max(held.values()))
        assert (r.request_count, r.peak_requests) == (len(at), max(held.values()))
        assert r.peak_start == dt.datetime.fromtimestamp(first, dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("range_lines", [1, 2, 1 << 18])
def test_line_reports_over_ranges_of_lines(spark, range_lines):
    # Made-up files: repeats and late lines right at the borders of ranges, and one line number missing.
    texts = {"x": [0, 5, 5, 5, 3, "", "", 9, 1, 1, 7, 9], "y": [4], "z": ["", ""]}
    rows = [(f, i + 1 + (i > 6), t if isinstance(t, str) else as_line("h", START + t, "/", 200)) for f, ts in texts.items() for i, t in enumerate(ts)]
    parsed = parse_logs(spark.createDataFrame(rows, "file_name string, line_number long, raw_line string"))
    repeats = {r.file_name: tuple(r)[1:] for r in quality.repeated_line_report(parsed, range_lines).collect()}
    assert repeats == {"x": (12, 4, 3), "y": (1, 0, 0), "z": (2, 1, 0)}
    late = {r.file_name: tuple(r)[2:] for r in quality.late_line_report(parsed.where("is_valid"), range_lines).collect()}
    assert late == {"x": (10, 2, 8), "y": (1, 0, 0)}


def test_pseudonyms_keep_every_figure(spark, lines):
    records = valid_records(lines)
    shared = pseudonyms.pseudonymized_records(records, b"made-up secret")
    for figure in (traffic.daily_traffic, traffic.resource_stats, traffic.hourly_errors):
        assert sorted(figure(records).collect()) == sorted(figure(shared).collect())
    found = {r.host for r in shared.select("host").distinct().collect()}
    for secret in (b"made-up secret", b"k" * 100):
        again = {r.host for r in pseudonyms.pseudonymized_records(records, secret).select("host").distinct().collect()}
        assert again == {hmac.new(secret, h.encode(), hashlib.sha256).hexdigest() for h in ("a", "b", "B")}
        assert (again == found) == (secret == b"made-up secret")
    with pytest.raises(ValueError):
        pseudonyms.pseudonymized_records(records, b"")


def test_loading_again_replaces_the_unified_table(spark, lines, sf001, tmp_dir):
    feed = spark.read.parquet(f"{sf001}/record_feed.parquet").limit(50)
    roots = f"{tmp_dir}/records", f"{tmp_dir}/quarantine"
    first = load_unified_records(lines, feed.union(feed), *roots)
    rows = Counter(map(tuple, first.collect()))
    assert first.where("source = 'log'").count() == valid_records(lines).count()
    assert first.where("source = 'feed'").count() == feed.select("feed_id").distinct().count()
    assert Counter(map(tuple, load_unified_records(lines, feed, *roots).collect())) == rows
    number, path = current_version(spark, roots[0])
    assert number == 1 and Counter(map(tuple, spark.read.parquet(path).collect())) == rows
    assert spark.read.parquet(current_version(spark, roots[1])[1]).count() == 2


def repeats(df):
    """How often the job's plan matches a pattern and how often it reads its lines."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("RLIKE"), plan.count("Generate inline(array(struct(_f")


def test_steps_match_patterns_once_per_line(lines):
    # The second reading only adds up steps per path, from the same shuffled rows.
    matches, readings = repeats(visits.navigation_steps(valid_records(lines)))
    assert matches < 20 and readings <= 2


def test_late_lines_are_found_in_one_reading(lines):
    matches, readings = repeats(quality.late_line_report(valid_records(lines)))
    assert matches < 10 and readings == 1
    assert repeats(quality.repeated_line_report(parse_logs(lines)))[1] == 1


def test_sessions_match_patterns_once_per_line(lines):
    matches, readings = repeats(visits.visitor_sessions(valid_records(lines)))
    assert matches < 10 and readings == 1


def test_bursts_match_patterns_once_per_line(lines):
    matches, readings = repeats(visits.request_bursts(valid_records(lines)))
    assert matches < 10 and readings == 1


def test_whitespace_is_matched_without_ranges():
    found = [chr(i) for i in range(256) if re.fullmatch(patterns.WS, chr(i))]
    assert found == [chr(i) for i in range(256) if chr(i).isspace()]
    assert "-" not in patterns.WS


def test_bursts_read_lines_without_ranges_of_whitespace(lines):
    plan = visits.request_bursts(valid_records(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert patterns.TOKEN in plan and r"\x09-\x0D" not in plan


def test_bursts_keep_running_totals(lines):
    # Frames that start anew at each row would add up a busy minute's seconds once for every second.
    plan = visits.request_bursts(valid_records(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("specifiedwindowframe(") == plan.count("unboundedpreceding$()") == 2


def test_validity_is_decided_once_per_line(lines):
    plan = visits.request_bursts(valid_records(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count(patterns.TIME_SHAPE), plan.count(patterns.INTEGER_SHAPE)) == (1, 2)
