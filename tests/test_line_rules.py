"""Line validity, fields and reject reasons on hand-made lines."""

import pytest

from logweave.operators.parsing import parse_logs
from logweave.operators.quality import classify_malformed

def parse_one(spark, line):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_number long, "
                                                 "raw_line string")
    return parse_logs(df).collect()[0]


def reason_of(spark, line):
    df = spark.createDataFrame([(line,)], "raw_line string")
    return classify_malformed(df).collect()[0].reason


def line(request="GET /shop/cart HTTP/1.1", tail="206 4711", time="17/Apr/2026:08:30:45 +0200",
         host="client7.example"):
    """A made-up log line; every test changes the part it is about."""
    return f'{host} - - [{time}] "{request}" {tail}'


VALID = [
    (line(), dict(host="client7.example", log_date="2026-04-17", log_hour=8, http_method="GET",
                  resource_path="/shop/cart", protocol_version="HTTP/1.1", status_code=206,
                  bytes_transferred=4711)),
    (line(tail="410 -"), dict(status_code=410, bytes_transferred=0)),
    (line(tail="0206 -31"), dict(status_code=206, bytes_transferred=-31)),
    (line(tail="+503 8"), dict(status_code=503)),
    (line(tail="4_04 8"), dict(status_code=404)),
    (line(time="30/Feb/2026:24:61:07 +0200"), dict(log_date="2026-02-30", log_hour=24)),
    (line("PUT /menu"), dict(http_method="PUT", resource_path="/menu", protocol_version="")),
    (line("PUT /menu tea"), dict(resource_path="/menu", protocol_version="tea")),
    (line("PUT /green tea HTTP/1.1"),
     dict(http_method="UNKNOWN", resource_path="PUT /green tea HTTP/1.1", protocol_version="")),
    (line(""), dict(http_method="UNKNOWN", resource_path="")),
    ("\t" + line() + " \x85", dict(host="client7.example", bytes_transferred=4711)),
]


@pytest.mark.parametrize("line,expected", VALID)
def test_valid_lines(spark, line, expected):
    row = parse_one(spark, line)
    assert row.is_valid, line
    for k, v in expected.items():
        assert row[k] == v, (k, row[k], v)


@pytest.mark.parametrize("month,number", [
    ("Jan", "01"), ("Feb", "02"), ("Mar", "03"), ("Apr", "04"), ("May", "05"), ("Jun", "06"),
    ("Jul", "07"), ("Aug", "08"), ("Sep", "09"), ("Oct", "10"), ("Nov", "11"), ("Dec", "12")])
def test_every_month(spark, month, number):
    row = parse_one(spark, line(time=f"09/{month}/2026:10:11:12 +0000"))
    assert row.log_date == f"2026-{number}-09" and row.log_hour == 10


REJECTS = [
    ("\t \x0b", "empty_line"),
    (line().replace("[", "").replace("]", ""), "missing_brackets"),
    (line().replace('"', ""), "missing_quotes"),
    (line(time="2026-04-17T08:30:45"), "bad_timestamp"),
    (line(time="17/APR/2026:08:30:45 +0200"), "bad_timestamp"),
    (line(time="-"), "bad_timestamp"),
    ("a] " + line(), "bad_timestamp"),
    (line("PATCH /basket HTTP/1.1").partition(" /basket")[0], "truncated"),
    (line(tail="- 12"), "bad_status_code"),
    (line(tail="77777777777 12"), "bad_status_code"),
    (line(tail="206 9 \"http://ref.example/\" \"agent\""), "bad_status_code"),
    (line(tail="206 9kB"), "bad_bytes_field"),
    (line(tail="206"), "bad_bytes_field"),
    (line(tail="206 9 more"), "unknown"),
    (line('GET /say"hi HTTP/1.1'), "unknown"),
]


@pytest.mark.parametrize("line,reason", REJECTS)
def test_reject_reasons(spark, line, reason):
    row = parse_one(spark, line)
    assert not row.is_valid and row.host is None
    assert reason_of(spark, line) == reason


def test_valid_line_given_to_classifier_is_unknown(spark):
    assert reason_of(spark, VALID[0][0]) == "unknown"


@pytest.mark.parametrize("seconds", ["00", "59", "60", "99"])
def test_seconds_are_not_range_checked(spark, seconds):
    row = parse_one(spark, line(time=f"17/Apr/2026:08:30:{seconds} +0200"))
    assert row.is_valid
