"""Field extraction from single lines: one case per deliberate rule."""

from __future__ import annotations

import pytest
from conftest import lines_frame

from logweave.operators.parse import access_log, drop_unreadable, edge_log, extract_fields, parse_access_log

# Made-up log lines for the test, including deliberately broken ones.
BASE = '172.22.49.26 [08/Mar/2024:09:15:02 +0800] "GET /a/b/c HTTP/1.1" 200 10 5'
FIELDS = ("ip", "time_of_day", "hour", "url", "status", "resp_time")


def parse_one(spark, value):
    row = parse_access_log(lines_frame(spark, [value])).collect()[0]
    return tuple(row[f] for f in FIELDS)


@pytest.mark.parametrize(
    "value, expected",
    [
        (BASE, ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace("49.26", "49.126"), ("172.22.49.126", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace("172.22.49.26", "10.0.0.1"), ("10.0.0.1", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace("172.22.49.26", "2001:db8::1"), ("2001:db8::1", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace("/a/b/c", "/a/b/42"), ("172.22.49.26", "09:15:02", 9, "a/b/42", 200, 5.0)),
        (BASE.replace("/a/b/c", "/a/b"), ("172.22.49.26", "09:15:02", 9, "a/b", 200, 5.0)),
        (BASE.replace("/a/b/c", "/a"), ("172.22.49.26", "09:15:02", 9, "a", 200, 5.0)),
        (BASE.replace("/a/b/c", "/"), ("172.22.49.26", "09:15:02", 9, "", 200, 5.0)),
        (BASE.replace("/a/b/c", "/a/b/c#top"), ("172.22.49.26", "09:15:02", 9, "a/b/c#top", 200, 5.0)),
        (BASE.replace("/a/b/c", "/a/b/c?q=x"), ("172.22.49.26", "09:15:02", 9, "a/b/c?q=x", 200, 5.0)),
        (BASE.replace("200 10 5", "200 - 5"), ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace("200 10 5", "200 10 0.250"), ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, 0.25)),
        (BASE.replace("200 10 5", "200 10"), ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, None)),
        (BASE.replace("09:15:02", "25:15:02"), ("172.22.49.26", None, None, "a/b/c", 200, 5.0)),
        (BASE.replace("26 [", "26 - - ["), ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace('" 200', '" code 200'), ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE + "\r", ("172.22.49.26", "09:15:02", 9, "a/b/c", 200, 5.0)),
        (BASE.replace("GET", "get"), ("172.22.49.26", "09:15:02", 9, None, 200, 5.0)),
        (BASE.replace("200 10 5", "2000 10 5"), ("172.22.49.26", "09:15:02", 9, "a/b/c", None, None)),
        ('172.22.49.26 [08/Mar/2024:09:15:02 +0800]', ("172.22.49.26", "09:15:02", 9, None, None, None)),
        ('172.22.49.26 [08/Mar/2024 09:15:02 +0800] "GET / HTTP/1.1" 200 12 1', ("172.22.49.26", None, None, "", 200, 1.0)),
        ("", (None, None, None, None, None, None)),
        ("   ", (None, None, None, None, None, None)),
        ("-- log reopened --", (None, None, None, None, None, None)),
    ],
)
def test_access_fields(spark, value, expected):
    assert parse_one(spark, value) == expected


def test_time_is_written_clock_not_session_zone(spark):
    # The session zone is New York; the written 02:30 (a daylight-saving gap there) must stay.
    value = BASE.replace("08/Mar/2024:09:15:02", "10/Mar/2024:02:30:00")
    assert parse_one(spark, value)[1:3] == ("02:30:00", 2)


def test_last_stamp_before_request_wins(spark):
    value = '10.1.1.1 [01/Mar/2025:10:00:00 +0000] [01/Mar/2025:11:00:00 +0000] "GET /x HTTP/1.1" 200 1 1'
    assert parse_one(spark, value)[1] == "11:00:00"


def test_repeated_deliveries_collapse(spark):
    df = lines_frame(spark, [BASE, BASE.replace("c HTTP", "d HTTP")])
    doubled = df.unionByName(df)
    assert access_log(doubled).count() == 2


def test_unreadable_rows_are_left_out(spark):
    df = lines_frame(spark, [BASE, "", "junk"])
    assert drop_unreadable(access_log(df)).count() == 1


def test_edge_fields(spark):
    # Made-up edge-cache lines for the test.
    values = [
        'ts=2025-03-08T09:15:02.481+08:00 pop=fra3 client=10.1.2.3 port=1 req="GET /a/b?x=1 HTTP/2.0" '
        'status=200 bytes=5 rt=0.250 cache=HIT ua="x \\"q\\" y"',
        'ts=2025-03-08T23:59:59.001Z pop=fra3 client=- port=1 req="GET / HTTP/2.0" status=404 bytes=5 rt=- cache=MISS',
        "ts=2025-03-08T09:15:02.481Z pop=fra3",
        "edge: upstream reset",
    ]
    rows = edge_log(lines_frame(spark, values)).orderBy("offset").collect()
    got = [tuple(r[f] for f in FIELDS) for r in rows]
    assert got == [
        ("10.1.2.3", "09:15:02", 9, "a/b?x=1", 200, 0.25),
        (None, "23:59:59", 23, "", 404, None),
        (None, "09:15:02", 9, None, None, None),
        (None, None, None, None, None, None),
    ]


def test_extract_fields_groups_and_filter(spark):
    values = ["a pop=fra3 x cache=HIT", "no match here", "b pop=ams1 cache=X cache=MISS"]
    got = extract_fields(lines_frame(spark, values), r" pop=([a-z0-9]+) .* cache=([A-Z]+)", ["pop", "cache"])
    assert sorted((r.pop, r.cache) for r in got.collect()) == [("ams1", "MISS"), ("fra3", "HIT")]


def test_extract_fields_group_without_part_is_empty(spark):
    got = extract_fields(lines_frame(spark, ["k=1", "k=1 v=2"]), r"k=(\d)(?: v=(\d))?", ["k", "v"])
    assert sorted((r.k, r.v) for r in got.collect()) == [("1", ""), ("1", "2")]
