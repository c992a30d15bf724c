"""Site sections, hours against the usual, fast clocks and lines the old job stops on."""

from __future__ import annotations

import datetime as dt

from conftest import lines_frame
from pyspark.sql import functions as F

from logweave.operators.arrival import host_clock_skew
from logweave.operators.status import traffic_vs_usual
from logweave.plans.legacy import legacy_latency_failures


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_hours_beside_the_usual(spark):
    # Made-up log lines for the test; 31 February does not exist.
    line = '10.0.0.1 [{d}:09:15:02 +0800] "GET /a HTTP/1.1" {s} 1 1'
    values = [line.format(d=d, s=s) for d, s in [("01/Mar/2024", 200), ("01/Mar/2024", 503), ("02/Mar/2024", 200), ("31/Feb/2024", 200)]]
    frame = traffic_vs_usual(lines_frame(spark, values))
    got = {(r.date.isoformat(), r.hour): tuple(r)[2:] for r in frame.collect()}
    assert frame.columns == ["date", "hour", "requests", "errors", "usual_requests", "usual_errors"] and len(got) == 48
    assert got["2024-03-01", 9] == (2, 1, 1.5, 0.5) and got["2024-03-02", 9] == (1, 0, 1.5, 0.5)
    assert got["2024-03-02", 10] == (0, 0, 0.0, 0.0)


def test_fast_clocks_by_host(spark):
    received = F.lit(dt.datetime(2024, 3, 8, 1, 15, 0, tzinfo=dt.timezone.utc))
    # Made-up log lines for the test, received at 01:15:00 UTC.
    access = lines_frame(spark, ["1.1.1.1 [08/Mar/2024:09:15:02.5 +0800] x", "1.1.1.1 [08/Mar/2024:02:15:01] x", "junk"], "a.log")
    edge = lines_frame(spark, ["ts=2024-03-08T01:14:00.250Z x", "ts=2024-03-07T20:15:04-05:00 x"], "e.log")
    manifest = [("a.log", "web", "+0100"), ("b.log", "idle", None)]
    got = host_clock_skew(
        access.unionAll(access).withColumn("received_at", received),
        edge.withColumn("received_at", received),
        spark.createDataFrame(manifest, "file string, host string, tz_offset string"),
    )
    assert rows(got) == [("idle", 0, 0, 0, None), ("web", 3, 2, 2, 2.5), (None, 2, 2, 1, 4.0)]


def test_lines_the_old_latency_job_stops_on(spark):
    # Made-up log lines for the test.
    line = '1.1.1.1 [08/Mar/2024:09:15:02 +0800] "GET /{u} HTTP/1.1" 200 1 {t}'
    cases = [("a", 5, None), ("a", 2**31, "time"), ("a", 10**30, "time"), ("a#top", 5, "fragment"), ("a#-7#x", 5, None), ("a#", 5, "fragment")]
    lines = lines_frame(spark, [line.format(u=u, t=t) for u, t, _ in cases])
    got = {r.value: r.reason for r in legacy_latency_failures(lines.unionAll(lines)).collect()}
    assert got == {line.format(u=u, t=t): reason for u, t, reason in cases if reason}
