"""Logs written anew: merged in order of time, and with masked addresses."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import Counter
from pathlib import Path

from conftest import lines_frame
from pyspark.sql import functions as F

from logweave.operators.limits import rate_limit_trial
from logweave.operators.masking import masked_logs, pseudonym
from logweave.operators.merged import chronological_log
from logweave.operators.parse import parse_access_log, parse_edge_log


def test_merged_text_follows_the_line_numbers(spark, tmp_path):
    # Made-up log lines for the test: one clock without an offset, junk at the start and between, a file of junk only.
    line = '1.1.1.1 [08/Mar/2024:{t}] "GET /{t} HTTP/1.1" 200 1 1\r'
    a = lines_frame(spark, ["", line.format(t="10:00:05 +0000"), "junk é", line.format(t="10:00:01 +0000")], "a")
    b = lines_frame(spark, [line.format(t="11:00:03")], "b").unionAll(lines_frame(spark, ["x", "y"], "c"))
    manifest = spark.createDataFrame([("b", "+0100")], "file string, tz_offset string")
    out = str(tmp_path / "log")
    got = chronological_log(a.unionAll(b).unionAll(a), manifest, out).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 8))
    assert [(r.file, r.value[:1]) for r in got] == [("a", "1"), ("b", "1"), ("a", ""), ("a", "1"), ("a", "j"), ("c", "x"), ("c", "y")]
    text = b"".join(p.read_bytes() for p in sorted(Path(out).glob("part-*.txt")))
    assert text.decode() == "".join(r.value + "\n" for r in got)


def test_pseudonym_is_a_keyed_hash(spark):
    for secret in ("short", "long " * 40):
        digest = hmac.new(secret.encode(), b"10.0.0.1", "sha256").hexdigest()
        got = spark.range(1).select(pseudonym(F.lit("10.0.0.1"), secret)).first()[0]
        assert got.replace(":", "") == digest[:32]


def test_masked_lines_read_as_before(spark, tmp_path):
    # Made-up log lines for the test.
    access = ['10.0.0.1 [08/Mar/2024:10:00:05 +0000] "GET /10.0.0.1 HTTP/1.1" 200 1 1\r', "2001:db8::1 - - [x", "no address 10.0.0.1", ""]
    edge = ['ts=1 client=10.0.0.1 port=1 req="GET /a?x= client=10.0.0.1 H"', "pop=x client=-", "pop=x client=- \r", "stray message", "x client= y"]
    lines, edges = lines_frame(spark, access, "a"), lines_frame(spark, edge, "e")
    got = masked_logs(lines.unionAll(lines), edges, "made-up secret", str(tmp_path / "out"))
    found = {(r.layout, r.offset): r.value for r in got.collect()}
    assert got.columns == ["layout", "file", "offset", "value"] and Counter(k for k, _ in found) == {"access": 2, "edge": 3}
    name = found["access", 0].split(" ")[0]
    assert found["access", 0] == name + access[0][len("10.0.0.1"):] and found["edge", 0] == edge[0].replace("10.0.0.1", name, 1)
    assert "pop=x client=-" in found.values() and "pop=x client=- \r" in found.values()
    for layout, parse, before in (("access", parse_access_log, lines), ("edge", parse_edge_log, edges)):
        counts = [sorted(r[0] for r in parse(f, fields=("ip",)).where("ip is not null").groupBy("ip").count().select("count").collect()) for f in (before, got.where(F.col("layout") == layout))]
        assert counts[0] == counts[1]
    assert spark.read.parquet(str(tmp_path / "out")).where("not known").count() == 4


def test_refused_requests_of_one_instant(spark):
    rows = [("a", 0)] * 5 + [("a", 10_000_000)] * 2 + [("b", 0)] * 3
    got = rate_limit_trial(spark.createDataFrame(rows, "ip string, at long"), 3, dt.timedelta(seconds=10)).collect()
    # The first five come at once: two too many. Ten seconds later all of them are too old to count.
    assert [(r.ip, r.requests, r.refused) for r in got] == [("a", 7, 2)]
