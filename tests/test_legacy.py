"""The old latency report's numbers, combiner error included."""

from __future__ import annotations

from conftest import lines_frame

from logweave.plans.legacy import legacy_latency_report


def test_combiner_error_is_reproduced(spark):
    # Made-up log lines for the test.
    values = [
        f'10.0.0.1 [08/Mar/2024:09:15:0{i} +0800] "GET /shop/item/query HTTP/1.1" 200 156 {t}'
        for i, t in enumerate((10, 20, 30))
    ]
    report = legacy_latency_report(lines_frame(spark, values))
    rows = {r.seq: r for r in report.collect()}
    # One split: the pre-aggregate gives 60#3, the final step 60*3/3 = 60, not 20.
    assert rows[0].value == 60.0 and rows[10].value == 60.0
    assert rows[0].line == "shop/item/query:60.0\t" and rows[1].line == "0:00-1:00\t0.0"


def test_each_file_is_one_split(spark):
    a = lines_frame(spark, ['1.1.1.1 [08/Mar/2024:09:00:00 +0800] "GET /x/y HTTP/1.1" 200 1 10'], file="/a")
    b = lines_frame(spark, ['1.1.1.1 [08/Mar/2024:09:00:00 +0800] "GET /x/y HTTP/1.1" 200 1 30'], file="/b")
    rows = {r.seq: r.value for r in legacy_latency_report(a.unionByName(b)).collect()}
    assert rows[10] == 20.0


def test_repeated_deliveries_count_once(spark, tiny):
    from logweave.sources.lines import load_table

    lines = load_table(spark, tiny, "access_lines")
    once = {(r.key, r.seq): r.value for r in legacy_latency_report(lines).collect()}
    twice = {(r.key, r.seq): r.value for r in legacy_latency_report(lines.union(lines)).collect()}
    assert once == twice


def brute_force_legacy(rows):
    """The old job, line by line in Python: one pre-aggregation pass per file, then the final step."""
    import re
    from collections import defaultdict

    pattern = re.compile(r":(\d{2}).*?/(.*?) .*?\d{3} \d+ (\d+)", re.ASCII)
    per_split = defaultdict(lambda: [0, 0])
    for file, value in rows:
        m = pattern.search(value)
        if not m:
            continue
        rt = int(m.group(3))
        if rt > 2**31 - 1:
            continue
        parts = (m.group(2) + "#" + m.group(1)).split("#")
        if not parts[1].isdigit():
            continue
        acc = per_split[(file, parts[0], int(parts[1]))]
        acc[0] = (acc[0] + rt + 2**31) % 2**32 - 2**31
        acc[1] += 1
    weighted = defaultdict(lambda: [0.0, 0])
    for (file, url, hour), (s, c) in per_split.items():
        w = weighted[(url, hour)]
        w[0] += float(s) * c
        w[1] += c
    out = {}
    urls = {u for u, _ in weighted}
    for u in urls:
        total = sum(w[0] for (uu, _), w in weighted.items() if uu == u)
        count = sum(w[1] for (uu, _), w in weighted.items() if uu == u)
        out[(u, 0)] = total / count
        for h in range(24):
            w = weighted.get((u, h))
            out[(u, 1 + h)] = w[0] / w[1] if w else 0.0
    return out


def test_matches_line_by_line_reproduction(spark, tiny):
    from logweave.sources.lines import load_table

    lines = load_table(spark, tiny, "access_lines")
    expected = brute_force_legacy([(r.file, r.value) for r in lines.select("file", "offset", "value").distinct().collect()])
    got = {(r.key, r.seq): r.value for r in legacy_latency_report(lines).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)) for k, v in expected.items())
