"""Busy networks, page patterns, requests in flight and the requests behind misses, against plain Python."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators.load import requests_in_flight
from logweave.operators.nearest import cache_miss_origin_times
from logweave.operators.networks import busiest_networks
from logweave.operators.weekly import daily_clients, weekly_clients

BITS = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def full_tree(ips, share):
    """Every network around every address, judged from the smallest up."""
    lines = []
    for ip in ips:
        try:
            lines.append(ipaddress.ip_address(ip))
        except ValueError:
            pass
    free, found = list(lines), {}
    for level in range(4):
        around = lambda a: ipaddress.ip_network((a, BITS[a.version][level]), strict=False)
        own, total = Counter(map(around, free)), Counter(map(around, lines))
        busy = {n for n, count in own.items() if count >= share * len(lines)}
        # The library writes addresses without dotted parts.
        found |= {str(n).replace("ffff:1.2.3.4", "ffff:102:304"): (total[n], own[n]) for n in busy}
        free = [a for a in free if around(a) not in busy]
    return found


@pytest.mark.parametrize("share", [0.01, 0.05, 1.0])
def test_busy_networks_match_a_full_tree(spark, share):
    rng = random.Random(1)
    ips = [f"10.{rng.randrange(3)}.{rng.randrange(4)}.{int(rng.paretovariate(0.5)) % 256}" for _ in range(800)]
    ips += [f"2001:DB8:{rng.randrange(3):x}::{rng.randrange(9):x}" for _ in range(200)] + ["2001:db8::1", "2001:0db8:0:0:0::0001"] * 30
    ips += ["::ffff:1.2.3.4", "::FFFF:102:304", "0:0:0:0:0:ffff:1.2.3.4", "::", "1::", "fe80:0:0:1::", "1:0:0:2:0:0:0:3", "1:2:3:4:5:6:7:8"] * 15
    ips += ["01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4.5", "1:::2", "1::2::3", "1:2:3:4:5:6:7::8", "12345::", ":1:2:3:4:5:6:7", "1.2.3.4::", "::1.2.3.444"] * 5
    got = busiest_networks(spark.createDataFrame([(ip,) for ip in ips + [None]], "ip string"), share)
    assert {r.network: (r.requests, r.own_requests) for r in got.collect()} == full_tree(ips, share)


def grown(urls, ids, share):
    """Patterns of the lines' paths, segment by segment."""
    lines = [((), u.split("?")[0].split("#")[0].split("/"), u.split("?")[0].split("#")[0]) for u in urls]
    depth = 0
    while any(len(rest) > depth for _, rest, _ in lines):
        groups = defaultdict(Counter)
        for done, rest, _ in lines:
            if len(rest) > depth:
                groups[done][rest[depth]] += 1

        def name(done, segment):
            group = groups[done]
            if any(c.isascii() and c.isdigit() for c in segment):
                return "{id}" if sum(any(c.isascii() and c.isdigit() for c in s) for s in group) > ids else segment
            return "{name}" if group[segment] < share * group.total() else segment

        lines = [((*done, name(done, rest[depth])) if len(rest) > depth else done, rest, path) for done, rest, path in lines]
        depth += 1
    found = defaultdict(list)
    for done, _, path in lines:
        found["/".join(done)].append(path)
    return {p: (len(paths), len(set(paths))) for p, paths in found.items()}


def test_requests_in_flight_match_a_direct_count(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(90_000_000), rng.choice([0.0, 1.0, 999.0, 2500.5, 30_000.0])) for _ in range(120)]
    counts = Counter()
    for host, at, millis in rows:
        counts.update((host, s) for s in range(at // 10**6, int(at + millis * 1000) // 10**6 + 1))
    rows.append(("a", 5, 2.0**31))  # Too long to be a request.
    got = requests_in_flight(spark.createDataFrame(rows, "host string, at long, millis double"))
    found = got.select("host", F.unix_seconds("from_at"), F.unix_seconds("to_at"), "requests").collect()
    assert Counter({(h, s): n for h, a, b, n in found for s in range(a, b + 1)}) == counts
    # Neighbouring stretches differ, so each is as long as can be.
    ends = {(h, b): n for h, _, b, n in found}
    assert all(ends.get((h, a - 1)) != n for h, a, _, n in found)


def test_nearest_request_matches_a_nested_loop(spark):
    rng = random.Random(4)
    schema, minute = "file string, offset long, at long, url string, millis double", 60_000_000
    make = lambda n, file: [(f"{file}{rng.randrange(3)}", i, rng.randrange(300) * minute // 2, rng.choice(["x", "y", ""]), float(i)) for i in range(n)]
    misses, requests = make(150, "e"), make(60, "o")
    got = cache_miss_origin_times(spark.createDataFrame(misses, schema), spark.createDataFrame(requests, schema), dt.timedelta(minutes=2))
    expected = set()
    for file, offset, at, url, millis in misses:
        near = [(abs(r[2] - at), r[2], r[0], r[1], r[4]) for r in requests if r[3] == url and abs(r[2] - at) <= 2 * minute]
        best = min(near, default=None)
        expected.add((file, offset, url, millis, best and best[4], best and (best[1] - at) / 1e6))
    assert set(map(tuple, got.collect())) == expected and got.count() == len(misses)


def test_weekly_clients_of_many_addresses_are_close(spark):
    # Two weeks of made-up clients: 150,000 addresses each, a third of them in both.
    clients = spark.range(300_000).select(F.expr("date'2025-03-03' + cast(id % 7 + if(id < 150000, 0, 7) as int)").alias("date"), F.expr("cast(if(id < 150000, id, id - 50000) as string)").alias("ip"))
    first, second = sorted(weekly_clients(daily_clients(clients)).collect())
    assert first.week == dt.date(2025, 3, 3) and first.returned == 0
    assert all(abs(r.clients - 150_000) < 0.05 * 150_000 for r in (first, second)) and abs(second.returned - 50_000) < 0.05 * 250_000
