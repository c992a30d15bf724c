"""Per-file arrival delays against a plain SQL statement on DuckDB."""

from __future__ import annotations

from compare import duck
from conftest import lines_frame
from pyspark.sql import functions as F

from logweave.operators.arrival import file_arrival_delays, line_delays
from logweave.plans import queries as q

DELAYS_SQL = r"""
WITH lines AS (SELECT DISTINCT file, "offset", received_at, value FROM access_lines),
stamped AS (
  SELECT file, "offset", received_at,
    regexp_extract(regexp_replace(value, '\r\z', ''),
      '^[^"]*\[(\d{2}/[A-Za-z]{3}/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ([+-]\d{4})\]', ['stamp', 'tz']) AS s
  FROM lines
),
delays AS (
  SELECT file, CAST(floor(epoch(received_at)) AS BIGINT)
      - CAST(epoch(try_strptime(s.stamp || ' ' || s.tz, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) AS d
  FROM stamped
)
SELECT file, count(*) AS lines, count(d) AS timed, count(*) FILTER (WHERE d < 0) AS early, max(d) AS max_delay_s,
  quantile_disc(d, 0.49) AS p49, quantile_disc(d, 0.51) AS p51,
  quantile_disc(d, 0.94) AS p94, quantile_disc(d, 0.96) AS p96
FROM delays GROUP BY file
"""


def test_delays_match_statement(spark, tiny):
    got = {r.file: r for r in q.file_arrival_delays(spark, tiny).collect()}
    exp = {r[0]: r for r in duck(tiny).sql(DELAYS_SQL).fetchall()}
    assert set(got) == set(exp)
    for file, (_, lines, timed, early, max_d, p49, p51, p94, p96) in exp.items():
        g = got[file]
        assert (g.lines, g.timed, g.early, g.max_delay_s) == (lines, timed, early, max_d)
        if timed:
            assert p49 <= g.p50_delay_s <= p51 and p94 <= g.p95_delay_s <= p96


def test_fast_clock_gives_negative_delay(spark):
    # Made-up log lines for the test: one written 95 s after it arrived, one with no offset.
    df = lines_frame(
        spark,
        [
            '10.0.0.1 [08/Mar/2025:12:01:35 +0100] "GET / HTTP/1.1" 200 1 1',
            '10.0.0.1 [08/Mar/2025:11:00:00] "GET / HTTP/1.1" 200 1 1',
        ],
    ).withColumn("received_at", F.to_timestamp(F.lit("2025-03-08 11:00:00+00:00")))
    row = file_arrival_delays(line_delays(df)).collect()[0]
    assert (row.lines, row.timed, row.early, row.max_delay_s) == (2, 1, 1, -95)
