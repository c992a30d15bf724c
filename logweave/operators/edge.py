"""Edge-cache specific tables: cache outcomes per hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import fields as fx
from logweave.operators.buckets import hours_frame
from logweave.operators.parse import parse_edge_log
from logweave.sources.lines import distinct_lines

# Pattern of the cache outcome written by the edge layout.
EDGE_CACHE = r" cache=([A-Z]+)"
# Outcomes counted in their own columns.
CACHE_OUTCOMES = ("HIT", "MISS", "BYPASS", "EXPIRED")


def edge_cache_rows(lines: DataFrame) -> DataFrame:
    """``(hour, cache)`` of every distinct edge line that has both."""
    parsed = parse_edge_log(lines.withColumn("cache", fx.extract(fx.strip_final_cr(F.col("value")), EDGE_CACHE)),
                            keep=("cache",), fields=("hour",))
    return distinct_lines(parsed.dropna(subset=["hour", "cache"])).select("hour", "cache")


def cache_outcome_hourly(rows: DataFrame) -> DataFrame:
    """Exactly 24 rows: lines per cache outcome in each hour of day and the hour's hit ratio.

    ``hit_ratio`` is HIT lines over all lines with an outcome in that hour,
    NULL for an hour without lines.  The per-hour aggregate has at most 24
    rows, so it is broadcast to the 24 hours.
    """
    names = [o.lower() for o in CACHE_OUTCOMES]
    agg = rows.groupBy("hour").agg(
        *[F.count_if(F.col("cache") == F.lit(o)).alias(n) for o, n in zip(CACHE_OUTCOMES, names)],
        F.count(F.lit(1)).alias("lines"),
    )
    filled = hours_frame(rows.sparkSession).join(F.broadcast(agg), "hour", "left")
    return filled.select(
        "hour",
        *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in names],
        F.try_divide(F.col("hit").cast("double"), F.col("lines")).alias("hit_ratio"),
    )
