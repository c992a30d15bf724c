"""The origin request behind each cache miss: same URL, nearest in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP = dt.timedelta(hours=1)
#: Length of a time slice in gaps; a request is repeated only where a slice's border is within one gap.
SLICE_GAPS = 8


def cache_miss_origin_times(misses: DataFrame, requests: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Each miss beside the request for its URL that is nearest in time, at most ``max_gap`` before or after it.

    Both sides are ``(file, offset, at, url, millis)`` rows with ``at`` in
    microseconds.  Of equally near requests the earliest counts, then the first
    by file and offset.  A busy URL is cut into time slices, and its requests
    of one instant are first reduced to the one that counts, so that no task
    compares each miss with each request.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    width = max(1, SLICE_GAPS * gap)

    def slice_of(at):
        return F.floor(at / F.lit(width))

    firsts = requests.groupBy("url", "at").agg(F.min(F.struct("file", "offset", "millis")).alias("first"))
    origins = firsts.select(
        "url", "at", F.struct("at", "first.millis").alias("origin"),
        F.explode(F.sequence(slice_of(F.col("at") - gap), slice_of(F.col("at") + gap))).alias("slice"),
    )
    missed = misses.select("url", "at", F.struct("file", "offset", "millis").alias("miss"), slice_of(F.col("at")).alias("slice"))
    together = origins.unionByName(missed, allowMissingColumns=True)

    # Requests sort before misses of the same instant, in both directions.
    order = [F.col("miss").isNotNull()]
    slices = Window.partitionBy("url", "slice")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    before = F.last("origin", ignorenulls=True).over(slices.orderBy("at", *order).rowsBetween(*so_far))
    after = F.last("origin", ignorenulls=True).over(slices.orderBy(F.desc("at"), *order).rowsBetween(*so_far))
    found = together.withColumns({"before": before, "after": after}).where("miss is not null")

    later_is_nearer = F.coalesce(F.col("after.at") - F.col("at") < F.col("at") - F.col("before.at"), F.col("before").isNull())
    nearest = F.when(later_is_nearer, F.col("after")).otherwise(F.col("before"))
    within = found.withColumn("nearest", nearest).withColumn("nearest", F.when(F.abs(F.col("nearest.at") - F.col("at")) <= gap, F.col("nearest")))
    return within.select(
        "miss.file", "miss.offset", "url", F.col("miss.millis").alias("edge_ms"), F.col("nearest.millis").alias("origin_ms"),
        ((F.col("nearest.at") - F.col("at")) / 1_000_000).alias("gap_s"),
    )
