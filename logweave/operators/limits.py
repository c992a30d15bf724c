"""What a rate limit would have refused in past traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_limit_trial(hits: DataFrame, limit: int, window: dt.timedelta) -> DataFrame:
    """Clients with refused requests, from ``(ip, at)`` rows with ``at`` in microseconds.

    A request is refused when at least ``limit`` requests of its client came
    less than ``window`` before it, refused ones included.

    Requests of one instant are added up first.  A client's time is then cut
    into slices of one window.  A slice needs the requests of the slice before
    it, each of which is taken off again when it is one window old, so a
    running sum gives the requests that count at any instant.
    """
    width = window // dt.timedelta(microseconds=1)
    piece = F.floor(F.col("at") / F.lit(width))

    def event(slice_, at, change, judged):
        return F.struct(slice_.alias("slice"), at.alias("at"), change.alias("change"), F.lit(judged).alias("judged"))

    instants = hits.groupBy("ip", "at").agg(F.count("*").alias("n"))
    at, n = F.col("at"), F.col("n")
    events = instants.select("ip", F.inline(F.array(event(piece, at, n, True), event(piece + 1, at, n, False), event(piece + 1, at + width, -n, False))))
    # Requests that are exactly one window old leave before the next ones are judged.
    earlier = Window.partitionBy("ip", "slice").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, -1)
    counted = events.withColumn("recent", F.coalesce(F.sum("change").over(earlier), F.lit(0))).where("judged")
    refused = F.col("change") - F.greatest(F.lit(0), F.least("change", limit - F.col("recent")))
    judged = counted.select("ip", "at", F.col("change").alias("requests"), refused.alias("refused"))
    return judged.groupBy("ip").agg(
        F.sum("requests").alias("requests"), F.sum("refused").alias("refused"), F.timestamp_micros(F.min(F.when(F.col("refused") > 0, F.col("at")))).alias("first_refused_at")
    ).where("refused > 0")
