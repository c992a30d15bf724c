"""Mean response time per URL (the latency report's tables).

All take ``url_timings`` rows ``(url, hour, resp_time)``.  Every mean weighs
each line once: an overall mean is never a mean of hourly means, and merged
results are kept as sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.buckets import fill_hours, hour_means, with_totals


def _mean():
    return F.avg("resp_time").alias("avg_resp_time")


def url_hour_avg(timings: DataFrame) -> DataFrame:
    """Mean response time per URL and hour; hours without lines give no row."""
    return timings.groupBy("url", "hour").agg(_mean())


def url_avg(timings: DataFrame) -> DataFrame:
    """Mean response time per URL over all its lines."""
    return timings.groupBy("url").agg(_mean())


def url_stats(timings: DataFrame) -> DataFrame:
    """``(url, requests, avg_resp_time)`` per URL."""
    return timings.groupBy("url").agg(F.count(F.lit(1)).alias("requests"), _mean())


def url_hourly_avg(timings: DataFrame) -> DataFrame:
    """24 rows per URL seen, hour 0 to 23; an idle hour's mean is 0.0, not NULL."""
    return fill_hours(timings, ["url"], lambda: hour_means(F.col("resp_time")), "avg_resp_time")


def with_totals_url_hour_avg(timings: DataFrame) -> DataFrame:
    """Mean per URL and hour, plus one row per URL (hour NULL) with its overall mean."""
    return with_totals(timings, "url", "hour", _mean())


#: Percentiles reported beside the mean.
PERCENTS = (50, 95, 99)


def latency_percentiles(timings: DataFrame, keys: tuple[str, ...] = ("url", "source")) -> DataFrame:
    """Requests, mean and exact percentiles of ``millis`` for each combination of ``keys``.

    A percentile is the smallest time that at least so many percent of the
    lines do not exceed.  Equal times are counted before they are put in
    order, so a busy URL costs one row for each different time.
    """
    counts = timings.groupBy(*keys, "millis").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    reached = F.sum("n").over(group.orderBy("millis").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("reached", reached).withColumn("total", F.sum("n").over(group))
    percentiles = [F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("millis"))).alias(f"p{p}_ms") for p in PERCENTS]
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("requests"), (F.sum(F.col("millis") * F.col("n")) / F.sum("n")).alias("mean_ms"), *percentiles
    )


def slower_urls(timings: DataFrame) -> DataFrame:
    """Response times of each URL before and after a change, from ``(url, new, millis)`` rows; only URLs with both count.

    ``slower`` is the share of all pairs of an old and a new line in which the
    new one took longer, equal times counting half.  It follows from running
    counts over the different times, without forming any pair.
    """
    counts = timings.groupBy("url", "millis").agg(F.count_if(~F.col("new")).alias("old_n"), F.count_if("new").alias("new_n"))
    group = Window.partitionBy("url")
    so_far = group.orderBy("millis").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = ("old", "new")
    ranked = counts.withColumns({f"{s}_reached": F.sum(f"{s}_n").over(so_far) for s in sides})
    ranked = ranked.withColumns({f"{s}_requests": F.sum(f"{s}_n").over(group) for s in sides}).where("old_requests > 0 and new_requests > 0")
    medians = [F.min(F.when(F.col(f"{s}_reached") * 2 >= F.col(f"{s}_requests"), F.col("millis"))).alias(f"{s}_p50_ms") for s in sides]
    beaten = (F.col("old_reached") - F.col("old_n") / 2) / F.col("old_requests") * F.col("new_n") / F.col("new_requests")
    return ranked.groupBy("url", *[f"{s}_requests" for s in sides]).agg(*medians, F.sum(beaten).alias("slower"))
