"""Clients of any period, from one small stored summary per date.

A summary keeps the smallest hashes of a date's addresses.  Summaries can be
united and intersected, so clients of a week, and those who came back from the
week before, follow from them without reading a line again.  The number of
hashes is fixed; with fewer addresses than that the results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two to this power hashes are kept: 256 KB for a date, and an error of about half a percent.
HASHES_LOG2 = 15


def daily_clients(hits: DataFrame) -> DataFrame:
    """One summary of the different addresses for each date, from ``(date, ip)`` rows."""
    return hits.groupBy("date").agg(F.theta_sketch_agg("ip", HASHES_LOG2).alias("clients"))


def weekly_clients(summaries: DataFrame) -> DataFrame:
    """Different clients of each week from Monday on, and how many of them also came in the week before."""
    weeks = summaries.groupBy(F.date_trunc("week", "date").cast("date").alias("week")).agg(F.theta_union_agg("clients", HASHES_LOG2).alias("now"))
    before = weeks.select(F.date_add("week", 7).alias("week"), F.col("now").alias("before"))
    both = F.theta_sketch_estimate(F.theta_intersection("now", "before"))
    return weeks.join(before, "week", "left").select("week", F.theta_sketch_estimate("now").alias("clients"), F.coalesce(both, F.lit(0)).cast("long").alias("returned"))
