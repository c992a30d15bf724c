"""Time-of-day buckets shared by the aggregations.

Hourly profiles ("24 rows per key, zeros for idle hours") are built in one
aggregation per key: 24 conditional aggregates fill a fixed-size array during
the map-side partial aggregation, and ``posexplode`` turns the array into 24
rows.  That replaces the textbook ``keys x hours`` cross join plus a left join
with a single shuffle, keeps at most one buffer per key per task, and absorbs
hot keys (a crawler address) in the partial phase.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOURS = tuple(range(24))


def hours_frame(spark: SparkSession) -> DataFrame:
    """The 24 hours of a day as ``(hour int)``."""
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def hour_counts(hour: Column | None = None) -> Column:
    """Array of 24 line counts, one per hour of day (an aggregate expression)."""
    hour = F.col("hour") if hour is None else hour
    return F.array(*[F.count_if(hour == F.lit(h)) for h in HOURS])


def hour_means(value: Column, hour: Column | None = None, idle: float = 0.0) -> Column:
    """Array of 24 means of ``value``, one per hour of day, ``idle`` where an hour has none."""
    hour = F.col("hour") if hour is None else hour
    return F.array(
        *[
            F.coalesce(
                F.try_divide(F.sum(F.when(hour == F.lit(h), value)), F.count_if(hour == F.lit(h))),
                F.lit(idle),
            )
            for h in HOURS
        ]
    )


def explode_hours(df: DataFrame, keys: Sequence[str], array_col: str, value_name: str) -> DataFrame:
    """One row per key and hour from a 24-element array column."""
    return df.select(*keys, F.posexplode(array_col).alias("hour", value_name))


def fill_hours(
    df: DataFrame,
    keys: Sequence[str],
    per_hour: Callable[[], Column],
    value_name: str,
) -> DataFrame:
    """24 rows per key seen in ``df``, hour 0 to 23, from a per-hour array aggregate."""
    agg = df.groupBy(*keys).agg(per_hour().alias("_hours"))
    return explode_hours(agg, keys, "_hours", value_name)


def with_totals(
    df: DataFrame,
    key: str,
    bucket: str,
    *aggs: Column,
) -> DataFrame:
    """Per ``(key, bucket)`` values and one total row per key (``bucket`` NULL).

    Both levels come from one grouping-sets aggregate: one scan and one
    exchange.  There is no grand-total row, unlike ``rollup``.
    """
    return df.groupingSets([[F.col(key), F.col(bucket)], [F.col(key)]], key, bucket).agg(*aggs)
