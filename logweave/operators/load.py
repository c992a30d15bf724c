"""How many requests each server works on at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longer times are faults of the clock or of the line, not requests.
LONGEST_MILLIS = 2_147_483_647


def requests_in_flight(requests: DataFrame) -> DataFrame:
    """Stretches of seconds with the same number of requests in flight on a host, never 0.

    Takes ``(host, at, millis)`` rows with ``at`` in microseconds; a NULL host
    counts as one.  A request is in flight from the second it starts in to the
    one it ends in.  Starts and ends are first added up by second, so a host
    has as many rows as the logs cover seconds, however busy it is.
    """
    start = F.floor(F.col("at") / 1_000_000)
    end = F.floor((F.col("at") + F.floor(F.round(F.col("millis") * 1000, 3))) / 1_000_000)
    change = F.inline(F.array(F.struct(start.alias("second"), F.lit(1).alias("change")), F.struct((end + 1).alias("second"), F.lit(-1).alias("change"))))
    changes = requests.where(F.col("millis") <= LONGEST_MILLIS).select("host", change)
    steps = changes.groupBy("host", "second").agg(F.sum("change").alias("change")).where("change <> 0")
    in_time = Window.partitionBy("host").orderBy("second")
    running = F.sum("change").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("host", "second", running.alias("requests"), F.lead("second").over(in_time).alias("next")).where("requests > 0").select(
        "host", F.timestamp_seconds("second").alias("from_at"), F.timestamp_seconds(F.col("next") - 1).alias("to_at"), "requests"
    )
