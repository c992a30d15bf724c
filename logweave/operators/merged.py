"""One log in order of time from the log files of many servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import fields as fx
from logweave.operators.parse import parse_access_log
from logweave.plans.workspace import stored
from logweave.sinks.text import write_in_order
from logweave.sources.lines import distinct_lines, numbered_rows


def chronological_log(lines: DataFrame, manifest: DataFrame, path: str) -> DataFrame:
    """Every line with its place ``line_no`` in the merged log, which is written as text to ``path``.

    A line without a written instant goes with the nearest one before it in its
    file, or after it if there is none; files without any come last.  Lines of
    one instant are in order of file and offset.

    The lines are sorted across all tasks and stored; their numbers then follow
    from the sizes of the sorted files, so no task counts through all of them.
    """
    parsed = distinct_lines(parse_access_log(lines, keep=("value",), fields=("clock", "written_offset")))
    offset = fx.offset_micros(F.coalesce("written_offset", "tz_offset"))
    timed = parsed.join(manifest.select("file", "tz_offset"), "file", "left").select("file", "offset", "value", (F.col("clock") - offset).alias("at"))
    in_file = Window.partitionBy("file").orderBy("offset")
    before = F.last("at", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("at", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = timed.withColumn("at", F.coalesce(before, first))

    rows, _ = numbered_rows(stored(placed.orderBy(F.asc_nulls_last("at"), "file", "offset"), "sorted_lines"))
    log = rows.select("file", "offset", (F.col("row") + 1).alias("line_no"), F.timestamp_micros("at").alias("logged_at"), "value")
    write_in_order(log, "line_no", path)
    return log
