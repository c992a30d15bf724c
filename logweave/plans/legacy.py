"""The old latency report's numbers, combiner error included.

The report this library replaces computed hourly means in two steps, and its
pre-aggregation step emitted ``sum#count`` where the final step expected
``value#count``: the final step multiplied each partial sum by its count
again.  Its numbers therefore depend on how the input was split.  This module
reproduces them so migrated results can be compared side by side:

* each line is read with the old loose pattern (the first ``:dd`` as hour,
  the text after the next '/' up to a space as URL, and the last number of
  the first ``ddd N N`` after it as response time, read as a whole number);
* the pre-aggregation ran once per input split, and compressed log files are
  never split, so a split is one log file: per ``(file, url, hour)`` it gives
  ``S`` (a 32-bit sum, wrapping as the old code did) and ``C``;
* the hourly value is ``sum(S * C) / sum(C)`` and the URL's overall value is
  ``sum over hours of sum(S * C)`` divided by its line count;
* hours outside 0 to 23 count in the overall value but print no line, and
  idle hours print ``0.0``.

The old job read the log files, in which each line stands once, so repeated
deliveries of a line count once.  Lines the old job could not process (a URL
whose ``#`` fragment is not a number broke its key) are left out here and listed by
:func:`legacy_latency_failures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import TAB, double_text, hour_label, report_file
from logweave.operators.buckets import HOURS

# The old job's line pattern: hour, URL and response time.
LEGACY_PATTERN = r":(\d{2}).*?/(.*?) .*?\d{3} \d+ (\d+)"

_INT_RANGE = 1 << 32
_INT_MAX = (1 << 31) - 1


def _wrap_int(c: F.Column) -> F.Column:
    """A bigint reduced to 32-bit two's complement, as Java ``int`` arithmetic wraps."""
    return F.pmod(c + F.lit(1 << 31), F.lit(_INT_RANGE)) - F.lit(1 << 31)


def _read_as_before(lines: DataFrame, *keep: str) -> DataFrame:
    """What the old job read from each line, and the ``reason`` why it stops there, NULL when it goes on."""
    v = F.col("value")
    found = lines.where(v.rlike(LEGACY_PATTERN)).select(
        "file",
        "offset",
        *keep,
        F.regexp_extract(v, LEGACY_PATTERN, 1).alias("hour_text"),
        F.regexp_extract(v, LEGACY_PATTERN, 2).alias("raw_url"),
        F.regexp_extract(v, LEGACY_PATTERN, 3).try_cast("bigint").alias("resp_time"),
    )
    fragment = F.get(F.split("raw_url", "#"), F.lit(1))
    number = F.when(fragment.rlike(r"^[+-]?[0-9]+\z"), fragment.try_cast("bigint"))
    fits = F.coalesce(number.between(-_INT_MAX - 1, _INT_MAX), F.lit(False))
    too_long = F.coalesce(F.col("resp_time") > _INT_MAX, F.lit(True))
    return found.withColumn("reason", F.when(too_long, "time").when(fragment.isNotNull() & ~fits, "fragment"))


def legacy_latency_failures(lines: DataFrame) -> DataFrame:
    """Lines on which the old job stops: a response time beyond 32 bits, or a URL fragment that is no whole number."""
    return _read_as_before(lines, "value").where("reason is not null").select("file", "offset", "value", "reason").distinct()


def legacy_rows(lines: DataFrame) -> DataFrame:
    """``(file, url, hour, resp_time)`` as the old job read them."""
    matched = _read_as_before(lines).where("reason is null").drop("reason").distinct()
    # The old key was "<url>#<hh>", split again on '#': a fragment in the URL
    # became the hour.
    key_parts = F.split(F.concat(F.col("raw_url"), F.lit("#"), F.col("hour_text")), "#")
    return matched.select("file", key_parts[0].alias("url"), key_parts[1].cast("int").alias("hour"), "resp_time")


def legacy_latency_report(lines: DataFrame) -> DataFrame:
    """``(file, key, seq, line, value)`` rows of the old latency report."""
    per_split = legacy_rows(lines).groupBy("file", "url", "hour").agg(
        _wrap_int(F.sum("resp_time")).alias("s"), F.count(F.lit(1)).alias("c")
    )
    per_hour = per_split.groupBy("url", "hour").agg(
        F.sum(F.col("s").cast("double") * F.col("c")).alias("weighted"), F.sum("c").alias("n")
    )
    per_url = per_hour.groupBy("url").agg(
        (F.sum("weighted") / F.sum("n")).alias("mean"),
        F.array(
            *[
                F.coalesce(
                    F.max(F.when(F.col("hour") == F.lit(h), F.col("weighted") / F.col("n"))), F.lit(0.0)
                )
                for h in HOURS
            ]
        ).alias("h"),
    )
    values = F.array(F.col("mean"), *[F.col("h")[h] for h in HOURS])
    exploded = per_url.select("url", F.posexplode(values).alias("seq", "value"))
    return exploded.select(
        report_file(F.col("url")).alias("file"),
        F.col("url").alias("key"),
        F.col("seq"),
        F.when(F.col("seq") == 0, F.concat(F.col("url"), F.lit(":"), double_text(F.col("value")), F.lit(TAB)))
        .otherwise(F.concat(hour_label(F.col("seq") - 1), F.lit(TAB), double_text(F.col("value"))))
        .alias("line"),
        F.col("value"),
    )
