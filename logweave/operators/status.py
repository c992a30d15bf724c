"""Status-code counts (the status report's tables).

Most take ``status_hits`` rows ``(hour, status)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import fields as fx
from logweave.operators.buckets import hour_counts, hours_frame, with_totals
from logweave.operators.parse import parse_access_log
from logweave.sources.lines import distinct_lines

# Status codes the status report shows.
REPORTED_CODES = (200, 400, 404)


def code_column(code: int) -> str:
    return f"s{code}"


def status_hour_counts(hits: DataFrame) -> DataFrame:
    """Requests per hour and status, every code seen; pairs that never occur give no row."""
    return hits.groupBy("hour", "status").agg(F.count(F.lit(1)).alias("requests"))


def status_counts(hits: DataFrame) -> DataFrame:
    """Total requests per status code seen."""
    return hits.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def _code_counts(codes: Sequence[int]) -> list:
    return [F.count_if(F.col("status") == F.lit(c)).alias(code_column(c)) for c in codes]


def status_pivot(hits: DataFrame, codes: Sequence[int] = REPORTED_CODES) -> DataFrame:
    """One row per active hour, one count column per listed code (0 when absent).

    An hour whose lines all carry other codes still gets its row of zeros.
    The code list is fixed, so no discovery pass over the data is needed.
    """
    return hits.groupBy("hour").agg(*_code_counts(codes))


def hourly_code_counts(hits: DataFrame, codes: Sequence[int] = REPORTED_CODES) -> DataFrame:
    """Exactly 24 rows, ``(hour, s<code>..., lines)``, zeros included, also on empty input.

    ``lines`` counts the hour's lines of any status.  The aggregate has at most
    24 rows, so joining it to the 24 hours is a broadcast of a bounded side.
    """
    spark = hits.sparkSession
    agg = hits.groupBy("hour").agg(*_code_counts(codes), F.count(F.lit(1)).alias("lines"))
    filled = hours_frame(spark).join(F.broadcast(agg), "hour", "left")
    value_cols = [code_column(c) for c in codes] + ["lines"]
    return filled.select(
        "hour", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in value_cols]
    )


def status_hourly(hits: DataFrame, codes: Sequence[int] = REPORTED_CODES) -> DataFrame:
    """Counts of the listed codes for each of the 24 hours, zeros included."""
    return hourly_code_counts(hits, codes).drop("lines")


def status_hourly_from_counts(counts: DataFrame, codes: Sequence[int] = REPORTED_CODES) -> DataFrame:
    """``status_hourly`` from ``(hour, status, requests)`` counts, such as a stored table."""
    spark = counts.sparkSession
    per_hour = counts.groupBy("hour").agg(
        *[
            F.sum(F.when(F.col("status") == F.lit(c), F.col("requests")).otherwise(F.lit(0))).alias(code_column(c))
            for c in codes
        ]
    )
    filled = hours_frame(spark).join(F.broadcast(per_hour), "hour", "left")
    return filled.select(
        "hour", *[F.coalesce(F.col(code_column(c)), F.lit(0)).cast("bigint").alias(code_column(c)) for c in codes]
    )


def status_totals(hits: DataFrame, codes: Sequence[int] = REPORTED_CODES) -> DataFrame:
    """One row per listed code with its number of lines, 0 when unseen, also on empty input.

    A global aggregate always yields one row; ``stack`` turns it into one row
    per code.  Only partial counts travel to the single final task.
    """
    totals = hits.agg(*_code_counts(codes))
    args = ", ".join(f"{c}, {code_column(c)}" for c in codes)
    return totals.selectExpr(f"stack({len(codes)}, {args}) as (status, requests)").select(
        F.col("status").cast("int").alias("status"), F.col("requests").cast("bigint").alias("requests")
    )


def with_totals_status_hour(hits: DataFrame) -> DataFrame:
    """Requests per status and hour, plus one total row per status with hour NULL."""
    return with_totals(hits, "status", "hour", F.count(F.lit(1)).alias("requests"))


# Written date of the stamp that a line's time of day comes from.
ACCESS_DATE = r'^[^"]*\[(\d{2}/[A-Za-z]{3}/\d{4}):(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d'


def dated_hits(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``fields`` of every distinct line that has them all, with the ``date`` written in it; dates that do not exist are left out."""
    date = F.try_to_timestamp(fx.extract(fx.strip_final_cr(F.col("value")), ACCESS_DATE), F.lit("dd/MMM/yyyy"))
    parsed = parse_access_log(lines.withColumn("date", date.cast("date")), keep=("date",), fields=fields)
    return distinct_lines(parsed.dropna(subset=["date", *fields]))


def traffic_vs_usual(lines: DataFrame) -> DataFrame:
    """Requests and server errors of each hour of each written date, beside the median of that hour over all dates.

    Every date has 24 rows, idle hours as zero; a line whose date does not exist is left out.
    """
    hits = dated_hits(lines, ("hour", "status"))
    error_hour = F.when(F.col("status").between(500, 599), F.col("hour"))
    daily = hits.groupBy("date").agg(hour_counts().alias("requests"), hour_counts(error_hour).alias("errors"))
    hourly = daily.select("date", F.posexplode(F.arrays_zip("requests", "errors")).alias("hour", "n")).select("date", "hour", "n.*")
    same_hour = Window.partitionBy("hour")
    return hourly.select("*", *[F.median(c).over(same_hour).alias(f"usual_{c}") for c in ("requests", "errors")])
