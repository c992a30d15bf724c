"""Delivery delay of log lines: written instant against arrival.

The origin layout writes a local wall clock with its UTC offset
(``[dd/Mon/yyyy:HH:mm:ss +hhmm]``), so each readable stamp is an instant.
The delay of a line is ``received_at`` (truncated to the second) minus that
instant, in whole seconds: a large delay marks late delivery, a negative one
a host clock running fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import fields as fx
from logweave.operators.parse import parse_access_log, parse_edge_log
from logweave.sources.lines import distinct_lines

# The last valid written stamp before the request, with its UTC offset.
ACCESS_STAMP = r'^[^"]*\[(\d{2}/[A-Za-z]{3}/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) ([+-]\d{4})\]'
# Relative rank error of the delay quantiles (percentile_approx accuracy 1/ACCURACY).
QUANTILE_ACCURACY = 10000


def written_at(value: F.Column) -> F.Column:
    """The written instant of an origin line, NULL when it has no readable stamp with an offset."""
    v = fx.strip_final_cr(value)
    stamp = fx.extract(v, ACCESS_STAMP, 1)
    offset = fx.extract(v, ACCESS_STAMP, 2)
    return F.try_to_timestamp(F.concat_ws(" ", stamp, offset), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def line_delays(lines: DataFrame) -> DataFrame:
    """``(file, offset, delay_s)`` per distinct line; ``delay_s`` NULL without a readable stamp."""
    timed = lines.select(
        "file",
        "offset",
        (F.unix_seconds(F.col("received_at")) - F.unix_seconds(written_at(F.col("value")))).alias("delay_s"),
    )
    return distinct_lines(timed)


def file_arrival_delays(delays: DataFrame) -> DataFrame:
    """Per file: lines, lines with a stamp, lines received before written, and delay quantiles.

    One aggregate per file; the quantiles are mergeable sketches, so a file
    holding a large share of the lines is summarised in the partial phase
    rather than gathered in one task.
    """
    return delays.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("delay_s").alias("timed"),
        F.count_if(F.col("delay_s") < 0).alias("early"),
        F.percentile_approx("delay_s", 0.5, QUANTILE_ACCURACY).alias("p50_delay_s"),
        F.percentile_approx("delay_s", 0.95, QUANTILE_ACCURACY).alias("p95_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    )


def host_clock_skew(access_lines: DataFrame, edge_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per host: lines, lines with a written instant, those received before it, and the largest lead in seconds.

    A clock written without an offset is read with the one its file is listed
    with.  Every listed host has a row; lines of files that are not listed
    count under host NULL.
    """
    stamp, keep = ("clock", "written_offset"), ("received_at",)
    access, edge = parse_access_log(access_lines, keep, stamp), parse_edge_log(edge_lines, keep, stamp)
    lines = distinct_lines(access).unionByName(distinct_lines(edge)).withColumn("received", F.unix_micros("received_at"))
    offset = fx.offset_micros(F.coalesce("written_offset", "tz_offset"))
    leads = lines.join(manifest.select("file", "host", "tz_offset"), "file", "left").select(
        "host", F.lit(1).alias("line"), (F.col("clock") - offset - F.col("received")).alias("lead")
    )
    listed = manifest.select("host", F.lit(0).alias("line"), F.lit(None).cast("long").alias("lead"))
    return leads.unionByName(listed).groupBy("host").agg(
        F.sum("line").alias("lines"),
        F.count("lead").alias("dated"),
        F.count_if(F.col("lead") > 0).alias("early"),
        (F.max(F.when(F.col("lead") > 0, F.col("lead"))) / 1_000_000).alias("max_lead"),
    )
