"""Every query, ready to run over a folder of line tables.

Each function takes ``(spark, folder)``: ``folder`` holds ``access_lines``,
``edge_lines`` and ``log_files`` as Parquet.  Queries that write (tables,
reports, stores) write below a fresh folder inside the session's shared
checkpoint folder and return what they wrote or computed.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import arrival, edge, latency, limits, load, masking, merged, nearest, networks, status, weekly
from logweave.operators.hits import JOB_FIELDS, ip_hits, status_hits, url_hits, url_timings
from logweave.operators.parse import access_log, edge_log, extract_fields, parse_edge_log, timed_log
from logweave.plans import  legacy
from logweave.plans.workspace import fresh_folder, stored
from logweave.sources.lines import distinct_lines, load_table, select_files

ACCESS = "access_lines"
EDGE = "edge_lines"
MANIFEST = "log_files"

# Default file selection: every log below the shipper's root folder.
ALL_LOGS = "/logs/"

# Parameters the edge key=value extraction is run with.
EDGE_POP_CACHE_PATTERN = r" pop=([a-z0-9]+) .* cache=([A-Z]+)"
EDGE_POP_CACHE_COLUMNS = ("pop", "cache")


def _lines(spark: SparkSession, folder: str, table: str = ACCESS) -> DataFrame:
    return load_table(spark, folder, table)


def _job_log(spark: SparkSession, folder: str, job: str) -> DataFrame:
    fields = JOB_FIELDS[job]
    return access_log(_lines(spark, folder), columns=fields)


def _edge_job_log(spark: SparkSession, folder: str, job: str) -> DataFrame:
    fields = JOB_FIELDS[job]
    return edge_log(_lines(spark, folder, EDGE), columns=fields)


def _timed(spark: SparkSession, folder: str, fields: tuple[str, ...], require: tuple[str, ...]) -> DataFrame:
    return timed_log(_lines(spark, folder), load_table(spark, folder, MANIFEST), fields, require)


# -- sources and parsing ---------------------------------------------------


def read_logs_query(spark: SparkSession, folder: str, path: str = ALL_LOGS) -> DataFrame:
    """Raw lines ``(file, offset, value)`` of the files selected by ``path``, each line once."""
    both = _lines(spark, folder, ACCESS).unionByName(_lines(spark, folder, EDGE))
    return distinct_lines(select_files(both, path).select("file", "offset", "value"))


def extract_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    """Point of presence and cache outcome of every edge line that shows both."""
    return extract_fields(_lines(spark, folder, EDGE), EDGE_POP_CACHE_PATTERN, EDGE_POP_CACHE_COLUMNS)


def status_hits_query(spark: SparkSession, folder: str) -> DataFrame:
    return status_hits(_job_log(spark, folder, "status"))


def ip_hits_query(spark: SparkSession, folder: str) -> DataFrame:
    return ip_hits(_job_log(spark, folder, "client"))


def url_hits_query(spark: SparkSession, folder: str) -> DataFrame:
    return url_hits(_job_log(spark, folder, "url"))


def url_timings_query(spark: SparkSession, folder: str) -> DataFrame:
    return url_timings(_job_log(spark, folder, "latency"))


# -- status ----------------------------------------------------------------


def status_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_hour_counts(status_hits_query(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_counts(status_hits_query(spark, folder))


def status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_pivot(status_hits_query(spark, folder))


def status_totals(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_totals(status_hits_query(spark, folder))


def status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_hourly(status_hits_query(spark, folder))


def with_totals_status_hour(spark: SparkSession, folder: str) -> DataFrame:
    return status.with_totals_status_hour(status_hits_query(spark, folder))


# -- clients ---------------------------------------------------------------


def _ip_hits_any_copy(spark: SparkSession, folder: str) -> DataFrame:
    # Distinct sets do not change when a line is delivered twice, so the
    # line de-duplication (a full shuffle) is skipped here.
    parsed = access_log(_lines(spark, folder).drop("file", "offset"), columns=JOB_FIELDS["client"])
    return ip_hits(parsed)


def rate_limit_trial(spark: SparkSession, folder: str, limit: int = 10, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Clients that a rate limit would have refused, how often and since when."""
    return limits.rate_limit_trial(_timed(spark, folder, ("ip",), ("ip",)), limit, window)


def busiest_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Networks that send at least a hundredth of all requests, each without its busy parts."""
    return networks.busiest_networks(access_log(_lines(spark, folder), ("ip",), ("ip",)))


def weekly_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per week, and how many came back from the week before, from one stored summary per date."""
    return weekly.weekly_clients(stored(weekly.daily_clients(status.dated_hits(_lines(spark, folder), ("ip", "hour"))), "daily_clients"))


def requests_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests each server works on at the same time, second by second."""
    hosts = load_table(spark, folder, MANIFEST).select("file", "host")
    return load.requests_in_flight(_timed(spark, folder, ("millis",), ("millis",)).join(hosts, "file", "left"))


def traffic_vs_usual(spark: SparkSession, folder: str) -> DataFrame:
    return status.traffic_vs_usual(_lines(spark, folder))


# -- URLs ------------------------------------------------------------------


def url_hour_avg(spark: SparkSession, folder: str) -> DataFrame:
    return latency.url_hour_avg(url_timings_query(spark, folder))


def url_avg(spark: SparkSession, folder: str) -> DataFrame:
    return latency.url_avg(url_timings_query(spark, folder))


def url_hourly_avg(spark: SparkSession, folder: str) -> DataFrame:
    return latency.url_hourly_avg(url_timings_query(spark, folder))


def with_totals_url_hour_avg(spark: SparkSession, folder: str) -> DataFrame:
    return latency.with_totals_url_hour_avg(url_timings_query(spark, folder))


def url_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and percentiles of the response time in milliseconds per URL, at the origin and at the edge."""
    fields = (*JOB_FIELDS["latency"], "millis")
    logs = {"origin": access_log(_lines(spark, folder), fields, fields), "edge": edge_log(_lines(spark, folder, EDGE), fields, fields)}
    origin, edges = (log.select("url", F.lit(source).alias("source"), "millis") for source, log in logs.items())
    return latency.latency_percentiles(origin.unionByName(edges))


# Instant of the release whose effect on response times is judged.
RELEASE = dt.datetime(2025, 3, 20, 0, 0, 0, tzinfo=dt.timezone.utc)


def slower_urls(spark: SparkSession, folder: str, release: dt.datetime = RELEASE) -> DataFrame:
    """Response times per URL before and after a release, and how often the later ones are longer."""
    timings = _timed(spark, folder, ("url", "hour", "millis"), ("url", "hour", "millis"))
    return latency.slower_urls(timings.withColumn("new", F.col("at") >= F.unix_micros(F.lit(release))))


# -- reports ---------------------------------------------------------------


def chronological_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all origin servers as one log in order of time."""
    return merged.chronological_log(_lines(spark, folder), load_table(spark, folder, MANIFEST), fresh_folder(spark, "merged_log"))


def masked_log_job(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """All lines with pseudonyms for client addresses; without a ``secret``, a new one that nobody knows is drawn."""
    out = fresh_folder(spark, "masked_logs")
    return masking.masked_logs(_lines(spark, folder), _lines(spark, folder, EDGE), secret or secrets.token_hex(32), out)


def legacy_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return legacy.legacy_latency_report(_lines(spark, folder))


def legacy_latency_failures(spark: SparkSession, folder: str) -> DataFrame:
    return legacy.legacy_latency_failures(_lines(spark, folder))


# -- ingest checks ---------------------------------------------------------


def file_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin log file: how long after their written time its lines arrived."""
    return arrival.file_arrival_delays(arrival.line_delays(_lines(spark, folder)))


def host_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: how many lines arrived before the time written in them, and by how much."""
    return arrival.host_clock_skew(
        _lines(spark, folder), _lines(spark, folder, EDGE), load_table(spark, folder, MANIFEST)
    )


# -- edge and both sources -------------------------------------------------


def edge_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_hourly(status_hits(_edge_job_log(spark, folder, "status")))


def edge_url_avg(spark: SparkSession, folder: str) -> DataFrame:
    return latency.url_stats(url_timings(_edge_job_log(spark, folder, "latency")))


def cache_miss_origin_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each cache miss beside the origin request behind it."""
    edges = timed_log(_lines(spark, folder, EDGE), load_table(spark, folder, MANIFEST), ("url", "millis", "cache"), ("url", "cache"), parse_edge_log)
    return nearest.cache_miss_origin_times(edges.where("cache = 'MISS'"), _timed(spark, folder, ("url", "millis"), ("url", "millis")))


def cache_outcome_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Edge lines per cache outcome and hour of day, with the hour's hit ratio."""
    return edge.cache_outcome_hourly(edge.edge_cache_rows(_lines(spark, folder, EDGE)))


# -- incremental stores ----------------------------------------------------

# Cutoff of the closed-files count: files rotated by this instant are counted.
CLOSED_FILES_CUTOFF = dt.datetime(2025, 3, 20, 0, 0, 0, tzinfo=dt.timezone.utc)
