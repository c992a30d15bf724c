"""Input rows of the four report jobs.

Each job skips, on its own, the lines that lack a field it needs: a line with
no response time still counts as a request for the status, client and URL
jobs.  So the not-NULL test is per job and never over the whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Fields each report job needs, in the order its input rows carry them.
JOB_FIELDS = {
    "status": ("hour", "status"),
    "client": ("ip", "hour"),
    "url": ("url", "time_of_day"),
    "latency": ("url", "hour", "resp_time"),
}


def job_rows(log: DataFrame, job: str) -> DataFrame:
    """Rows of ``log`` that ``job`` can count, narrowed to the fields it needs."""
    cols = list(JOB_FIELDS[job])
    return log.select(*cols).dropna(how="any", subset=cols)


def status_hits(log: DataFrame) -> DataFrame:
    """``(hour, status)`` of every line that has both."""
    return job_rows(log, "status")


def ip_hits(log: DataFrame) -> DataFrame:
    """``(ip, hour)`` of every line that has both."""
    return job_rows(log, "client")


def url_hits(log: DataFrame) -> DataFrame:
    """``(url, time_of_day)`` of every line that has both."""
    return job_rows(log, "url")


def url_timings(log: DataFrame) -> DataFrame:
    """``(url, hour, resp_time)`` of every line that has all three, whatever its status."""
    return job_rows(log, "latency")
