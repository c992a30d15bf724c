"""Column expressions that read request fields out of raw log text.

Every field is extracted with a built-in ``regexp_extract`` so the work stays
inside the JVM and whole-stage code generation; a literal pattern is compiled
once per task, not once per line.  An unreadable field becomes NULL, never an
error: ``regexp_extract`` yields ``''`` on no match, so each extraction goes
through ``nullif`` and every conversion through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the origin web-server layout
#   <ip> [dd/Mon/yyyy:HH:mm:ss +hhmm] "<METHOD> /<url> <protocol>" <status> <bytes> <resp_time>
# Group 1 of each is the field.  They are also valid RE2, so the SQL used to
# test the queries can state them unchanged.
ACCESS_IP = r"^([0-9A-Fa-f]*[.:][0-9A-Fa-f.:]+) "
ACCESS_TIME = r'^[^"]*\[\d{2}/[A-Za-z]{3}/\d{4}:((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
ACCESS_URL = r'^[^"]*"[A-Z]+ (/[^ "]*)'
ACCESS_STATUS = r'^[^"]*"[^"]*"\D*(\d{3})(?: |\z)'
ACCESS_RESP_TIME = r'^[^"]*"[^"]*"\D*\d{3} (?:\d+|-) (\d+(?:\.\d+)?)'

# Patterns of the edge-cache key=value layout
#   ts=2025-03-08T09:15:02.481+08:00 pop=fra3 client=<ip> port=<n>
#   req="GET /<url> HTTP/2.0" status=<n> bytes=<n> rt=<seconds> cache=<...> ua="<agent>"
EDGE_IP = r" client=([^ ]*)"
EDGE_TIME = r"ts=\d{4}-\d{2}-\d{2}T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"
EDGE_URL = r'req="[A-Z]+ (/[^ "]*)'
EDGE_STATUS = r" status=(\d{3})(?:[^0-9]|\z)"
EDGE_RESP_TIME = r" rt=(\d+(?:\.\d+)?)"
EDGE_CACHE_WORD = r" cache=([^ ]*)"

# Date and clock, decimals of the second and UTC offset, from the same place in a line as its time of day.
ACCESS_INSTANT = r'^[^"]*\[(\d{2}/[A-Za-z]{3}/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?( [+-]\d{4})?'
EDGE_INSTANT = r"ts=(\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?([+-]\d{2}:\d{2}|Z)?"
ACCESS_STAMP_LAYOUT = "dd/MMM/yyyy:HH:mm:ss"
EDGE_STAMP_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss"


def strip_final_cr(value: Column) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    return F.regexp_replace(value, r"\r\z", "")


def extract(value: Column, pattern: str, group: int = 1) -> Column:
    """Text of ``group`` in the first match of ``pattern``; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(value, pattern, group), F.lit(""))


def url_path(value: Column, pattern: str) -> Column:
    """The request target without its leading '/'.

    The pattern captures the target *with* its slash, so the root path gives
    ``''`` and stays distinct from a line with no readable target (NULL).
    """
    return F.substring(extract(value, pattern), 2, 1 << 30)


def hour_of(time_of_day: Column) -> Column:
    """Hour of day, 0 to 23, from ``HH:mm:ss`` text; NULL stays NULL."""
    return F.substring(time_of_day, 1, 2).try_cast("int")


def second_of_day(time_of_day: Column) -> Column:
    """Index of an ``HH:mm:ss`` second within the day, 00:00:00 being 0."""
    return (
        F.substring(time_of_day, 1, 2).try_cast("int") * 3600
        + F.substring(time_of_day, 4, 2).try_cast("int") * 60
        + F.substring(time_of_day, 7, 2).try_cast("int")
    )


def dash_is_null(c: Column) -> Column:
    """NULL for the '-' placeholder a log writes for an unknown value."""
    return F.when(c == F.lit("-"), F.lit(None).cast("string")).otherwise(c)


def clock_micros(value: Column, pattern: str, layout: str) -> Column:
    """The written date and clock as microseconds, as if written in UTC; NULL for a date that does not exist."""
    clock = F.try_to_timestamp(F.concat(extract(value, pattern, 1), F.lit(" +0000")), F.lit(f"{layout} Z"))
    decimals = F.coalesce(F.concat(F.lit("0"), extract(value, pattern, 2)).try_cast("double"), F.lit(0.0))
    return F.unix_micros(clock) + F.round(decimals * 1_000_000).cast("long")


def offset_micros(offset: Column) -> Column:
    """Microseconds of a UTC offset written ``+hhmm``, ``+hh:mm`` or ``Z``."""
    minutes = F.substring(offset, 2, 2).try_cast("long") * 60 + F.substring(offset, -2, 2).try_cast("long")
    return F.when(offset == "Z", 0).otherwise(F.when(offset.startswith("-"), -minutes).otherwise(minutes) * 60_000_000)


def seconds_as_millis(text: Column) -> Column:
    """Milliseconds of a time written in seconds; the shift of the decimal point is exact."""
    return F.concat(text, F.lit("e3")).try_cast("double")
