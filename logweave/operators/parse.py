"""Parsing raw lines into the typed request table.

The typed table ("log") is ``(ip, time_of_day, hour, url, status,
resp_time)``, every column nullable, one row per line; line-table inputs keep
``file`` and ``offset`` in front.  A field that cannot be read is NULL and the
rest of the line is still used, so each report job decides for itself which
lines it can count (a line without a response time still counts as a
request).

Scale notes.  Parsing runs in the scan's stage, before the line
de-duplication, so the shuffle that removes replayed lines carries a few
typed columns instead of the raw text; only the fields a query asks for are
built.  Because copies of a line are identical, a job's not-NULL filter can
run before that shuffle too, on the computed fields (see ``_typed_rows``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import fields as fx
from logweave.sources.lines import LINE_KEYS, distinct_lines

LOG_FIELDS = ("ip", "time_of_day", "hour", "url", "status", "resp_time")
# Read on request only: the written clock in microseconds, the UTC offset written behind it, and the
# response time in milliseconds, whichever unit the line writes it in.
TIMING_FIELDS = ("clock", "written_offset", "millis")


def extract_fields(lines: DataFrame, pattern: str, columns: Sequence[str]) -> DataFrame:
    """Lines in which ``pattern`` is found, with its capture groups as text columns.

    Each named column holds what its group captured in the leftmost match, or
    ``''`` when the group took no part.  Line-table keys are kept in front and
    replayed lines are kept once.
    """
    keys = [k for k in LINE_KEYS if k in lines.columns]
    picked = lines.where(F.col("value").rlike(pattern)).select(
        *keys,
        *[F.regexp_extract("value", pattern, i + 1).alias(name) for i, name in enumerate(columns)],
    )
    return distinct_lines(picked)


def _typed_rows(lines: DataFrame, keep: Sequence[str], exprs: dict, fields: Sequence[str]) -> DataFrame:
    """Line keys, ``keep`` columns and the requested typed fields, each computed once.

    The fields come out of a one-element ``inline`` generator.  Catalyst may
    not move a filter on a generator's output below it, so a later not-NULL
    test reads the computed values instead of repeating every regular
    expression inside the filter (measured: 2.5x less CPU for the parse).
    """
    unknown = [f for f in fields if f not in exprs]
    if unknown:
        raise ValueError(f"unknown fields {unknown}; choose from {tuple(exprs)}")
    carried = [F.col(k) for k in LINE_KEYS if k in lines.columns] + [F.col(k) for k in keep]
    ordered = [f for f in exprs if f in fields]
    parsed = F.struct(*[exprs[f]().alias(f) for f in ordered])
    return lines.select(*carried, F.inline(F.array(parsed)))


def _access_exprs(v) -> dict:
    def time_of_day():
        return fx.extract(v, fx.ACCESS_TIME)

    def millis():
        text = fx.extract(v, fx.ACCESS_RESP_TIME)
        return F.when(text.contains("."), fx.seconds_as_millis(text)).otherwise(text.try_cast("double"))

    return {
        "ip": lambda: fx.extract(v, fx.ACCESS_IP),
        "time_of_day": time_of_day,
        "hour": lambda: fx.hour_of(time_of_day()),
        "url": lambda: fx.url_path(v, fx.ACCESS_URL),
        "status": lambda: fx.extract(v, fx.ACCESS_STATUS).try_cast("int"),
        "resp_time": lambda: fx.extract(v, fx.ACCESS_RESP_TIME).try_cast("double"),
        "clock": lambda: fx.clock_micros(v, fx.ACCESS_INSTANT, fx.ACCESS_STAMP_LAYOUT),
        "written_offset": lambda: F.trim(fx.extract(v, fx.ACCESS_INSTANT, 3)),
        "millis": millis,
    }


def _edge_exprs(v) -> dict:
    def time_of_day():
        return fx.extract(v, fx.EDGE_TIME)

    return {
        "ip": lambda: fx.dash_is_null(fx.extract(v, fx.EDGE_IP)),
        "time_of_day": time_of_day,
        "hour": lambda: fx.hour_of(time_of_day()),
        "url": lambda: fx.url_path(v, fx.EDGE_URL),
        "status": lambda: fx.extract(v, fx.EDGE_STATUS).try_cast("int"),
        "resp_time": lambda: fx.extract(v, fx.EDGE_RESP_TIME).try_cast("double"),
        "clock": lambda: fx.clock_micros(v, fx.EDGE_INSTANT, fx.EDGE_STAMP_LAYOUT),
        "written_offset": lambda: fx.extract(v, fx.EDGE_INSTANT, 3),
        "millis": lambda: fx.seconds_as_millis(fx.extract(v, fx.EDGE_RESP_TIME)),
        "cache": lambda: fx.extract(v, fx.EDGE_CACHE_WORD),
    }


def parse_access_log(
    lines: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Typed fields of origin web-server lines, one output row per input row.

    Layout: ``<ip> [dd/Mon/yyyy:HH:mm:ss +hhmm] "<METHOD> /<url> <protocol>"
    <status> <bytes> <resp_time>``, optionally with ``- -`` after the address.
    One final carriage return is ignored.  Time of day is the wall clock as
    written (the last valid stamp before the request), never shifted by its
    UTC offset.  Status must be exactly three digits; the response time keeps
    its decimals, in whatever unit the line uses.  Columns named in ``keep``
    are carried after the line keys; ``fields`` limits which fields are built.
    """
    v = fx.strip_final_cr(F.col("value"))
    return _typed_rows(lines, keep, _access_exprs(v), fields)


def parse_edge_log(
    lines: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Typed fields of edge-cache ``key=value`` lines, one output row per input row.

    ``time_of_day`` is the ``HH:mm:ss`` written in ``ts=``, local or UTC as the
    stamp says; ``'-'`` stands for an unknown client or response time; the
    response time is in seconds, as this layout writes it.
    """
    v = fx.strip_final_cr(F.col("value"))
    return _typed_rows(lines, keep, _edge_exprs(v), fields)


def _log(parsed: DataFrame, require: Iterable[str] | None) -> DataFrame:
    need = list(require or ())
    if need:
        parsed = parsed.dropna(how="any", subset=need)
    return distinct_lines(parsed)


def access_log(
    lines: DataFrame,
    require: Iterable[str] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """The typed request table of origin lines, one row per distinct line.

    ``require`` keeps only lines whose listed fields are all readable and
    ``columns`` narrows the result; both are applied before replayed lines
    are removed, so that shuffle moves as little as possible.
    """
    fields = LOG_FIELDS if columns is None else tuple(columns)
    return _log(parse_access_log(lines, fields=fields), require)


def edge_log(
    lines: DataFrame,
    require: Iterable[str] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """The typed request table of edge-cache lines, one row per distinct line."""
    fields = LOG_FIELDS if columns is None else tuple(columns)
    return _log(parse_edge_log(lines, fields=fields), require)


def timed_log(
    lines: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str],
    require: Iterable[str] = (),
    parse: Callable[..., DataFrame] = parse_access_log,
) -> DataFrame:
    """``fields`` of every distinct line that has a written instant ``at``, in microseconds since 1970 UTC.

    A clock written without a UTC offset is read with the one that ``manifest``
    gives for its file.  ``require`` works as in ``access_log``.
    """
    parsed = parse(lines, fields=("clock", "written_offset", *fields))
    offset = fx.offset_micros(F.coalesce("written_offset", "tz_offset"))
    timed = parsed.join(manifest.select("file", "tz_offset"), "file", "left").select(
        *LINE_KEYS, (F.col("clock") - offset).alias("at"), *fields
    )
    return distinct_lines(timed.dropna(subset=["at", *require]))


def drop_unreadable(log: DataFrame) -> DataFrame:
    """Rows with at least one readable field; lines with all six NULL are junk."""
    return log.dropna(how="all", subset=list(LOG_FIELDS))
