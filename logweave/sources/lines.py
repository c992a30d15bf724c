"""Sources of raw log lines.

Two shapes of input are supported:

* **Line tables** as a log shipper lands them: ``(file, offset, received_at,
  value)``, one row per delivered line.  Shippers replay chunks, so a line
  (one ``file`` and ``offset``) can be delivered more than once; copies are
  identical rows.  :func:`distinct_lines` keeps one.
* **Log files** on any Hadoop-compatible file system, plain or compressed
  (``.gz``, ``.bz2`` ... are decoded by extension), read with
  :func:`read_log_files`.

:func:`select_files` applies file-path selection (a file, a folder prefix or a
glob) to a line table, so both shapes answer the same path arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEYS = ("file", "offset")
#: Files up to which their first row numbers are sent to every worker (about 100 bytes each).
MOST_SENT_FILES = 200_000


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_lines(df: DataFrame, keys: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """One row per line; repeated deliveries of a line collapse into one.

    Frames without the key columns (for example lines read straight from
    files, which are never replayed) are returned unchanged.  Call this on the
    narrowest projection that still carries the keys: the de-duplication is a
    shuffle on ``(file, offset)``, and its cost is the bytes it moves.
    """
    if all(k in df.columns for k in keys):
        # Copies of a line are identical rows, so de-duplicating on every
        # column equals de-duplicating on the keys, and it keeps to the
        # key-only hash aggregate (no per-row string buffers to sort).
        return df.distinct()
    return df


def _glob_regex(glob: str) -> str:
    """Anchored Java regex for a path glob: '*' is any run without '/', '?' one such character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch.isalnum() or ord(ch) > 127:
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "$"


def path_predicate(file: Column, path: str) -> Column:
    """Whether ``file`` is selected by ``path``.

    ``path`` is one file name, a folder given as a prefix ending in '/'
    (every file below it, at any depth), or a glob with '*' and '?' that do
    not cross '/'.  The literal part before the first wildcard is also given
    as a prefix test, which Parquet scans use to skip row groups.
    """
    if path.endswith("/"):
        return file.startswith(path)
    cut = min((i for i, ch in enumerate(path) if ch in "*?"), default=-1)
    if cut < 0:
        return file == F.lit(path)
    return file.startswith(path[:cut]) & file.rlike(_glob_regex(path))


def select_files(lines: DataFrame, path: str) -> DataFrame:
    """Lines of a line table whose ``file`` is selected by ``path``."""
    return lines.where(path_predicate(F.col("file"), path))


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the log files at ``path``, as ``(file, value)``.

    ``path`` is a file, a folder or a glob.  Folders are read at any depth,
    and compressed files are decoded by their extension.  Spark skips files
    whose names start with '_' or '.', as it does for every file source.
    """
    reader = spark.read
    if not any(ch in path for ch in "*?[{"):
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )


def log_lines(spark: SparkSession, folder: str, table: str, path: str | None = None) -> DataFrame:
    """Raw lines ``(file, offset, received_at, value)`` of one line table, optionally path-selected."""
    lines = load_table(spark, folder, table)
    return select_files(lines, path) if path else lines


def numbered_rows(table: DataFrame) -> tuple[DataFrame, int]:
    """``table`` with the ``row`` number, from 0, of each row in the order of its files' names, and the number of rows.

    The table must come straight from files.  Nothing is sorted or shuffled:
    only the files' row counts are gathered, one number each.
    """
    placed = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__index"))
    files = placed.groupBy("__file").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("__file", "rows", F.coalesce(before, F.lit(0)).alias("__start"))
    n_files, rows = starts.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    starts = starts.drop("rows")
    starts = F.broadcast(starts) if n_files <= MOST_SENT_FILES else starts
    return placed.join(starts, "__file").withColumn("row", F.col("__start") + F.col("__index")).drop("__file", "__index", "__start"), rows
