"""Sources of raw log lines: shipped line tables and log files."""

from logweave.sources.lines import (
    LINE_KEYS,
    distinct_lines,
    load_table,
    log_lines,
    path_predicate,
    read_log_files,
    select_files,
)

__all__ = [
    "LINE_KEYS",
    "distinct_lines",
    "load_table",
    "log_lines",
    "path_predicate",
    "read_log_files",
    "select_files",
]
