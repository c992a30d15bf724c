"""Column expressions: field extraction and report text."""

from logweave.functions.fields import (
    dash_is_null,
    extract,
    hour_of,
    second_of_day,
    strip_final_cr,
    url_path,
)

__all__ = [
    "dash_is_null",
    "extract",
    "hour_of",
    "second_of_day",
    "strip_final_cr",
    "url_path",
]
