"""Reproducible samples of bounded size, to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(rows: DataFrame, number: int) -> DataFrame:
    """The ``number`` rows whose ids have the lowest hashes.

    A limit on the hash, worked out from the number of rows, first leaves hardly
    more than these, so that tasks have little to sort and to send on.
    """
    share = (number + 6 * number**0.5) / max(1, rows.count())
    low = rows.where(F.xxhash64("id") < int(share * 2.0**64) - 2**63) if share < 1 else rows
    return low.orderBy(F.xxhash64("id"), "id").limit(number)
