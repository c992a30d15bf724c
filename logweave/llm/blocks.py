"""Compare the rows of groups of any size in tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, group: list[str], row_id: str, weight: Column, most: int) -> DataFrame:
    """Split large groups so that every two rows of a group still meet.

    A group whose weights add up to more than ``most`` is dealt into chunks of
    about that weight, and each pair of chunks becomes one block.  Adds ``low``
    and ``high``, the block's two chunks, and ``home``, the row's own chunk.
    In a block of two chunks only rows of different chunks need comparing.
    """
    parts = rows.groupBy(*group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("parts"))
    rows = rows.join(parts, group).withColumn("home", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumns({"low": F.least("home", "other"), "high": F.greatest("home", "other")}).drop("other", "parts")


class Forest:
    """Groups of linked rows within one block."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, row: int, others: np.ndarray) -> None:
        """Put ``row`` and ``others`` into one group."""
        found = np.unique(np.append(self.label[others], self.label[row]))
        if len(found) > 1:
            self.label[np.isin(self.label, found)] = found[0]
