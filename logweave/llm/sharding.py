"""Deal the rows of a table into shards in a random order that anyone can work out.

Rows are numbered by the path of their file and their place in it.  A keyed
permutation of these numbers gives each row its position in the shuffled
table, and the position gives shard and slot.  So a row's place follows from
its number alone, and its number from its place; nothing is sorted, and the
rows are read once, whatever their contents.

The permutation is a Feistel network over pairs (left, right) that count up to
just above the number of rows.  The few results that fall outside are permuted
again until they fall inside, which keeps the mapping one to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import mix
from logweave.sources.lines import numbered_rows

ROUNDS = 6


def _sides(rows: int) -> tuple[int, int]:
    left = max(1, isqrt(rows))
    return left, -(-rows // left)


def _shift(half: np.ndarray, seed: int, step: int, limit: int) -> np.ndarray:
    """What one half adds to the other: a keyed hash below ``limit``."""
    key = np.uint64((seed * ROUNDS + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(half.astype(np.uint64) ^ key) % np.uint64(limit)).astype(np.int64)


def _permuted_once(numbers: np.ndarray, rows: int, seed: int, back: bool) -> np.ndarray:
    sides = _sides(rows)
    halves = [numbers // sides[1], numbers % sides[1]]
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        turn, other = step % 2, 1 - step % 2
        shift = _shift(halves[other], seed, step, sides[turn])
        halves[turn] = (halves[turn] + (-shift if back else shift)) % sides[turn]
    return halves[0] * sides[1] + halves[1]


def permuted(numbers: np.ndarray, rows: int, seed: int, back: bool = False) -> np.ndarray:
    """The position of each row number below ``rows``; with ``back``, the row number at each position."""
    out = _permuted_once(np.asarray(numbers, np.int64), rows, seed, back)
    while len(outside := np.flatnonzero(out >= rows)):
        out[outside] = _permuted_once(out[outside], rows, seed, back)
    return out


def deal(table: DataFrame, shards: int = 40, seed: int = 7) -> DataFrame:
    """``table`` with each row's ``row`` number, ``shard`` and ``slot``.

    The table must come straight from files.  Shards differ by one row at most,
    and slots count from 0 without gaps.
    Equal files give an equal result, however Spark splits them.  Null,
    repeated and very long values make no difference, as only a row's number
    counts; an empty table gives an empty one.  Columns that already have one
    of the three names are replaced.
    """
    rows_of, rows = numbered_rows(table)

    @F.pandas_udf("long")
    def position(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in numbers:
            yield pd.Series(permuted(batch.to_numpy(), rows, seed))

    dealt = rows_of.withColumn("__position", position("row"))
    return dealt.withColumns({"shard": (F.col("__position") % shards).cast("int"), "slot": F.expr(f"__position div {shards}")}).drop("__position")


def write_shards(table: DataFrame, path: str, shards: int = 40, seed: int = 7) -> None:
    """Write ``table`` as one Parquet folder per shard, rows in slot order."""
    dealt = deal(table, shards, seed).drop("row")
    dealt.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
