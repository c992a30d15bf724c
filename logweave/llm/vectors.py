"""Find nearly equal vectors through short binary codes.

Iterative quantisation learns a rotation after which the signs of the rotated
vector keep as much of it as a binary code can, with balanced bits.  The codes
are cut into pieces, one hash table each (multi-index hashing): two codes that
differ in few bits agree in at least one piece.  Vectors that share a piece are
compared by their original numbers, so no link below the threshold is made; the
number of tables is set for ``RECALL`` of the pairs right at the threshold.
How often their signs agree is measured, since centring takes away what all
vectors have in common and so moves near ones apart.  A label with more vectors
gets longer pieces, so that table entries stay small whatever its share.

The rotations are fitted on at most ``FIT_ROWS`` vectors drawn by a hash of the
id; every vector is coded, looked up and compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from logweave.llm.blocks import Forest, paired_blocks
from logweave.llm.components import components
from logweave.llm.sample import draw
from logweave.plans.workspace import fresh_folder

FIT_ROWS = 20_000
RECALL = 0.98
#: Shorter pieces, and at last none at all, are used before there are more tables.
MOST_TABLES = 64
#: Vectors of one chunk of a block, and of one table entry on average.
BLOCK_ROWS, ENTRY_ROWS = 1_000, 256


def unit_rows(vectors: Iterable[bytes], dtype: str, size: int) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), dtype).reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_rotation(rows: np.ndarray, seed: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation whose signs lose least of the centred rows."""
    rng, centre = np.random.default_rng(seed), rows.mean(0)
    rows = rows - centre
    turn = np.linalg.qr(rng.standard_normal((rows.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(rows.T @ np.where(rows @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return centre, turn


def agreement(rows: np.ndarray, rotation: tuple[np.ndarray, np.ndarray], cosine: float) -> np.ndarray:
    """For each row, the share of its signs that a vector right at the threshold has too."""
    centre, turn = rotation
    own = rows - centre
    other = np.roll(own, 1, axis=0)
    square = np.maximum((own**2).sum(1, keepdims=True), 1e-12)
    other = other - (other * own).sum(1, keepdims=True) / square * own
    other *= np.sqrt(square / np.maximum((other**2).sum(1, keepdims=True), 1e-12))
    # Two vectors as far apart as the threshold allows, and equally far from the centre.
    near = np.clip(1 - (1 - cosine) / square, -1, 1)
    return ((own @ turn > 0) == ((near * own + np.sqrt(1 - near**2) * other) @ turn > 0)).mean(1)


def code_size(agree: np.ndarray, bits: int) -> tuple[int, int]:
    """Signs of a piece, ``bits`` at most, and tables in which pairs at the threshold meet once with probability ``RECALL``."""
    for size in range(bits, 0, -1):
        for tables in range(1, MOST_TABLES + 1):
            if ((1 - agree**size) ** tables).mean() <= 1 - RECALL:
                return size, tables
    return 0, 1


def pieces(rows: np.ndarray, rotations: list[tuple[np.ndarray, np.ndarray]], bits: int, tables: int) -> np.ndarray:
    """The code piece of each row (rows) for each table (columns)."""
    signs = np.concatenate([(rows - centre) @ turn > 0 for centre, turn in rotations], axis=1)[:, : bits * tables]
    return signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def link_vectors(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Per vector: ``id``, ``n_links`` and ``component``.

    Vectors are linked when their labels are equal and their cosine is at least
    ``cosine``; ``component`` is the smallest id reachable over links.  Vectors
    that are null, empty or zero, hold null or non-finite numbers, or have no
    label, are linked with nothing, and neither are vectors of different length.
    """
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "vectors")
    # Vectors travel in their own precision; cosines are taken in double precision.
    single = isinstance(vectors.schema[vector_column].dataType.elementType, FloatType)
    kind, dtype = ("float", "float32") if single else ("double", "float64")
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast(f"array<{kind}>").alias("v"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for label, v in zip(batch.column(1), batch.column(2), strict=True):
                x = v.values.to_numpy(zero_copy_only=False).astype(dtype) if v.is_valid and label.is_valid else np.zeros(0)
                found.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["id", "label", "vector"])

    named.mapInArrow(usable, "id long, label string, vector binary").write.parquet(f"{folder}/usable")
    usable_rows = spark.read.parquet(f"{folder}/usable")
    # Equal vectors are searched for once and count as often as they occur.
    usable_rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")).write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    # Written, so that Spark knows how small this table is before it joins it.
    bits = F.greatest(F.lit(1), F.ceil(F.log2(F.count("*") / ENTRY_ROWS))).cast("int")
    different.groupBy("label", F.octet_length("vector").alias("length")).agg(bits.alias("bits")).write.parquet(f"{folder}/labels")
    labels, parts = spark.read.parquet(f"{folder}/labels"), []
    for length, wanted in labels.groupBy("length").agg(F.sort_array(F.collect_set("bits"))).collect():
        own = different.where(F.octet_length("vector") == length).join(labels.where(F.col("length") == length).drop("length"), "label")
        parts.append(_links(own, dtype, length // np.dtype(dtype).itemsize, wanted, cosine))
    if not parts:
        return usable_rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_class = different.join(counts, "id", "left").join(groups, "id", "left").select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    return usable_rows.join(per_class, ["label", "vector"], "left").select("id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def _links(vectors: DataFrame, dtype: str, size: int, wanted: list[int], cosine: float) -> DataFrame:
    """For vectors of one length: ``id``, a ``root`` of its group and ``n`` linked vectors, partly for each block.

    ``wanted`` lists the values of the column ``bits``, the signs that a label's pieces should have.
    """
    sample = unit_rows(draw(vectors, FIT_ROWS).select("vector").toArrow()["vector"].to_pylist(), dtype, size)
    rotations = [fit_rotation(sample, 0)]
    agree = agreement(sample, rotations[0], cosine)
    sizes = {bits: code_size(agree, bits) for bits in wanted}
    rotations += [fit_rotation(sample, seed) for seed in range(1, max(-(-bits * tables // size) for bits, tables in sizes.values()))]

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bits, rows in batch.groupby("bits"):
                found = pieces(unit_rows(rows["vector"], dtype, size), rotations, *sizes[bits])
                yield rows.drop(columns="bits").assign(codes=list(found.astype(np.int32)))

    coded = vectors.select("id", "label", "weight", "vector", "bits").mapInPandas(code, "id long, label string, weight long, vector binary, codes array<int>")
    entries = coded.select("*", F.posexplode("codes").alias("entry", "value"))
    blocks = paired_blocks(entries, ["label", "entry", "value"], "id", F.lit(1), BLOCK_ROWS)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, entry, _, low, high = key
        ids, home = rows["id"].to_numpy(), rows["home"].to_numpy()
        units, codes, forest = unit_rows(rows["vector"], dtype, size), np.stack(rows["codes"].to_numpy()), Forest(len(rows))
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        if low != high:
            near &= home[:, None] != home[None, :]
        # A pair counts in the first table in which it meets.
        a, b = np.nonzero(near)
        new = ~(codes[a, :entry] == codes[b, :entry]).any(1)
        a, b = a[new], b[new]
        links = np.bincount(a, rows["weight"].to_numpy()[b], len(rows)).astype(np.int64)
        firsts = np.searchsorted(a, np.arange(len(rows) + 1))
        for i in np.flatnonzero(links):
            forest.link(i, b[firsts[i] : firsts[i + 1]])
        return pd.DataFrame({"id": ids, "root": ids[forest.label], "n": links})[links > 0]

    return blocks.groupBy("label", "entry", "value", "low", "high").applyInPandas(compare, "id long, root long, n long")
