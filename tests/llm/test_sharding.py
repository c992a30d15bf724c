"""Shards of equal size in a shuffle that can be worked out and undone."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from logweave.llm.sharding import deal, permuted, write_shards

SCHEMA = "doc_id long, text string, row string, shard string"


@pytest.mark.parametrize("rows", [1, 2, 3, 40, 997, 99_991, (1 << 40) + 7])
def test_permutation_can_be_undone(rows):
    numbers = np.arange(min(rows, 50_000))
    places = permuted(numbers, rows, seed=3)
    assert len(set(places.tolist())) == len(numbers) and places.max() < rows
    assert (permuted(places, rows, seed=3, back=True) == numbers).all()


def test_permutation_looks_random():
    places = permuted(np.arange(100_000), 100_000, seed=3)
    assert abs(np.corrcoef(np.arange(100_000), places)[0, 1]) < 0.02
    assert abs(np.corrcoef(places[1:], places[:-1])[0, 1]) < 0.02
    assert (places != permuted(np.arange(100_000), 100_000, seed=4)).mean() > 0.99


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    rows = [(None if i % 3 == 0 else i % 50, (None, "", "same", "long " * 20_000)[i % 4], "odd", "odd") for i in range(701)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(path)
    return path


def test_shards_are_even_and_slots_have_no_gaps(spark, files):
    slots = defaultdict(list)
    found = deal(spark.read.parquet(files), shards=9).select("row", "shard", "slot").collect()
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(slots) == 9 and {len(s) for s in slots.values()} == {77, 78}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Shard and slot follow from the row number alone.
    places = permuted(np.array([r.row for r in found]), 701, seed=7)
    assert [(r.shard, r.slot) for r in found] == [(p % 9, p // 9) for p in places.tolist()]


def test_result_does_not_depend_on_how_files_are_split(spark, files):
    def places():
        return sorted(deal(spark.read.parquet(files)).selectExpr("row", "shard", "slot", "hash(doc_id, text)").collect())

    before = places()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert places() == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_written_shards_hold_every_row_once(spark, files, tmp_path):
    write_shards(spark.read.parquet(files), str(tmp_path / "out"), shards=4)
    back, docs = spark.read.parquet(str(tmp_path / "out")), spark.read.parquet(files)
    assert back.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() and back.count() == 701
    slots = [r.slot for r in spark.read.parquet(str(tmp_path / "out" / "shard=2")).collect()]
    assert slots == list(range(len(slots)))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    assert deal(spark.read.parquet(str(tmp_path / "none"))).isEmpty()
