"""Sorted hash arrays that Spark counts and workers memory-map.

Corpus-wide counts are needed at every word of every text.  Shuffling the texts
to the counts would move them once more for each use, so the counts go to the
texts: map tasks sort and combine what they see, one shuffle deals it out by
the keys' leading bits, and each group writes its keys as plain sorted arrays
to a new folder below the shared checkpoint folder.  A later scan maps these
files and searches them; nothing passes through the driver.

The number of files follows the amount of text, so that each stays at a few
megabytes whatever the size of the corpus.  A repeated task writes the same
file again, whole, under its final name.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.plans.workspace import fresh_folder

PACKED = "bucket int, keys binary, extra binary"
#: Text behind each file, so that a file's keys fit easily into one task.
TEXT_BYTES_PER_FILE = 16 << 20
FEWEST_BITS = 6
#: Stands for no document: the smallest id of two different ones is never the largest number.
NOWHERE = np.iinfo(np.int64).max
#: Arrays that a worker keeps mapped, half of what Linux allows a process. Each slice of texts visits every file of
#: several lookups in turn, so with more files than this all of them would be opened again for each slice.
MOST_MAPPED = 1 << 15
#: Keys that a map task combines before it sends them on.
MOST_KEYS = 1 << 20


def bucket_bits(texts: DataFrame, column: str) -> int:
    """Leading key bits that choose the file, for the amount of text in ``column``."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(FEWEST_BITS, int(total // TEXT_BYTES_PER_FILE).bit_length())


def bounds_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins in ascending keys, with a closing total."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on; ascending numbers then compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def unpacked(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The numbers of all rows of a column made by ``pack``."""
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel() if parts else np.zeros(0, dtype)


def pack(keys: np.ndarray, extra: np.ndarray, bits: int, placed_by: np.ndarray | None = None) -> pa.RecordBatch:
    """Keys and what belongs to them as one row per bucket; the keys, or ``placed_by``, ascend by bucket."""
    at = bounds_of(keys if placed_by is None else placed_by, bits)
    used = np.flatnonzero(np.diff(at))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used.astype(np.int32)),
            pa.array([planes(keys[at[b] : at[b + 1]]) for b in used], pa.binary()),
            pa.array([planes(extra[at[b] : at[b + 1]]) for b in used], pa.binary()),
        ],
        names=["bucket", "keys", "extra"],
    )


def joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The numbers of all rows of a binary column, one after the other."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write each array to its own file, visible only once it is whole."""
    system, path = arrow_fs.FileSystem.from_uri(folder)
    for kind, array in arrays.items():
        part = f"{path}/_{uuid.uuid4().hex}"
        with system.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(array).view(np.uint8).data)
        system.move(part, f"{path}/{name}.{kind}")


def new_folder(frame: DataFrame, name: str) -> str:
    """The address of a new folder that driver and executors share."""
    folder = fresh_folder(frame.sparkSession, name)
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    system, path = arrow_fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    return folder


def build(
    packed: DataFrame,
    folder: str,
    extra_type: str,
    combine: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> int:
    """Write ``packed`` rows as sorted files; ``combine`` folds equal keys. Returns the number of keys."""

    def write(table: pa.Table) -> pa.Table:
        keys, extra = unpacked(table["keys"], np.uint64), unpacked(table["extra"], extra_type)
        order = np.argsort(keys, kind="stable")
        keys, extra = combine(keys[order], extra[order])
        write_arrays(folder, str(table["bucket"][0].as_py()), {"keys": keys, "extra": extra})
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    return packed.groupBy("bucket").applyInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


@lru_cache(maxsize=MOST_MAPPED)
def mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A written array, memory-mapped; a folder that is not a mounted path is copied to the worker first."""
    system, path = arrow_fs.FileSystem.from_uri(f"{folder}/{name}")
    info = system.get_file_info(path)
    if info.type == arrow_fs.FileType.NotFound or not info.size:
        return np.zeros(0, dtype)
    if not isinstance(system, arrow_fs.LocalFileSystem):
        local = tempfile.NamedTemporaryFile(prefix="lookup-", delete=False)
        with system.open_input_stream(path) as source, local:
            while chunk := source.read(1 << 22):
                local.write(chunk)
        array = np.asarray(np.memmap(local.name, dtype, "r"))
        os.unlink(local.name)
        return array
    return np.asarray(np.memmap(path, dtype, "r"))


def find(folder: str, keys: np.ndarray, bits: int, extra_type: str, missing, place_bits: int = 0) -> np.ndarray:
    """What is stored for each key, ``missing`` where nothing is.

    With ``place_bits``, where it is stored: the file's number, then the place in the file.
    """
    order = np.argsort(keys)
    ascending = keys[order]
    found = np.full(len(keys), missing, extra_type)
    at = bounds_of(ascending, bits)
    for b in np.flatnonzero(np.diff(at)):
        stored = mapped(folder, f"{b}.keys", "uint64")
        if len(stored):
            asked = ascending[at[b] : at[b + 1]]
            place = np.minimum(np.searchsorted(stored, asked), len(stored) - 1)
            hit = stored[place] == asked
            stored_extra = place + (int(b) << place_bits) if place_bits else mapped(folder, f"{b}.extra", extra_type)[place]
            found[at[b] : at[b + 1]][hit] = stored_extra[hit]
    out = np.empty_like(found)
    out[order] = found
    return out


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys with the sums of their counts; equal keys stand together."""
    if not len(keys):
        return keys, counts
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts, dtype=counts.dtype)


def twice_at_most(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys with the two smallest document ids of each."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[new], docs[new]
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep], docs[keep]


def first_of_repeated(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of two documents or more, each with its smallest document id; keys come in ascending order."""
    if not len(keys):
        return keys, docs
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    low, high = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
    again = high > low
    return keys[starts][again], low[again]


def repeated_keys(
    docs: DataFrame, id_column: str, text_column: str, keys_of: Callable, bits: int, name: str
) -> str:
    """Folder of the keys that occur in two documents or more, each with the smallest id.

    ``keys_of(texts)`` gives the keys of a slice of texts and the index of each
    text's first key.  Rows without an id are left out.
    """
    folder = new_folder(docs, name)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined = lambda parts: pack(*twice_at_most(*(np.concatenate(x) for x in zip(*parts, strict=True))), bits)
        for ids, slices in id_slices(batches):
            parts, held = [], 0
            for texts in slices:
                keys, firsts = keys_of(texts)
                parts.append((keys, np.repeat(ids[texts.first : texts.first + len(texts)], np.diff(firsts))))
                held += len(keys)
                if held >= MOST_KEYS:
                    yield combined(parts)
                    parts, held = [], 0
            if parts:
                yield combined(parts)

    known = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    build(known.mapInArrow(emit, PACKED), folder, "int64", first_of_repeated)
    return folder


def id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Iterator]]:
    """For each batch of (id, text): the ids, and its slices of texts."""
    from logweave.llm.words import text_slices

    for batch in batches:
        yield batch.column(0).to_numpy(zero_copy_only=False), text_slices(batch.column(1))
