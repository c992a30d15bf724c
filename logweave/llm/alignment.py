"""Line up two tokenizers' tokens in every document and count which tokens correspond.

Both tokenizers spell the same bytes, so tokens can be cut into the smallest
groups whose ends fall together; tokens of one group are linked.  Neither
tokenizer joins a space to what stands before it.  A text can therefore be cut
before its spaces, and each different piece is encoded and aligned only once
for the many documents in a task's hands.

Linked pairs are counted by documents over the whole corpus.  The different
pairs get a minimal perfect hash, so counts are dense vectors without keys,
which are summed in a tree.  A hash says nothing about pairs that it was not
built from, so the keys are stored as well and compared.  A second pass aligns
the documents again and looks the counts up.  Vocabularies bound the number of
pairs, and with it all tables, whatever the size of the corpus.

Encoding costs far more than aligning, so it is done once and its tokens are
kept in the shared folder for both passes.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import lookup
from logweave.llm.words import mix
from logweave.plans.workspace import stored

BYTE_TOKENS, PIECE_TOKENS = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text whose pieces are aligned together, and pieces that are encoded as one text.
BLOCK_BYTES = 8 << 20
PIECES_AT_ONCE = 2000
#: Most buckets of pairs: two vocabularies of 50,000 and 32,000 tokens then have under a million pairs in each.
MOST_BITS = 11
#: Most tasks that go through the encoded blocks.
MOST_TASKS = 100_000
#: Count vectors that are summed at once.
FAN = 16
#: Document and pair combinations that are compared at once.
COMBINATIONS = 1 << 22
TALLIES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
NODES = "bucket int, node int, keys binary, extra binary"

#: Not before a last space: the piece tokenizer has no tokens for an empty text.
CUT = re.compile(r"(?<=\S)(?= (?!\Z))")
LONG_GAP = re.compile(r"\s ")


def pieces_of(text: str | None) -> list[str]:
    """Pieces of a space and ``text``, each without the space that it starts with."""
    if not text:
        return []
    if " " in (text[0], text[-1]) or LONG_GAP.search(text):
        return [piece[1:] for piece in CUT.split(" " + text)]
    return text.split(" ")


class TokenPair:
    """A byte-level tokenizer (a) and a piece tokenizer with byte fallback (b), with the bytes of their tokens."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core.
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(str(Path(folder, BYTE_TOKENS)))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(Path(folder, PIECE_TOKENS)))
        # Byte-level tokens show printable bytes as themselves and the others as the characters from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        names = (self.a.id_to_token(i) for i in range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(byte_of[c] for c in name) for name in names]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))

    def encode(self, groups: list[list[str]]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Both tokenizers' ids of each group of pieces, and for every piece whether both spell its bytes."""
        ids_a, ids_b, spelled = [], [], []
        for group in groups:
            text = " " + " ".join(group)
            (a,), b = self.a.encode_batch_fast([text], add_special_tokens=False), self.b.encode(text[1:])
            a, data = a.ids, text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b)):
                found = [np.array(a, np.int64)], [np.array(b, np.int64)], [True] * len(group)
            elif len(group) > 1:
                found = self.encode([[piece] for piece in group])
            else:
                found = [], [], [False]
            for out, more in zip((ids_a, ids_b, spelled), found):
                out.extend(more)
        return ids_a, ids_b, spelled


@lru_cache(maxsize=2)
def token_pair(folder: str) -> TokenPair:
    """The tokenizers of a folder, read once by each worker."""
    return TokenPair(folder)


class Numbers(dict):
    """Numbers different keys from 0 on as they are asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _ends(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _ends_by_column(table: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((1, table.shape[1]), np.int64), np.cumsum(table, axis=0)])


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` whole numbers from each start on."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def encoded(pieces: list[str], tokens: TokenPair) -> tuple[np.ndarray, ...]:
    """Where each piece's row is, and all rows' bytes (0 where they cannot be spelled) and tokens."""
    # A piece that ends in white space can only end a text, and would grow together with the next one.
    open_end = np.fromiter((p[-1:].isspace() for p in pieces), bool, len(pieces))
    closed = np.flatnonzero(~open_end)
    order = np.concatenate([closed, np.flatnonzero(open_end)])
    row = np.empty(len(pieces), np.int64)
    row[order] = np.arange(len(pieces))
    groups = [[pieces[i] for i in closed[k : k + PIECES_AT_ONCE]] for k in range(0, len(closed), PIECES_AT_ONCE)]
    ids_a, ids_b, spelled = tokens.encode(groups + [[pieces[i]] for i in order[len(closed) :]])
    size = np.fromiter((len(pieces[i].encode()) + 1 for i in order), np.int64, len(order))
    return row, size * np.array(spelled, bool), *(np.concatenate([np.zeros(0, np.int64), *ids]) for ids in (ids_a, ids_b))


class AlignedPieces:
    """Tokens, groups and links of different pieces."""

    def __init__(self, size: np.ndarray, a: np.ndarray, b: np.ndarray, tokens: TokenPair):
        self.rows, self.a, self.b = len(size), a, b
        good = np.flatnonzero(size)
        end_a, end_b = np.cumsum(tokens.a_size[a]), np.cumsum(tokens.b_size[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        self.piece = good[np.searchsorted(np.cumsum(size[good]), ends)]  # of each group
        self.group_a, self.group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        self.in_a, self.in_b = (np.bincount(g, minlength=len(ends)) for g in (self.group_a, self.group_b))
        self.first_a, self.first_b = _ends(self.in_a), _ends(self.in_b)

        links = self.in_b[self.group_a]
        linked_b = self.b[_spread(self.first_b[self.group_a], links)]
        pairs = np.repeat(self.a, links).astype(np.uint64) << np.uint64(32) | linked_b.astype(np.uint64)
        self.pairs, self.link = np.unique(pairs, return_inverse=True)
        self.link_piece = np.repeat(self.piece[self.group_a], links)

    def tallies(self, counts: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The columns of ``TALLIES`` for every row, from the corpus-wide count of each pair and of each a token's best one."""
        out = np.zeros((self.rows, len(TALLIES)), np.int64)
        top = counts == best[(self.pairs >> np.uint64(32)).astype(np.int64)]
        per_group = (self.in_a, self.in_b, np.ones(len(self.piece), np.int64), self.in_a * self.in_b)
        for column, values in enumerate(per_group):
            np.add.at(out[:, column], self.piece, values)
        np.add.at(out[:, 4], self.link_piece, top[self.link].astype(np.int64))
        np.add.at(out[:, 5], self.link_piece, counts[self.link])
        return out

    def texts(self) -> list[str]:
        """Groups of every row as ``a1,a2|b1;``, ids in order."""
        ids, marks = np.empty(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ",")
        at_a = np.arange(len(self.a)) + self.first_b[self.group_a]
        at_b = np.arange(len(self.b)) + self.first_a[self.group_b + 1]
        ids[at_a], ids[at_b] = self.a, self.b
        marks[at_a[self.first_a[1:] - 1]], marks[at_b[self.first_b[1:] - 1]] = "|", ";"
        shown = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array(marks), "")
        held = np.zeros(self.rows, np.int64)
        np.add.at(held, self.piece, self.in_a + self.in_b)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(_ends(held), pa.int32()), shown), "").to_pylist()


def _blocks(batches: Iterator[pa.RecordBatch], tokens: TokenPair) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Documents' ids, and numbers that hold their texts: each document's first piece (with a closing total), rows of all pieces, the rows' bytes and tokens.

    Documents that a tokenizer cannot spell have no pieces.
    """

    def block() -> tuple[pa.Array, list[np.ndarray]]:
        row, size, a, b = encoded(list(number), tokens)
        rows, counts = row[np.concatenate(numbers)], np.array([len(n) for n in numbers])
        doc = np.repeat(np.arange(len(counts)), counts)
        whole = np.bincount(doc[size[rows] == 0], minlength=len(counts)) == 0
        return pa.concat_arrays(ids), [_ends(counts * whole), rows[whole[doc]], size, a, b]

    ids, numbers, number, held = [], [], Numbers(), 0
    for batch in batches:
        for i, text in enumerate(batch.column(1)):
            text = text.as_py()
            pieces = pieces_of(text)
            ids.append(batch.column(0)[i : i + 1])
            numbers.append(np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces)))
            held += len(text or "")
            if held >= BLOCK_BYTES:
                yield block()
                ids, numbers, number, held = [], [], Numbers(), 0
    if ids:
        yield block()


def save(path: str, arrays: list[np.ndarray]) -> None:
    """Write arrays of numbers as one compressed file, visible only once it is whole."""
    system, path = arrow_fs.FileSystem.from_uri(path)
    with system.open_output_stream(path + ".part", compression="zstd") as out:
        out.write(np.array([len(arrays), *map(len, arrays)], np.int64).tobytes())
        for array in arrays:
            out.write(lookup.planes(np.ascontiguousarray(array, np.int32)))
    system.move(path + ".part", path)


def load(path: str) -> list[np.ndarray]:
    system, path = arrow_fs.FileSystem.from_uri(path)
    with system.open_input_stream(path, compression="zstd") as source:
        sizes = np.frombuffer(source.read(8 * int.from_bytes(source.read(8), "little")), np.int64)
        planes = (np.frombuffer(source.read(4 * n), np.uint8).reshape(4, -1).T for n in sizes)
        return [np.ascontiguousarray(p).view(np.int32).ravel().astype(np.int64) for p in planes]


def documents_with_pair(rows: np.ndarray, firsts: np.ndarray, aligned: AlignedPieces) -> np.ndarray:
    """In how many documents each pair is linked."""
    n_pairs, at = len(aligned.pairs), np.searchsorted(aligned.link_piece, np.arange(aligned.rows + 1))
    counts, together = np.zeros(n_pairs, np.int64), max(1, COMBINATIONS // max(1, n_pairs))
    for first in range(0, len(firsts) - 1, together):
        edges = firsts[first : first + together + 1]
        row = rows[edges[0] : edges[-1]]
        links = at[row + 1] - at[row]
        doc = np.repeat(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), links)
        linked = np.zeros((len(edges) - 1, n_pairs), bool)
        linked[doc, aligned.link[_spread(at[row], links)]] = True
        counts += linked.sum(axis=0)
    return counts


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def minimal_hash(keys: np.ndarray) -> np.ndarray:
    """A minimal perfect hash of different keys: number of levels, their sizes, then all their bits.

    A key takes a bit of the first level where no other key wants the same one;
    its hash is the number of bits set before.
    """
    sizes, bits = [], []
    while len(keys):
        sizes.append(64 * -(-2 * len(keys) // 64))
        slots = _slots(keys, len(sizes) - 1, sizes[-1])
        alone = np.bincount(slots, minlength=sizes[-1]) == 1
        bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[slots]]
    return np.concatenate([np.array([len(sizes), *sizes], np.uint64), *bits])


def hashed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The hash of each key, from 0 without gaps; any number, or -1, for keys that the table was not made from."""
    levels = int(table[0])
    bits, one = table[1 + levels :], np.uint64(1)
    before, out = _ends(np.bitwise_count(bits).astype(np.int64)), np.full(len(keys), -1)
    left, first = np.arange(len(keys)), 0
    for level, size in enumerate(table[1 : 1 + levels].tolist()):
        slot = _slots(keys[left], level, size)
        word, bit = first + slot // 64, one << (slot % 64).astype(np.uint64)
        hit = (bits[word] & bit) != 0
        out[left[hit]] = before[word[hit]] + np.bitwise_count(bits[word[hit]] & (bit[hit] - one))
        left, first = left[~hit], first + size // 64
    return out


def _fold(rows: DataFrame, nodes: int, combine: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], then: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Combine each bucket's rows in a tree: first into ``nodes`` rows, then ``FAN`` of these at a time, until one is left."""

    def node(fold: Callable) -> Callable[[pa.Table], pa.Table]:
        def apply(table: pa.Table) -> pa.Table:
            keys, extra = fold(table)
            return pa.table({"bucket": table["bucket"][:1], "node": table["node"][:1], "keys": pa.array([keys.tobytes()], pa.binary()), "extra": pa.array([extra.tobytes()], pa.binary())})

        return apply

    rows = rows.withColumn("node", F.pmod(F.xxhash64("keys", "extra"), F.lit(nodes)).cast("int"))
    rows = rows.groupBy("bucket", "node").applyInArrow(node(combine), NODES)
    while nodes > 1:
        nodes = -(-nodes // FAN)
        rows = rows.withColumn("node", F.expr(f"node div {FAN}").cast("int")).groupBy("bucket", "node").applyInArrow(node(then), NODES)
    return rows


def encode_documents(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Encode ``(id, text)`` rows once; each row of the result names a block's file and lists its documents."""
    folder = lookup.new_folder(docs, "encoded_documents")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, arrays in _blocks(batches, token_pair(tokenizers)):
            path = f"{folder}/{uuid.uuid4().hex}"
            save(path, arrays)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], names=["path", "ids"])

    blocks = stored(docs.mapInArrow(write, f"path string, ids array<{docs.schema['id'].dataType.simpleString()}>"), "encoded_blocks")
    return blocks.repartition(min(MOST_TASKS, max(1, blocks.count())), "path")


def count_pairs(blocks: DataFrame, tokenizers: str) -> tuple[str, int]:
    """Folder and bucket bits of the corpus-wide document counts of all linked pairs."""
    folder, none = lookup.new_folder(blocks, "token_pairs"), np.zeros(0, np.uint64)
    bits = min(MOST_BITS, max(lookup.FEWEST_BITS, blocks.count().bit_length()))

    def local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            firsts, rows, *pieces = load(path)
            aligned = AlignedPieces(*pieces, token_pair(tokenizers))
            counts = documents_with_pair(rows, firsts, aligned)
            keys, counts = aligned.pairs[counts > 0], counts[counts > 0]
            places = mix(keys)
            order = np.argsort(places)
            yield lookup.pack(keys[order], counts[order].astype(np.int32), bits, places[order])

    found = stored(blocks.mapInArrow(local_counts, lookup.PACKED), "local_pairs")

    def different(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(lookup.unpacked(table["keys"], np.uint64)), none

    def still_different(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(lookup.joined(table["keys"], np.uint64)), none

    def write_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, keys in zip(batch.column("bucket").to_pylist(), batch.column("keys")):
                keys = np.frombuffer(keys.as_buffer(), np.uint64)
                table, placed = minimal_hash(keys), np.empty_like(keys)
                placed[hashed(table, keys)] = keys
                lookup.write_arrays(folder, str(bucket), {"hash": table, "keys": placed})
                yield pa.RecordBatch.from_arrays([pa.array([len(keys)], pa.int64())], names=["n"])

    rows_each, stored_keys = found.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.octet_length("keys") / 8).alias("keys")).agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("keys"), F.lit(0))).first()
    pairs = _fold(found, max(1, -(-rows_each // FAN)), different, still_different).mapInArrow(write_hash, "n long").agg(F.sum("n")).first()[0] or 0

    def dense(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bucket = table["bucket"][0].as_py()
        counts = np.zeros(len(lookup.mapped(folder, f"{bucket}.keys", "uint64")), np.int64)
        keys, extra = lookup.unpacked(table["keys"], np.uint64), lookup.unpacked(table["extra"], np.int32)
        np.add.at(counts, hashed(lookup.mapped(folder, f"{bucket}.hash", "uint64"), keys), extra)
        return none, counts

    def summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return none, sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["extra"])

    def write_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, counts in zip(batch.column("bucket").to_pylist(), batch.column("extra")):
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                lookup.write_arrays(folder, str(bucket), {"counts": counts})
                token = (lookup.mapped(folder, f"{bucket}.keys", "uint64") >> np.uint64(32)).astype(np.int64)
                best = np.zeros(token.max(initial=0) + 1, np.int64)
                np.maximum.at(best, token, counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(best)), pa.array(best[best > 0])], names=["token", "best"])

    # So many vectors that together they are no larger than the counts they are made from.
    counted = _fold(found, max(1, int(stored_keys) // max(1, pairs)), dense, summed).mapInArrow(write_counts, "token long, best long")
    best = counted.groupBy("token").agg(F.max("best").alias("best")).toPandas()  # One row for each token of the vocabulary at most.
    of_token = np.zeros(best["token"].max() + 1 if len(best) else 1, np.int64)
    of_token[best["token"]] = best["best"]
    lookup.write_arrays(folder, "best", {"counts": of_token})
    return folder, bits


def counts_of(folder: str, bits: int, pairs: np.ndarray) -> np.ndarray:
    """The stored count of each pair, 0 for unknown ones."""
    places = mix(pairs)
    order, counts = np.argsort(places), np.zeros(len(pairs), np.int64)
    at = lookup.bounds_of(places[order], bits)
    for bucket in np.flatnonzero(np.diff(at)):
        asked, keys = order[at[bucket] : at[bucket + 1]], lookup.mapped(folder, f"{bucket}.keys", "uint64")
        if len(keys):
            slot = hashed(lookup.mapped(folder, f"{bucket}.hash", "uint64"), pairs[asked])
            known = (slot >= 0) & (keys[slot] == pairs[asked])
            counts[asked[known]] = lookup.mapped(folder, f"{bucket}.counts", "int64")[slot[known]]
    return counts


def align(docs: DataFrame, tokenizers: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id``, numbers of tokens, groups and links, how common its links are, and its ``groups``.

    ``groups`` lists the token ids of each group, such as ``12,7|9;4|5,6``.
    ``n_best`` counts the links whose pair no other one of the same first token
    beats, and ``count_sum`` adds up the documents that hold each link's pair.  A null or empty
    text, and one that a tokenizer cannot spell, has no tokens.  Every row
    counts as a document.  ``tokenizers`` is the folder of both vocabularies,
    by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = encode_documents(known, tokenizers)
    folder, bits = count_pairs(blocks, tokenizers)
    schema = f"id {known.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in TALLIES)}, groups string"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = lookup.mapped(folder, "best.counts", "int64")
        for path, ids in (found for batch in batches for found in zip(batch.column("path").to_pylist(), batch.column("ids"))):
            firsts, rows, *pieces = load(path)
            aligned = AlignedPieces(*pieces, token_pair(tokenizers))
            tallies, texts = aligned.tallies(counts_of(folder, bits, aligned.pairs), best), aligned.texts()
            for k in range(0, len(ids), 1000):
                edges = firsts[k : k + 1001]
                sums = _ends_by_column(tallies[rows[edges[0] : edges[-1]]])[edges - edges[0]]
                groups = ["".join(map(texts.__getitem__, rows[a:b].tolist()))[:-1] for a, b in zip(edges[:-1], edges[1:])]
                columns = [ids.values[k : k + 1000], *map(pa.array, np.diff(sums, axis=0).T.copy()), pa.array(groups, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *TALLIES, "groups"])

    return blocks.mapInArrow(look_up, schema)
