"""Word language model with interpolated modified Kneser-Ney smoothing, to score texts.

The model is made of word pairs.  A word's probability after another is its
discounted share of that word's followers, plus what the discounts left over
times the word's own probability; that one counts after how many different
words it occurs, and leaves a little for unknown words.  There are separate
discounts for counts of one, two, and three or more.

Spark counts words and pairs over all training texts.  The counts are written
as sorted hash arrays, which the scoring tasks memory-map.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.lookup import PACKED, add_up, bucket_bits, build, find, id_slices, mapped, new_folder, pack, unpacked, write_arrays
from logweave.llm.words import Texts, hash_spans, mix, word_spans

#: Closes every text, and is the word before the first one.
END = np.uint64(0x454E44454E44454E)
ID_BITS = 32
UNKNOWN = (1 << ID_BITS) - 1
COUNTS = 4


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text (A-Z in lower case) and its end, and the index of each text's first token."""
    texts = texts.lower()
    start, end, firsts = word_spans(texts)
    out_firsts = firsts + np.arange(len(firsts))
    out = np.full(out_firsts[-1], END)
    words = np.ones(len(out), bool)
    words[out_firsts[1:] - 1] = False
    out[words] = hash_spans(texts.data, start, end)
    return out, out_firsts


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many items have counts of 1, 2, 3 and 4."""
    n = np.maximum(kinds.astype(np.float64), 1)
    share = n[0] / (n[0] + 2 * n[1])
    raw = np.array([k + 1 - (k + 2) * share * n[k + 1] / n[k] for k in range(3)])
    return np.concatenate([[0.0], np.clip(raw, 0.05, np.arange(1, 4) - 0.05)])


def by_count(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


class Model:
    """Counts over the texts of ``docs``: words, pairs, and each word's different neighbours."""

    def __init__(self, docs: DataFrame, text_column: str):
        texts = docs.select(F.lit(0).cast("long").alias("id"), F.col(text_column).alias("text"))
        self.bits = bits = bucket_bits(texts, "text")
        self.place_bits = place_bits = ID_BITS - bits
        self.words, self.pairs, self.neighbours = words, pairs, neighbours = [new_folder(docs, n) for n in ("words", "pairs", "neighbours")]

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, slices in id_slices(batches):
                found = [tokens(t)[0] for t in slices]
                if found:
                    keys, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pack(keys, counts, bits)

        def different_words(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = add_up(keys, counts)
            if len(keys) > 1 << place_bits:
                raise OverflowError(f"{len(keys)} different words in one file, more than {place_bits} bits can number")
            return keys, counts

        build(texts.mapInArrow(count_words, PACKED), words, "int64", different_words)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, slices in id_slices(batches):
                found = []
                for t in slices:
                    keys, firsts = tokens(t)
                    ids = find(words, keys, bits, "int64", UNKNOWN, place_bits).astype(np.uint64)
                    found.append((before(ids, firsts, find(words, END.reshape(1), bits, "int64", UNKNOWN, place_bits)[0]) << np.uint64(ID_BITS)) | ids)
                if found:
                    keys, counts = np.unique(np.concatenate(found), return_counts=True)
                    placed_by = mix(keys)
                    order = np.argsort((placed_by >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32), kind="stable")
                    yield pack(keys[order], counts[order].astype(np.uint32), bits, placed_by[order])

        def write_pairs(table: pa.Table) -> pa.Table:
            # A map task's counts fit into 32 bits, their sums may not.
            keys, counts = unpacked(table["keys"], np.uint64), unpacked(table["extra"], np.uint32).astype(np.int64)
            order = np.argsort(keys, kind="stable")
            keys, counts = add_up(keys[order], counts[order])
            hashed = mix(keys)
            order = np.argsort(hashed)
            write_arrays(pairs, str(table["bucket"][0].as_py()), {"keys": hashed[order], "extra": counts[order]})
            # For the word before: followers seen once, twice, more often. For the word after: words before it.
            left, right = keys >> np.uint64(ID_BITS), np.sort(keys & np.uint64(UNKNOWN))
            kind = np.minimum(counts, 3).astype(np.uint64) - np.uint64(1)
            neighbour = np.concatenate([left * np.uint64(COUNTS) + kind, right * np.uint64(COUNTS) + np.uint64(3)])
            found, number = np.unique(neighbour, return_counts=True)
            file = (found // np.uint64(COUNTS)) << np.uint64(64 - ID_BITS)
            out = pack(found, number.astype(np.uint32), bits, file)
            kinds = pa.array([by_count(counts).tolist()] + [None] * (out.num_rows - 1), pa.list_(pa.int64()))
            return pa.Table.from_batches([out]).append_column("kinds", kinds).append_column("n", pa.array([len(keys)] + [0] * (out.num_rows - 1)))

        counted = texts.mapInArrow(count_pairs, PACKED).groupBy("bucket").applyInArrow(write_pairs, PACKED + ", kinds array<long>, n long")
        folder = new_folder(docs, "pair-counts")
        counted.write.parquet(f"{folder}/rows")
        counted = docs.sparkSession.read.parquet(f"{folder}/rows")

        def write_neighbours(table: pa.Table) -> pa.Table:
            name = str(table["bucket"][0].as_py())
            keys, numbers = unpacked(table["keys"], np.uint64), unpacked(table["extra"], np.uint32)
            totals = mapped(words, f"{name}.extra", "int64")
            place = (keys & np.uint64((COUNTS << place_bits) - 1)).astype(np.int64)
            found = np.bincount(place, numbers, COUNTS * len(totals)).astype(np.int64)
            write_arrays(neighbours, name, {"counts": found})
            return pa.table({"kinds": pa.array([by_count(found[3::COUNTS]).tolist()], pa.list_(pa.int64())), "n": [len(totals)], "tokens": [int(totals.sum())]})

        after = counted.select("bucket", "keys", "extra").groupBy("bucket").applyInArrow(write_neighbours, "kinds array<long>, n long, tokens long")
        sums = lambda frame, *more: frame.agg(*(F.coalesce(F.sum(F.col("kinds")[k]), F.lit(0)) for k in range(4)), *(F.coalesce(F.sum(c), F.lit(0)) for c in more)).first()
        *pair_kinds, self.n_pairs = sums(counted, "n")
        *word_kinds, self.n_words, self.n_tokens = sums(after, "n", "tokens")
        self.pair_discounts, self.word_discounts = discounts(np.array(pair_kinds)), discounts(np.array(word_kinds))
        few = np.array(word_kinds[:2])
        left = np.append(few, max(0, self.n_words - few.sum())) @ self.word_discounts[1:]
        self.unknown = left / max(1, self.n_pairs) / (self.n_words + 1) if self.n_pairs else 1.0

    def score(self, keys: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        """Known tokens, log10 probability by word frequency alone, and by the model, of each text."""
        different, place = np.unique(np.append(keys, END), return_inverse=True)
        counts = find(self.words, different, self.bits, "int64", 0)
        ids = find(self.words, different, self.bits, "int64", UNKNOWN, self.place_bits)
        near = np.zeros((len(ids), COUNTS))
        file = ids >> self.place_bits
        for b in np.unique(file[counts > 0]):
            own = (file == b) & (counts > 0)
            near[own] = mapped(self.neighbours, f"{b}.counts", "int64").reshape(-1, COUNTS)[ids[own] & ((1 << self.place_bits) - 1)]
        alone = np.maximum(near[:, 3] - self.word_discounts[np.minimum(near[:, 3], 3).astype(np.int64)], 0) / max(1, self.n_pairs) + self.unknown
        left_over = np.where(counts > 0, near[:, :3] @ self.pair_discounts[1:] / np.maximum(counts, 1), 1.0)

        end, place = place[-1], place[:-1]
        last = before(place, firsts, end)
        pair = mix((ids[last].astype(np.uint64) << np.uint64(ID_BITS)) | ids[place].astype(np.uint64))
        both = (counts[last] > 0) & (counts[place] > 0)
        together = np.zeros(len(place), np.int64)
        together[both] = find(self.pairs, pair[both], self.bits, "int64", 0)
        seen = (together - self.pair_discounts[np.minimum(together, 3)]) / np.maximum(counts[last], 1)
        chance = np.log10(seen + left_over[last] * alone[place])
        base = np.log10((counts[place] + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))
        return {"n_known": np.add.reduceat(counts[place] > 0, firsts[:-1], dtype=np.int64), "base_score": np.add.reduceat(base, firsts[:-1]), "score": np.add.reduceat(chance, firsts[:-1])}


def before(tokens: np.ndarray, firsts: np.ndarray, end) -> np.ndarray:
    """The token before each one; ``end`` before the first of a text."""
    out = np.empty_like(tokens)
    out[1:] = tokens[:-1]
    out[firsts[:-1]] = end
    return out


def score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the documents that are not held out.  Scores are
    log10 probabilities of the whole text; ``10 ** (-score / n_tokens)`` is its
    perplexity.  A null text counts as empty and has only its end.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = Model(rows.where("not held_out"), "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in next(id_slices([batch]))[1]:
                keys, firsts = tokens(texts)
                own = [batch.column(i).slice(texts.first, len(texts)) for i in (0, 2)]
                found = {"n_tokens": np.diff(firsts), **model.score(keys, firsts), "train_tokens": np.full(len(texts), model.n_tokens)}
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, found.values())], names=["id", "held_out", *found])

    return rows.mapInArrow(apply, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, train_tokens long")
