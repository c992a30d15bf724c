"""Rank documents for many search texts by the terms that they share.

Every task indexes the documents it reads and keeps its best ones for each
search text; the best of all tasks are then ranked together.  Nothing but
these few rows and the corpus-wide counts of terms is shuffled.

An index is stratified by length.  A document's length enters its score only
through a whole number ``m``, so documents of equal ``m`` form a stratum, and
within it a term's postings are grouped by how often the term occurs.  What a
term adds to a score is then worked out once for each group, and the first
group of each stratum bounds the score of all its documents.  Strata are
visited from the highest bound down, until none can change the best documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm import lookup
from logweave.llm.words import Texts, distinct_in_text, hash_spans, owners, spans
from logweave.plans.workspace import stored

#: A term is a run of these bytes: digits, letters of the basic alphabet, and all of every other character.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Text in one index, and search texts that look into it at a time.
INDEX_BYTES = 16 << 20
ITEMS_PER_BLOCK = 500


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms with A-Z in lower case, and the index of each text's first one."""
    start, end = spans(TERM[texts.data[: texts.bounds[-1]]], texts.bounds)
    return hash_spans(texts.lower().data, start, end), np.searchsorted(start, texts.bounds)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; a row without a term counts documents and their terms with repeats."""
    for _, slices in lookup.id_slices(batches):
        found, filled, length = [], 0, 0
        for texts in slices:
            terms, firsts = terms_of(texts)
            filled, length = filled + int((np.diff(firsts) > 0).sum()), length + len(terms)
            found.append(distinct_in_text(terms, firsts)[0])
        terms, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *terms.view(np.int64)], pa.int64()), pa.array([filled, *counts], pa.int64()), pa.array([length, *counts], pa.int64())],
            names=["term", "docs", "length"],
        )


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items, slices in lookup.id_slices(batches):
        for texts in slices:
            terms, firsts = terms_of(texts)
            yield pa.RecordBatch.from_arrays([pa.array(items[texts.first + owners(firsts)]), pa.array(terms.view(np.int64))], names=["item", "term"])


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to its stop."""
    size = stop - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, with a closing total."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)


class StratifiedIndex:
    """Postings of some documents for the terms in ``vocabulary``, by term, stratum and occurrences."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, docs: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray):
        order = np.argsort(m, kind="stable")
        self.ids, rank = ids[order], np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        lengths, stratum = np.unique(m[order], return_inverse=True)
        self.strata = len(lengths)

        term = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[term] == terms
        posting, times = np.unique(term[known] * len(ids) + rank[docs[known]], return_counts=True)
        term, doc = np.divmod(posting, len(ids))
        cell = term * self.strata + stratum[doc]
        most = times.max(initial=0) + 1
        order = np.argsort(cell * most + (most - 1 - times), kind="stable")
        self.doc, times, cell = doc[order], times[order], cell[order]

        self.group = _starts(cell * most + times)
        head = self.group[:-1]
        self.impact = 1_000_000_000 * times[head] // (1000 * times[head] + 12 * lengths[cell[head] % self.strata])
        cells = _starts(cell[head])  # in groups
        self.cell_groups, self.stratum = cells, cell[head[cells[:-1]]] % self.strata
        self.term_cells = np.searchsorted(cell[head[cells[:-1]]] // self.strata, np.arange(len(vocabulary) + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best documents, ties by ascending id."""
        first, last = self.term_cells[terms], self.term_cells[terms + 1]
        cells, weight = _ranges(first, last), np.repeat(weights, last - first)
        bound = np.zeros(self.strata, np.int64)
        np.add.at(bound, self.stratum[cells], weight * self.impact[self.cell_groups[cells]])
        order = np.argsort(-bound, kind="stable")
        turn = np.empty(self.strata, np.int64)
        turn[order] = np.arange(self.strata)
        turn = turn[self.stratum[cells]]
        ids, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4
        while at < self.strata and bound[order[at]] > 0 and (len(ids) < most or bound[order[at]] >= scores[-1]):
            now = (turn >= at) & (turn < at + step)
            begin, end = self.cell_groups[cells[now]], self.cell_groups[cells[now] + 1]
            groups, added = _ranges(begin, end), np.repeat(weight[now], end - begin)
            size = self.group[groups + 1] - self.group[groups]
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.doc[_ranges(self.group[groups], self.group[groups + 1])], np.repeat(added * self.impact[groups], size))
            seen = np.flatnonzero(total)
            if len(seen) > most:
                seen = seen[total[seen] >= np.partition(total[seen], -most)[-most]]
            ids, scores = np.concatenate([ids, self.ids[seen]]), np.concatenate([scores, total[seen]])
            keep = np.lexsort((ids, -scores))[:most]
            ids, scores, at, step = ids[keep], scores[keep], at + step, 2 * step
        return ids, scores


def rank(docs: DataFrame, items: DataFrame, most: int = 20, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents for each search text: ``item_id``, ``rank``, ``id`` and ``score``.

    Only scores above 0 count, and equal ones rank by ascending id.  A null
    text has no terms.  Repeated documents are listed each; those without an
    id count in the statistics but are not listed.  Search texts that are equal
    and have the same id are one.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = stored(known.mapInArrow(_count_terms, "term long, docs long, length long"), "term_counts")
    n_docs, length = counts.where("term is null").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()

    named = items.select(F.xxhash64(item_id, item_text).alias("item"), F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropDuplicates(["item"])
    asked = named.select("item", "text").mapInArrow(_item_terms, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("times"))
    held = counts.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * F.lit(n_docs) + 2) / (2.0 * F.col("df") + 1))) * F.col("times")
    blocks = -(-named.count() // ITEMS_PER_BLOCK)
    folder = lookup.new_folder(docs, "search_texts")

    def write(table: pa.Table) -> pa.Table:
        arrays = {c: table[c].to_numpy() for c in ("item", "term", "weight")}
        order = np.argsort(arrays["item"], kind="stable")
        lookup.write_arrays(folder, str(table["block"][0].as_py()), {c: a[order] for c, a in arrays.items()})
        return pa.table({"n": pa.array([len(order)], pa.int64())})

    weighted = asked.join(held, "term").select("item", "term", weight.alias("weight"), F.pmod("item", F.lit(max(1, blocks))).cast("int").alias("block"))
    weighted.where("weight > 0").groupBy("block").applyInArrow(write, "n long").agg(F.sum("n")).first()

    def search(ids: list, sizes: list, terms: list) -> Iterator[pa.RecordBatch]:
        ids, sizes, terms = np.concatenate(ids), np.concatenate(sizes), np.concatenate(terms)
        m = 100 - 25 + 25 * sizes * n_docs // max(1, length)
        owner = np.repeat(np.arange(len(ids)), sizes)
        for block in range(blocks):
            item, term, weight = (lookup.mapped(folder, f"{block}.{c}", kind) for c, kind in (("item", "int64"), ("term", "uint64"), ("weight", "int64")))
            if not len(item) or not len(ids):
                continue
            vocabulary, place = np.unique(term, return_inverse=True)
            index, bounds = StratifiedIndex(ids, m, owner, terms, vocabulary), _starts(item)
            for a, b in zip(bounds[:-1], bounds[1:]):
                found, scores = index.best(place[a:b], weight[a:b], most)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item[a])), pa.array(found), pa.array(scores)], names=["item", "id", "score"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for ids, slices in lookup.id_slices(batches):
            for texts in slices:
                terms, firsts = terms_of(texts)
                parts.append((ids[texts.first : texts.first + len(texts)], np.diff(firsts), terms))
                held += len(texts.data)
                if held >= INDEX_BYTES:
                    yield from search(*zip(*parts))
                    parts, held = [], 0
        if parts:
            yield from search(*zip(*parts))

    best = known.where("id is not null").mapInArrow(candidates, "item long, id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    ranked = best.withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.join(named.select("item", "item_id"), "item").select("item_id", "rank", "id", "score")
