"""Quality rules for documents: fixed limits, then an isolation forest over the rules' statistics.

A document fails the base rules when it has fewer than 50 words, or when more
than half of its words lie in three-word windows that occur twice or more in
it.  The others are scored by an isolation forest: trees of random splits over
the statistics, in which odd documents are separated after few splits.  The
score at which a document counts as odd is calibrated on labelled documents.

The forest needs only a few rows for each tree (``TREES * ROWS_PER_TREE``,
drawn by a hash of the id from all documents).  Only they are sent to the
driver, however many documents there are; statistics, calibration and verdicts
cover every document and every label.

A null or empty text has no words and fails the base rules.  Without labels of
both kinds nothing beyond the base rules is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.lookup import id_slices
from logweave.llm.sample import draw
from logweave.llm.words import SPACE, Texts, hash_spans, mix, owners, shingles, spans, word_spans
from logweave.plans.workspace import fresh_folder

TREES, ROWS_PER_TREE = 100, 256
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Share of labelled good documents that the calibrated limit may reject.
GOOD_LOST = 0.002
SCORE_STEPS = 2000
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the forest sees. Good documents repeat lines and words too; with those shares, far fewer bad ones stand out.
SHARES = ["symbol_share", "upper_share", "distinct_share", "mean_length"]
SCHEMA = "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{c} double" for c in SHARES)


def _repeats(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more in their own text."""
    order = np.argsort(mix(keys + text.astype(np.uint64)), kind="stable")
    k, t = keys[order], text[order]
    same = (k[1:] == k[:-1]) & (t[1:] == t[:-1])
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The rules' statistics of each text, over its whole length."""
    n, data = len(texts), texts.data[: texts.bounds[-1]]
    start, end, firsts = word_spans(texts)
    words = np.diff(firsts)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.bounds])
    hashes = hash_spans(texts.data, start, end)
    text = owners(firsts)

    windows, window_firsts = shingles(hashes, firsts, 3, False)
    again = np.flatnonzero(_repeats(windows, owners(window_firsts)))
    first_word = again + (firsts[:-1] - window_firsts[:-1])[owners(window_firsts)[again]]
    covered = np.zeros(len(hashes) + 2, bool)
    for k in range(3):
        covered[first_word + k] = True

    line_start, line_end = spans(data != 10, texts.bounds)
    has_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_text = np.searchsorted(texts.bounds, line_start, "right") - 1
    lines = mix(hash_spans(texts.data, line_start, line_end) + mix(line_text.astype(np.uint64)))
    unique = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_text, minlength=n)

    distinct = np.bincount(text[np.unique(mix(hashes + mix(text.astype(np.uint64))), return_index=True)[1]], minlength=n)
    chars = per_text(((data & 0xC0) != 0x80) & ~SPACE[data])
    repeated, symbols = np.bincount(text[covered[:-2]], minlength=n), per_text(_SYMBOLS[data])
    dup_lines = n_lines - np.bincount(line_text[unique], minlength=n)
    a_word, a_char = np.maximum(words, 1), np.maximum(chars, 1)
    return {
        "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeated,
        "symbol_share": symbols / a_char, "upper_share": per_text(_UPPER[data]) / a_char,
        # A longer text repeats more of its words: n words hold about n ** 0.8 different ones.
        "distinct_share": distinct / a_word**0.8, "mean_length": chars / a_word,
    }


def document_statistics(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document with the statistics, its id as ``id``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, slices in id_slices([batch]):
                for texts in slices:
                    found = {k: pa.array(v.astype(np.float64 if k in SHARES else np.int64)) for k, v in statistics(texts).items()}
                    ids = batch.column(0).slice(texts.first, len(texts))
                    yield pa.RecordBatch.from_arrays([ids, *found.values()], names=["id", *found])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(measure, SCHEMA)


def scaled(shares: np.ndarray) -> np.ndarray:
    """Shares on a scale of ratios, so that a small share differs from none as much as a large one from a small one."""
    return np.log(shares + 0.01)


def grow_forest(rows: np.ndarray, seed: int = 7) -> list[tuple[np.ndarray, ...]]:
    """Isolation trees over samples of ``rows``, each as arrays (feature, cut, left child, path length)."""
    rng, trees = np.random.default_rng(seed), []
    depth = int(np.ceil(np.log2(ROWS_PER_TREE)))
    for _ in range(TREES):
        sample = rows[rng.choice(len(rows), min(ROWS_PER_TREE, len(rows)), replace=False)]
        nodes: list[list[float]] = [[0, 0.0, 0, 0.0]]
        todo = [(0, sample, 0)]
        while todo:
            node, part, level = todo.pop()
            low, high = part.min(0), part.max(0)
            open_features = np.flatnonzero(high > low)
            if level >= depth or not len(open_features):
                nodes[node][3] = level + _expected_path(len(part))
                continue
            feature = rng.choice(open_features)
            cut = rng.uniform(low[feature], high[feature])
            nodes[node][:3] = [feature, cut, len(nodes)]
            left = part[:, feature] <= cut
            todo += [(len(nodes), part[left], level + 1), (len(nodes) + 1, part[~left], level + 1)]
            nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
        table = np.array(nodes)
        trees.append((table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3]))
    return trees


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def anomaly(trees: list[tuple[np.ndarray, ...]], rows: np.ndarray) -> np.ndarray:
    """Score of each row between 0 and 1; rows that few splits separate come near 1."""
    total = np.zeros(len(rows))
    for feature, cut, left, path in trees:
        node = np.zeros(len(rows), np.int64)
        inner = np.flatnonzero(left[node])
        while len(inner):
            at = node[inner]
            node[inner] = left[at] + (rows[inner, feature[at]] > cut[at])
            inner = inner[left[node[inner]] > 0]
        total += path[node]
    return 2.0 ** (-total / len(trees) / _expected_path(ROWS_PER_TREE))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Statistics and verdict of each document: id, counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has the id and 1 for good, 0 for bad documents; labels without a
    document, or null, are ignored.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "quality")
    document_statistics(docs, id_column, text_column).write.parquet(f"{folder}/statistics")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = spark.read.parquet(f"{folder}/statistics").withColumn("base_failed", base)
    drawn = draw(rows.where("not base_failed"), TREES * ROWS_PER_TREE).select(*SHARES).toPandas()
    if len(drawn) < 4:
        return rows.select("id", *COUNTS, "base_failed", F.lit(0.0).alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    trees = grow_forest(scaled(drawn.to_numpy(np.float64)))

    @F.pandas_udf("double")
    def score(*columns):
        import pandas as pd

        return pd.Series(anomaly(trees, scaled(np.column_stack(columns))))

    scored = rows.withColumn("anomaly", score(*SHARES))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("good")).where("good in (0, 1)").dropDuplicates(["id"])
    steps = (
        scored.where("not base_failed").join(known, "id")
        .groupBy(F.floor(F.col("anomaly") * SCORE_STEPS).alias("step")).agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .orderBy(F.desc("step")).toPandas()
    )
    limit = calibrate(steps["step"].to_numpy(), steps["good"].to_numpy(), steps["bad"].to_numpy())
    return scored.select("id", *COUNTS, "base_failed", "anomaly", (~F.col("base_failed") & (F.col("anomaly") < limit)).alias("kept"))


def calibrate(step: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The lowest score limit that rejects more bad than good labelled rows, and of the good ones ``GOOD_LOST`` at most."""
    if not len(step) or not good.sum() or not bad.sum():
        return 2.0
    lost, caught = np.cumsum(good), np.cumsum(bad)
    fine = (lost <= GOOD_LOST * good.sum()) & (caught > lost)
    return float(step[np.flatnonzero(fine)[-1]] / SCORE_STEPS) if fine.any() else 2.0
