"""Toxicity of documents from a chain of linear classifiers.

The categories are predicted one after the other.  Each is a logistic model
over the words and word beginnings of a text, plus the probabilities of the
categories before it.  A later model learns from earlier probabilities that
were predicted out of fold, by models that had not seen the text, so that it
does not trust them more than they deserve.

The models are fitted on at most ``FIT_ROWS`` labelled documents, drawn by a
hash of the id; every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.lookup import id_slices, joined
from logweave.llm.words import Texts, distinct_in_text, hash_spans, mix, word_spans

FIT_ROWS = 10_000
FEATURE_BITS = 18
FOLDS = 3
PREFIX_BYTES = 5
PENALTY = 1.0


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, and the index of each text's first."""
    texts = texts.lower()
    start, end, firsts = word_spans(texts)
    beginning = mix(hash_spans(texts.data, start, np.minimum(end, start + PREFIX_BYTES)) + np.uint64(1))
    keys = np.column_stack([hash_spans(texts.data, start, end), beginning]).ravel() >> np.uint64(64 - FEATURE_BITS)
    return distinct_in_text(keys, 2 * firsts)


class Linear:
    """Logistic model: one weight for each hashed feature, and for each earlier category's log odds."""

    def __init__(self, earlier: int):
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.chain = np.zeros(earlier)
        self.bias = 0.0

    def odds(self, keys: np.ndarray, firsts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Log odds of each text; a text counts the sum over its features."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[keys], dtype=np.float64)])
        return total[firsts[1:]] - total[firsts[:-1]] + earlier @ self.chain + self.bias

    def fit(self, keys: np.ndarray, firsts: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> Linear:
        """Least regularised logistic loss over all rows."""
        counts, size = np.diff(firsts), len(self.weights)

        def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
            self.weights, self.chain, self.bias = w[:size], w[size:-1], w[-1]
            odds = self.odds(keys, firsts, earlier)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - truth
            slope = np.concatenate([np.bincount(keys, np.repeat(error, counts), size), earlier.T @ error, [error.sum()]])
            slope[:-1] += PENALTY * w[:-1]
            return np.logaddexp(0, np.where(truth == 1, -odds, odds)).sum() + PENALTY * (w[:-1] @ w[:-1]) / 2, slope

        start = np.zeros(size + earlier.shape[1] + 1)
        start[-1] = np.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5))
        w = minimise(loss, start)
        self.weights, self.chain, self.bias = w[:size].astype(np.float32), w[size:-1], w[-1]
        return self


def minimise(loss: Callable, w: np.ndarray, rounds: int = 40, memory: int = 8) -> np.ndarray:
    """Limited-memory BFGS; ``loss`` gives value and slope."""
    value, slope = loss(w)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        way, factors = slope.copy(), []
        for move, bend in reversed(moves):
            factors.append((move @ way) / (move @ bend))
            way -= factors[-1] * bend
        way *= (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1.0, np.abs(slope).sum())
        for (move, bend), factor in zip(moves, reversed(factors), strict=True):
            way += move * (factor - (bend @ way) / (move @ bend))
        stride = 1.0
        while (new := loss(w - stride * way))[0] > value - 1e-4 * stride * (way @ slope) and stride > 1e-6:
            stride /= 2
        if value - new[0] <= 1e-5 * value:
            break
        move, bend = -stride * way, new[1] - slope
        moves = [*moves, (move, bend)][-memory:] if move @ bend > 1e-12 else moves
        w, (value, slope) = w + move, new
    return w


def fit_chain(keys: np.ndarray, firsts: np.ndarray, truth: np.ndarray) -> tuple[list[Linear], list[float]]:
    """A model and a decision limit for each column of ``truth``, in order.

    The limit is the log odds that give the best F1 score on out-of-fold predictions.
    """
    keys = keys.astype(np.int64)
    fold = np.random.default_rng(5).permutation(len(truth)) % FOLDS
    counts, earlier, models, limits = np.diff(firsts), np.zeros((len(truth), 0)), [], []
    for k in range(truth.shape[1]):
        unseen = np.zeros(len(truth))
        for f in range(FOLDS):
            rows, rest = fold != f, fold == f
            part = lambda r: (keys[np.repeat(r, counts)], np.concatenate([[0], np.cumsum(counts[r])]), earlier[r])
            unseen[rest] = Linear(k).fit(*part(rows), truth[rows, k]).odds(*part(rest))
        models.append(Linear(k).fit(keys, firsts, earlier, truth[:, k]))
        order = np.argsort(-unseen)
        hits = np.cumsum(truth[order, k])
        f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, truth[:, k].sum()))
        best = int(np.argmax(f1))
        below = unseen[order[min(best + 1, len(order) - 1)]]
        limits.append(float((unseen[order[best]] + below) / 2) if hits[-1] else np.inf)
        earlier = np.column_stack([earlier, np.clip(unseen, -10, 10)])
    return models, limits


def score(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id``, a probability for each category, and ``flagged`` for the last one.

    ``labels`` has the id and a 0/1 column for each category; rows with a null
    or other value in one of them are not used.  Without labels nothing is
    flagged and probabilities are null.  A null text counts as empty.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, slices in id_slices([batch]):
                for texts in slices:
                    keys, firsts = features(texts)
                    found = [keys[a:b].astype(np.uint32).tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                    own = [batch.column(i).slice(texts.first, len(texts)) for i in range(2, 2 + len(categories))]
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *own], names=["keys", *categories])

    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), *(F.col(c).cast("int").alias(c) for c in categories)).dropDuplicates(["id"])
    for c in categories:
        known = known.where(F.col(c).isin(0, 1))
    drawn = known.join(docs.select(F.col(id_column).cast("long").alias("id")), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS)
    rows = text.join(F.broadcast(drawn), "id").mapInArrow(collect, "keys binary, " + ", ".join(f"{c} int" for c in categories)).toArrow()
    schema = "id long, " + ", ".join(f"p_{c} double" for c in categories) + ", flagged boolean"
    if rows.num_rows < 2 * FOLDS:
        return text.select("id", *(F.lit(None).cast("double").alias(f"p_{c}") for c in categories), F.lit(False).alias("flagged"))
    lengths = np.array([len(x.as_buffer()) // 4 for x in rows["keys"]])
    truth = np.column_stack([rows[c].to_numpy() for c in categories]).astype(np.float64)
    models, limits = fit_chain(joined(rows["keys"], np.uint32), np.concatenate([[0], np.cumsum(lengths)]), truth)
    shared = docs.sparkSession.sparkContext.broadcast((models, limits))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, limits = shared.value
        for batch in batches:
            for texts in text_slices_of(batch):
                keys, firsts = features(texts)
                odds = np.zeros((len(texts), 0))
                for model in models:
                    odds = np.column_stack([odds, np.clip(model.odds(keys, firsts, np.clip(odds, -10, 10)), -700, 700)])
                chances = [pa.array(1 / (1 + np.exp(-o))) for o in odds.T]
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *chances, pa.array(odds[:, -1] > limits[-1])], names=["id", *(f"p_{c}" for c in categories), "flagged"])

    return text.mapInArrow(predict, schema)


def text_slices_of(batch: pa.RecordBatch) -> Iterator[Texts]:
    """Slices of a batch of (id, text)."""
    return next(id_slices([batch]))[1]
