"""Ranked search against scoring every document for every search text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from logweave.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id long, text string, id string, score string, term string", "item_id long, text string, item string, id int"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranking(docs, items, most):
    """Every document's score for every search text, by the formula."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        weights = [(t, math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))) for t in terms(text)]
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n // total
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, w in weights if c[t])
            scores += [(-score, i)] if score and i is not None else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    """Made-up documents: common and rare words, copies, ties, one very long text, and none at all."""
    rng = random.Random(1)
    vocabulary = [rng.choice(["Straße", "x", "été", "word"]) + str(int(rng.paretovariate(0.7))) for _ in range(2000)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=int(rng.paretovariate(0.6)) % 900))) for i in range(400)]
    rows += [(1000 + i, "the SAME word1, word2; word2") for i in range(60)] + [(-5, "the same word1 word2 word2")]
    return rows + [(2000, None), (2001, ""), (2002, "?! ..."), (2003, "word1 " * 60_000), (None, "word1 word2 x7"), (7, "word1 x1"), (7, "word1 x1")]


@pytest.mark.parametrize("index_bytes", [search.INDEX_BYTES, 4000])
def test_ranking_matches_scoring_everything(spark, docs, monkeypatch, index_bytes):
    monkeypatch.setattr(search, "INDEX_BYTES", index_bytes)
    rng = random.Random(2)
    items = [(i, " ".join(rng.choice(docs[:400])[1].split()[:12])) for i in range(40)]
    items += [(50, "Word1 word1 word2"), (51, None), (52, ""), (53, "absent"), (54, "the same word2")]
    found = search.rank(
        spark.createDataFrame([(i, t, "odd", "odd", "odd") for i, t in docs], DOCS).repartition(3),
        spark.createDataFrame([(i, t, "odd", 1) for i, t in items + items[:3]], ITEMS),
    )
    assert found.columns == ["item_id", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 20)


def test_empty_tables(spark, docs):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", "", "", "")], DOCS)
    no_items, items = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "a", "", 1)], ITEMS)
    assert search.rank(none, items).isEmpty() and search.rank(some, no_items).isEmpty()
