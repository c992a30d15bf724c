"""Each corpus operator against a plain brute-force version, on odd rows and on an empty table."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import language, lookup, mixing, packing, quality, sample, toxicity, urls, vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: ordinary ones, copies, near copies, a shared passage, and empty, null and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgäé") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    write = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = write(70), write(300)
    found = {i: write(rng.randint(60, 200)) for i in range(40)}
    found |= {50: base, 51: base, 52: "".join(c.upper() if c < "z" else c for c in base), 53: base.replace(base.split()[100], "new", 1), 54: base + " end"}
    found |= {60 + k: f"{write(40)}\n{passage}\n{write(30)}" for k in range(4)}
    found |= {70: None, 71: "", 72: " \t\n ", 73: "one", 74: "two words", 75: "same " * 200, 76: write(30_000), 77: "x" * 5000}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", (None, "a", "b", "c")[i % 4], 0, -i, "odd") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark, texts):
    rows = [(i, 1, int(i % 3 == 0)) for i in list(texts)[:30]] + [(75, 0, 0), (999, 1, 1), (3, None, None)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(frame):
    return {r["id"]: r for r in frame.collect()}


def test_url_rules(spark):
    rows = ["https://A.example.ORG/es/x?q=1", "http://example.org/en/12", "http://org/", "http://evil.com/x.org/", "http://shop.com/fr/#a", "ftp://x.de/cart/1", None, "no scheme", "http://b.org"]
    got = by_id(urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "n long, url string"), "n", "url"))
    assert [(got[i].rule, got[i].verdict) for i in range(9)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, "allow"), ("com/fr/", "allow"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert (got[0].host, got[0].path, got[6].host, got[7].path) == ("a.example.org", "/es/x", "", "")


def test_quality_statistics(docs, no_docs, labels, texts):
    got = by_id(quality.judge(docs, labels))
    for i, text in texts.items():
        w = words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if windows[w[k], w[k + 1], w[k + 2]] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in quality.COUNTS) == expected
        assert got[i].base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w)) and not (got[i].base_failed and got[i].kept)
    assert quality.judge(no_docs, labels).count() == 0


def test_sample_has_the_lowest_hashes(spark):
    rows = spark.range(50_000)
    hashes = rows.select("id", F.xxhash64("id").alias("hash")).toPandas().sort_values(["hash", "id"])
    assert [r.id for r in sample.draw(rows, 1000).collect()] == hashes["id"].tolist()[:1000]
    assert sample.draw(rows, 60_000).count() == 50_000 and sample.draw(rows.limit(0), 10).count() == 0


def test_forest_isolates_odd_rows():
    rng = np.random.default_rng(2)
    rows, odd = rng.normal(size=(5000, 4)), rng.normal(size=(50, 4)) + 8
    trees = quality.grow_forest(np.concatenate([rows, odd]))
    # Path lengths once more, one row and one tree at a time.
    scores = quality.anomaly(trees, np.concatenate([rows[:20], odd]))
    for row, score in zip(np.concatenate([rows[:20], odd]), scores, strict=True):
        paths = []
        for feature, cut, left, path in trees:
            node = 0
            while left[node]:
                node = left[node] + int(row[feature[node]] > cut[node])
            paths.append(path[node])
        assert math.isclose(score, 2 ** (-np.mean(paths) / 10.244770920116851))
    assert scores[20:].min() > np.quantile(quality.anomaly(trees, rows), 0.99)


def test_limit_is_calibrated_on_labels():
    step, some = np.array([900, 800, 700, 600]), np.array([30, 20, 10, 5])
    at = lambda good, bad: quality.calibrate(step, np.array(good), np.array(bad)) * quality.SCORE_STEPS
    assert round(at([0, 1, 0, 9999], some)) == 700
    assert round(at([0, 0, 50, 9950], some)) == 800
    # No limit where good ones are odder than bad ones, or where one kind has no labels.
    assert at([70, 0, 0, 40_000], some) > 1000 and at([0] * 4, some) > 1000 and at([1] * 4, [0] * 4) > 1000


def test_mix_meets_targets(docs, no_docs, texts):
    got = by_id(mixing.mix(docs))
    assert len(got) == len(texts) and all(0 <= r.copies <= 3 and r["size"] == len(words(texts[i])) for i, r in got.items())
    assert math.isclose(sum({(r.source_size, r.target) for r in got.values()} and {r.source_size: r.target for r in got.values()}.values()), sum(r["size"] for r in got.values()))
    assert got == by_id(mixing.mix(docs.repartition(5)))
    assert mixing.share_out([10, 100, 100], [10, 1, 1]) == [30.0, 90.0, 90.0]
    assert mixing.mix(no_docs).count() == 0


def test_mix_takes_each_row_by_itself(spark, tmp_path):
    text = lambda i: " ".join([f"w{i}"] * (40 if i < 4 else 2))
    rows = [(None if i % 4 == 0 else i // 2, text(i), "en", "a", 0, 0, "") for i in range(300)]
    rows += [(1000, "one row twice " * 20, "en", "a", 0, 0, "")] * 2 + [(2000 + i, "other words " * 20, "en", "b", 0, 0, "") for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    mixed = mixing.mix(docs)
    assert mixed.count() == len(rows)
    taken = corpus_pipeline.mix_sources(spark, docs, "")
    assert taken.columns == docs.columns
    count = lambda frame, n: Counter({r[0]: r[1] for r in frame.groupBy("id").agg(n).collect() if r[1]})
    assert count(taken.select(F.col("doc_id").alias("id")), F.count("*")) == count(mixed, F.sum("copies"))
    assert taken.where("doc_id is null").count() > 0 and taken.where("doc_id = 1000").count() <= 6


def test_mix_rounds_expected_copies(spark):
    sizes = [("a", 1000)] + [("a", 20)] * 20 + [("b", 700)] + [("b", 5)] * 140
    rows = [(i, "w " * n, "en", s, 0, 0, "") for i, (s, n) in enumerate(sizes)]
    for r in mixing.mix(spark.createDataFrame(rows, SCHEMA), weights=(3, 3)).collect():
        assert math.floor(r.target / r.source_size) <= r.copies <= math.ceil(r.target / r.source_size)
    for r in mixing.mix(spark.createDataFrame(rows, SCHEMA), weights=(3, 2)).collect():
        assert math.floor(r.target / r.source_size) <= r.copies <= math.ceil(r.target / r.source_size)


def test_lookups_stay_mapped_between_slices(tmp_path):
    bits, keys = 12, np.arange(1 << 12, dtype=np.uint64) << np.uint64(52)
    for b in range(1 << bits):
        lookup.write_arrays(f"file://{tmp_path}", str(b), {"keys": keys[b : b + 1], "extra": np.array([b])})
    for _ in range(2):
        before = lookup.mapped.cache_info().misses
        assert (lookup.find(f"file://{tmp_path}", keys, bits, "int64", -1) == np.arange(1 << bits)).all()
    assert lookup.mapped.cache_info().misses == before


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:3]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    data = [(i, [float(x) for x in v], 1) for i, v in enumerate(rows)] + [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, [float(x) for x in rows[0]], None)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = by_id(vectors.link_vectors(frame))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.9 * links.sum() and all(got[i].n_links <= n for i, n in enumerate(links))
    assert all(got[i].n_links == 0 and got[i].component == i for i in (*range(100, 105), 200)) and got[60].component == 0
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_vector_links_with_a_common_direction(spark, monkeypatch):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common = np.eye(48)[0] * 0.7**0.5
    own = unit(rng.standard_normal((800, 47)))
    other = rng.standard_normal((800, 47))
    other = unit(other - (other * own).sum(1, keepdims=True) * own)
    # Cosine 0.931 as a whole, 0.77 without the common direction.
    near = 1 - 0.069 / 0.3
    both = np.concatenate([own, near * own + (1 - near**2) ** 0.5 * other]) * 0.3**0.5
    rows = common + np.concatenate([np.zeros((1600, 1)), both], axis=1)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(vectors, "ENTRY_ROWS", 25)
    links = (unit(rows) @ unit(rows).T >= 0.93).sum() - 1600
    assert links >= 1600 and sum(r.n_links for r in vectors.link_vectors(frame).collect()) >= 0.96 * links


def test_vector_links_of_a_dominant_label(spark, monkeypatch):
    rng = np.random.default_rng(12)
    base = rng.standard_normal((3000, 32))
    rows = np.concatenate([base, base[:600] + 0.25 * rng.standard_normal((600, 32))])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    # Nine tenths of the vectors have one label; the others share many.
    label = np.where(np.arange(3600) % 3000 < 2700, 0, 1 + np.arange(3600) % 100)
    data = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(rows, label, strict=True))]
    entries, blocks = [], vectors.paired_blocks

    def seen(frame, keys, *more):
        entries.append(frame.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return blocks(frame, keys, *more)

    monkeypatch.setattr(vectors, "ENTRY_ROWS", 50)
    monkeypatch.setattr(vectors, "paired_blocks", seen)
    got = by_id(vectors.link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")))
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    assert links.sum() > 500 and all(got[i].n_links <= n for i, n in enumerate(links))
    assert sum(r.n_links for r in got.values()) >= 0.95 * links.sum() and max(entries) <= 5 * 50


def test_toxicity_learns_marked_words(spark, labels, no_docs):
    rows = [(i, f"plain words number {i} " + ("awfulword " if i % 3 == 0 else "") + "and more", 1, int(i % 3 == 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    got = by_id(toxicity.score(frame.select("doc_id", "text"), frame.where("doc_id < 200").drop("text")))
    assert all(got[i].flagged == (i % 3 == 0) for i in range(300))
    assert toxicity.score(no_docs, labels).count() == 0


def test_packing_keeps_every_token(docs, no_docs, texts):
    rows = packing.pack(docs).collect()
    assert Counter({i: len(words(t)) + 1 for i, t in texts.items()}) == sum((Counter({r.id: r["size"]}) for r in rows), Counter())
    filled = Counter()
    for r in rows:
        filled[r.shard, r.bin, r.length] += r["size"]
    assert all(n <= length and length in packing.LENGTHS for (_, _, length), n in filled.items())
    assert packing.pack(no_docs).count() == 0


def test_packing_cost_is_near_the_least():
    def groupings(items):
        if not items:
            yield []
            return
        for rest in groupings(items[1:]):
            yield [items[0], *rest]
            yield from ([*rest[:i], rest[i] + items[0], *rest[i + 1 :]] for i in range(len(rest)))

    rng = random.Random(1)
    price = lambda filled: min((packing.sequence_cost(n) for n in packing.LENGTHS if n >= filled), default=math.inf)
    ratios = []
    for _ in range(60):
        sizes = [rng.randint(1, rng.choice([600, 2048])) for _ in range(7)]
        bins, lengths = packing.pack_pieces(sizes)
        assert (np.bincount(bins, sizes) <= lengths).all()
        ratios.append(sum(map(packing.sequence_cost, lengths.tolist())) / min(sum(map(price, filled)) for filled in groupings(sizes)))
    assert min(ratios) > 1 - 1e-9 and np.mean(ratios) < 1.03


def test_packing_weighs_lengths():
    # Like documents: many short ones and a few that fill a sequence.
    sizes = np.random.default_rng(6).exponential(400, 4000).astype(int).clip(1, 2048)
    cost = lambda lengths: sum(map(packing.sequence_cost, lengths.tolist()))
    bins, lengths = packing.pack_pieces(sizes)
    longest = packing.pack_pieces(sizes, cost=lambda n: n if n == 2048 else math.inf)[1]
    assert len(set(lengths.tolist())) >= 3 and cost(lengths) < 0.99 * cost(longest) and sizes.sum() > 0.98 * lengths.sum()
    # Without attention to pay for, the longest sequences are the cheapest.
    assert np.mean(packing.pack_pieces(sizes, cost=lambda n: 16 + n)[1] == 2048) > 0.95


def test_rows_without_id_share_the_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 100)
    rows = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("some words").alias("text"))
    assert max(r["count"] for r in packing.pack(rows).groupBy("shard").count().collect()) < 200


def test_packed_pieces_spell_their_documents(docs, texts):
    found = {}
    for r in packing.pack(docs, with_text=True).orderBy("id", "start").collect():
        found[r.id] = found.get(r.id, "") + r.text
        assert len(words(r.text)) in (r.size, r.size - 1)
    assert found == {i: t if words(t) else "" for i, t in texts.items()}


def test_pipeline_gives_sequences_with_their_texts(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    originals = {r.doc_id: set(words(r.text)) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    filled = Counter()
    for r in packed:
        filled[r.shard, r.bin, r.length] += r.size
        assert set(words(r.text)) <= originals[r.doc_id]
    assert packed and all(n <= length for (_, _, length), n in filled.items())


def test_language_model_sums_to_one(spark, docs, no_docs):
    train = spark.createDataFrame([(1, "a b a b c"), (2, "A b d"), (3, "b c")], "doc_id long, text string")
    model = language.Model(train, "text")
    assert (model.n_tokens, model.n_words, model.n_pairs) == (13, 5, 8)
    # The score of a text's first words is a difference of scores: all next words, known or not, share 1.
    keys = np.concatenate([language.tokens(t)[0][:1] for w in "abcd" for t in _slices(w)] + [[language.END], np.array([12345], np.uint64)])
    after_a = [model.score(np.array([keys[0], k], np.uint64), np.array([0, 2]))["score"][0] - model.score(keys[:1], np.array([0, 1]))["score"][0] for k in keys]
    assert math.isclose(sum(10**x for x in after_a), 1.0, rel_tol=1e-9)
    assert language.score(docs, F.col("doc_id") % 5 == 1).where("score < 0").count() == docs.count()
    assert language.score(no_docs, F.lit(False)).count() == 0


def _slices(text):
    import pyarrow as pa

    from logweave.llm.words import text_slices

    return text_slices(pa.array([text]))
