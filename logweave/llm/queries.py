"""Ready queries of the corpus operators over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import alignment, language, mixing, packing, quality, search, sharding, toxicity, urls, vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return urls.judge_urls(table(spark, folder, "pages"), "page_id", "url").withColumnRenamed("id", "page_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    judged = quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(F.col("id").alias("doc_id"), *quality.COUNTS, "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "copies")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each label category for every document, and whether it is flagged as toxic."""
    return toxicity.score(table(spark, folder, "documents"), table(spark, folder, "labels")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return packing.pack(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding to nearly equal ones of the same label; the first of each group is kept."""
    found = vectors.link_vectors(table(spark, folder, "embeddings"), cosine=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = language.score(table(spark, folder, "documents"), held_out)
    return found.select(F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def dealt_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; shards differ by one document at most."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    dealt = sharding.deal(docs, shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    found = alignment.align(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(F.col("id").alias("doc_id"), *alignment.TALLIES, digest.alias("groups_sha256"))
