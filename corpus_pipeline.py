"""Prepare a corpus for training: filter, de-duplicate, mix and pack its documents.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables, and returns documents with the same columns;
the last one returns the packed sequences.  Between stages the documents are
written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import mixing, overlap, packing, passages, quality
from logweave.llm.queries import table
from logweave.plans.workspace import fresh_folder


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; a document without an id stays, as its verdict cannot be matched to it."""
    judged = quality.judge(docs, table(spark, folder, "labels"))
    return docs.join(judged.where("not kept").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that has four fifths of its five-word n-grams in common.

    Documents are told apart by id, so those without one stay, and so do rows that share one.
    """
    later = overlap.join_overlapping(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that near-repeat an earlier one; those left without a word go."""
    cut = passages.cut_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(mixing.WORD)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; a row is known by its place in its file, as ids can be missing or repeated."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    copies = mixing.mix(placed, keep=("__file", "__row")).where("copies > 0").select("__file", "__row", F.expr("sequence(1, copies)").alias("__copies"))
    return placed.join(copies, ["__file", "__row"]).withColumn("__copy", F.explode("__copies")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its text and the training sequence that it belongs to.

    The pieces of one shard and bin, in any order, make up one sequence.
    """
    return packing.pack(docs, with_text=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", reject_poor),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", cut_passages),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, work = table(spark, folder, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
