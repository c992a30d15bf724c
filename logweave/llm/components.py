"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.plans.workspace import fresh_folder


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``.  Each round gives every id the
    smallest label among its neighbours, then the label of that label, so the
    number of rounds grows with the logarithm of a group's extent.  Rounds are
    written to the shared folder.
    """
    spark, folder = links.sparkSession, fresh_folder(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).write.parquet(f"{folder}/0")
    labels, turn, moved = spark.read.parquet(f"{folder}/0"), 0, 1
    while moved:
        turn += 1
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        # The smallest id of a group labels itself, so every label has a label.
        lower.join(further, "component").select("id", F.least("component", "further").alias("component"), "was").write.parquet(f"{folder}/{turn}")
        rows = spark.read.parquet(f"{folder}/{turn}")
        moved = rows.where("component <> was").limit(1).count()
        labels = rows.drop("was")
    return labels
