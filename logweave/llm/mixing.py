"""Mix sources to target weights by systematic sampling.

Each source gets a target size; a document's expected copies are its source's
target over its size.  Within a source the expected copies are added up
document by document, shifted by one random offset, and a document is taken
once for each whole number that its stretch crosses.  So every document is
taken the expected number of times, rounded up or down, and a source's total
stays near its target.

Documents are added up by size class, so that each class is thinned or
repeated alike.  A document that holds over 1% of its source would still move
the total by a lot.  Such documents (a hundred per source at most) are not
sampled: one after the other, largest first, is rounded up or down, whichever
keeps the running total nearer to its target.  The others share what is then
left of the target, within the same two whole numbers.

The running totals are sums over small groups first, then within each group;
no source passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.plans.workspace import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
#: Share of its source from which a document is placed by itself.
LARGE_SHARE = 0.01
ROWS_PER_GROUP = 20_000


def word_count(text: Column) -> Column:
    """Words of the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most: int = MOST_COPIES) -> list[float]:
    """Targets in proportion to the weights that add up to all sizes, none above ``most`` times its size."""
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        free = [i for i in free if full and i not in full]
    return targets


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = (1, 2, 3), seed: int = 11, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``id``, ``size``, ``source_size``, ``target`` and the ``copies`` that the mix takes, with the columns of ``keep``.

    Sources are ordered by code point, null last, and weigh ``weights`` in
    turn.  Together they share the words of all documents; a target stops at
    three times its source's size and the excess goes to the others.  A
    document without words is taken 0 to 3 times and adds nothing.  Every row
    counts by itself, also without an id or with that of another row.  An equal
    input gives an equal mix.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "mix")
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"), word_count(F.col(text_column)).alias("size"), F.xxhash64(F.col(id_column).cast("long"), text_column).alias("digest"), F.struct(F.lit(0), *keep).alias("kept"))
    named.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    sized = spark.read.parquet(folder)
    # One row for each source; the driver only works out the targets.
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_out([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    sources = spark.createDataFrame(
        [(r["source"], r["size"], t, -(-r["n"] // ROWS_PER_GROUP)) for r, t in zip(totals, targets, strict=True)],
        "source string, source_size long, target double, parts int",
    )
    rows = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select("id", "row", "digest", "kept", sized["source"], "size", "source_size", "target", "parts")
    large = F.col("size") > LARGE_SHARE * F.col("source_size")

    placed = rows.where(large).groupBy("source", "source_size", "target").agg(F.sort_array(F.collect_list(F.struct("size", "digest", "row")), asc=False).alias("docs"))
    placed = placed.select("source", _place(F.col("docs"), F.col("target") / F.col("source_size")).alias("placed"))
    by_source = placed.select("source", (F.col("placed.given")).alias("given"), F.col("placed.size").alias("large_size"))
    large_docs = placed.select("source", F.explode("placed.docs").alias("d")).select(F.col("d.row").alias("row"), F.col("d.copies").alias("copies"))

    fewest, most = _whole(F.col("target") / F.col("source_size"))
    rate = F.greatest(fewest.cast("double"), F.least(most.cast("double"), (F.col("target") - F.coalesce("given", F.lit(0))) / (F.col("source_size") - F.coalesce("large_size", F.lit(0)))))
    small = rows.where(~large).join(F.broadcast(by_source.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")), "left")
    small = small.withColumn("rate", F.coalesce(F.when(F.col("source_size") > F.coalesce("large_size", F.lit(0)), rate), F.lit(0.0)))
    small = small.withColumn("class", F.floor(4 * F.log2(F.col("size") + 1))).withColumn("part", F.pmod("digest", F.col("parts")))
    groups = small.groupBy("source", "class", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(F.col("source").alias("g"), F.col("class").alias("c"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = small.join(groups, F.col("source").eqNullSafe(F.col("g")) & (F.col("class") == F.col("c")) & (F.col("part") == F.col("p")))
    order = Window.partitionBy("source", "class", "part").orderBy(F.xxhash64("digest", F.lit(seed)), "digest")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    rank = F.col("before") + F.row_number().over(order)
    crossed = F.floor(rank * F.col("rate") + offset) - F.floor((rank - 1) * F.col("rate") + offset)
    ids = ["id", "size", "source_size", "target", *(F.col("kept")[c].alias(c) for c in keep)]
    return ranked.select(*ids, crossed.alias("copies")).unionByName(rows.where(large).join(large_docs, "row").select(*ids, F.col("copies").cast("long").alias("copies")))


def _whole(rate: Column) -> tuple[Column, Column]:
    """The expected copies rounded down and up."""
    return F.floor(rate).cast("int"), F.least(F.lit(MOST_COPIES), F.ceil(rate).cast("int"))


def _place(docs: Column, rate: Column) -> Column:
    """Whole copies for a source's large documents, largest first, each rounded to keep the running total nearest to its target."""
    fewest, most = _whole(rate)

    def add(state: Column, doc: Column) -> Column:
        size = state["size"] + doc["size"]
        copies = F.greatest(fewest, F.least(most, F.round((size * rate - state["given"]) / doc["size"]).cast("int")))
        return F.struct(
            size.alias("size"), (state["given"] + copies * doc["size"]).alias("given"),
            F.concat(state["docs"], F.array(F.struct(doc["row"].alias("row"), copies.alias("copies")))).alias("docs"),
        )

    empty = F.struct(F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("given"), F.expr("cast(array() as array<struct<row: bigint, copies: int>>)").alias("docs"))
    return F.aggregate(docs, empty, add)
