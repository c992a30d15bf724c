"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing with bins of variable capacity: the longest piece goes
first, into the open bin that it fills best.  If none has room, a new bin opens.
Each permitted length is tried on the pieces still waiting, and the one that
costs least for each token that it would hold is taken.  A long sequence costs
more than its tokens, as each of them attends to all before it; a short one
leaves more room unused.  At the end every bin shrinks to the smallest permitted
length that holds its contents.

Documents longer than the longest sequence are cut into full sequences and a
rest, so nothing is lost.  Pieces are dealt out to shards by a hash of their
number, so missing or repeated ids do not crowd one of them; each shard is packed by itself and wastes at most its last bins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.mixing import word_count
from logweave.plans.workspace import stored

LENGTHS = (256, 512, 1024, 2048)
#: What a sequence costs besides its tokens, in tokens.
SEQUENCE_COST = 16
#: Length at which attention costs as much as all the rest: six times the width of the model to be trained.
ATTENTION_LENGTH = 6 * 4096
PIECES_PER_SHARD = 20_000


def sequence_cost(length: int) -> float:
    """What training on one sequence costs, in tokens without attention."""
    return SEQUENCE_COST + length + length**2 / ATTENTION_LENGTH


def expected_fill(waiting: Sequence[int], room: int) -> int:
    """Tokens that fit into ``room`` when the longest of the ascending ``waiting`` sizes that fits goes first."""
    filled, at = 0, len(waiting)
    while at := bisect_right(waiting, room - filled, 0, at):
        at -= 1
        filled += waiting[at]
    return filled


def pack_pieces(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, and each bin's final length; no piece may exceed the longest length."""
    sizes, lengths = np.asarray(sizes, np.int64), sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    waiting = np.sort(sizes).tolist()
    bins, filled, room = np.zeros(len(sizes), np.int64), [], []
    for i in order:
        size = waiting.pop()
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left = min((n for n in lengths if n >= size), key=lambda n: cost(n) / (size + expected_fill(waiting, n - size)))
            b = len(filled)
            filled.append(0)
        bins[i] = b
        filled[b] += size
        if left > size:
            insort(room, (left - size, b))
    return bins, np.asarray(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, np.int64)


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lengths: Sequence[int] = LENGTHS, with_text: bool = False) -> DataFrame:
    """One row per piece: ``id``, ``start`` (first word), ``size``, ``shard``, ``bin`` and the bin's ``length``.

    A document has one token for each word and one for its end, so an empty or
    null text is one token.  Repeated rows are packed as often as they occur.
    With ``with_text``, each row also has its piece's ``text``; a document's
    pieces, in order, spell its whole text, if that has any word.
    """
    longest = max(lengths)
    text, tokens = F.col(text_column), (word_count(F.col(text_column)) + 1).alias("tokens")
    sized = docs.select(F.col(id_column).cast("long").alias("id"), tokens, *([_words(text).alias("words")] if with_text else []))
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(longest).cast("long"))
    if with_text:
        part = lambda start: F.array_join(F.slice("words", (start + 1).cast("int"), longest), "")
        pieces = sized.select("id", "tokens", F.inline(F.transform(starts, lambda s: F.struct(s.alias("start"), part(s).alias("text")))))
    else:
        pieces = sized.withColumn("start", F.explode(starts))
    size = F.least(F.lit(longest), F.col("tokens") - F.col("start")).cast("int").alias("size")
    pieces = stored(pieces.select(F.monotonically_increasing_id().alias("piece"), "id", "start", size, *(["text"] if with_text else [])), "pieces")
    shards = -(-pieces.count() // PIECES_PER_SHARD) or 1

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "start", "piece"], ignore_index=True)
        rows["bin"], final = pack_pieces(rows["size"].to_numpy(), lengths)
        rows["length"] = final[rows["bin"]]
        return rows

    dealt = pieces.drop("text").withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards)).cast("int"))
    packed = dealt.groupBy("shard").applyInPandas(pack_shard, "piece long, id long, start long, size int, shard int, bin long, length int")
    return (packed.join(pieces.select("piece", "text"), "piece") if with_text else packed).drop("piece")


def _words(text: Column) -> Column:
    """The words of a text, each with the white space after it, the first also with what stands before it."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
