"""Logs with pseudonyms in place of client addresses.

A pseudonym is a keyed hash (HMAC-SHA-256) of the address as written.  Without
the key nobody can work it out for a guessed address, so trying all addresses
does not help.  It is written like an IPv6 address, which every report reads.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import fields as fx
from logweave.operators.parse import parse_access_log, parse_edge_log
from logweave.sources.lines import distinct_lines

BLOCK_BYTES = 64


def pseudonym(address: Column, secret: str) -> Column:
    """The first 128 bits of the address's keyed hash, as eight groups of four digits."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, address.cast("binary")), 256))), 256)
    return F.concat_ws(":", *[F.substring(digest, 4 * i + 1, 4) for i in range(8)])


def masked_logs(access_lines: DataFrame, edge_lines: DataFrame, secret: str, path: str) -> DataFrame:
    """Write all lines with masked addresses to ``<path>/known=true`` and return them.

    Lines without a readable address may hide one elsewhere and go to
    ``<path>/known=false``; edge lines that name their client as ``-`` are kept.
    """
    access = distinct_lines(parse_access_log(access_lines, keep=("value",), fields=("ip",))).select(
        F.lit("access").alias("layout"), "file", "offset", "value", "ip", F.lit(1).alias("start"), F.col("ip").isNotNull().alias("known")
    )
    start = F.instr("value", " client=") + len(" client=")
    nobody = fx.extract(fx.strip_final_cr(F.col("value")), fx.EDGE_IP) == "-"
    edge = distinct_lines(parse_edge_log(edge_lines, keep=("value",), fields=("ip",))).select(
        F.lit("edge").alias("layout"), "file", "offset", "value", "ip", start.alias("start"), F.coalesce(F.col("ip").isNotNull() | nobody, F.lit(False)).alias("known")
    )
    hidden = F.concat(F.expr("left(value, start - 1)"), pseudonym(F.col("ip"), secret), F.expr("substring(value, start + length(ip))"))
    lines = access.unionByName(edge).select("layout", "file", "offset", F.coalesce(hidden, "value").alias("value"), "known")
    # One pass writes both; the folder keeps them apart.
    lines.write.mode("errorifexists").partitionBy("known").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path).where("known").drop("known")
