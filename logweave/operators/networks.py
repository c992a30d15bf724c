"""Networks that much of the traffic comes from, each without its busy parts.

An address is written as hexadecimal digits, so that every network around it is
a prefix.  Lines are added up by address, then network by network outwards;
what a reported network holds is not counted again for those around it.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.plans.workspace import stored

SHARE = 0.01
#: Network sizes in bits, from the smallest network up.
IPV4_BITS = (32, 24, 16, 8)
IPV6_BITS = (128, 64, 48, 32)

BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"^{BYTE}(?:\.{BYTE}){{3}}\z"
IPV6_PART = r"^(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?\z"


def ipv4_digits(text: Column) -> Column:
    """Eight hexadecimal digits of a dotted address; NULL when it is not valid."""
    digits = F.transform(F.split(text, r"\."), lambda b: F.lpad(F.hex(b.try_cast("long")), 2, "0"))
    return F.when(text.rlike(IPV4), F.lower(F.array_join(digits, "")))


def ipv6_digits(address: Column) -> Column:
    """32 hexadecimal digits of an IPv6 address in any spelling; NULL when it is not valid."""
    dotted = F.regexp_extract(address, r":([^:]*\.[^:]*)\z", 1)
    last = ipv4_digits(dotted)
    hexadecimal = F.concat(F.regexp_extract(address, r"^(.*:)", 1), F.substring(last, 1, 4), F.lit(":"), F.substring(last, 5, 4))
    # The double colon stands for as many zeros as are missing.
    parts = F.split(F.lower(F.when(dotted == "", address).otherwise(hexadecimal)), "::")
    sides = F.transform(parts, lambda p: F.filter(F.split(p, ":"), lambda g: g != ""))
    written = F.size(F.flatten(sides))
    valid = F.forall(parts, lambda p: p.rlike(IPV6_PART)) & F.when(F.size(parts) == 1, written == 8).otherwise((F.size(parts) == 2) & (written < 8))
    digits = F.transform(sides, lambda s: F.array_join(F.transform(s, lambda g: F.lpad(g, 4, "0")), ""))
    return F.when(valid, F.concat(F.get(digits, F.lit(0)), F.repeat(F.lit("0000"), 8 - written), F.coalesce(F.get(digits, F.lit(1)), F.lit(""))))


def with_text(networks: DataFrame) -> DataFrame:
    """Adds ``network``, the usual text of a network given by its ``digits`` and ``bits``.

    IPv6 addresses lose leading zeros, and the first longest run of zero groups
    becomes a double colon.
    """
    full = F.rpad("digits", F.when(F.col("ipv4"), 8).otherwise(32), F.lit("0"))
    bytes_ = [F.conv(F.substring("full", 2 * i + 1, 2), 16, 10) for i in range(4)]
    groups = [F.lower(F.conv(F.substring("full", 4 * i + 1, 4), 16, 16)) for i in range(8)]
    runs = F.array(*[F.lit(":0" * n + ":") for n in range(8, 1, -1)])
    shown = networks.withColumn("full", full).withColumn("text", F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":")))
    shown = shown.withColumn("run", F.get(F.filter(runs, lambda r: F.col("text").contains(r)), F.lit(0)))
    short = F.expr("coalesce(concat(substring_index(text, run, 1), '::', substring(text, instr(text, run) + length(run))), text)")
    ipv6 = F.regexp_replace(short, r"^:(?!:)|(?<!:):\z", "")
    address = F.when(F.col("ipv4"), F.concat_ws(".", *bytes_)).otherwise(ipv6)
    return shown.withColumn("network", F.concat(address, F.lit("/"), "bits")).drop("full", "text", "run")


def busiest_networks(hits: DataFrame, share: float = SHARE) -> DataFrame:
    """Networks with at least ``share`` of all lines, not counting the smaller reported networks in them.

    Takes rows with ``ip``; those without a valid address do not count.
    ``requests`` are all lines of a network, ``own_requests`` those in no
    smaller reported one.  At most ``1 / share`` networks can be reported, so
    the ones found travel along with the sums.
    """
    digits = F.coalesce(ipv4_digits(F.col("ip")), ipv6_digits(F.col("ip")))
    addresses = hits.groupBy("ip").agg(F.count("*").alias("requests")).select(digits.alias("digits"), "requests").where("digits is not null")
    level = stored(addresses, "addresses")
    total = level.agg(F.sum("requests")).first()[0] or 0
    least = max(1, ceil(Decimal(str(share)) * total))

    is_ipv4 = F.length("digits") == 8
    level = level.select(is_ipv4.alias("ipv4"), "digits", "requests", F.col("requests").alias("own"), F.expr("cast(array() as array<struct<ipv4: boolean, digits: string, bits: int, requests: bigint, own_requests: bigint>>)").alias("found"))
    for ipv4_bits, ipv6_bits in zip(IPV4_BITS, IPV6_BITS, strict=True):
        inside = F.when(F.col("ipv4"), F.expr(f"left(digits, {ipv4_bits // 4})")).otherwise(F.expr(f"left(digits, {ipv6_bits // 4})"))
        sums = level.groupBy("ipv4", inside.alias("digits")).agg(
            F.sum("requests").alias("requests"), F.sum("own").alias("own"), F.flatten(F.collect_list(F.when(F.size("found") > 0, F.col("found")))).alias("found")
        )
        busy = F.col("own") >= least
        bits = F.when(F.col("ipv4"), ipv4_bits).otherwise(ipv6_bits)
        more = F.concat("found", F.array(F.struct("ipv4", "digits", bits.alias("bits"), "requests", F.col("own").alias("own_requests"))))
        level = sums.select("ipv4", "digits", "requests", F.when(busy, 0).otherwise(F.col("own")).alias("own"), F.when(busy, more).otherwise(F.col("found")).alias("found"))
    return with_text(level.select(F.inline("found"))).select("network", "requests", "own_requests")
