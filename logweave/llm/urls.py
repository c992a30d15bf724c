"""URL rules as wildcard patterns, all tested at once in one bit-parallel automaton.

Every pattern is laid out over bits, one for each of its positions, packed into
as many 64-bit words as the patterns need.  One step per byte of a URL moves
all patterns of all URLs of a batch: shift, keep the bits whose next byte fits
(Shift-And), and keep those that stand at a wildcard.  The cost per byte does
not depend on which patterns match.

Patterns are tested against host and path, ``shop.example.org/a/b``: ``*``
stands for any run of characters without ``/``, ``**`` for any run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import text_slices


@dataclass(frozen=True)
class Rule:
    """One verdict (``allow`` or ``block``) for the URLs that fit one of the patterns."""

    name: str
    verdict: str
    patterns: tuple[str, ...]


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and a beginning of the path, such as ``example.org/es/``."""
    return Rule(site, verdict, (f"{site}**", f"*.{site}**"))


SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)

#: Pages that hold no text of their own, wherever they lie.
PAGE_RULES = tuple(
    Rule(p, "block", (p,))
    for p in (
        "**/login**", "**/signin**", "**/logout**", "**/cart/**", "**/checkout/**", "**/search/**", "**/wp-admin/**",
        "**/cgi-bin/**", "**.jpg", "**.png", "**.gif", "**.zip", "**.exe", "**.mp4", "ads.*/**", "*.ads.*/**",
    )
)


class Automaton:
    """Bit masks of a list of patterns over UTF-8 bytes."""

    def __init__(self, patterns: Sequence[str]):
        literals, stars, first, last = [], {}, [], []
        for pattern in patterns:
            first.append(len(literals))
            literals.append(None)
            raw = pattern.encode()
            i = 0
            while i < len(raw):
                if raw[i] == ord("*"):
                    wide = raw[i : i + 2] == b"**"
                    stars[len(literals) - 1] = wide or stars.get(len(literals) - 1, False)
                    i += 2 if wide else 1
                else:
                    literals.append(raw[i])
                    i += 1
            last.append(len(literals) - 1)
        self.words = len(literals) // 64 + 1
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        for at, byte in enumerate(literals):
            if byte is not None:
                self.step[byte, at // 64] |= np.uint64(1 << at % 64)
        for at, wide in stars.items():
            self.stay[:, at // 64] |= np.uint64(1 << at % 64)
            if not wide:
                self.stay[ord("/"), at // 64] &= ~np.uint64(1 << at % 64)
        for at in first:
            self.begin[at // 64] |= np.uint64(1 << at % 64)
        self.last = np.array(last)

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text (rows) and pattern (columns), whether the whole text fits."""
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][longest_first], lengths[longest_first]
        state = np.tile(self.begin, (len(starts), 1))
        open_texts = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
        for i, n in enumerate(open_texts):
            byte, now = data[starts[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        out = np.empty((len(starts), len(self.last)), bool)
        out[longest_first] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1)
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, id_column: str, url_column: str, rules: Sequence[Rule] = SITE_RULES, others: Sequence[Rule] = PAGE_RULES
) -> DataFrame:
    """Id, host, path, rule and verdict of every row.

    Of the ``rules`` that fit, the one with the longest name wins (the earlier
    one of equals).  Without one, ``rule`` is null and ``others`` decide in the
    same way; what fits nothing is allowed.  Null and malformed URLs have an
    empty host and path and fit nothing.
    """
    ranked = [*sorted(rules, key=lambda r: -len(r.name)), *sorted(others, key=lambda r: -len(r.name))]
    automaton = Automaton([p for r in ranked for p in r.patterns])
    firsts = np.cumsum([0, *(len(r.patterns) for r in ranked)])[:-1]
    names = pa.array([*(r.name if r in rules else None for r in ranked), None], pa.string())
    verdicts = pa.array([*(r.verdict for r in ranked), "allow"], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(3)):
                fits = np.logical_or.reduceat(automaton.matches(texts.data, texts.bounds), firsts, axis=1)
                best = np.where(fits.any(1), fits.argmax(1), len(ranked))
                own = [batch.column(i).slice(texts.first, len(texts)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*own, names.take(pa.array(best)), verdicts.take(pa.array(best))], names=["id", "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column).cast("long").alias("id"), host.alias("host"), path.alias("path"))
    return parts.withColumn("address", F.concat("host", "path")).mapInArrow(judge, "id long, host string, path string, rule string, verdict string")
