"""Words of whole Arrow text columns as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts stay UTF-8 bytes: the separators are
ASCII, so no decoding is needed.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, few enough for the processor's cache; a longer single text is handled alone.
SLICE_BYTES = 1 << 19

# After one array of this size is freed, the allocator keeps memory for the next pass
# over a slice instead of returning it page by page, which costs more than the pass.
# Larger arrays, which hold a whole batch, still go back at once.
del [np.ones(8 << 20, np.uint8)][0]

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= _B
    x ^= x >> np.uint64(29)
    x *= _A
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Texts:
    """Consecutive texts: text i is data[bounds[i]:bounds[i + 1]]; eight zero bytes follow the last."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, LOWER[self.data], self.bounds)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in slices of about ``limit`` bytes; together they cover every row once."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        part = np.zeros(ends[stop] - ends[row] + 8, np.uint8)
        part[:-8] = data[ends[row] : ends[stop]]
        yield Texts(row, part, ends[row : stop + 1] - ends[row])
        row = stop


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; a run never crosses a text's bounds."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (with a closing total)."""
    start, end = spans(~SPACE[texts.data[: texts.bounds[-1]]], texts.bounds)
    return start, end, np.searchsorted(start, texts.bounds)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, read eight bytes at a time."""
    eights = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
    left = end - start
    out = left.astype(np.uint64)
    # The last bytes are padded with zeros, so text that ends in a zero byte starts from another number.
    zero = np.flatnonzero(data[end - 1] == 0)
    out[zero] += mix(out[zero])
    active, at = np.arange(len(start)), start
    while len(active):
        piece = eights[at] & _MASKS[np.minimum(left, 8)]
        out[active] = mix((out[active] ^ piece) * _A + _B)
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return out


def owners(firsts: np.ndarray) -> np.ndarray:
    """For each item, the text that holds it, from the index of each text's first item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def shingles(words: np.ndarray, firsts: np.ndarray, width: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and the index of each text's first one.

    With ``whole``, a text that has words but fewer than ``width`` gives its
    whole sequence as one shingle; otherwise it gives none.
    """
    counts = np.diff(firsts)
    made = np.maximum(counts - width + 1, 0)
    if whole:
        made[(counts > 0) & (counts < width)] = 1
    out_firsts = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out_firsts[-1]) + np.repeat(firsts[:-1] - out_firsts[:-1], made)
    out = np.zeros(len(at), np.uint64)
    last = np.repeat(firsts[1:], made) if whole else None
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        term = padded[at + k]
        out = mix(out * _A + (term if last is None else np.where(at + k < last, term, np.uint64(0))))
    return out, out_firsts


def distinct_in_text(keys: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys in ascending order, and the index of each text's first one."""
    text = owners(firsts)
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    counts = np.bincount(text[new], minlength=len(firsts) - 1)
    return keys[new], np.concatenate([[0], np.cumsum(counts)])
