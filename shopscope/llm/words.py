"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

The operators that count or compare words run this inside Arrow tasks. A word is a run of
bytes that a byte table accepts; every separator is an ASCII character, so working on bytes
gives the same words as working on code points. Letters A-Z count as their lower-case forms.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds a task's memory; a
#: longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def _byte_table(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Bytes of words between white space, and of words of letters and digits (any byte of a
#: non-ASCII character counts as a letter).
SPACED = _byte_table([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = _byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _folded_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _folded_values()
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


@dataclass
class Words:
    """Words of a slice of texts: ``first[i]:first[i + 1]`` are those of its i-th text."""

    rows: slice  # the texts' places in the batch
    bounds: np.ndarray  # where each text begins and ends in ``data``
    first: np.ndarray
    starts: np.ndarray  # of each word, in bytes of ``data``
    ends: np.ndarray
    hashes: np.ndarray  # 64 bits of each word's lower-case form
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Each word's text, from 0 within the slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words_of(texts: pa.Array | pa.ChunkedArray, table: np.ndarray) -> Iterator[Words]:
    """The words of every text of a column, slice by slice."""
    for rows, data, bounds in text_slices(texts):
        yield _slice(data, bounds, table, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """64-bit hashes of byte runs; ``values`` says which bytes count as equal."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of a text column: rows, their bytes joined, and where each row begins and ends; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        until = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        until = min(max(until, row + 1), len(texts))
        yield slice(row, until), data[offsets[row] : offsets[until]], offsets[row : until + 1] - offsets[row]
        row = until


def _slice(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, rows: slice) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    here = inside[1:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(here & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(here & (~inside[2:] | edge[1:])) + 1
    hashes = span_hashes(data, starts, ends)
    return Words(rows, bounds, np.searchsorted(starts, bounds), starts, ends, hashes, data)


def _factor(k: int) -> np.uint64:
    return np.uint64(pow(0xD1342543DE82EF95, k + 1, 1 << 64))


def windows(words: Words, size: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and each run's first word.

    With ``whole``, a text of fewer words (but not none) gives one run: all its words.
    """
    n = len(words.hashes)
    owner_end = np.repeat(words.first[1:], words.counts())
    begins = np.flatnonzero(np.arange(n) + size <= owner_end)
    total = np.zeros(len(begins), np.uint64)
    for k in range(size):
        total += words.hashes[begins + k] * _factor(k)
    if whole:
        short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
        if len(short):
            sums = np.zeros(len(short), np.uint64)
            for k in range(size - 1):
                has = words.counts()[short] > k
                sums[has] += words.hashes[words.first[short][has] + k] * _factor(k)
            begins = np.concatenate([begins, words.first[short]])
            total = np.concatenate([total, sums])
            order = np.argsort(begins, kind="stable")
            begins, total = begins[order], total[order]
    return mix(total), begins
