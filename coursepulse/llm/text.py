"""Vectorised scanning of Arrow text columns: words, lines and 64-bit hashes of spans.

Everything here works on UTF-8 bytes with numpy, one block of whole texts at a
time, so memory follows the block (or the longest single text), not the batch.
A byte of 0x80 or more always belongs to a multi-byte character, which lets the
byte classes below stand for classes of characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes of a word when only blanks (space, tab, line and page breaks) separate words.
NON_BLANK = np.ones(256, dtype=bool)
NON_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of a word when only ASCII letters, digits and all non-ASCII characters count.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that what is made from their texts stays small at any time."""
    for batch in batches:
        for row, end, _, _ in blocks(batch.column(column), max_bytes):
            yield batch.slice(row, end - row)


def giving_back(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task`` with its memory returned to the system at its end.

    Python workers serve many tasks. What one task freed would otherwise stay with its
    worker, beside all that later stages need in other workers and in the JVM.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        _powers.cache_clear()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)
    return run


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True bytes; a run never crosses from one text into the next."""
    before = np.zeros(len(inside) + 1, dtype=bool)
    before[1:] = inside
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    padded = np.zeros(len(inside) + 1, dtype=bool)
    padded[:-1] = inside
    change = before != padded
    joined = cuts[inside[cuts] & inside[cuts - 1]] if len(cuts) else cuts
    edges = np.flatnonzero(change)
    if len(joined):  # two texts that touch without a separator: end one run and start another
        joined = np.unique(joined)
        edges = np.sort(np.concatenate([edges, joined, joined]))
    return edges[::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward = np.full(size, _BASE, dtype=np.uint64)
    back = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    forward[0] = back[0] = 1
    return np.cumprod(forward), np.cumprod(back)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of them."""
    return _powers(1 << max(16, int(length).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of ``values`` follows by one subtraction."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs [start, end) behind ``prefix_sums``, equal for equal content."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (hashes, starts, ends, first) of all words; words first[i]:first[i+1] are text i's."""
    starts, ends = runs(word_bytes[data], offsets)
    hashes = span_hashes(byte_sums(LOWER[data] if lower else data), starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words and the index of each window's first word."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(max(0, len(hashes) - length + 1))
    at = at[text[at] == text[at + length - 1]]
    return span_hashes(prefix_sums(hashes), at, at + length), at
