"""Words and word shingles of whole text columns, as numpy arrays.

Texts stay UTF-8 bytes: both word rules used here are sets of ASCII bytes, so
no text is decoded. A text column becomes one byte buffer, the words of all its
rows become two position arrays, and hashes are computed for all words at once.
Rows are never cut; `slices_by_bytes` only groups whole rows so that the
temporary arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
#: Rows of one slice; a row number then fits into the top 12 bits of a sort key.
SLICE_ROWS = 4096
SHINGLE = 5


def _table(separators: set[int]) -> bytes:
    return bytes(0 if b in separators else 1 for b in range(256))


#: Words are runs of anything but space, tab, line feed, VT, FF and CR.
SPACED = _table({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALNUM = _table({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words:
    """The words of a text column: bytes, word positions and each row's first word."""

    def __init__(self, column: pa.Array, inside: bytes = SPACED, lower: bool = True):
        data, self.row_starts = text_bytes(column)
        self.data = data.translate(LOWER) if lower else data
        flags = np.frombuffer(self.data.translate(inside), np.int8)
        before, after = np.zeros_like(flags), np.zeros_like(flags)
        before[1:], after[:-1] = flags[:-1], flags[1:]
        rows = self.row_starts[:-1][np.diff(self.row_starts) > 0]
        before[rows] = 0
        after[rows[1:] - 1] = 0
        self.starts = np.flatnonzero(flags > before)
        self.ends = np.flatnonzero(flags > after) + 1
        self.first = np.searchsorted(self.starts, self.row_starts)

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of other ascending spans of the bytes."""
        first, last = (self.starts, self.ends) if starts is None else (starts, ends)
        out = np.empty(len(first), np.uint64)
        data = np.frombuffer(self.data, np.uint8)
        lo = 0
        while lo < len(first):
            hi = max(lo + 1, int(np.searchsorted(last, first[lo] + 1_000_000)))
            base, end = first[lo], last[hi - 1]
            power, inverse = _powers(1 << int(end - base).bit_length())
            total = np.zeros(end - base + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data[base:end]] * power[:end - base], out=total[1:])
            at = first[lo:hi] - base
            out[lo:hi] = mix((total[last[lo:hi] - base] - total[at]) * inverse[at])
            lo = hi
        return out


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """All texts end to end and where each row starts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return b"", np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if data else b""), offsets - offsets[0]


def slices_by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text",
                    most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about `most` text bytes each."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, lo = np.cumsum(size, dtype=np.int64), 0
        while lo < batch.num_rows:
            reach = (total[lo - 1] if lo else 0) + most
            hi = min(max(lo + 1, int(np.searchsorted(total, reach, side="right"))), lo + SLICE_ROWS)
            yield batch.slice(lo, hi - lo)
            lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside each row, and each row's first run.

    A row with fewer words, but not none, has one run: all of them.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], counts)
    left = np.repeat(np.minimum(n, size), counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _STEP + np.where(left > k, padded[at + k], np.uint64(0))
    return mix(total + left.astype(np.uint64)), out_first


def distinct_per_row(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, kept to 52 bits; for at most 4,096 rows."""
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((rows << np.uint64(52)) | (hashes >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    starts = np.searchsorted(keys, np.arange(len(first) - 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), np.append(starts, len(keys))


_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    def run(x: int) -> np.ndarray:
        out = np.full(n, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))
