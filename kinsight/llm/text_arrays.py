"""Whole-batch text handling in numpy: word bounds and rolling hashes.

Texts arrive as Arrow string columns.  Their bytes already lie side by side in
one buffer, so words are found and hashed for thousands of documents with a
few array operations.  White space means the bytes 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240).integers(1, 2**63, 256, dtype=np.uint64)


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 1 << 14) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of at most ``max_rows`` rows and about ``max_bytes``.

    A longer text makes a block of its own.  Nulls count as empty texts.  Columns of
    bytes are taken in the same way.
    """
    column = pc.fill_null(column, "").cast(pa.large_string()) if pa.types.is_string(column.type) else column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (plus the total)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


class _Powers:
    """Powers of the hash base and of its inverse, kept for reuse; travels to tasks empty."""

    def __init__(self) -> None:
        self._kept: tuple[np.ndarray, np.ndarray] | None = None

    def __reduce__(self):
        return _Powers, ()

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self._kept is None or len(self._kept[0]) < n:
            size = (1 << max(20, (n - 2).bit_length())) + 1
            out = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                p = np.full(size, base, dtype=np.uint64)
                p[0] = 1
                out.append(np.cumprod(p, dtype=np.uint64))
            self._kept = (out[0], out[1])
        return self._kept


_powers = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def equal_span_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """``span_hashes`` of all runs of ``length`` values, by their starts."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=sums[1:])
    h = sums[length:] - sums[:-length]
    h *= down[:len(h)]
    h += np.uint64(length)
    return mix(h)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, to be hashed by ``span_hashes``."""
    return _BYTE_VALUES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word."""
    return span_hashes(byte_values(data), starts, ends)
