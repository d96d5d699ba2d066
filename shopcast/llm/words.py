"""Words of an Arrow text column as positions and 64-bit hashes, read straight from its UTF-8 buffer.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All steps are whole-array numpy operations, so a
task's cost is a few nanoseconds a byte, and memory is a small multiple of one
block of text (``BLOCK_BYTES``, or the longest text if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SEPARATOR = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

# An odd multiplier has an inverse modulo 2**64, so the hash of any stretch follows from two prefix sums.
_BASE = 0x9E3779B97F4A7C15 | 5
_TABLE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, up to ``n``."""
    if len(_POWERS[0]) <= n:
        size = max(2 * len(_POWERS[0]), n + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of ``values[start:end]`` for every pair of positions."""
    power, inverse = _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offset of each text in them (nulls count as empty)."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``most`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
        # Workers stay for later tasks, so what a large batch took goes back at once.
        pa.default_memory_pool().release_unused()


@dataclass
class Words:
    data: np.ndarray  # the block's bytes
    offsets: np.ndarray  # where each text starts in them, and the end
    start: np.ndarray  # byte positions of the words
    end: np.ndarray
    first: np.ndarray  # each text's first word, and the number of words

    @property
    def text_of(self) -> np.ndarray:
        """Row of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, table: np.ndarray = _TABLE) -> np.ndarray:
        """Hash of each word; ``table`` gives each byte value its number."""
        return stretch_hashes(table[self.data], self.start, self.end)


def find_words(column: pa.Array) -> Words:
    data, offsets = text_buffer(column)
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1 : len(data)]
    ends[:-1] &= ~inside[1:] | edge[1 : len(data)]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions of all windows of ``length`` words that lie within one text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= length)


def string_array(data: np.ndarray, offsets: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Texts as an Arrow string array, from their bytes and offsets; ``missing`` marks the nulls."""
    out = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.string())
    return out if missing is None or not missing.any() else pc.if_else(pa.array(missing), pa.scalar(None, pa.string()), out)
