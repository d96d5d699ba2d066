"""Texts as sequences of distinct chunks, so that a tokenizer sees each chunk once.

A chunk is white space followed by the non-space characters up to the next
white space. Byte-level BPE tokenizers split a text by a pattern whose matches
never run from a non-space character into white space, so the tokens of a text
are the tokens of its chunks, one after the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa

from shopcast.llm.words import SEPARATOR, text_buffer

# Last two bytes of the white-space characters beyond ASCII, in UTF-8.
_WIDE_SPACES = np.zeros(65536, bool)
_WIDE_SPACES[[0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F]] = True
_ALPHANUMERIC = np.isin(np.arange(256), [*map(ord, ascii_letters + digits)])
_MARK = np.isin(np.arange(256), [*map(ord, punctuation)])


@dataclass
class Chunks:
    distinct: list[bytes]
    index: np.ndarray  # number of each chunk, text after text
    first: np.ndarray  # each text's first chunk, and the number of chunks


def split_chunks(column: pa.Array, at_marks: bool = False) -> Chunks:
    """The chunks of each text; ``at_marks`` also cuts between an ASCII letter or digit and a punctuation mark
    after it, where these tokenizers always do, so that fewer chunks differ."""
    data, offsets = text_buffer(column)
    space = SEPARATOR[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    if len(data) > 2:
        pair = (data[:-2].astype(np.uint16) << 8) | data[1:-1]
        cut[2:-1] &= ~_WIDE_SPACES[pair]
    if at_marks:
        cut[1:-1] |= _ALPHANUMERIC[data[:-1]] & _MARK[data[1:]]
    cut[offsets] = True
    cut[-1] = False
    start = np.flatnonzero(cut)
    ends = np.append(start, len(data)).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return Chunks(chunks.dictionary.to_pylist(), chunks.indices.to_numpy(), np.searchsorted(start, offsets))


def gather(values: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` ones of the lists that ``offsets`` cut ``values`` into, joined, and their offsets."""
    lengths = np.diff(offsets)[wanted]
    ends = np.append(0, np.cumsum(lengths))
    at = np.arange(ends[-1]) + np.repeat(offsets[wanted] - ends[:-1], lengths)
    return values[at], ends


def int_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow lists of 32-bit integers from joined values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))
