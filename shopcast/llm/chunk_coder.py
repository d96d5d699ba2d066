"""Token ids of text chunks, with a memory of the chunks seen before."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shopcast.llm.chunks import gather, split_chunks

REMEMBERED = 600_000  # chunks, about 100 MB


class ChunkCoder:
    """Encodes each different chunk of a text once, and up to ``REMEMBERED`` of them only once in all.

    ``code`` takes new chunks and returns their joined ids and the number of each one's.
    """

    def __init__(self, code: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._code = code
        self._number: dict[bytes, int] = {}
        self._values, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _chunk_ids(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        known = len(self._ends) - 1
        number = np.fromiter((self._number.get(c, -1) for c in chunks), np.int64, len(chunks))
        fresh = np.flatnonzero(number < 0)
        new = [chunks[i] for i in fresh]
        coded, lengths = self._code([c.decode() for c in new])
        values = np.append(self._values, coded)
        ends = np.append(self._ends, self._ends[-1] + np.cumsum(lengths))
        number[fresh] = known + np.arange(len(fresh))
        if known + len(fresh) <= REMEMBERED:
            self._number.update(zip(new, range(known, known + len(fresh)), strict=True))
            self._values, self._ends = values, ends
        return gather(values, ends, number)

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of all texts, each followed by the id ``end`` if there is one, and where each text's begin."""
        chunks = split_chunks(column, at_marks=True)
        values, ends = self._chunk_ids(chunks.distinct)
        if end is None:
            ids, at = gather(values, ends, chunks.index)
            return ids, at[chunks.first]
        values, ends = np.append(values, np.int32(end)), np.append(ends, len(values) + 1)
        wanted = np.insert(chunks.index.astype(np.int64), chunks.first[1:], len(ends) - 2)
        ids, at = gather(values, ends, wanted)
        return ids, at[chunks.first + np.arange(len(chunks.first))]


@lru_cache(maxsize=2)
def chunk_coder(definition: str) -> ChunkCoder:
    """The coder of a tokenizers library's JSON definition; a Python worker keeps it for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def code(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.int32, lengths.sum()), lengths

    return ChunkCoder(code)
