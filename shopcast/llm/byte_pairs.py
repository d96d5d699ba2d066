"""Byte-level BPE encoding and decoding by a rank file.

A word is a match of the split pattern. Its bytes are tokens at first; then, at
each step, the adjacent pair that forms the token of the lowest rank becomes that
token. A step is taken for all words of one length at once, which are the rows of
a matrix of tokens. It shortens each of them by one, so that they join the next
shorter words for the next step.

That takes the square of a word's length, so the merges of a word of over
``LONG_WORD`` bytes are taken from a heap instead.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.chunk_coder import ChunkCoder
from shopcast.llm.chunks import int_lists
from shopcast.llm.words import blocks

# The split pattern of the rank files, with white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BLOCK = 2 << 20
LONG_WORD = 64
_NONE = np.iinfo(np.int32).max  # no token


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file's lines (a token in base64 and its rank on each)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    return parse_ranks(_read(path))


class Merges:
    """The token that each pair of tokens forms."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._size = 1 + max(ranks.values())
        formed = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    formed[left * self._size + right] = rank
        self._pairs = np.array([*sorted(formed), self._size**2])
        self._tokens = np.array([*(formed[p] for p in self._pairs[:-1].tolist()), _NONE], np.int32)

    def token_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) * self._size + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._tokens[at], _NONE)

    def merge(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the words, as the positions of some words and a matrix with a row of ids for each, until all are done."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        data = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        width = sizes.max(initial=1)
        word, ids, pairs = np.zeros(0, np.int64), np.zeros((0, width), np.int32), np.zeros((0, width - 1), np.int32)
        for width in range(width, 0, -1):
            new = np.flatnonzero(sizes == width)
            new_ids = data[starts[new, None] + np.arange(width)]
            word, ids = np.append(word, new), np.concatenate([ids, new_ids])
            if width == 1:
                break
            pairs = np.concatenate([pairs, self.token_of(new_ids[:, :-1], new_ids[:, 1:])])
            at = pairs.argmin(axis=1)
            token = pairs[np.arange(len(at)), at]
            last = token == _NONE
            yield word[last], ids[last]
            word, ids, pairs, at, token = (x[~last] for x in (word, ids, pairs, at, token))
            row = np.arange(len(word))
            ids[row, at] = token
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(row), width - 1)
            pairs = pairs[np.arange(width - 1) != at[:, None]].reshape(len(row), width - 2)
            row, k = np.flatnonzero(at > 0), at[at > 0]
            pairs[row, k - 1] = self.token_of(ids[row, k - 1], ids[row, k])
            row, k = np.flatnonzero(at < width - 2), at[at < width - 2]
            pairs[row, k] = self.token_of(ids[row, k], ids[row, k + 1])
        yield word, ids


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a long word. A heap yields the adjacent pair of the lowest rank (ties: the first) in each step."""
    size = len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    heap = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if after[start] != middle or after[middle] != end:
            continue  # one of the two has been merged since
        after[start], after[middle], before[end] = end, -1, start
        pairs = [(start, end, after[end])] if end < size else []
        if start:
            pairs.append((before[start], start, end))
        for left, cut, right in pairs:
            rank = ranks.get(word[left:right])
            if rank is not None:
                heappush(heap, (rank, left, cut, right))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : after[at]]])
        at = after[at]
    return ids


@lru_cache(maxsize=2)
def pair_coder(rank_lines: bytes) -> ChunkCoder:
    """The coder of a rank file's lines; a Python worker keeps it for its next tasks."""
    ranks = parse_ranks(rank_lines)
    merges = Merges(ranks)
    find = regex.compile(PATTERN).findall

    def code(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [find(c) for c in chunks]
        words = [w.encode() for f in found for w in f]
        whole = np.fromiter((ranks.get(w, -1) for w in words), np.int32, len(words))
        long = np.fromiter((len(w) > LONG_WORD for w in words), bool, len(words))
        tokens, others = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & ~long)
        done = [(tokens, whole[tokens, None])]
        done += [(others[at], ids) for at, ids in merges.merge([words[i] for i in others])]
        done += [(np.array([i]), np.array([merge_long(words[i], ranks)])) for i in np.flatnonzero((whole < 0) & long)]
        ends = np.zeros(len(words) + 1, np.int64)
        for at, ids in done:
            ends[at + 1] = ids.shape[1]
        ends = np.cumsum(ends)
        joined = np.empty(ends[-1], np.int32)
        for at, ids in done:
            joined[ends[at, None] + np.arange(ids.shape[1])] = ids
        return joined, np.diff(ends[np.cumsum([0, *map(len, found)])])

    return ChunkCoder(code)


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``ids array<int>`` in place of ``text``, without special tokens.

    Null and empty texts have no ids. A column of ``docs`` named ``ids`` is replaced.
    """
    others = [f for f in docs.schema.fields if f.name not in (text, "ids")]
    names = [f.name for f in others]
    rank_lines = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pair_coder(rank_lines.value)
        for block in blocks(batches, text, BLOCK):
            ids = int_lists(*coder.encode(block.column(text)))
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), ids], [*names, "ids"])

    schema = T.StructType([*others, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*names, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for, in column ``decoded`` (null ids: none)."""
    tokens = [""] * (1 + max(read_ranks(ranks_path).values()))
    for token, rank in read_ranks(ranks_path).items():
        tokens[rank] = token.decode("latin-1")  # one character for each byte
    pieces = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    joined = F.array_join(F.transform(F.coalesce("ids", F.array().cast("array<int>")), lambda i: F.get(pieces, i)), "")
    return encoded.withColumn("decoded", F.encode(joined, "ISO-8859-1"))
