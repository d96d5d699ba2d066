"""Token counts that follow edits without encoding the whole text again.

A document's text is cut into leaves of about ``LEAF`` characters, between two
words of the tokenizer's split pattern. A segment tree holds the characters and
tokens below each node: the sums at the top are the document's, and an edit's
leaf is found by walking down from there.

An edit encodes only the leaves it touches, plus what its surroundings need:
a word's end may depend on the two characters after it, so the leaf before is
taken along if the edit begins that close, and following leaves are taken until
a leaf again starts where a word does. Then the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.byte_pairs import PATTERN, read_ranks
from shopcast.llm.words import blocks

LEAF = 256
CACHED = 500_000


class Counter:
    """Counts the tokens of words, remembering those of short ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = regex.compile(PATTERN)
        plain = tiktoken.Encoding("plain", pat_str=PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                                  mergeable_ranks=ranks, special_tokens={})
        self.encode = plain.encode_ordinary
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            n = len(self.encode(word))
            if len(word) < 40:
                if len(self.known) >= CACHED:
                    self.known.clear()
                self.known[word] = n
        return n

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of the leaves of a text."""
        chars, tokens, begin, total, end = [], [], 0, 0, 0
        for word in self.words.findall(text):
            end += len(word)
            total += self.count(word)
            if end - begin >= LEAF:
                chars.append(end - begin)
                tokens.append(total)
                begin, total = end, 0
        if end > begin or not chars:
            chars.append(end - begin)
            tokens.append(total)
        return chars, tokens


class Tree:
    """Sums over leaves: node ``i`` has the children ``2i`` and ``2i + 1``; node 1 is the top."""

    def __init__(self, chars, tokens):
        self.n = len(chars)
        self.size = 1 << max(self.n - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + self.n] = np.stack([chars, tokens], 1)
        low = self.size
        while low > 1:
            self.sums[low // 2 : low] = self.sums[low : 2 * low].reshape(-1, 2, 2).sum(axis=1)
            low //= 2

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one, if it is the text's end), and where it starts."""
        at = min(at, max(int(self.sums[1, 0]) - 1, 0))
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return min(node - self.size, self.n - 1), start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Change a leaf and the sums above it."""
        node = self.size + leaf
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def leaves(self) -> np.ndarray:
        return self.sums[self.size : self.size + self.n]


def edit(tree: Tree, text: str, start: int, length: int, new: str, counter: Counter) -> tuple[Tree, str, int]:
    """The tree and text after ``length`` characters from ``start`` on gave way to ``new``, and the characters encoded."""
    start = min(max(start, 0), len(text))
    length = min(max(length, 0), len(text) - start)
    changed = text[:start] + new + text[start + length :]
    first, begin = tree.find(max(start - 2, 0))
    last, last_begin = tree.find(start + length)
    old_end = last_begin + int(tree.sums[tree.size + last, 0])
    shift = len(new) - length
    # Read words from the first leaf on until one ends where an untouched leaf begins.
    at, chars, tokens, leaf_begin, total = begin, [], [], begin, 0
    for word in counter.words.finditer(changed, begin):
        at = word.end()
        total += counter.count(word.group())
        while at > old_end + shift and last + 1 < tree.n:
            last += 1
            old_end += int(tree.sums[tree.size + last, 0])
        done = at == old_end + shift and at >= start + len(new)
        if done or at - leaf_begin >= LEAF:
            chars.append(at - leaf_begin)
            tokens.append(total)
            leaf_begin, total = at, 0
        if done:
            break
    if at > leaf_begin:
        chars.append(at - leaf_begin)
        tokens.append(total)
    if len(chars) <= last - first + 1:
        for k in range(first, last + 1):
            inside = k - first < len(chars)
            tree.put(k, chars[k - first] if inside else 0, tokens[k - first] if inside else 0)
    else:
        # More leaves than before: their counts are known, so only the sums are built anew.
        old = tree.leaves()
        tree = Tree([*old[:first, 0], *chars, *old[last + 1 :, 0]], [*old[:first, 1], *tokens, *old[last + 1 :, 1]])
    return tree, changed, at - begin


def _build(names: list[str], text: str, ranks_in):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks_in.value)
        for block in blocks(batches, text):
            leaves = [counter.leaves(t or "") for t in block.column(text).to_pylist()]
            columns = [
                pa.array([sum(t) for _, t in leaves], pa.int64()),
                pa.array([c for c, _ in leaves], pa.list_(pa.int32())),
                pa.array([t for _, t in leaves], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(n) for n in names), *columns], [*names, "n_tokens", "leaf_chars", "leaf_tokens"]
            )

    return run


def build_trees(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the leaves of each text's tree, ``leaf_chars`` and ``leaf_tokens``.

    Null and empty texts have no tokens and one empty leaf. Columns of these names are replaced.
    """
    added = {"n_tokens": T.LongType(), "leaf_chars": T.ArrayType(T.IntegerType()), "leaf_tokens": T.ArrayType(T.IntegerType())}
    kept = [f for f in docs.schema.fields if f.name not in added]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = T.StructType([*kept, *(T.StructField(n, kind) for n, kind in added.items())])
    return docs.select(*names).mapInArrow(_build(names, text, shared), schema)


def _apply(names: list[str], text: str, ranks_in):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks_in.value)
        for block in blocks(batches, text):
            new: dict[str, list] = {text: [], "leaf_chars": [], "leaf_tokens": [], "n_tokens_edited": [], "chars_encoded": []}
            columns = (block.column(n).to_pylist() for n in (text, "leaf_chars", "leaf_tokens", "edits"))
            for now, chars, tokens, edits in zip(*columns, strict=True):
                tree, encoded = Tree(chars, tokens), 0
                for e in edits or []:
                    if e is not None:
                        tree, now, n = edit(tree, now or "", e["start"] or 0, e["length"] or 0, e["text"] or "", counter)
                        encoded += n
                leaves = tree.leaves()
                for name, value in zip(new, (now, leaves[:, 0], leaves[:, 1], int(tree.sums[1, 1]), encoded), strict=True):
                    new[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[n], KINDS[n]) if n in new else block.column(n) for n in names], names
            )

    return run


KINDS = {
    "text": pa.string(), "leaf_chars": pa.list_(pa.int32()), "leaf_tokens": pa.list_(pa.int32()),
    "n_tokens_edited": pa.int64(), "chars_encoded": pa.int64(),
}


def apply_edits(trees: DataFrame, ranks_path: str) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and tree (see ``build_trees``).

    ``edits`` are structs of ``start``, ``length`` (in characters) and
    ``text``, applied one after the other; places beyond the text's end mean
    its end, null fields 0 or no text. Adds ``n_tokens_edited`` and
    ``chars_encoded``, the characters that had to be encoded.
    """
    kept = [f for f in trees.schema.fields if f.name not in ("n_tokens_edited", "chars_encoded")]
    schema = T.StructType([*kept, T.StructField("n_tokens_edited", T.LongType()), T.StructField("chars_encoded", T.LongType())])
    shared = trees.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = trees.select(*[f.name for f in kept])
    return rows.mapInArrow(_apply(schema.names, "text", shared), schema)
