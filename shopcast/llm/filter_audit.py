"""What each of several document filters removes, for every order in which they could be applied.

Every document gets a mask of the filters it fails. Per part of the corpus the
masks are counted and put in a decision diagram: one level for each filter,
with a branch for documents that pass it and one for those that fail. Nodes of
equal content are shared, and each knows how many documents lie below it.

In a given order, the filters' steps are the nodes on the path of documents
that have passed everything so far. The diagram is brought from one order to
the next by swapping two neighbouring levels, which leaves all others as they
are, so all orders of five filters take 119 swaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm import words as W

# In the order of their bits: too few words, too repetitive, shouting, code or markup, exact copy.
FILTERS = "ABCDE"
LEAST_WORDS = 200
COPY = 1 << FILTERS.index("E")
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a character in UTF-8
_SYMBOL = np.isin(np.arange(256), [*b"#$%&*|"])


def failures(column: pa.Array) -> np.ndarray:
    """Mask of the failed filters A to D for each text."""
    found = W.find_words(column)
    texts = len(found.first) - 1
    n = np.diff(found.first)
    row, word = found.text_of, found.hashes()
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
    distinct = np.bincount(row[fresh], minlength=texts)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind[found.data]))
        return sums[found.offsets[1:]] - sums[found.offsets[:-1]]

    fails = [n < LEAST_WORDS, 100 * distinct < 50 * n, 100 * bytes_of(_CAPITAL) > 3 * bytes_of(_FIRST_BYTE), bytes_of(_SYMBOL) > 0]
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(fails))


def _masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in W.blocks(batches, "text"):
        columns = [*(block.column(n) for n in ("doc_id", "part", "digest")), pa.array(failures(block.column("text")), pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "mask"])


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` and its ``documents``, with how many of them are labelled ``good`` and ``toxic``.

    A document is a copy if a smaller id has the same text. Equal texts are
    first added up by part and labels, so a text that a third of all documents
    share is a few rows when its smallest id is looked for.
    """
    marked = labels.groupBy("doc_id").agg(
        F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic")
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        "text",
    )
    rows = texts.mapInArrow(_masks, "doc_id bigint, part string, digest binary, mask int")
    rows = rows.join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    same = by_id.groupBy(*kind).agg(
        first, F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed")
    )
    told = same.withColumn("original", F.min("first.doc_id").over(Window.partitionBy("digest")))
    originals = F.when(F.col("first.doc_id") == F.col("original"), F.col("first.n")).otherwise(0) + F.col("unnamed")
    split = F.explode(
        F.array(
            F.struct(F.col("mask").alias("mask"), originals.alias("documents")),
            F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("n") - originals).alias("documents")),
        )
    )
    counted = told.select("part", "good", "toxic", split.alias("x")).select("part", "good", "toxic", "x.*")
    return counted.groupBy("part", "mask").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
    )


class Diagram:
    """A decision diagram over the failure masks of ``size`` filters.

    Nodes are numbers. ``weight`` holds the counts of all masks below a node,
    ``branches`` its two branches: documents that pass and documents that fail.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], size: int):
        self.order = list(range(size))
        self.weight: list[np.ndarray] = []
        self.branches: list[tuple[int, int] | None] = []
        self._known: dict[tuple, int] = {}
        nothing = (0,) * len(next(iter(counts.values()), ()))

        def build(level: int, mask: int) -> int:
            if level == size:
                return self._leaf(counts.get(mask, nothing))
            return self._node(build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def _add(self, key: tuple, weight: np.ndarray, branches: tuple[int, int] | None) -> int:
        self.weight.append(weight)
        self.branches.append(branches)
        return self._known.setdefault(key, len(self.weight) - 1)

    def _leaf(self, counts: tuple[int, ...]) -> int:
        key = ("leaf", *counts)
        return self._known[key] if key in self._known else self._add(key, np.array(counts, np.int64), None)

    def _node(self, passed: int, failed: int) -> int:
        key = (passed, failed)
        return self._known[key] if key in self._known else self._add(key, self.weight[passed] + self.weight[failed], key)

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it."""
        swapped: dict[int, int] = {}

        def renew(node: int, above: int) -> int:
            if node not in swapped:
                passed, failed = self.branches[node]
                if above:
                    swapped[node] = self._node(renew(passed, above - 1), renew(failed, above - 1))
                else:
                    (both, second), (first, none) = self.branches[passed], self.branches[failed]
                    swapped[node] = self._node(self._node(both, first), self._node(second, none))
            return swapped[node]

        self.root = renew(self.root, level)
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def steps(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each filter in order: its number, and the counts of what it keeps and what it removes."""
        out, node = [], self.root
        for number in self.order:
            passed, failed = self.branches[node]
            out.append((number, self.weight[passed], self.weight[failed]))
            node = passed
        return out


def swaps(size: int) -> list[int]:
    """Levels to swap, one after the other, so that every order of ``size`` filters comes up once."""
    if size < 2:
        return []
    out: list[int] = []
    for k, level in enumerate([*swaps(size - 1), None]):
        # The last filter goes all the way up, or down again, between any two swaps of the others.
        upwards = k % 2 == 0
        out += reversed(range(size - 1)) if upwards else range(size - 1)
        if level is not None:
            out.append(level + upwards)
    return out


RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def _all_orders(group: pa.Table) -> pa.Table:
    """The steps of all orders for one part's masks (``documents``, ``good`` and ``toxic`` of each)."""
    rows = group.to_pylist()
    counts = {r["mask"]: (r["documents"], r["good"], r["toxic"]) for r in rows}
    size = len(FILTERS)
    fails = [sum(n for mask, (n, *_) in counts.items() if mask >> f & 1) for f in range(size)]
    alone = [counts.get(1 << f, (0,))[0] for f in range(size)]
    diagram, share, out = Diagram(counts, size), [0] * size, []
    for level in [None, *swaps(size)]:
        if level is not None:
            diagram.swap(level)
        name = "".join(FILTERS[f] for f in diagram.order)
        for step, (f, kept, removed) in enumerate(diagram.steps(), 1):
            gone, good, toxic = removed.tolist()
            share[f] += gone
            out.append([rows[0]["part"], name, step, int(kept[0]), gone, fails[f] - gone, alone[f], good, toxic, f])
    for row in out:
        row[-1] = share[row[-1]]
    names = [c.split()[0] for c in RESULT.split(", ")]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes from each part (``lang``) of ``docs``, for every order of the filters.

    One row for each part, order and step: documents ``kept`` after the step
    and ``removed`` by it; ``redundant`` ones that fail the step's filter but
    went earlier; ``unique_fails`` that fail no other filter; removed documents
    labelled good or toxic; and ``shapley``, the filter's removals over all
    orders together (divided by their number, its fair share of the work).

    The filters reject texts (A) of under ``LEAST_WORDS`` words, (B) with fewer
    different words than half of all, (C) with over 3 % capitals, (D) with any of
    ``# $ % & * |`` and (E) equal to the text of a smaller ``doc_id``.

    Null texts count as empty and a null ``lang`` as an empty one. Rows without an id
    are never copies of others, nor others of them. Repeated rows of one id count each time.
    Other columns are ignored, and an empty table gives no rows.
    """
    return count_masks(docs, labels).groupBy("part").applyInArrow(_all_orders, RESULT)
