"""Removing passages that already occur in an earlier document.

A window is a run of 50 consecutive words. A word goes if some window over it
also starts in a document with a smaller id; windows are judged on the input.

1. **Sketch.** Equal windows contain equal 25-word runs, and pick the same one
   of them by smallest hash. Each task counts the documents of its picked
   hashes in a count-min sketch (two rows of saturating counters); the tasks'
   sketches are merged by cell range. A window's estimate is its pick's
   smallest counter, never below the number of documents that hold the window.
2. **Exact pass.** Only windows estimated in two or more documents are
   shuffled, by a 96-bit hash of their words, and the smallest document id of
   each is found by a map-side combined aggregate and joined back.
3. The covered words are cut from the texts.

The merged sketch has a fixed size (``2 * 2**SKETCH_BITS`` bits), which bounds
what is broadcast. On a corpus that fills it, more windows reach the exact
pass and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm import words as W

WINDOW = 50
SKETCH_BITS = 27
SEGMENT_BITS = 16
_ROWS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
_SECOND_TABLE = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def _picked(found: W.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window, and the smallest hash among the half-length runs inside it."""
    half = window // 2
    starts = W.window_starts(found.first, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    low = W.stretch_hashes(hashes, np.arange(len(hashes) - half + 1), np.arange(half, len(hashes) + 1))
    wanted, width = window - half + 1, 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return starts, np.minimum(low[starts], low[starts + wanted - width])


def _cells(picks: np.ndarray) -> list[np.ndarray]:
    """The picks' cell in each row of the sketch; rows are numbered one after the other."""
    shift = np.uint64(64 - SKETCH_BITS)
    return [((picks * odd) >> shift).astype(np.int64) + (k << SKETCH_BITS) for k, odd in enumerate(_ROWS)]


def _partial_sketch(text: str, window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, many = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []

        def fold() -> tuple[np.ndarray, np.ndarray]:
            cells, counts = np.unique(np.concatenate([once, many, many, *waiting]), return_counts=True)
            waiting.clear()
            return cells[counts == 1], cells[counts > 1]

        for block in W.blocks(batches, text):
            found = W.find_words(block.column(text))
            starts, picks = _picked(found, found.hashes(), window)
            doc = found.text_of[starts]
            fresh = np.ones(len(picks), bool)
            fresh[1:] = (picks[1:] != picks[:-1]) | (doc[1:] != doc[:-1])
            doc, picks = doc[fresh], picks[fresh]
            order = np.lexsort((picks, doc))
            doc, picks = doc[order], picks[order]
            fresh = np.ones(len(picks), bool)
            fresh[1:] = (picks[1:] != picks[:-1]) | (doc[1:] != doc[:-1])
            waiting += _cells(picks[fresh])
            if sum(map(len, waiting)) > 4_000_000:
                once, many = fold()
        once, many = fold()
        parts = [np.split(c & (2**SEGMENT_BITS - 1), np.flatnonzero(np.diff(c >> SEGMENT_BITS)) + 1) for c in (once, many)]
        names = [c[np.flatnonzero(np.diff(c >> SEGMENT_BITS, prepend=-1))] >> SEGMENT_BITS for c in (once, many)]
        for repeated in (False, True):
            if len(names[repeated]):
                cells = [x.astype(np.uint16).tobytes() for x in parts[repeated]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[repeated], pa.int32()), pa.array([repeated] * len(cells)), pa.array(cells, pa.binary())],
                    ["segment", "repeated", "cells"],
                )

    return run


def _merge_segment(rows: pa.Table) -> pa.Table:
    """Bit map of a segment's cells that count two or more over all tasks."""
    counts = np.zeros(2**SEGMENT_BITS, np.int64)
    for repeated, cells in zip(rows["repeated"].to_pylist(), rows["cells"].to_pylist(), strict=True):
        counts[np.frombuffer(cells, np.uint16)] += 1 + repeated
    bits = np.packbits(counts > 1).tobytes()
    return pa.table({"segment": rows["segment"][:1], "bits": pa.array([bits], pa.binary())})


def repeated_cells(docs: DataFrame, text: str = "text", window: int = WINDOW) -> np.ndarray:
    """The merged sketch as a bit map: which cells may belong to windows of two or more documents."""
    parts = docs.select(text).mapInArrow(_partial_sketch(text, window), "segment int, repeated boolean, cells binary")
    merged = parts.groupBy("segment").applyInArrow(_merge_segment, "segment int, bits binary")
    bits = np.zeros((len(_ROWS) << SKETCH_BITS) // 8, np.uint8)
    size = 2**SEGMENT_BITS // 8
    for row in merged.toLocalIterator(prefetchPartitions=False):
        bits[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def _candidates(doc_id: str, text: str, window: int, sketch):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for block in W.blocks(batches, text):
            found = W.find_words(block.column(text))
            hashes = found.hashes()
            starts, picks = _picked(found, hashes, window)
            run_start = np.ones(len(picks), bool)
            run_start[1:] = picks[1:] != picks[:-1]
            heads = np.flatnonzero(run_start)
            likely = np.ones(len(heads), bool)
            for cell in _cells(picks[heads]):
                likely &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
            starts = starts[np.repeat(likely, np.diff(heads, append=len(picks)))]
            if not len(starts):
                continue
            row = found.text_of[starts]
            second = W.stretch_hashes(found.hashes(_SECOND_TABLE), starts, starts + window)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(W.stretch_hashes(hashes, starts, starts + window).view(np.int64)),
                    pa.array((second >> np.uint64(33)).astype(np.int32)),
                    block.column(doc_id).take(pa.array(row)),
                    block.column("_tag").take(pa.array(row)),
                    pa.array((starts - found.first[row]).astype(np.int32)),
                ],
                ["a", "b", "id", "tag", "at"],
            )

    return run


def _cut(names: list[str], text: str, window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, text):
            column = block.column(text)
            found = W.find_words(column)
            hits = block.column("_at")
            row = np.repeat(np.arange(len(hits)), hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = hits.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + found.first[row]
            change = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            text_of = found.text_of
            # A removed word takes the white space after it along, up to the next word or the end of its text.
            upto = np.minimum(np.append(found.start[1:], len(found.data)), found.offsets[text_of + 1])
            change = np.zeros(len(found.data) + 1, np.int64)
            np.add.at(change, found.start[gone], 1)
            np.add.at(change, upto[gone], -1)
            keep = np.cumsum(change)[:-1] == 0
            offsets = np.append(0, np.cumsum(keep))[found.offsets]
            missing = column.is_null().to_numpy(zero_copy_only=False)
            new = {
                text: W.string_array(found.data[keep], offsets, missing),
                "n_words": pa.array(np.diff(found.first)),
                "n_removed": pa.array(np.bincount(text_of[gone], minlength=len(column))),
            }
            yield pa.RecordBatch.from_arrays([new[n] if n in new else block.column(n) for n in names], names)

    return run


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` (before) and ``n_removed``.

    All rows stay, also those left empty. A null text stays null and counts no
    words; a text shorter than a window keeps all its words. Rows without an
    id have no place in the order and stay as they are. Rows that share an id
    are one document's: they don't remove each other's words. Columns of
    ``docs`` named ``n_words`` or ``n_removed`` are replaced; others pass through.
    """
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_cells(docs, text, window))
    # Texts under one id are told apart by their checksum.
    tag = F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    key_type = docs.schema[doc_id].dataType.simpleString()

    def candidates(columns: str) -> DataFrame:
        rows = docs.where(F.col(doc_id).isNotNull()).select(doc_id, text, tag.alias("_tag"))
        out = rows.mapInArrow(
            _candidates(doc_id, text, window, sketch), f"a bigint, b int, id {key_type}, tag bigint, at int"
        )
        return out.selectExpr(*columns.split())

    earliest = candidates("a b id").groupBy("a", "b").agg(F.min("id").alias("earliest"))
    hits = (
        candidates("a b id tag at")
        .join(earliest, ["a", "b"])
        .where("id > earliest")
        .groupBy("id", "tag")
        .agg(F.collect_list("at").alias("_at"))
        .select(F.col("id").alias("_id"), F.col("tag").alias("_hit"), "_at")
    )
    kept = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    rows = docs.select(*[f.name for f in kept])
    joined = rows.join(hits, (rows[doc_id] == hits["_id"]) & (tag == hits["_hit"]), "left").drop("_id", "_hit")
    return joined.mapInArrow(_cut(schema.names, text, window), schema)
