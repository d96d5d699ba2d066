"""Groups of near-duplicate documents by minwise hashing (ProbMinHash).

A document is the set of its five-word shingles. Every shingle fires at the times
of a Poisson process whose rate is its weight; each arrival hits a random
register, which keeps the shingle of its earliest hit. Two documents agree in a
register with probability equal to their probability Jaccard similarity. All
shingles weigh 1 however often they occur, so this is the Jaccard similarity of
the sets, by which links are judged too. A shingle stops as soon as its next arrival is
later than every register's, so most fire once or twice.

1. Texts that are equal word for word share a class from the start, and only
   one of each goes on.
2. The registers form bands; texts that agree in a whole band share a bucket.
3. Each text is compared with its buckets' first one by the exact Jaccard
   similarity of their shingle sets; pairs of 0.8 or more are links.
4. The links' connected components are found. Only where a bucket still spans
   several components can a link be missing. There all texts are compared, in
   blocks, and only links that join components come out.

A group of copies therefore yields links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm import words as W
from shopcast.llm.components import connected_components
from shopcast.session import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 28
BAND_ROWS = 7
BLOCK_ROWS = 500  # texts of a bucket compared at once: at most twice as many
_REGISTERS = BANDS * BAND_ROWS


def shingles(found: W.Words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a text of fewer words is one shingle, one of no words has none."""
    hashes = found.hashes()
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    starts = W.window_starts(found.first, length)
    row = np.concatenate([found.text_of[starts], short])
    starts, ends = np.append(starts, found.first[short]), np.append(starts + length, found.first[short + 1])
    return row, W.stretch_hashes(hashes, starts, ends)


def distinct_shingles(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's different shingles, sorted, and how often each occurs."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(fresh)
    return row[at], hashes[at], np.diff(at, append=len(row))


def registers(row: np.ndarray, hashes: np.ndarray, weights: np.ndarray, rows: int, size: int = _REGISTERS) -> np.ndarray:
    """The shingle that reached each register first, one line of ``size`` registers a row."""
    first = np.full(rows * size, np.inf)
    owner = np.zeros(rows * size, np.uint64)
    time, draw = np.zeros(len(row)), hashes
    while len(row):
        draw = W.mix(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        slot = row * size + (W.mix(draw ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
        early = np.flatnonzero(time < first[slot])
        early = early[np.lexsort((hashes[early], -time[early]))]  # the last assignment, the earliest arrival, holds
        first[slot[early]] = time[early]
        owner[slot[early]] = hashes[early]
        going = time < first.reshape(rows, size).max(axis=1)[row]
        row, hashes, weights, time, draw = (x[going] for x in (row, hashes, weights, time, draw))
    return owner.reshape(rows, size)


def _signatures(doc_id: str, text: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, text):
            found = W.find_words(block.column(text))
            hashes = found.hashes()
            whole = [W.stretch_hashes(x, found.first[:-1], found.first[1:]) for x in (hashes, W.mix(hashes))]
            row, grams, _ = distinct_shingles(*shingles(found))
            kept = registers(row, grams, np.ones(len(row)), block.num_rows)
            at = np.arange(block.num_rows * BANDS) * BAND_ROWS
            bands = W.stretch_hashes(kept.ravel(), at, at + BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(doc_id),
                    *(pa.array(x.view(np.int64)) for x in whole),
                    pa.array(np.diff(found.first)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64)), BANDS).cast(
                        pa.list_(pa.int64())
                    ),
                ],
                ["id", "a", "b", "n_words", "bands"],
            )

    return run


def _shingle_sets(doc_id: str, text: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, text):
            row, grams, _ = distinct_shingles(*shingles(W.find_words(block.column(text))))
            offsets = np.searchsorted(row, np.arange(block.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column(doc_id), sets], ["id", "grams"])

    return run


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of the pairs ``x``, ``y``."""
    both = pairs.join(sets.select(F.col("id").alias("x"), F.col("grams").alias("_p")), "x").join(
        sets.select(F.col("id").alias("y"), F.col("grams").alias("_q")), "y"
    )
    shared = F.size(F.array_intersect("_p", "_q"))
    return both.select("x", "y", (shared / (F.size("_p") + F.size("_q") - shared)).alias("similarity"))


def _missing_links(members: pa.Table) -> pa.Table:
    """Links that join different components (``grp``) among a bucket's texts, at most a few a text.

    All similarities come from one product of the texts' shingle indicators,
    taken over a slice of the shingles at a time.
    """
    members = members.combine_chunks()
    n, sets = len(members), members["grams"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    row = np.repeat(np.arange(n), sizes)
    _, gram, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = count > 1
    row, gram = row[common[gram]], (np.cumsum(common) - 1)[gram[common[gram]]]
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(common.sum()), 2048):
        part = slice(*np.searchsorted(gram, [low, low + 2048]))
        holds = np.zeros((n, 2048), np.float32)
        holds[row[part], gram[part] - low] = 1
        shared += holds @ holds.T
    alike = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(alike, False)
    group = members["grp"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    x, y = [], []
    while True:
        # Every text takes on the smallest group number among its neighbours; each change is a link.
        offered = np.where(alike, group[None, :], n)
        best = offered.argmin(axis=1)
        better = np.flatnonzero(offered[np.arange(n), best] < group)
        if not len(better):
            break
        x.append(better)
        y.append(best[better])
        group[better] = group[best[better]]
    ids = members["id"]
    none = [np.zeros(0, np.int64)]
    return pa.table({"x": ids.take(np.concatenate(none + x)), "y": ids.take(np.concatenate(none + y))})


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document id: ``doc_id`` and ``class_id``, the smallest id of its group of near duplicates.

    A document without near duplicates is its own class. So is one without
    words (null, empty or blank text), as there is nothing to compare. Rows
    without an id are left out; repeated rows of an id count once, by any of
    their texts if those differ.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    id_type = docs.schema[doc_id].dataType
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([T.StructField("id", id_type)]).add("a", "long").add("b", "long").add("n_words", "long")
    signed = rows.mapInArrow(_signatures("id", "text"), schema.add("bands", T.ArrayType(T.LongType()))).checkpoint()

    with_words = signed.where("n_words > 0")
    firsts = with_words.groupBy("a", "b").agg(F.min(F.struct("id", "bands")).alias("_first"))
    equal = with_words.select("id", "a", "b").join(firsts.select("a", "b", F.col("_first.id").alias("rep")), ["a", "b"])
    members = firsts.select("_first.id", F.posexplode("_first.bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    members = members.join(buckets.drop("n"), ["band", "key"]).checkpoint()

    involved = members.select("id").distinct()
    sets_schema = T.StructType([T.StructField("id", id_type), T.StructField("grams", T.ArrayType(T.LongType()))])
    sets = (
        rows.join(involved, "id", "left_semi").mapInArrow(_shingle_sets("id", "text"), sets_schema)
        .dropDuplicates(["id"]).checkpoint()
    )

    to_lead = members.where("id != lead").select(F.col("id").alias("x"), F.col("lead").alias("y")).distinct()
    links = _compared(to_lead, sets).where(F.col("similarity") >= SIMILARITY).select("x", "y").checkpoint()
    group = connected_components(links)

    placed = (
        members.where("id != lead")
        .join(group.withColumnRenamed("component", "grp"), "id", "left")
        .select("band", "key", "id", F.coalesce("grp", "id").alias("grp"))
    )
    split = placed.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("grp").alias("_l"), F.max("grp").alias("_h"))
    split = split.where("_l < _h").select("band", "key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    # Each pair of a bucket's blocks meets in one group, so a group has a bounded number of texts.
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    paired = placed.join(split, ["band", "key"]).select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    paired = paired.select("band", "key", "id", "grp", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    pair_schema = T.StructType([T.StructField("x", id_type), T.StructField("y", id_type)])
    more = paired.join(sets, "id").groupBy("band", "key", "p", "q").applyInArrow(_missing_links, pair_schema).checkpoint()
    if not more.isEmpty():
        group = connected_components(links.union(more))

    classes = equal.join(group.withColumnRenamed("id", "rep"), "rep", "left").select(
        "id", F.coalesce("component", "rep").alias("class_id")
    )
    out = signed.select("id").distinct().join(classes.distinct(), "id", "left")
    return out.select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of the smallest id, or one without an id if none has any.

    A document is known by its id and text together. So repeated rows are one
    document, as are equal texts without an id, while different texts under
    one id are compared like any others.
    """
    keyed = docs.withColumn("_document", F.xxhash64(doc_id, text))
    rows = keyed.groupBy("_document").agg(F.min(doc_id).alias("_id"), F.count("*").alias("_rows"))
    order = F.struct(F.col("_id").isNull().alias("_unnamed"), "_id", "_document", "_rows")
    firsts = near_duplicate_classes(keyed, "_document", text).join(rows, "_document").groupBy("class_id").agg(
        F.min(order).alias("_first")
    )
    kept = keyed.join(firsts.select("_first._document", "_first._rows").checkpoint(), "_document")
    once = kept.where("_rows > 1").dropDuplicates(["_document"])
    return kept.where("_rows = 1").union(once).select(*docs.columns)
