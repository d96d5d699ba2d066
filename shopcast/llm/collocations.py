"""Phrases whose words occur together far more often than chance, per language.

Phrases are counted in four passes over the texts. The first three count words,
word pairs and longer phrases by short hashes, and keep those that occur often
enough as a bitmap of limited size. A phrase can't be more frequent than its
words or pairs, so each pass counts only what the passes before have left. The
last one counts the remaining phrases word for word. Equal hashes or a full
bitmap mark too much, which costs time but changes no count.

The counts are then read as sorted streams: once in the order of the phrases'
leading parts and once in that of their trailing parts. Each phrase meets the
counts of its parts by merging the streams, with no table of phrases in
memory. The same pass tells which parts never occur outside a longer phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm import words as W
from shopcast.session import shared_dir

LEAST = 100  # occurrences of a phrase worth reporting
LONGEST = 5  # words
TOP = 2000  # phrases reported for each language
NO_LANGUAGE = "und"
BLOCK = 4 << 20
MOST_BITS = 1 << 28
KEY_BYTES = 5
HELD = 3_000_000  # counts that a task gathers before it passes them on

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BETWEEN = _BREAK | np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words_in_pieces(column: pa.Array) -> tuple[W.Words, np.ndarray]:
    """Lower-case words, with the pieces between punctuation in place of texts, and each word's text."""
    data, offsets = W.text_buffer(column)
    data = _LOWER[data]
    inside = ~_BETWEEN[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1 : len(data)]
    ends[:-1] &= ~inside[1:] | edge[1 : len(data)]
    start = np.flatnonzero(begins)
    piece = np.cumsum(_BREAK[data] | edge[: len(data)])[start]
    first = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(start)]]) if len(start) else np.zeros(1, np.int64)
    return W.Words(data, offsets, start, np.flatnonzero(ends) + 1, first), np.searchsorted(offsets, start, "right") - 1


def _read(block: pa.RecordBatch) -> tuple[W.Words, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Words, their hashes, each word's language as a hash and a number, and the languages by number."""
    found, text_of = _words_in_pieces(block.column("text"))
    languages = block.column("lang").dictionary_encode()
    number = languages.indices.to_numpy()[text_of]
    names, ends = W.text_buffer(languages.dictionary)
    salt = W.stretch_hashes(W._TABLE[names], ends[:-1], ends[1:])
    return found, found.hashes(), salt[number], languages.dictionary, number


def _marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which keys' bits are set in the bitmap."""
    bit = keys & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _keys(hashes: np.ndarray, salt: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """Keys of ``KEY_BYTES`` bytes for the phrases of ``length`` words that begin at the given words."""
    whole = W.stretch_hashes(hashes, begin, begin + length) ^ salt[begin]
    return W.mix(whole) >> np.uint64(64 - 8 * KEY_BYTES)


def _likely(found: W.Words, hashes: np.ndarray, salt: np.ndarray, length: int, marks: list) -> np.ndarray:
    """First words of the phrases of ``length`` words that all passes so far leave.

    ``marks`` holds the bitmaps of frequent words, pairs and longer phrases, as far as they are known.
    """
    begin = np.arange(len(hashes))
    for size, bitmap in enumerate(marks[:2], 1):
        if size <= length:
            inner = W.window_starts(found.first, size)
            good = np.zeros(len(hashes) + length, np.int64)
            good[inner[_marked(_keys(hashes, salt, inner, size), bitmap.value)]] = 1
            run = np.append(0, np.cumsum(good))
            steps = length - size + 1
            begin = begin[run[begin + steps] - run[begin] == steps]
    if not marks:
        begin = W.window_starts(found.first, length)
    if length > 2 and len(marks) > 2:
        begin = begin[_marked(_keys(hashes, salt, begin, length), marks[2].value)]
    return begin


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their counts, added up."""
    key, n = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(n, first) if len(first) else n


def _bytes(values: np.ndarray, width: int) -> np.ndarray:
    """The numbers' bytes, all highest ones first, so that sorted numbers compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T[8 - width :].ravel()


def _numbers(data: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, 8 - width :] = data.reshape(width, -1).T
    return out.view(">u8").ravel().astype(np.uint64)


def _count_keys(lengths: range, marks: list, least: int, buckets: int) -> Callable:
    """Counts of the likely phrases' keys: for each range of keys one row that holds them in order."""

    def rows(held: list) -> Iterator[pa.RecordBatch]:
        key, n = _merged(held)
        bounds = np.arange(buckets + 1, dtype=np.uint64) * np.uint64((1 << 8 * KEY_BYTES) // buckets)
        at = np.searchsorted(key, bounds)
        full = np.flatnonzero(np.diff(at))
        packed = [(_bytes(key[at[i] : at[i + 1]], KEY_BYTES), _bytes(n[at[i] : at[i + 1]], 4)) for i in full]
        columns = [pa.array(full), *(pa.array([x[k].tobytes() for x in packed], pa.binary()) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "counts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for block in W.blocks(batches, "text", BLOCK):
            found, hashes, salt, _, _ = _read(block)
            keys = [_keys(hashes, salt, _likely(found, hashes, salt, k, marks), k) for k in lengths]
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
            held.append((key, np.minimum(n, least)))
            if sum(len(key) for key, _ in held) > HELD:
                yield from rows(held)
                held = []
        if held:
            yield from rows(held)

    return run


def _often(least: int) -> Callable[[pa.Table], pa.Table]:
    """The keys of one range whose counts add up to ``least``."""

    def run(table: pa.Table) -> pa.Table:
        packed = [[np.frombuffer(x.as_buffer(), np.uint8) for x in table.column(c)] for c in ("keys", "counts")]
        key, n = _merged([(_numbers(k, KEY_BYTES), _numbers(c, 4)) for k, c in zip(*packed, strict=True)])
        return pa.table({"key": key[n >= least].astype(np.int64)})

    return run


def _buckets(texts: DataFrame) -> int:
    """A power of two that grows with the input, so that no bucket holds more than a task's share of it."""
    return 1 << (4 * texts.rdd.getNumPartitions() - 1).bit_length()


def _frequent(texts: DataFrame, lengths: range, marks: list, least: int) -> np.ndarray:
    """A bitmap that marks every key counted ``least`` times, about one bit in 32, of at most ``MOST_BITS`` bits."""
    counted = texts.mapInArrow(_count_keys(lengths, marks, least, _buckets(texts)), "bucket bigint, keys binary, counts binary")
    keys = counted.groupBy("bucket").applyInArrow(_often(least), "key bigint").checkpoint()
    bits = 1 << 10
    while bits < min(32 * keys.count(), MOST_BITS):
        bits *= 2
    cells = keys.groupBy(F.shiftright(F.col("key").bitwiseAND(F.lit(bits - 1)), 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("marks")
    )
    found = cells.toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[found["cell"].to_numpy()] = found["marks"].to_numpy().view(np.uint64)
    return out


PHRASES = "lang array<string>, phrase array<string>, words array<int>, n array<bigint>"


def _summed(phrases: pa.Table) -> pa.Table:
    by = [c for c in phrases.column_names if c != "n"]
    return phrases.group_by(by).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _phrases(block: pa.RecordBatch, marks: list, longest: int, buckets: int) -> pa.Table:
    """Counts of the block's likely phrases, and of all words of each language under the empty phrase."""
    found, hashes, salt, languages, number = _read(block)
    raw = found.data.tobytes()
    bucket, lang = [np.zeros(len(languages), np.int64)], [np.arange(len(languages))]
    phrase, size = [b""] * len(languages), [np.zeros(len(languages), np.int32)]
    count = [np.bincount(number, minlength=len(languages))]
    for k in range(1, longest + 1):
        begin = _likely(found, hashes, salt, k, marks)
        key = W.mix(W.stretch_hashes(hashes, begin, begin + k) ^ salt[begin])
        key, one, n = np.unique(key, return_index=True, return_counts=True)
        begin = begin[one]
        from_, to = found.start[begin[:, None] + np.arange(k)], found.end[begin[:, None] + np.arange(k)]
        phrase += [
            b" ".join([raw[a:b] for a, b in zip(x, y, strict=True)]) for x, y in zip(from_.tolist(), to.tolist(), strict=True)
        ]
        bucket.append((key % np.uint64(buckets)).astype(np.int64))
        lang.append(number[begin])
        size.append(np.full(len(begin), k, np.int32))
        count.append(n)
    columns = [languages.take(pa.array(np.concatenate(lang))), pa.array(phrase, pa.binary()).cast(pa.string())]
    columns = [np.concatenate(bucket), *columns, np.concatenate(size), np.concatenate(count).astype(np.int64)]
    return pa.table(columns, ["bucket", "lang", "phrase", "words", "n"])


def _count_phrases(marks: list, longest: int, buckets: int) -> Callable:
    """The phrases of each task, counted and in order; one row for each bucket of them."""

    def rows(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        counted = _summed(pa.concat_tables(held)).sort_by([("bucket", "ascending"), ("phrase", "ascending")]).combine_chunks()
        bucket, first = np.unique(counted["bucket"].to_numpy(), return_index=True)
        ends = pa.array(np.append(first, counted.num_rows).astype(np.int32))
        names = ["lang", "phrase", "words", "n"]
        lists = [pa.ListArray.from_arrays(ends, counted[c].combine_chunks()) for c in names]
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *lists], ["bucket", *names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for block in W.blocks(batches, "text", BLOCK):
            held.append(_phrases(block, marks, longest, buckets))
            if sum(t.num_rows for t in held) > HELD // 3:
                yield from rows(held)
                held = []
        if held:
            yield from rows(held)

    return run


def _add_up(least: int) -> Callable[[pa.Table], pa.Table]:
    """One bucket's phrases that all tasks together counted ``least`` times."""

    def run(table: pa.Table) -> pa.Table:
        names = ["lang", "phrase", "words", "n"]
        total = _summed(pa.table([pc.list_flatten(table[c]) for c in names], names))
        return total.filter((pc.field("n") >= least) | (pc.field("words") == 0)).select(names)

    return run


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase stands for all words of a language.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).cast("string").alias("lang"), "text")
    marks = []
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        marks.append(spark.sparkContext.broadcast(_frequent(texts, lengths, marks, least)))
    buckets = _buckets(texts)
    counted = texts.mapInArrow(_count_phrases(marks, longest, buckets), f"bucket bigint, {PHRASES}")
    totals = counted.groupBy("bucket").applyInArrow(_add_up(least), "lang string, phrase string, words int, n bigint")
    return totals.checkpoint()


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by how much more often their words occur together than apart.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; a
    phrase lies within one piece. With ``a`` occurrences of a phrase, ``l`` and
    ``r`` of its two parts and ``n`` words in all, its ``score`` is
    ``1000 a n / (l r)``, rounded down, at the cut that gives the lowest (ties:
    the first). Phrases that only occur inside one longer phrase are left out.
    Ties in score go to the more frequent phrase, then by its bytes.

    A null ``lang`` counts as ``und`` and a null text as empty. Other columns of
    ``docs`` are ignored. Without a frequent phrase there are no rows.
    """
    counts = count_phrases(docs, least, longest)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    parts = counts.where("words > 0")
    k = F.col("k")
    cut = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k")
    )
    cut = cut.select("*", _part(F.lit(1), k).alias("left"), _part(k + 1, F.col("words") - k).alias("right"))
    by_start = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    by_end = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    met = cut.join(by_start, ["lang", "left"]).join(by_end, ["lang", "right"]).join(totals, "lang")
    a, l, r, n = (F.col(c).cast("decimal(18, 0)") for c in ("a", "l", "r", "total"))
    score = F.call_function("div", 1000 * a * n, l * r)
    best = F.struct(score.alias("score"), "k", "l", "r")

    def row(phrase: str, a: Column, cut_here: Column, inside: bool) -> Column:
        return F.struct(F.col(phrase).alias("phrase"), a.alias("a"), cut_here.alias("best"), F.lit(inside).alias("inside"))

    nothing = F.when(F.lit(False), best)
    # A part that is one word shorter and as frequent never occurs outside this phrase.
    rows = F.array(
        row("phrase", F.col("a"), best, False),
        F.when((k > 1) & (k == F.col("words") - 1) & (F.col("l") == F.col("a")), row("left", F.col("l"), nothing, True)),
        F.when((k == 1) & (F.col("words") > 2) & (F.col("r") == F.col("a")), row("right", F.col("r"), nothing, True)),
    )
    told = met.select("lang", "total", F.explode(F.array_compact(rows)).alias("x")).select("lang", "total", "x.*")
    phrases = told.groupBy("lang", "phrase", "a", "total").agg(F.min("best").alias("best"), F.max("inside").alias("inside"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = phrases.where(~F.col("inside")).select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
