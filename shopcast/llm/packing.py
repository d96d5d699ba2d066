"""Packing documents into as few training sequences of fixed length as possible.

Texts are encoded and cut into pieces of at most one sequence. Whole pieces
stand alone. The others are dealt into groups of a few thousand, and a
grouping genetic algorithm packs each group: several islands each breed a
population of packings, whose genes are whole sequences. A child takes some
well-filled sequences from one parent and all others that don't overlap them
from the other; documents left over go where they fit best. Between epochs
each island sends its best packing to the next. A packing that can't be improved ends the search early.

Every group has one sequence that stays emptier than the rest. Those are mixed
and packed again, in ever fewer groups, until one group is left.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm import words as W
from shopcast.llm.chunk_coder import chunk_coder
from shopcast.session import shared_dir

CAPACITY = 2048  # tokens of a sequence
GROUP = 4000  # pieces packed together
ISLANDS = 4
EPOCHS = 3
POPULATION = 6
CHILDREN = 40  # of an island in one epoch
MOST_TASKS = 10_000  # a group's search takes seconds, so a few groups are worth a task
TEXT_BLOCK = 4 << 20
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _cut(definition, end: int, capacity: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_coder(definition.value)
        for block in W.blocks(batches, "text", TEXT_BLOCK):
            ids, at = coder.encode(block.column("text"), end)
            sizes = np.diff(at)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            raw, begin = memoryview(ids.astype("<u4")).cast("B"), at[row] + start
            checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin, begin + length, strict=True)]
            columns = [block.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(checks, pa.int64())], names)

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, end: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids, closed by the id ``end``, as pieces of ``capacity`` ids; the last may be shorter."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_cut(definition, end, capacity), PIECES)


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces longer than half a sequence never share one. For any limit, those
    that leave less room than the limit can't take in pieces above it either.
    """
    count = np.append(0, np.cumsum(np.bincount(lengths, minlength=capacity + 1)))
    total = np.append(0, np.cumsum(np.bincount(lengths, lengths, capacity + 1).astype(np.int64)))
    limit, half = np.arange(capacity // 2 + 1), capacity // 2 + 1
    room = (count[capacity - limit + 1] - count[half]) * capacity - (total[capacity - limit + 1] - total[half])
    over = total[half] - total[limit] - room
    return int((count[-1] - count[half] + np.maximum(0, -(-over // capacity))).max())


def best_fit(lengths: np.ndarray, items: np.ndarray, sequence: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``items``, in this order, each in the fullest sequence that has room for it or else in a new one.

    ``sequence`` holds the place of all other items.
    """
    placed = np.ones(len(lengths), bool)
    placed[items] = False
    free = capacity - np.bincount(sequence[placed], lengths[placed]).astype(np.int64)
    with_room = defaultdict(list)
    for number, room in enumerate(free.tolist()):
        with_room[room].append(number)
    rooms = sum(1 << room for room in with_room)  # bit r: some sequence has room for r more
    count, out = len(free), []
    for size in lengths[items].tolist():
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        out.append(number)
        with_room[room - size].append(number)
        rooms |= 1 << (room - size)
    sequence = sequence.copy()
    sequence[items] = out
    return sequence


def cross(mother: np.ndarray, father: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with some of the father's best-filled sequences and those of the mother's that they leave whole."""
    filled = np.bincount(father, lengths)
    best = np.argsort(-filled, kind="stable")[: len(filled) // 2 + 1]
    chosen = np.zeros(len(filled), bool)
    chosen[rng.choice(best, len(best) // 8 + 1, replace=False)] = True
    taken = chosen[father]
    filled = np.bincount(mother, lengths)
    broken = np.zeros(len(filled), bool)
    broken[mother[taken]] = True
    broken[np.argsort(filled)[:3]] = True
    displaced = broken[mother] & ~taken
    _, sequence = np.unique(np.where(displaced, -1, np.where(taken, len(filled) + father, mother)), return_inverse=True)
    items = np.flatnonzero(displaced)
    return best_fit(lengths, items, sequence - bool(len(items)), capacity)


def _rank(sequence: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Smaller is better: fewer sequences, then free room in as few of them as possible."""
    filled = np.bincount(sequence, lengths)
    return len(filled), -float(filled @ filled)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The population after ``CHILDREN`` births, best first; an empty one is founded by best fit in varied orders.

    ``lengths`` descend.
    """
    target, nowhere = fewest(lengths, capacity), np.zeros(len(lengths), np.int64)

    def rank(sequence: np.ndarray) -> tuple[int, float]:
        return _rank(sequence, lengths)

    def ideal(sequence: np.ndarray) -> bool:
        """As few sequences as possible, and at most a tenth of a sequence free outside the emptiest one."""
        filled = np.bincount(sequence, lengths)
        return len(filled) <= target and (capacity - filled).sum() - (capacity - filled.min()) <= capacity / 10

    if not population:
        population = [best_fit(lengths, np.arange(len(lengths)), nowhere, capacity)]
        while len(population) < POPULATION and not ideal(population[0]):
            order = np.argsort(-lengths * rng.uniform(0.8, 1.0, len(lengths)), kind="stable")
            population.append(best_fit(lengths, order, nowhere, capacity))
    population = sorted(population, key=rank)
    for _ in range(CHILDREN):
        if ideal(population[0]) or len(population) < 2:
            break
        mother, father = sorted(rng.choice(len(population), 2, replace=False))
        child = cross(population[mother], population[father], lengths, capacity, rng)
        population = sorted([*population, child], key=rank)[:POPULATION]
    return population


STATE = "part bigint, island int, lengths array<int>, population array<binary>, sequences int, spread double"


def _epoch(number: int, capacity: int) -> Callable:
    """One epoch of each island's population; ``guest`` is another island's best packing."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, island, lengths, population, guest = (column[k] for column in batch.columns)
                sizes = lengths.values.to_numpy().astype(np.int64)
                packings = [p for p in [*population.as_py(), guest.as_py()] if p is not None]
                packings = [np.frombuffer(p, np.int32).astype(np.int64) for p in packings]
                seed = np.random.default_rng([part.as_py(), island.as_py(), number])
                found = evolve(sizes, packings, capacity, seed)
                bred = pa.array([[p.astype(np.int32).tobytes() for p in found]], pa.list_(pa.binary()))
                sequences, spread = _rank(found[0], sizes)
                rank = [pa.array([sequences], pa.int32()), pa.array([spread])]
                same = [batch.column(c).slice(k, 1) for c in range(3)]
                yield pa.RecordBatch.from_arrays([*same, bred, *rank], ["part", "island", "lengths", "population", "sequences", "spread"])

    return run


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence and offset of each piece, and whether the sequence is its group's emptiest."""
    for batch in batches:
        for part, rows, lengths, packing in zip(batch.column(0), *batch.columns[1:], strict=True):
            row, size = rows.values.to_numpy(), lengths.values.to_numpy().astype(np.int64)
            sequence = np.frombuffer(packing.as_buffer(), np.int32)
            order = np.argsort(sequence, kind="stable")
            filled = np.bincount(sequence, size).astype(np.int64)
            before = np.cumsum(size[order]) - size[order]
            offset = before - (np.cumsum(filled) - filled)[sequence[order]]
            columns = [np.full(len(row), part.as_py()), row[order], size[order], sequence[order].astype(np.int64), offset]
            columns.append(sequence[order] == filled.argmin())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "row", "length", "sequence", "offset", "emptiest"])


def _pack_groups(pieces: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Packs ``row`` and ``length`` of all pieces, dealt into ``groups``."""
    dealt = pieces.select(F.expr(f"pmod(xxhash64(row), {groups})").alias("part"), F.struct("length", "row").alias("x"))
    whole = dealt.groupBy("part").agg(F.sort_array(F.collect_list("x"), asc=False).alias("x")).checkpoint()
    islands = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    state = whole.select("part", islands, F.col("x.length").cast("array<int>").alias("lengths"))
    state = state.select("*", F.array().cast("array<binary>").alias("population"), F.lit(None).cast("binary").alias("guest"))
    ring = Window.partitionBy("part").orderBy("island")
    for number in range(EPOCHS):
        if number:
            best = F.col("population")[0]
            last = F.last(best).over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            state = state.select("part", "island", "lengths", "population", F.coalesce(F.lag(best).over(ring), last).alias("guest"))
        state = state.repartition(min(groups, MOST_TASKS), "part", "island").mapInArrow(_epoch(number, capacity), STATE)
    chosen = state.groupBy("part").agg(F.min_by(F.col("population")[0], F.struct("sequences", "spread", "island")).alias("packing"))
    told = whole.join(chosen, "part").select("part", "x.row", F.col("x.length").cast("array<int>").alias("length"), "packing")
    schema = "part bigint, row bigint, length bigint, sequence bigint, offset bigint, emptiest boolean"
    return told.mapInArrow(_places, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in a set of sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut.

    A null text counts as empty and gives one piece that holds the id ``end``.
    Rows with repeated or null ids are packed like all others. Other columns
    are ignored, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, end, capacity).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    whole = pieces.where(F.col("length") == capacity)
    placed = whole.select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, first = pieces.where(F.col("length") < capacity).select("row", "length"), 0
    groups = -(-left.count() // GROUP)
    while groups:
        packed = _pack_groups(left, groups, capacity).checkpoint()
        # A group of n pieces has at most n sequences, so a span of all pieces' number keeps the ids apart.
        number = F.lit(first) + F.col("part") * F.lit(1 << 20) + F.col("sequence")
        settled = packed if groups == 1 else packed.where(~F.col("emptiest"))
        placed = placed.union(settled.select("row", number.alias("sequence_id"), "offset"))
        left, first = packed.where("emptiest").select("row", "length"), first + (groups << 20)
        groups = 0 if groups == 1 else -(-left.count() // GROUP)
    return pieces.join(placed, "row").drop("row")
