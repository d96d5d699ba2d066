"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, by the plane
between two of them, until a leaf stands for about ``LEAF`` vectors of the whole
table. Every vector is then sent down all trees. A query visits the leaves of all
trees in one shared order: first those for which it has to cross the least,
summed over the squared distances to the planes on the way.
The vectors of the visited leaves are reranked by their exact cosine.

How many leaves must be visited depends on the table: the larger it is, the more
leaves lie between a query and its neighbours. So a sample of the queries is
first compared with the whole table, and all queries visit as many leaves as
hold ``RECALL`` of the sample's true neighbours.

Leaves are processed as groups, of vectors and of the queries that visit them;
a group passes on only each query's nearest few. Equal vectors are one vector
with the smallest ids that could be asked for, so no leaf fills with copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
LEAF = 512
VISITS = 160  # leaves that a query visits at least
RECALL = 0.95  # share of the sampled queries' true neighbours that the visited leaves must hold
SAMPLE = 50_000  # vectors that the trees are grown on
QUERIES = 256  # queries whose true neighbours are looked up
_ROWS = 4096


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id`` and ``v``, the unit vectors; null, zero and non-finite ones are left out."""
    v = F.col(embedding).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & fine & (length > 0))
    return rows.select(F.col(vec_id).alias("id"), F.transform(v, lambda x: x / length).alias("v"))


def grow(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Planes of complete binary trees: ``planes[t, node]`` and its ``offsets``; node 1 is the top."""
    rng = np.random.default_rng(seed)
    planes = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
    offsets = np.zeros((trees, 1 << depth), np.float32)
    for t in range(trees):
        members = {1: np.arange(len(sample))}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            a, b = rng.choice(own, 2, replace=len(own) < 2) if len(own) else (0, 0)
            normal = sample[a] - sample[b]
            if not np.abs(normal).sum():
                normal = rng.standard_normal(sample.shape[1])
            normal = (normal / np.linalg.norm(normal)).astype(np.float32)
            side = sample[own] @ normal
            middle = np.float32(np.median(side)) if len(own) else np.float32(0)
            planes[t, node], offsets[t, node] = normal, middle
            members[2 * node], members[2 * node + 1] = own[side <= middle], own[side > middle]
    return planes, offsets


def leaves_of(rows: np.ndarray, planes: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """The leaf of every row in every tree."""
    node = np.ones((len(planes), len(rows)), np.int64)
    for t in range(len(planes)):
        for _ in range(depth):
            side = np.einsum("ij,ij->i", rows, planes[t][node[t]]) > offsets[t][node[t]]
            node[t] = 2 * node[t] + side
    return node


def crossings(query: np.ndarray, planes: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """``[t, leaf]``: the squared distances to the planes that the query must cross to reach each leaf, summed."""
    margins = planes @ query - offsets
    cost = np.zeros((len(planes), 1), np.float32)
    for level in range(depth):
        own = margins[:, 1 << level : 2 << level]
        sides = [cost + np.maximum(own, 0) ** 2, cost + np.minimum(own, 0) ** 2]
        cost = np.stack(sides, axis=2).reshape(len(planes), -1)
    return cost


def visited(query: np.ndarray, planes: np.ndarray, offsets: np.ndarray, depth: int, visits: int) -> np.ndarray:
    """The ``visits`` leaves, as rows of (tree, leaf), that the query reaches with the least crossing."""
    cost = crossings(query, planes, offsets, depth).ravel()
    found = np.argpartition(cost, visits - 1)[:visits] if visits < len(cost) else np.arange(len(cost))
    return np.stack([found >> depth, (found & ((1 << depth) - 1)) + (1 << depth)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _place(forest, depth: int, visits: int, every: int):
    """Send each vector to its leaf in every tree, and each query to the leaves that it visits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, offsets = forest.value
        step = max(1, _ROWS * VISITS // visits)  # more visits make more rows of each query
        for whole in batches:
            for low in range(0, whole.num_rows, step):
                batch = whole.slice(low, step)
                rows = _matrix(batch.column("v")).astype(np.float32)
                ids = batch.column("ids").to_pylist()
                leaf = leaves_of(rows, planes, offsets, depth)
                tree, row, asked = [np.repeat(np.arange(len(planes)), len(rows))], [np.tile(np.arange(len(rows)), len(planes))], []
                at = [leaf.ravel()]
                asked = [np.zeros(leaf.size, bool)]
                for k, own in enumerate(ids):
                    if any(i % every == 0 for i in own["asked"]):
                        found = visited(rows[k], planes, offsets, depth, visits)
                        tree.append(found[:, 0])
                        at.append(found[:, 1])
                        row.append(np.full(len(found), k))
                        asked.append(np.ones(len(found), bool))
                row = np.concatenate(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(tree), pa.int32()),
                        pa.array(np.concatenate(at), pa.int64()),
                        pa.array(np.concatenate(asked)),
                        batch.column("first").take(pa.array(row)),
                        batch.column("v").take(pa.array(row)),
                    ],
                    ["tree", "leaf", "asked", "first", "v"],
                )

    return run


def _nearest_in_leaf(most: int):
    def run(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        rows = _matrix(members["v"].combine_chunks())
        asked = members["asked"].to_numpy()
        first = members["first"].to_numpy()
        own, names = rows[~asked], first[~asked]
        queries, of = rows[asked], first[asked]
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        for low in range(0, len(queries), 256):
            scores = queries[low : low + 256] @ own.T
            k = min(most, scores.shape[1])
            if k:
                # A shade below the k-th score, so that ties are left for the exact ranking.
                limit = np.partition(scores, -k, axis=1)[:, -k] - 1e-12
                query, found = np.nonzero(scores >= limit[:, None])
                out[0].append(of[low + query])
                out[1].append(names[found])
                out[2].append(scores[query, found])
        return pa.table({n: np.concatenate(c) for n, c in zip(("query", "found", "score"), out, strict=True)})

    return run


def _true_neighbours(queries, most: int):
    """Compare the queries with all vectors; each task passes on its ``most`` nearest of each query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = queries.value
        found, score = np.zeros((len(own), most), np.int64), np.full((len(own), most), -np.inf)
        for whole in batches:
            for low in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(low, _ROWS)
                names = batch.column("first").to_numpy()
                new = asked @ _matrix(batch.column("v")).T
                new[own[:, None] == names[None, :]] = -np.inf
                score, found = np.hstack([score, new]), np.hstack([found, np.broadcast_to(names, new.shape)])
                best = np.argpartition(-score, most - 1, axis=1)[:, :most]
                score, found = np.take_along_axis(score, best, 1), np.take_along_axis(found, best, 1)
        query, at = np.nonzero(score > -np.inf)
        columns = [pa.array(query, pa.int64()), pa.array(found[query, at]), pa.array(score[query, at])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "found", "score"])

    return run


def visits_needed(ranked: DataFrame, forest, depth: int, most: int, recall: float = RECALL) -> int:
    """How many leaves a query must visit to find ``recall`` of its true neighbours, measured on a sample of queries."""
    planes, offsets = forest.value
    if VISITS >= len(planes) << depth:
        return VISITS
    asking = ranked.where(F.size("asked") > 0)
    share = min(1.0, QUERIES / max(asking.count(), 1))
    # Hashed with a seed of its own, so that the choice has nothing to do with the vectors that the trees know.
    chance = F.pmod(F.xxhash64(F.lit(1), "first"), F.lit(1 << 30))
    drawn = asking.where(chance < int(share * (1 << 30))).select("first", "v").toArrow().combine_chunks()
    if not len(drawn):
        return VISITS
    queries = _matrix(drawn["v"].combine_chunks())
    sent = ranked.sparkSession.sparkContext.broadcast((drawn["first"].to_numpy(), queries))
    pairs = ranked.select("first", "v").mapInArrow(_true_neighbours(sent, most), "query bigint, found bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    pairs = pairs.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= most)
    true = pairs.join(ranked.select(F.col("first").alias("found"), "v"), "found").select("query", "v").toArrow()
    neighbours = _matrix(true["v"].combine_chunks()).astype(np.float32)
    of, leaf = true["query"].to_numpy(), leaves_of(neighbours, planes, offsets, depth) - (1 << depth)
    places = []
    for k in np.unique(of):
        cost = crossings(queries[k].astype(np.float32), planes, offsets, depth)
        reached = np.take_along_axis(cost, leaf[:, of == k], axis=1).min(axis=0)
        places.append(np.searchsorted(np.sort(cost.ravel()), reached, side="right"))
    return max(VISITS, int(np.quantile(np.concatenate(places), recall, method="higher"))) if places else VISITS


def nearest(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", most: int = 5, every: int = 50
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``most`` nearest vectors found for each query.

    Queries are the rows whose integer id is divisible by ``every``; all other
    rows, and other queries, are candidates. Ties go to the smaller id. Rows
    without an id or with a null, zero or non-finite vector take no part;
    repeated ids are one row, and all vectors must have the same length.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, embedding).groupBy("id").agg(F.min("v").alias("v"))
    # For each different vector, the smallest ids suffice as answers; they come from two steps, so that no
    # task sees all copies. All queries stay.
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["v", "_salt"], ["v"]):
        order = Window.partitionBy(*keys).orderBy("id")
        salted = salted.withColumn("_n", F.row_number().over(order)).where((F.col("_n") <= most + 1) | (F.col("id") % every == 0))
    ranked = salted.groupBy("v").agg(
        F.min("id").alias("first"),
        F.collect_list(F.when(F.col("_n") <= most + 1, F.col("id"))).alias("answers"),
        F.collect_list(F.when(F.col("id") % every == 0, F.col("id"))).alias("asked"),
    ).checkpoint()
    count = ranked.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / LEAF))))
    share = min(1.0, SAMPLE / max(count, 1))
    drawn = ranked.where(F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < int(share * (1 << 30))).select("v").toArrow()
    sample = _matrix(drawn["v"].combine_chunks()).astype(np.float32)
    depth = min(depth, int(np.log2(max(len(sample), 1))))
    forest = spark.sparkContext.broadcast(grow(sample, depth))
    visits = visits_needed(ranked, forest, depth, most)

    placed = ranked.select(F.struct("asked").alias("ids"), "first", "v").mapInArrow(
        _place(forest, depth, visits, every), "tree int, leaf bigint, asked boolean, first bigint, v array<double>"
    )
    pairs = placed.groupBy("tree", "leaf").applyInArrow(_nearest_in_leaf(most + 1), "query bigint, found bigint, score double")
    pairs = pairs.groupBy("query", "found").agg(F.max("score").alias("score"))
    # Keep what can be among the nearest before ids are attached.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    pairs = pairs.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= 4 * most)

    asking = ranked.where(F.size("asked") > 0).select(F.col("first").alias("query"), F.explode("asked").alias("query_id"))
    answering = ranked.select(F.col("first").alias("found"), F.explode("answers").alias("vec_id"))
    full = pairs.join(asking, "query").join(answering, "found").where("query_id != vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    out = full.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return out.select("query_id", "rank", "vec_id", "score")
