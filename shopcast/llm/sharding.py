"""Cutting a corpus into shards of limited size by extendible hashing.

Documents are placed by the leading bits of a hash of their id. A bucket that
holds more bytes than the limit is split on the next bit; all others stay as
they are, so shards have prefixes of different lengths.

The splits are found from byte counts, not by moving documents: one aggregate
counts the bytes of every prefix of ``STEP`` bits, and a shard is the shortest
prefix that fits. Only prefixes that are still too large at that depth are
counted again, ``STEP`` bits deeper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.session import shared_dir

SHARD_BYTES = 8 << 20
STEP = 12
HASH_BITS = 60


def _bits(depth: int) -> Column:
    return F.substring("_hash", 1, depth)


def assign_shards(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` (its hash bits) and ``shard_bytes`` for every row of ``docs``.

    A shard exceeds ``limit`` only if a single document does, or repeated rows
    of one id and text, which hash alike; such a document has a shard of its own.
    A corpus within the limit is one shard, named by no bits. Null texts have no bytes.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    number = F.shiftrightunsigned(F.xxhash64(doc_id, F.when(F.col(doc_id).isNull(), F.col(text))), 64 - HASH_BITS)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.lpad(F.bin(number), HASH_BITS, "0").alias("_hash"),
    )
    done, open_prefixes, depth = None, None, 0
    while depth < HASH_BITS:
        reached = depth + STEP
        counted = rows if open_prefixes is None else rows.join(open_prefixes, _bits(depth) == F.col("_open"), "left_semi")
        cells = counted.groupBy(_bits(reached).alias("cell")).agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows"))
        first = depth if depth == 0 else depth + 1
        levels = cells.select("*", F.explode(F.sequence(F.lit(first), F.lit(reached))).alias("depth"))
        sums = levels.groupBy("depth", F.expr("substring(cell, 1, depth)").alias("shard")).agg(
            F.sum("n").alias("shard_bytes"), F.sum("rows").alias("rows")
        )
        fits = (F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | F.lit(reached >= HASH_BITS) & (F.col("depth") == reached)
        sums = sums.withColumn("fits", fits).checkpoint()
        # The shortest prefix that fits is the one whose parent doesn't.
        too_large = sums.where("not fits").select(F.col("depth").alias("_d"), F.col("shard").alias("_parent"))
        parent = F.expr("substring(shard, 1, depth - 1)")
        shards = sums.where("fits").join(
            too_large, (F.col("_d") == F.col("depth") - 1) & (F.col("_parent") == parent), "left"
        )
        shards = shards.where(F.col("_d").isNotNull() | (F.col("depth") == first)).select("shard", "shard_bytes")
        done = shards if done is None else done.union(shards)
        open_prefixes = too_large.where(F.col("_d") == reached).select(F.col("_parent").alias("_open"))
        depth = reached
        if open_prefixes.isEmpty():
            break
    # Each shard is looked up by its prefixes' length: there are few lengths.
    lengths = [r.n for r in done.select(F.length("shard").alias("n")).distinct().collect()]
    keyed = rows.withColumn("_prefix", F.explode(F.array(*[_bits(n) for n in sorted(lengths)] or [F.lit("")])))
    return keyed.join(done, F.col("_prefix") == F.col("shard")).select("doc_id", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder a shard; rows without an id are left out."""
    shards = assign_shards(docs, doc_id, text, limit).select(F.col("doc_id").alias("_id"), "shard").distinct()
    placed = docs.drop("shard").join(shards, docs[doc_id] == shards["_id"]).drop("_id")
    placed = placed.withColumn("shard", F.concat(F.lit("b"), "shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
