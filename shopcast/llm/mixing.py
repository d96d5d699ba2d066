"""Mixing the sources of a corpus to target weights.

Every source gets a target number of words. It is filled with whole passes over
the source first; the rest is a weighted sample without replacement
(Efraimidis-Spirakis): each document draws an exponential key divided by its
quality weight, and documents are taken in the order of their keys until their
words fill what is left.

Keys are uniform after a transformation, so their range is cut into
``SLICES`` equal slices a source. A document's place follows from its slice's
offset and a running sum within the slice, and no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SLICES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: str) -> Column:
    """Weight from 0.1 to 1: the share of letters, as symbols, digits and markup make poor prose."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), letters / F.nullif(F.length(text), F.lit(0))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of sources and their ``source_size``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight. Ordered by the share at
    which they fill up, the full sources come first, so running sums give the
    level that the others reach. There is one row a source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn(
        "full_at", most * F.col("source_size") / F.col("weight")
    )
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    capped = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(every) - capped) / open_weight
    levels = weighed.withColumn("_level", level).withColumn("_turn", F.row_number().over(filling))
    # The first source that doesn't fill up sets the level for itself and all after it.
    open_level = F.when(F.col("_level") <= F.col("full_at"), F.struct("_turn", "_level"))
    reached = F.min(open_level).over(every)["_level"]
    target = F.least(most * F.col("source_size"), F.coalesce(reached, F.lit(0.0)) * F.col("weight"))
    return levels.withColumn("target", target.cast("double")).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17
) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document. Null texts have no
    words; documents without words are taken as often as their source's whole
    passes. Draws depend on the id, the text and ``seed`` alone, so reruns
    agree. Repeated rows draw the same key and are told apart by nothing, so
    either may be taken first.
    """
    return _rows_with_copies(docs, doc_id, text, source, seed).drop("_row")


def _rows_with_copies(docs: DataFrame, doc_id: str, text: str, source: str, seed: int = 17) -> DataFrame:
    """The columns of ``mix_sources`` and ``_row``, the whole row that they belong to."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 52)) + F.lit(0.5)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
        (-F.log(draw / F.lit(float(1 << 52))) / text_quality(text)).alias("_key"),
        F.struct("*").alias("_row"),
    )
    # The quality weights are at most 1, so exp(-key) spreads the keys over (0, 1).
    rows = rows.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES).cast("int"))
    slices = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")))
    plan = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("s._slice").alias("_s"), "_before", "source_size", "target"
    )
    within = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_in_slice", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_s"))
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - passes * F.col("source_size")
    # A document that crosses the target is taken if that comes nearer to it than leaving it out.
    taken = F.col("_before") + F.col("_in_slice") + F.col("size") / 2 < left
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (passes + taken.cast("int")).cast("int").alias("copies"), "_row"
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, with or without an id, each as often as it is taken."""
    taken = _rows_with_copies(docs, doc_id, text, source).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
