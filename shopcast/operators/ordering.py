"""Global row positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.session import shared_dir


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ascending ``order_cols`` order.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task. Instead the rows are range-partitioned and sorted within each
    partition, checkpointed to shared storage (which fixes partition contents
    for the two passes below and cuts the lineage), counted per partition, and
    each row gets its partition's offset plus its index inside the partition.
    Only one row per partition reaches the offsets table, so it is broadcast
    with a bound equal to the partition count. Ties in ``order_cols`` are
    broken arbitrarily; pass a unique key for a total order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = list(order_cols)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("long")
    )
    return out.select(name, *df.columns)
