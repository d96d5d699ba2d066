"""Streaming monthly features: late records update the month they belong to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopcast.plans.incremental import merge_batch, read_store
from shopcast.streaming.feed import run_until_caught_up, sales_stream


def monthly_features_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    products: DataFrame,
    categories: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge each micro-batch into the feature table ``out_dir/table``, as its next version.

    The micro-batch's number names its load, so one that is replayed after a
    stop changes nothing. The query keeps no state between micro-batches.
    """
    table = os.path.join(out_dir, "table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, products, categories, table, str(batch_id))

    writer = sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge)
    run_until_caught_up(writer, os.path.join(out_dir, "_checkpoint"))


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feature table of all records so far."""
    return read_store(spark, os.path.join(out_dir, "table"))
