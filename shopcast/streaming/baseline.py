"""Streaming last-value baseline: the last record of every pair, kept current as records arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopcast.operators.filters import LAST_MONTH
from shopcast.operators.latest import last_record_per_pair
from shopcast.plans.baseline import last_records, last_value_forecast
from shopcast.sources.batches import read_batches, write_batch
from shopcast.streaming.feed import run_until_caught_up, sales_stream

LAST_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_cnt_day", T.DoubleType()),
    ]
)


def last_value_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    start: str = LAST_MONTH[0],
    end: str = LAST_MONTH[1],
    max_files_per_trigger: int | None = None,
) -> None:
    """Store each micro-batch's last record of every pair in ``out_dir/last_records``.

    The last record of all is the last of these, whatever order they arrive in.
    """
    table = os.path.join(out_dir, "last_records")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(last_records(batch, start, end), table, str(batch_id))

    writer = sales_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge)
    run_until_caught_up(writer, os.path.join(out_dir, "_checkpoint"))


def read_forecast(spark: SparkSession, out_dir: str, grid: DataFrame) -> DataFrame:
    """One forecast per grid id, by the last records so far (0 without one)."""
    stored = read_batches(spark, os.path.join(out_dir, "last_records"), LAST_RECORD_SCHEMA)
    return last_value_forecast(grid, last_record_per_pair(stored))
