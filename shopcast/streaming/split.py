"""Streaming split: route arriving records into the train and validation folders."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators.filters import TWO_WAY_SPLIT, split_by_date
from shopcast.sources.schemas import SPLIT_SALES_SCHEMA
from shopcast.streaming.feed import run_until_caught_up, sales_stream


def split_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    ranges: Sequence[tuple[str, str, str]] = TWO_WAY_SPLIT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each record to ``out_dir/split=<name>`` as it arrives; records in no split are dropped.

    The Parquet file sink commits files through its own log, so replayed
    batches never duplicate rows and readers see only committed files.
    """
    rows = split_by_date(sales_stream(spark, source, max_files_per_trigger), ranges)
    writer = rows.writeStream.format("parquet").partitionBy("split").outputMode("append")
    run_until_caught_up(writer, os.path.join(out_dir, "_checkpoint"), os.path.join(out_dir, "data"))


def read_split(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.schema(SPLIT_SALES_SCHEMA).parquet(os.path.join(out_dir, "data"))
    return df.select(*[f.name for f in SPLIT_SALES_SCHEMA.fields])
