"""Streaming ingest: typed rows to the clean table, unusable rows to the quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopcast.plans.ingest import quarantined_sales, typed_sales
from shopcast.sources.schemas import SALES_SCHEMA, TYPED_SALES_SCHEMA
from shopcast.streaming.feed import run_until_caught_up, sales_stream


def ingest_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each micro-batch's typed rows to ``out_dir/clean`` and its unusable
    rows, with a reason, to ``out_dir/quarantine``.

    Each batch writes to its own ``batch_id=N`` folder with overwrite, so a
    batch replayed after a failure replaces its partial output instead of
    adding to it: exactly-once on top of the stream's checkpoint.
    """
    clean, quarantine = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            typed_sales(batch).write.mode("overwrite").parquet(os.path.join(clean, f"batch_id={batch_id}"))
            quarantined_sales(batch).write.mode("overwrite").parquet(
                os.path.join(quarantine, f"batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    stream = sales_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), os.path.join(out_dir, "_checkpoint"))


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table: every batch folder, with its declared types."""
    df = spark.read.schema(TYPED_SALES_SCHEMA).parquet(os.path.join(out_dir, "clean"))
    return df.select(*[f.name for f in TYPED_SALES_SCHEMA.fields])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(SALES_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "quarantine")).select(*schema.fieldNames())
