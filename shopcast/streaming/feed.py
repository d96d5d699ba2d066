"""Reading the daily sales feed as a stream and running a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopcast.sources import storage
from shopcast.sources.schemas import SALES_SCHEMA


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with the declared sales schema.

    ``source`` is a folder that receives Parquet files, or a single Parquet
    file (read through a one-file glob, since a file stream watches folders).
    """
    path = source
    if storage.is_file(spark, source):
        path = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now (in as many micro-batches as the source
    limits allow), then stop. Rerunning later resumes from ``checkpoint``."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    query.awaitTermination()
