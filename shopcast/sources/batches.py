"""A table that grows by whole batches, each in a folder of its own.

Writing a batch touches no other batch, and writing it again replaces it, so
batches may come in any order and be repeated. A batch counts once its write
has completed: a reader skips what a stopped write left behind, and a repeated
write replaces it. The rows of different batches are combined on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopcast.sources import storage


def write_batch(rows: DataFrame, table_dir: str, batch: str) -> None:
    """Make ``rows`` the content of one batch."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch}")
    storage.write_text(rows.sparkSession, f"{table_dir}/_complete/{batch}", "")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of all completed batches; no rows if there is none."""
    folders = [f"{table_dir}/batch={batch}" for batch in storage.files(spark, f"{table_dir}/_complete")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
