"""Writers for split tables, feature tables, submissions, metrics and reports.

Each writer replaces its earlier output (``mode("overwrite")``), so a job that
stopped halfway and is run again leaves the same folders as a clean run.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopcast.sources import storage
from shopcast.sources.tables import CSV_TIMESTAMP_FORMAT

FEATURE_SORT = ["date_block_num", "shop_id", "item_id"]


def write_splits(split_rows: DataFrame, out_dir: str, fmt: str = "parquet") -> str:
    """One folder per split (``split=train``, ``split=val``, ...), replacing earlier output.

    A partitioned write: one scan of the input, no shuffle, each task writing
    the rows of every split it holds.
    """
    writer = split_rows.write.mode("overwrite").partitionBy("split")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(out_dir)
    else:
        writer.parquet(out_dir)
    return out_dir


def read_splits(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Read a per-split folder back with its declared schema, ``split`` first (empty folders read as no rows)."""
    return spark.read.schema(schema).parquet(out_dir).select(*[f.name for f in schema.fields])


def write_feature_tables(
    features: DataFrame, out_dir: str, empty_splits: Sequence[str] = (), sort_cols: Sequence[str] = FEATURE_SORT
) -> str:
    """Write each split's feature table to its own folder, sorted by ``sort_cols``.

    Range partitioning on (split, *sort_cols) plus a sort within partitions
    gives files whose concatenation in part order is the sorted table, without
    funnelling rows through one task. ``empty_splits`` folders are created
    even when they receive no rows.
    """
    keys = ["split", *sort_cols]
    ordered = features.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.write.mode("overwrite").partitionBy("split").parquet(out_dir)
    spark = features.sparkSession
    for name in empty_splits:
        storage.make_dirs(spark, os.path.join(out_dir, f"split={name}"))
    return out_dir


def write_submission(forecast: DataFrame, out_dir: str, value_col: str = "item_cnt_month", single_file: bool = False) -> str:
    """Submission CSV: header ``ID,item_cnt_month`` and one line per grid ID, in ID order.

    By default every part file carries the header and the parts, taken in
    name order, are in ID order; ``single_file=True`` writes one file through
    one task and is meant for grids that fit one machine.
    """
    out = forecast.select("ID", forecast[value_col].alias("item_cnt_month"))
    out = out.coalesce(1).sortWithinPartitions("ID") if single_file else out.repartitionByRange("ID").sortWithinPartitions("ID")
    out.write.mode("overwrite").option("header", True).csv(out_dir)
    return out_dir


def write_metrics(metrics: DataFrame, out_dir: str) -> str:
    """Metrics as one JSON object (the frame must hold one row)."""
    metrics.coalesce(1).write.mode("overwrite").json(out_dir)
    return out_dir


def write_table(df: DataFrame, out_dir: str, partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_dir)
    return out_dir


def write_csv_table(df: DataFrame, out_dir: str, null_value: str = "") -> str:
    """CSV with a header that reads back unchanged through ``read_csv_table``.

    Spaces around values are kept, quotes inside values are doubled, and
    timestamps keep microseconds. Pass a ``null_value`` such as ``\\N`` to
    keep empty strings apart from nulls.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(out_dir)
    )
    return out_dir
