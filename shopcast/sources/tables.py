"""Reading the input tables with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopcast.functions.dates import DAY_FORMAT, sale_day
from shopcast.sources.schemas import CATEGORIES_SCHEMA, GRID_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet with a declared schema: no inference, and a type drift fails the read."""
    return spark.read.schema(schema).parquet(path)


# Timestamp text in CSV files: ISO 8601 with microseconds and offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# File names of the four tables in the CSV layout.
CSV_FILES = {
    "sales": "sales_train.csv",
    "products": "items.csv",
    "categories": "item_categories.csv",
    "grid": "test.csv",
}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: tuple[str, ...] = (),
    null_value: str = "",
    multi_line: bool = True,
) -> DataFrame:
    """CSV with a header, bound to ``schema`` by header name rather than position.

    Every column is read as text first, then cast, so a file whose columns come
    in another order still lands in the right fields; a value that does not
    cast fails the read. Doubled quotes inside quoted fields are one quote,
    quoted fields may span lines, and spaces around values are kept. Columns
    named in ``optional`` may be absent and then read as null. Without
    ``multi_line``, for tables whose values hold no line breaks, several tasks
    share a large file.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", null_value)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns and f.name not in optional]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(
        [
            (raw[f.name] if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass(frozen=True)
class RetailTables:
    """The four input tables of one folder, read lazily."""

    sales: DataFrame
    products: DataFrame
    categories: DataFrame
    grid: DataFrame

    @staticmethod
    def paths(folder: str) -> dict[str, str]:
        return {
            "sales": os.path.join(folder, "daily_sales.parquet"),
            "products": os.path.join(folder, "products.parquet"),
            "categories": os.path.join(folder, "product_categories.parquet"),
            "grid": os.path.join(folder, "forecast_grid.parquet"),
        }

    @staticmethod
    def csv_paths(folder: str, files: dict[str, str] | None = None) -> dict[str, str]:
        return {k: os.path.join(folder, v) for k, v in {**CSV_FILES, **(files or {})}.items()}

    @classmethod
    def load_csv(
        cls,
        spark: SparkSession,
        folder: str,
        files: dict[str, str] | None = None,
        null_value: str = "",
        day_format: str = DAY_FORMAT,
    ) -> "RetailTables":
        """The four tables from CSV files with headers (names as in ``CSV_FILES`` by default).

        A sales file without ``loaded_at`` or ``date_block_num`` reads them as
        null. Sales dates written in another ``day_format``, such as
        ``dd.MM.yyyy``, become the feed's own; those that don't fit it, null.
        """
        p = cls.csv_paths(folder, files)
        sales = read_csv_table(
            spark, p["sales"], SALES_SCHEMA, ("loaded_at", "date_block_num"), null_value, multi_line=False
        )
        if day_format != DAY_FORMAT:
            sales = sales.withColumn("date", F.date_format(sale_day("date", day_format), DAY_FORMAT))
        return cls(
            sales=sales,
            products=read_csv_table(spark, p["products"], PRODUCTS_SCHEMA, null_value=null_value),
            categories=read_csv_table(spark, p["categories"], CATEGORIES_SCHEMA, null_value=null_value),
            grid=read_csv_table(spark, p["grid"], GRID_SCHEMA, null_value=null_value),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RetailTables":
        p = cls.paths(folder)
        return cls(
            sales=read_table(spark, p["sales"], SALES_SCHEMA),
            products=read_table(spark, p["products"], PRODUCTS_SCHEMA),
            categories=read_table(spark, p["categories"], CATEGORIES_SCHEMA),
            grid=read_table(spark, p["grid"], GRID_SCHEMA),
        )
