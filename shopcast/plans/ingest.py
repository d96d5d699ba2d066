"""Typing the raw feed and checking the dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import sale_day
from shopcast.functions.values import nan_to_null

TYPED_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "loaded_at"]


def usable_flag(day: str = "_day") -> F.Column:
    return F.col(day).isNotNull() & F.col("shop_id").isNotNull()


def typed_sales(sales: DataFrame) -> DataFrame:
    """Usable records (valid day and a shop), typed: ``date`` as a DATE, NaN prices as null.

    Returns, zero counts and odd prices stay; repeated rows are kept.
    """
    parsed = sales.withColumn("_day", sale_day("date"))
    return parsed.where(usable_flag()).select(
        F.col("_day").alias("date"),
        "date_block_num",
        "shop_id",
        "item_id",
        nan_to_null("item_price").alias("item_price"),
        "item_cnt_day",
        "loaded_at",
    )


def quarantined_sales(sales: DataFrame) -> DataFrame:
    """Records that cannot be typed, unchanged, with ``reason``: ``bad_date`` or ``null_shop``."""
    parsed = sales.withColumn("_day", sale_day("date"))
    reason = F.when(F.col("_day").isNull(), F.lit("bad_date")).otherwise(F.lit("null_shop"))
    return parsed.where(~usable_flag()).select(*sales.columns, reason.alias("reason"))


def _count_row(table: str, check: str, bad: DataFrame) -> DataFrame:
    return bad.agg(F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "bad_rows"
    )


def dimension_checks(products: DataFrame, categories: DataFrame, grid: DataFrame) -> DataFrame:
    """Key and foreign-key checks of the dimension tables: always eight rows.

    Duplicates are found with grouped counts (combined map-side), foreign keys
    with anti joins; nothing is collected to the driver.
    """
    def dup_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return g.where(F.col("_n") > 1).select(F.col("_n").alias("_bad"))

    known_cats = categories.select("item_category_id").distinct().withColumn("_known", F.lit(True))
    prod_refs = products.select("item_category_id").join(known_cats, "item_category_id", "left")
    pair_ids = grid.groupBy("shop_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.countDistinct("ID").alias("_ids")
    )
    known_items = products.select("item_id").distinct()
    rows = [
        _count_row("products", "duplicate_id", dup_rows(products, ["item_id"])),
        _count_row(
            "products", "null_category",
            products.select(F.when(F.col("item_category_id").isNull(), 1).otherwise(0).alias("_bad")),
        ),
        _count_row(
            "products", "unknown_category",
            prod_refs.select(
                F.when(F.col("item_category_id").isNotNull() & F.col("_known").isNull(), 1).otherwise(0).alias("_bad")
            ),
        ),
        _count_row("product_categories", "duplicate_id", dup_rows(categories, ["item_category_id"])),
        _count_row("forecast_grid", "duplicate_id", dup_rows(grid, ["ID"])),
        _count_row(
            "forecast_grid", "duplicate_pair",
            pair_ids.where(F.col("_ids") > 1).select(F.col("_n").alias("_bad")),
        ),
        _count_row(
            "forecast_grid", "unknown_item",
            grid.select("item_id").join(known_items, "item_id", "left_anti").select(F.lit(1).alias("_bad")),
        ),
        _count_row(
            "forecast_grid", "null_key",
            grid.select(
                F.when(F.col("shop_id").isNull() | F.col("item_id").isNull(), 1).otherwise(0).alias("_bad")
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, rows)
