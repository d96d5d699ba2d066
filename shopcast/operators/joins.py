"""Dimension joins and grid joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def item_info(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with its category; a null or unknown category drops the product.

    Names are copied unchanged. ``item_category_id`` is unique in categories,
    so each product yields at most one row.
    """
    cats = categories.select("item_category_id", "item_category_name")
    return products.select("item_id", "item_name", "item_category_id").join(
        cats, "item_category_id", "inner"
    ).select("item_id", "item_name", "item_category_id", "item_category_name")


def enrich_monthly(monthly: DataFrame, info: DataFrame) -> DataFrame:
    """Inner join of monthly rows to item info: sales of unknown items vanish.

    Aggregated rows join the dimension, never raw records, so the join side
    grows with the number of shop-item-months rather than with the feed. Spark
    broadcasts the item side if its size in bytes allows.
    """
    return monthly.join(info, "item_id", "inner")


def grid_left_join(grid: DataFrame, right: DataFrame, keys: tuple[str, ...] = ("shop_id", "item_id")) -> DataFrame:
    """Every grid row, with matching right rows attached (no month key: every match counts)."""
    return grid.join(right, list(keys), "left")
