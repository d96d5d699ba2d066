"""Monthly feature tables: shop x item x month rows with item and category data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import BASE_YEAR, daily_calendar, sale_day
from shopcast.operators.aggregates import MONTH_KEYS, monthly_label, monthly_rollup, monthly_rows
from shopcast.operators.filters import split_label
from shopcast.operators.joins import enrich_monthly, item_info
from shopcast.sources.schemas import FEATURE_COLUMNS


def monthly_units(sales: DataFrame, day: Column | None = None, base_year: int = BASE_YEAR) -> DataFrame:
    """Gross units and record count per shop, item and month, before clipping or joins."""
    roll = monthly_rollup(monthly_rows(sales, day), base_year=base_year)
    return roll.select(*MONTH_KEYS, "units", "records")


def monthly_mean_price(sales: DataFrame, day: Column | None = None, base_year: int = BASE_YEAR) -> DataFrame:
    """Plain mean price per shop, item and month; null and NaN prices skipped."""
    roll = monthly_rollup(monthly_rows(sales, day), base_year=base_year)
    return roll.select(*MONTH_KEYS, "item_price")


def monthly_first_value(sales: DataFrame, day: Column | None = None, base_year: int = BASE_YEAR) -> DataFrame:
    """Calendar year and month of each shop-item-month group.

    All records of a group share them, so no ordering of records is needed:
    the year and month are grouping keys themselves.
    """
    roll = monthly_rollup(monthly_rows(sales, day), base_year=base_year)
    return roll.select(*MONTH_KEYS, "date_year", "date_month")


def clipped_monthly_units(
    sales: DataFrame, day: Column | None = None, base_year: int = BASE_YEAR, lo: float = 0.0, hi: float = 20.0
) -> DataFrame:
    """Monthly units and the same total clipped to the label range."""
    roll = monthly_label(monthly_rollup(monthly_rows(sales, day), base_year=base_year), lo, hi)
    return roll.select(*MONTH_KEYS, "units", "item_cnt_month")


def features_from_rollup(rollup: DataFrame, info: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Clip the units, join item info, and order the columns as the feature table."""
    labelled = monthly_label(rollup)
    joined = enrich_monthly(labelled, info)
    return joined.select(*extra_keys, *FEATURE_COLUMNS)


def monthly_features(
    sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    day: Column | None = None,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Daily sale records to the monthly feature table.

    Plan: scan (pruned to six columns), filter and derive year/month in one
    codegen stage, partial aggregate, one hash exchange on the group keys,
    final aggregate, then the join to item info (broadcast when small). The
    aggregation happens before the join, so the join sees one row per group.
    """
    roll = monthly_rollup(monthly_rows(sales, day), base_year=base_year)
    return features_from_rollup(roll, item_info(products, categories))


def split_features(split_sales: DataFrame, products: DataFrame, categories: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Feature rows of every split in one pass, with ``split`` as a leading key.

    Grouping on the split keeps a month cut by a split boundary as one row per
    side, exactly as separate per-split roll-ups would, at the cost of one scan
    and one shuffle for all splits together.
    """
    rows = monthly_rows(split_sales, day=F.col("date"), extra_keys=["split"])
    roll = monthly_rollup(rows, extra_keys=["split"], base_year=base_year)
    return features_from_rollup(roll, item_info(products, categories), extra_keys=["split"])


def unmatched_monthly_groups(
    sales: DataFrame, products: DataFrame, categories: DataFrame, day: Column | None = None, base_year: int = BASE_YEAR
) -> DataFrame:
    """Monthly groups that the item and category join drops, with the reason.

    ``unknown_item``: no product; ``null_category``: the product has no
    category; ``unknown_category``: the category is not in the category table.
    """
    roll = monthly_rollup(monthly_rows(sales, day), base_year=base_year)
    cats = categories.select("item_category_id", F.lit(True).alias("_known_category"))
    prods = products.select("item_id", "item_category_id", F.lit(True).alias("_known_item")).join(
        cats, "item_category_id", "left"
    )
    joined = roll.join(prods, "item_id", "left")
    reason = (
        F.when(F.col("_known_item").isNull(), F.lit("unknown_item"))
        .when(F.col("item_category_id").isNull(), F.lit("null_category"))
        .when(F.col("_known_category").isNull(), F.lit("unknown_category"))
    )
    return joined.select(*MONTH_KEYS, reason.alias("reason"), "units").where(F.col("reason").isNotNull())



def sales_calendar(
    sales: DataFrame, spark, ranges: Sequence[tuple[str, str, str]], day: Column | None = None
) -> DataFrame:
    """One row per calendar day of the split ranges: split, records and gross units of that day.

    Days without records appear with zeros. The calendar has one row per day
    of the ranges (bounded by the dates, not by the data); the feed is rolled
    up per day first, so the join sees one row per day on both sides.
    """
    d = sale_day("date") if day is None else day
    start, end = min(r[1] for r in ranges), max(r[2] for r in ranges)
    days = daily_calendar(spark, start, end).withColumn("split", split_label(F.col("day"), ranges))
    per_day = (
        sales.select(d.alias("day"), "item_cnt_day")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.when(F.col("item_cnt_day") > 0, F.col("item_cnt_day")).otherwise(F.lit(0.0))).alias("units"),
        )
    )
    joined = days.where(F.col("split").isNotNull()).join(per_day, "day", "left")
    return joined.select(
        "day",
        "split",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
    )
