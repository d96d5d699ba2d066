"""Monthly roll-ups and error measures.

Every aggregate here is algebraic (sum, count, average, min, max), so Spark
combines rows map-side before the shuffle: a hot shop or item costs one
partial row per task, not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import BASE_YEAR, date_parts, month_index, sale_day
from shopcast.functions.values import clip, nan_to_null

MONTH_KEYS = ["shop_id", "item_id", "date_block_num"]


def monthly_rows(sales: DataFrame, day: Column | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sale records that feed the monthly roll-up, with year and month of their day.

    Keeps records with a valid day, a shop and a positive count. ``day``
    defaults to parsing the raw ``date`` text; typed inputs pass ``F.col("date")``.
    """
    d = sale_day("date") if day is None else day
    # The day is parsed once into its own column; year and month read that column.
    typed = sales.where(F.col("shop_id").isNotNull() & (F.col("item_cnt_day") > 0)).select(
        *extra_keys,
        "shop_id",
        "item_id",
        d.alias("_day"),
        F.col("item_cnt_day"),
        nan_to_null("item_price").alias("item_price"),
    )
    year, month = date_parts("_day")
    return typed.where(F.col("_day").isNotNull()).select(
        *extra_keys,
        "shop_id",
        "item_id",
        year.alias("date_year"),
        month.alias("date_month"),
        "item_cnt_day",
        "item_price",
    )


def monthly_rollup(rows: DataFrame, extra_keys: Sequence[str] = (), base_year: int = BASE_YEAR) -> DataFrame:
    """One row per shop, item and month: units, record count, mean price, year, month.

    Groups on (year, month) and derives the one-based ``date_block_num``
    afterwards, which is the same grouping since the two determine each other.
    The price mean is plain (each record once, whatever its units) and skips
    missing prices.
    """
    keys = [*extra_keys, "shop_id", "item_id", "date_year", "date_month"]
    agg = rows.groupBy(*keys).agg(
        F.sum("item_cnt_day").alias("units"),
        F.count(F.lit(1)).alias("records"),
        F.avg("item_price").alias("item_price"),
    )
    return agg.withColumn("date_block_num", month_index("date_year", "date_month", base_year))


def monthly_label(rollup: DataFrame, lo: float = 0.0, hi: float = 20.0) -> DataFrame:
    """Add ``item_cnt_month``: the units clipped to the label range."""
    return rollup.withColumn("item_cnt_month", clip("units", lo, hi))


def sum_by_grid_id(attached: DataFrame, value_col: str = "item_cnt_day", out_col: str = "units") -> DataFrame:
    """Sum per grid ``ID``; an ID with nothing attached sums to 0."""
    return attached.groupBy("ID").agg(F.coalesce(F.sum(value_col), F.lit(0.0)).alias(out_col))


def rmse(actual: str | Column, predicted: str | Column) -> Column:
    """Root mean squared error as an aggregate expression."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.sqrt(F.avg(F.pow(a - p, 2)))


def error_summary(
    frame: DataFrame, actual: str, predicted: str, matched: str | None = None
) -> DataFrame:
    """One row: ``rmse`` over all rows, ``rows``, and when ``matched`` names a
    boolean column, ``matched`` rows and ``matched_rmse`` over them."""
    cols = [rmse(actual, predicted).alias("rmse")]
    if matched is not None:
        sq = F.pow(F.col(actual) - F.col(predicted), 2)
        cols.append(F.sqrt(F.avg(F.when(F.col(matched), sq))).alias("matched_rmse"))
    cols.append(F.count(F.lit(1)).alias("rows"))
    if matched is not None:
        cols.append(F.count(F.when(F.col(matched), F.lit(1))).alias("matched"))
    return frame.agg(*cols)
