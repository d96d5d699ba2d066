"""Filters, period flags and date splits over sale records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import in_period, sale_day, text_in_period
from shopcast.functions.values import nan_to_null

# Default two-way split: train [2000-01-01, 2015-10-01), validation [2015-10-01, 2015-11-01).
TWO_WAY_SPLIT = (("train", "2000-01-01", "2015-10-01"), ("val", "2015-10-01", "2015-11-01"))
# Three-way split: train to September 2015, validation September 2015, test October 2015.
THREE_WAY_SPLIT = (
    ("train", "2000-01-01", "2015-09-01"),
    ("val", "2015-09-01", "2015-10-01"),
    ("test", "2015-10-01", "2015-11-01"),
)
# The last month of the feed, used by the baseline.
LAST_MONTH = ("2015-10-01", "2015-11-01")


def filter_positive_sales(sales: DataFrame, count_col: str = "item_cnt_day") -> DataFrame:
    """Sale records with a positive count: returns and zero records go."""
    return sales.where(F.col(count_col) > 0)


def filter_non_negative_sales(sales: DataFrame, count_col: str = "item_cnt_day") -> DataFrame:
    """Sale records without returns; zero counts stay."""
    return sales.where(F.col(count_col) >= 0)


def flag_period(
    sales: DataFrame,
    start: str | dt.date = LAST_MONTH[0],
    end: str | dt.date = LAST_MONTH[1],
    flag: str = "is_last_month",
    day_col: str = "date",
    keep_only: bool = True,
) -> DataFrame:
    """Add ``flag`` = the day lies in ``[start, end)``; keep only flagged rows unless told not to."""
    out = sales.withColumn(flag, F.coalesce(in_period(day_col, start, end), F.lit(False)))
    return out.where(F.col(flag)) if keep_only else out


def mask_and_drop(df: DataFrame, column: str, keep_when: Column) -> DataFrame:
    """Null the values of ``column`` that fail ``keep_when``, then drop the nulls."""
    return df.select(F.when(keep_when, F.col(column)).alias(column)).dropna()


def split_label(day: Column, ranges: Sequence[tuple[str, str, str]], on_text: bool = False) -> Column:
    """Name of the first half-open range holding ``day``, else null.

    With ``on_text`` the ranges are tested on the trimmed date text (see
    ``text_in_period``), which is exact for rows whose text parses as a day.
    """
    test = text_in_period if on_text else in_period
    expr = None
    for name, start, end in ranges:
        cond = test(day, start, end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_by_date(
    sales: DataFrame,
    ranges: Sequence[tuple[str, str, str]] = TWO_WAY_SPLIT,
) -> DataFrame:
    """Label each sale record with its date split and drop rows in no split.

    Output: ``split``, then the sales columns with ``date`` typed as a day and
    NaN prices turned into null. One scan, one CASE expression, no shuffle.
    The split is decided on the date text and the text is parsed once; only
    rows whose text is a real day are kept, so the result is as if the parsed
    day had been tested.
    """
    labelled = (
        sales.withColumn("split", split_label(F.col("date"), ranges, on_text=True))
        .where(F.col("split").isNotNull())
        .withColumn("_day", sale_day("date"))
        .where(F.col("_day").isNotNull())
    )
    cols = ["split", F.col("_day").alias("date")]
    for c in sales.columns:
        if c == "date":
            continue
        cols.append(nan_to_null(c).alias(c) if c == "item_price" else F.col(c))
    return labelled.select(*cols)


def drop_name_columns(df: DataFrame, marker: str = "_name") -> DataFrame:
    """Drop every column whose name contains ``marker`` (case-sensitive, anywhere)."""
    return df.drop(*[c for c in df.columns if marker in c])
