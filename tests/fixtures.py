"""Small hand-made input tables written as Parquet folders for tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from shopcast.sources.schemas import CATEGORIES_SCHEMA, GRID_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA

# Sale records with hand-derived answers: boundaries of the split, returns,
# zero counts, clipping, a missing price, a same-day tie, an item without a
# category, a pair outside the grid and a null shop. Names are made up.
EDGE_SALES = [
    ("1999-12-31", 1, 10, 5.0, 1.0),     # before the train range
    ("2013-01-15", 1, 10, 8.0, 2.0),     # month index 1
    ("2015-09-30", 1, 10, 10.0, 3.0),    # last train day
    ("2015-10-01", 1, 10, 10.0, 15.0),   # first validation day
    ("2015-10-20", 1, 10, 20.0, 9.0),    # total 24 is clipped; unweighted mean price 15
    ("2015-10-25", 1, 10, 99.0, -1.0),   # return
    ("2015-10-05", 1, 11, 4.0, 2.0),     # ordinary row
    ("2015-10-31", 1, 11, 6.0, 0.0),     # zero count: in the baseline, not in features
    ("2015-10-07", 2, 11, None, 1.0),    # missing price
    ("2015-10-07", 2, 11, 3.0, 4.0),     # same-day tie, larger count wins
    ("2015-10-09", 2, 12, 7.0, 25.0),    # item whose category is unknown
    ("2015-10-10", 3, 10, 9.0, 1.0),     # pair not in the grid
    ("2015-10-11", None, 10, 9.0, 1.0),  # null shop
    ("2015-11-01", 1, 10, 10.0, 7.0),    # end of the validation range is excluded
]
EDGE_PRODUCTS = [(10, 'Lamp "XL", red', 1), (11, "Mug", 2), (12, "Orphan", 9)]
EDGE_CATEGORIES = [(1, "Home"), (2, "Kitchen")]
EDGE_GRID = [(0, 1, 10), (1, 1, 11), (2, 2, 11), (3, 2, 12), (4, 2, 10)]


def _sales_rows(rows):
    out = []
    for date, shop, item, price, cnt in rows:
        day = dt.date.fromisoformat(date)
        loaded = dt.datetime(day.year, day.month, day.day, 23, tzinfo=dt.timezone.utc)
        out.append((date, None, shop, item, price, cnt, loaded))
    return out


def write_tables(spark: SparkSession, folder: str, sales, products, categories, grid) -> str:
    """Write the four tables as Parquet under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    frames = {
        "daily_sales": spark.createDataFrame(sales, SALES_SCHEMA),
        "products": spark.createDataFrame(products, PRODUCTS_SCHEMA),
        "product_categories": spark.createDataFrame(categories, CATEGORIES_SCHEMA),
        "forecast_grid": spark.createDataFrame(grid, GRID_SCHEMA),
    }
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    return write_tables(spark, folder, _sales_rows(EDGE_SALES), EDGE_PRODUCTS, EDGE_CATEGORIES, EDGE_GRID)
