"""Dimension checks on made-up tables that break every rule at least once."""

from __future__ import annotations

from shopcast.plans.ingest import dimension_checks
from shopcast.sources.schemas import CATEGORIES_SCHEMA, GRID_SCHEMA, PRODUCTS_SCHEMA


def test_every_check_counts_its_rows(spark):
    # Made-up dimension rows with duplicate keys, missing and unknown references.
    products = spark.createDataFrame(
        [(1, "a", 10), (1, "a again", 10), (2, "b", None), (3, "c", 99), (4, "d", 11), (5, "e", 11)],
        PRODUCTS_SCHEMA,
    )
    categories = spark.createDataFrame([(10, "x"), (11, "y"), (11, "y twice")], CATEGORIES_SCHEMA)
    grid = spark.createDataFrame(
        [
            (100, 0, 1), (100, 0, 2),               # ID 100 twice
            (101, 1, 4), (102, 1, 4), (103, 1, 4),  # one pair under three IDs
            (104, 2, 5), (104, 2, 5),               # same ID and pair twice: one ID, not a repeated pair
            (105, 3, 777),                          # item not in products
            (106, None, 4), (107, 4, None),         # null keys
        ],
        GRID_SCHEMA,
    )
    got = {(r["table_name"], r["check_name"]): r["bad_rows"] for r in dimension_checks(products, categories, grid).collect()}
    assert got == {
        ("products", "duplicate_id"): 2,
        ("products", "null_category"): 1,
        ("products", "unknown_category"): 1,
        ("product_categories", "duplicate_id"): 2,
        ("forecast_grid", "duplicate_id"): 4,
        ("forecast_grid", "duplicate_pair"): 3,
        ("forecast_grid", "unknown_item"): 2,
        ("forecast_grid", "null_key"): 2,
    }


def test_clean_tables_report_zeros(spark):
    products = spark.createDataFrame([(1, "a", 10)], PRODUCTS_SCHEMA)
    categories = spark.createDataFrame([(10, "x")], CATEGORIES_SCHEMA)
    grid = spark.createDataFrame([(1, 0, 1)], GRID_SCHEMA)
    rows = dimension_checks(products, categories, grid).collect()
    assert len(rows) == 8 and all(r["bad_rows"] == 0 for r in rows)
