"""Declared schemas, readers and writers."""

from shopcast.sources.schemas import (
    CATEGORIES_SCHEMA,
    FEATURE_COLUMNS,
    GRID_SCHEMA,
    PRODUCTS_SCHEMA,
    SALES_SCHEMA,
)
from shopcast.sources.tables import RetailTables, read_csv_table, read_table

__all__ = [
    "CATEGORIES_SCHEMA",
    "FEATURE_COLUMNS",
    "GRID_SCHEMA",
    "PRODUCTS_SCHEMA",
    "SALES_SCHEMA",
    "RetailTables",
    "read_csv_table",
    "read_table",
]
