"""Schemas of the four input tables and of the tables the jobs write."""

from pyspark.sql import types as T

# Raw daily sales feed: one row per sale record, dates still text.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_cnt_day", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Sales after typing: the day is a DATE.
TYPED_SALES_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())] + [f for f in SALES_SCHEMA.fields if f.name != "date"]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category_id", T.LongType()),
    ]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("item_category_id", T.LongType()),
        T.StructField("item_category_name", T.StringType()),
    ]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
    ]
)

# Columns of the monthly feature table, in written order.
FEATURE_COLUMNS = [
    "shop_id",
    "item_id",
    "date_block_num",
    "item_cnt_month",
    "date_year",
    "date_month",
    "item_price",
    "item_name",
    "item_category_id",
    "item_category_name",
]

# Monthly feature table.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("item_cnt_month", T.DoubleType()),
        T.StructField("date_year", T.IntegerType()),
        T.StructField("date_month", T.IntegerType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category_id", T.LongType()),
        T.StructField("item_category_name", T.StringType()),
    ]
)

# Tables written per split carry the split name (a folder partition) first.
SPLIT_SALES_SCHEMA = T.StructType([T.StructField("split", T.StringType())] + TYPED_SALES_SCHEMA.fields)
SPLIT_FEATURE_SCHEMA = T.StructType([T.StructField("split", T.StringType())] + FEATURE_SCHEMA.fields)
