"""CSV reader and writer: exact round trips of awkward values, binding by header name."""

from __future__ import annotations

import datetime as dt
import math
import os

from shopcast.sources.schemas import PRODUCTS_SCHEMA, SALES_SCHEMA
from shopcast.sources.sinks import write_csv_table
from shopcast.sources.tables import read_csv_table


def _same(a, b):
    return all(
        (x is None and y is None)
        or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
        or x == y
        for x, y in zip(a, b)
    )


def test_sales_round_trip(spark, scratch):
    t = dt.datetime(2015, 10, 3, 7, 8, 9, 123456, tzinfo=dt.timezone.utc)
    # Made-up records: padded, empty, junk and missing dates; NaN and missing prices.
    rows = [
        (" 2015-10-01 ", 33, 1, 10, 2.5, 1.0, t),
        ("", None, None, 11, float("nan"), -1.0, t),
        (None, None, 2, 12, None, 0.0, t),
        ("n/a", 5, 3, 13, 1e9, 100.0, t),
    ]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    path = write_csv_table(df, os.path.join(scratch, "sales.csv"), null_value="\\N")
    back = read_csv_table(spark, path, SALES_SCHEMA, null_value="\\N").collect()
    got = sorted((tuple(r) for r in back), key=repr)
    want = sorted((tuple(r) for r in df.collect()), key=repr)
    assert len(got) == len(want) and all(_same(g, w) for g, w in zip(got, want))


def test_names_with_quotes_commas_newlines(spark, scratch):
    # Made-up product names.
    rows = [(1, 'Lamp "XL", red', 3), (2, "  padded  ", None), (3, "two\nlines", 4), (4, None, 5)]
    df = spark.createDataFrame(rows, PRODUCTS_SCHEMA)
    path = write_csv_table(df, os.path.join(scratch, "items.csv"), null_value="\\N")
    back = read_csv_table(spark, path, PRODUCTS_SCHEMA, null_value="\\N")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_binds_by_header_name(spark, scratch):
    path = os.path.join(scratch, "items_reordered.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('item_name,item_category_id,item_id\n"Mug, big",7,42\n')
    back = read_csv_table(spark, path, PRODUCTS_SCHEMA).collect()
    assert [tuple(r) for r in back] == [(42, "Mug, big", 7)]


def test_optional_columns_read_as_null(spark, scratch):
    path = os.path.join(scratch, "sales_train.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("date,shop_id,item_id,item_price,item_cnt_day\n2015-10-01,1,2,3.5,1\n")
    back = read_csv_table(spark, path, SALES_SCHEMA, optional=("loaded_at", "date_block_num")).collect()
    assert back[0]["loaded_at"] is None and back[0]["date_block_num"] is None and back[0]["item_price"] == 3.5
