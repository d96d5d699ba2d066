"""The sales store: deliveries count once, merging keeps every record, quarantined records move once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from shopcast import jobs
from shopcast.plans import sales_store as store
from shopcast.plans.ingest import quarantined_sales, typed_sales
from shopcast.sources import storage
from shopcast.sources.schemas import CATEGORIES_SCHEMA, GRID_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from shopcast.sources.tables import RetailTables

# Made-up records: (date text, shop, units, day loaded)
RECORDS = [
    ("2015-09-30", 1, 2.0, 1),
    ("2015-09-30", 1, 2.0, 1),  # repeated
    ("2015-10-01", 2, 1.0, 1),
    ("2015-09-29", 2, 3.0, 2),  # late
    (" 30.09.2015 ", 3, 4.0, 2),
    ("2015/10/02", 3, 5.0, 2),
    ("30.09.2015", None, 6.0, 2),
    ("31.02.2015", 4, 7.0, 2),  # no such day
    ("1.9.2015", 4, 8.0, 2),  # not two digits
    (None, 4, 9.0, 2),
    ("2015-10-03", None, 10.0, 3),
]


@pytest.fixture
def sales(spark):
    rows = [
        (text, 0, shop, 5, float("nan"), units, dt.datetime(2015, 10, day, 3, tzinfo=dt.timezone.utc))
        for text, shop, units, day in RECORDS
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _rows(df):
    return Counter(repr(tuple(row)) for row in df.collect())  # as text, a NaN equals itself


def test_deliveries_count_once_and_merging_keeps_every_record(spark, sales, scratch):
    store.deliver(sales.where("day(loaded_at) = 1"), scratch)
    store.deliver(sales, scratch)
    store.deliver(sales, scratch)
    typed, others = _rows(typed_sales(sales)), _rows(quarantined_sales(sales))
    before = store.VersionedTable(spark, scratch).history()[-1][0]
    sizes = {r.part: (r.rows, r.deliveries, r.files) for r in store.part_sizes(spark, scratch).collect()}
    assert sizes == {"2015-09": (3, 2, 2), "2015-10": (1, 1, 1), "quarantine": (7, 2, 2)}
    store.compact(spark, scratch)
    store.deliver(sales, scratch)
    for version in (before, None):
        assert _rows(store.read_sales(spark, scratch, version)) == typed
        assert _rows(store.read_quarantine(spark, scratch, version)) == others
    assert {r.files for r in store.part_sizes(spark, scratch).collect()} == {1}


def test_recovery_moves_records_once(spark, sales, scratch, monkeypatch):
    store.deliver(sales, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(storage, "publish_text", stop)
        with pytest.raises(KeyboardInterrupt):
            store.recover_quarantined(spark, scratch)
    assert store.read_quarantine(spark, scratch).count() == 7
    moved = store.recover_quarantined(spark, scratch).collect()
    assert {(r.date, r.item_cnt_day, r.item_price) for r in moved} == {
        (dt.date(2015, 9, 30), 4.0, None),
        (dt.date(2015, 10, 2), 5.0, None),
    }
    assert store.recover_quarantined(spark, scratch).count() == 0
    left = {r.item_cnt_day: r.reason for r in store.read_quarantine(spark, scratch).collect()}
    assert left == {6.0: "null_shop", 7.0: "bad_date", 8.0: "bad_date", 9.0: "bad_date", 10.0: "null_shop"}
    assert store.read_sales(spark, scratch).count() == 6


def test_an_empty_store(spark, sales, scratch):
    store.deliver(sales.limit(0), scratch)
    store.compact(spark, scratch)
    assert store.part_sizes(spark, scratch).count() == 0
    assert store.recover_quarantined(spark, scratch).count() == 0


def test_a_small_delivery_from_many_input_splits_is_one_file_per_month(spark, scratch):
    # Made-up records of one day.
    loaded = dt.datetime(2015, 10, 2, 3, tzinfo=dt.timezone.utc)
    rows = [("2015-10-01", 0, shop, 5, 1.0, 1.0, loaded) for shop in range(200)]
    store.deliver(spark.createDataFrame(rows, SALES_SCHEMA).repartition(20), scratch)
    assert [(r.part, r.rows, r.files) for r in store.part_sizes(spark, scratch).collect()] == [("2015-10", 200, 1)]


def test_each_monthly_load_reads_its_own_records_only(spark, scratch, monkeypatch):
    # Made-up records loaded in three months; the other tables are not needed.
    rows = [
        ("2015-07-01", 0, 1, 5, 1.0, 1.0, dt.datetime(2015, month, day, tzinfo=dt.timezone.utc))
        for month in (8, 9, 10) for day in (1, 28)
    ]
    paths = RetailTables.paths(scratch)
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(paths["sales"])
    for table, schema in (("products", PRODUCTS_SCHEMA), ("categories", CATEGORIES_SCHEMA), ("grid", GRID_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(paths[table])
    loads = {}
    monkeypatch.setattr(
        jobs.inc, "merge_batch", lambda sales, *rest: loads.update({rest[-1]: (sales.count(), set(sales.inputFiles()))})
    )
    jobs.versioned_feature_table(spark, scratch)
    assert {load: count for load, (count, _) in loads.items()} == {"2015-08-01": 2, "2015-09-01": 2, "2015-10-01": 2}
    files = [found for _, found in loads.values()]
    assert len(set.union(*files)) == sum(map(len, files))
