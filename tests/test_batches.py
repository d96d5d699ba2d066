"""Merging sales by batches: any order, repeats, late item data, stopped writes and empty feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shopcast.plans import incremental as inc
from shopcast.sources import storage
from shopcast.sources.batches import read_batches, write_batch
from shopcast.sources.schemas import SALES_SCHEMA
from shopcast.sources.versions import VersionedTable
from shopcast.streaming import features as sft

LOADED = dt.datetime(2015, 10, 1)


def _sales(spark, *records):
    rows = [(day, 0, shop, item, 10.0, float(units), LOADED) for day, shop, item, units in records]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _items(spark, *known):
    products = spark.createDataFrame([(i, f"item {i}", 1) for i in (1, 2)], "item_id long, item_name string, item_category_id long")
    categories = spark.createDataFrame([(c, "c") for c in known], "item_category_id long, item_category_name string")
    return products, categories


def _units(df):
    return {(r.shop_id, r.item_id, r.date_block_num): r.item_cnt_month for r in df.collect()}


def test_batches_add_up_in_any_order_and_count_once(spark, scratch):
    older, newer = _sales(spark, ("2015-09-01", 1, 1, 3)), _sales(spark, ("2015-09-02", 1, 1, 4), ("2015-09-02", 2, 2, 1))
    for name, order in (("a", (older, newer)), ("b", (newer, older, newer))):
        table = os.path.join(scratch, name)
        for batch in order:
            inc.merge_batch(batch, *_items(spark, 1), table, "older" if batch is older else "newer")
        assert _units(inc.read_store(spark, table)) == {(1, 1, 33): 7.0, (2, 2, 33): 1.0}
        assert len(VersionedTable(spark, table).history()) == 2


def test_a_late_category_brings_back_earlier_units(spark, scratch):
    inc.merge_batch(_sales(spark, ("2015-09-01", 1, 1, 3)), *_items(spark), scratch, "1")
    assert _units(inc.read_store(spark, scratch)) == {}
    inc.merge_batch(_sales(spark, ("2015-09-02", 1, 1, 4)), *_items(spark, 1), scratch, "2")
    assert _units(inc.read_store(spark, scratch)) == {(1, 1, 33): 7.0}


def test_versions_stay_readable_and_only_touched_months_are_written(spark, scratch):
    table = VersionedTable(spark, scratch)
    loads = (
        [("2015-08-01", 1, 1, 2), ("2015-09-01", 1, 1, 3)],
        [("2015-09-02", 1, 1, 4), ("2015-09-02", 2, 2, 1)],
        [("no date", 1, 1, 5)],
    )
    for number, records in enumerate(loads, 1):
        inc.merge_batch(_sales(spark, *records), *_items(spark, 1), scratch, f"load-{number}")
    assert table.parts(1)["32"] == table.parts(2)["32"] and table.parts(1)["33"] != table.parts(2)["33"]
    assert _units(inc.read_store(spark, scratch, version=1)) == {(1, 1, 32): 2.0, (1, 1, 33): 3.0}
    report = inc.version_report(spark, scratch).orderBy("version").collect()
    assert [tuple(r)[2:] for r in report] == [(2, 2, 0, 5.0), (3, 1, 1, 10.0), (3, 0, 0, 10.0)]


def test_a_stop_leaves_the_old_version(spark, scratch, monkeypatch):
    inc.merge_batch(_sales(spark, ("2015-09-01", 1, 1, 3)), *_items(spark, 1), scratch, "1")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(storage, "publish_text", stop)
        with pytest.raises(KeyboardInterrupt):
            inc.merge_batch(_sales(spark, ("2015-09-01", 1, 1, 4)), *_items(spark, 1), scratch, "2")
    assert _units(inc.read_store(spark, scratch)) == {(1, 1, 33): 3.0}
    inc.merge_batch(_sales(spark, ("2015-09-01", 1, 1, 4)), *_items(spark, 1), scratch, "2")
    assert _units(inc.read_store(spark, scratch)) == {(1, 1, 33): 7.0}


def test_unfinished_batches_do_not_count(spark, scratch):
    rows = spark.range(3)
    write_batch(rows, scratch, "1")
    rows.write.parquet(os.path.join(scratch, "batch=2"))  # stopped before it was marked as complete
    os.remove(os.path.join(scratch, "batch=1", "_SUCCESS"))  # some clusters write no such files
    assert read_batches(spark, scratch, rows.schema).count() == 3


def test_a_feed_without_sales_gives_an_empty_table(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    _sales(spark, ("no date", 1, 1, 3)).write.parquet(feed)
    sft.monthly_features_stream(spark, feed, out, *_items(spark, 1))
    assert sft.read_features(spark, out).count() == 0
