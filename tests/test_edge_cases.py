"""Hand-derived answers on a 14-record feed covering the awkward cases."""

from __future__ import annotations

import math
import os

import pytest

from shopcast import jobs
from tests.fixtures import write_edge_tables


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_split_sizes(spark, edge_dir):
    rows = jobs.split_sales(spark, edge_dir).groupBy("split").count().collect()
    assert dict((r["split"], r["count"]) for r in rows) == {"train": 2, "val": 10}


def test_split_folders_are_separate(spark, edge_dir):
    jobs.split_sales(spark, edge_dir)
    from shopcast.session import output_root

    root = os.path.join(output_root(spark, edge_dir, "split_sales"), "sales")
    assert sorted(p for p in os.listdir(root) if p.startswith("split=")) == ["split=train", "split=val"]


def test_build_features_values(spark, edge_dir):
    got = {
        (r["split"], r["shop_id"], r["item_id"], r["date_block_num"]): (
            r["item_cnt_month"], r["date_year"], r["date_month"], r["item_price"]
        )
        for r in jobs.build_features(spark, edge_dir).collect()
    }
    assert got == {
        ("train", 1, 10, 1): (2.0, 2013, 1, 8.0),
        ("train", 1, 10, 33): (3.0, 2015, 9, 10.0),
        ("val", 1, 10, 34): (20.0, 2015, 10, 15.0),
        ("val", 1, 11, 34): (2.0, 2015, 10, 4.0),
        ("val", 2, 11, 34): (5.0, 2015, 10, 3.0),
        ("val", 3, 10, 34): (1.0, 2015, 10, 9.0),
    }


def test_build_features_writes_empty_test_folder(spark, edge_dir):
    from shopcast.session import output_root

    jobs.build_features(spark, edge_dir)
    root = os.path.join(output_root(spark, edge_dir, "build_features"), "features")
    assert os.path.isdir(os.path.join(root, "split=test"))


def test_names_copied_unchanged(spark, edge_dir):
    names = {r["item_id"]: r["item_name"] for r in jobs.item_info(spark, edge_dir).collect()}
    assert names == {10: 'Lamp "XL", red', 11: "Mug"}


def test_monthly_features_counts_all_days(spark, edge_dir):
    keys = {(r["shop_id"], r["item_id"], r["date_block_num"]) for r in jobs.monthly_features(spark, edge_dir).collect()}
    assert (1, 10, (1999 - 2013) * 12 + 12) in keys
    assert (1, 10, 35) in keys
    assert all(k[0] is not None for k in keys)


def test_unmatched_groups(spark, edge_dir):
    rows = [tuple(r) for r in jobs.unmatched_monthly_groups(spark, edge_dir).collect()]
    assert rows == [(2, 12, 34, "unknown_category", 25.0)]


def test_baseline(spark, edge_dir):
    got = {r["ID"]: r["item_cnt_month"] for r in jobs.last_value_baseline(spark, edge_dir).collect()}
    assert got == {0: 9.0, 1: 0.0, 2: 4.0, 3: 20.0, 4: 0.0}


def test_sum_by_grid_id_is_unclipped(spark, edge_dir):
    got = {r["ID"]: r["units"] for r in jobs.sum_by_grid_id(spark, edge_dir).collect()}
    assert got == {0: 9.0, 1: 0.0, 2: 4.0, 3: 25.0, 4: 0.0}


def test_evaluation_frame_and_rmse(spark, edge_dir):
    from shopcast.operators.filters import TWO_WAY_SPLIT, split_by_date
    from shopcast.plans import evaluation as ev
    from shopcast.plans.features import split_features
    from shopcast.sources.tables import RetailTables
    from pyspark.sql import functions as F

    t = RetailTables.load(spark, edge_dir)
    val = split_features(split_by_date(t.sales, TWO_WAY_SPLIT[1:]), t.products, t.categories).drop("split")
    scored = val.withColumn("prediction", F.lit(3.0))
    frame = ev.evaluation_frame(t.grid, scored, keep_match_flag=True)
    rows = {r["ID"]: (r["item_cnt_month"], r["prediction"], r["date_block_num"]) for r in frame.collect()}
    assert rows == {0: (20.0, 3.0, 33), 1: (2.0, 3.0, 33), 2: (5.0, 3.0, 33), 3: (0.0, 0.0, 33), 4: (0.0, 0.0, 33)}
    m = ev.grid_error(frame).collect()[0]
    assert math.isclose(m["rmse"], math.sqrt(294 / 5))
    assert math.isclose(m["matched_rmse"], math.sqrt(294 / 3))
    assert (m["rows"], m["matched"]) == (5, 3)
    assert math.isclose(m["rmse"], m["matched_rmse"] * math.sqrt(3 / 5))


def test_october_views(spark, edge_dir):
    assert jobs.october_sales(spark, edge_dir).count() == 10
    assert jobs.october_sale_days(spark, edge_dir).count() == 10


def test_ingest_law(spark, edge_dir):
    from shopcast.plans.ingest import quarantined_sales, typed_sales
    from shopcast.sources.tables import RetailTables

    t = RetailTables.load(spark, edge_dir)
    q = quarantined_sales(t.sales).collect()
    assert [r["reason"] for r in q] == ["null_shop"]
    assert typed_sales(t.sales).count() + len(q) == t.sales.count()
