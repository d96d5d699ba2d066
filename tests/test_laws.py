"""Identities the jobs promise, checked on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopcast import jobs
from shopcast.plans.ingest import quarantined_sales, typed_sales
from shopcast.sources.tables import RetailTables


@pytest.fixture(scope="module")
def t(spark, odd_dir):
    return RetailTables.load(spark, odd_dir)


def test_ingest_rows_add_up(spark, t):
    assert typed_sales(t.sales).count() + quarantined_sales(t.sales).count() == t.sales.count()


def test_parsed_date_counts_add_up(spark, odd_dir, t):
    assert jobs.parse_sale_dates(spark, odd_dir).agg(F.sum("rows")).first()[0] == t.sales.count()


def test_positions_have_no_gaps(spark, odd_dir):
    df = jobs.sorted_monthly_features(spark, odd_dir)
    n, lo, hi, distinct = df.agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert (lo, hi, distinct) == (1, n, n)
    ordered = [tuple(r) for r in df.orderBy("position").select("date_block_num", "shop_id", "item_id").collect()]
    assert ordered == sorted(ordered)


def test_month_index_law(spark, odd_dir):
    df = jobs.monthly_first_value(spark, odd_dir)
    assert df.where(F.col("date_block_num") != (F.col("date_year") - 2013) * 12 + F.col("date_month")).count() == 0


def test_clip_law(spark, odd_dir):
    df = jobs.clipped_monthly_units(spark, odd_dir)
    inside = (F.col("units") >= 0) & (F.col("units") <= 20)
    assert df.where(inside & (F.col("units") != F.col("item_cnt_month"))).count() == 0
    assert df.where(~F.col("item_cnt_month").between(0, 20)).count() == 0


def test_unmatched_plus_features_are_all_groups(spark, odd_dir):
    keys = ["shop_id", "item_id", "date_block_num"]
    lost = jobs.unmatched_monthly_groups(spark, odd_dir).select(*keys)
    kept = jobs.monthly_features(spark, odd_dir).select(*keys)
    allg = jobs.monthly_units(spark, odd_dir).select(*keys)
    assert lost.join(kept, keys).count() == 0
    assert lost.unionByName(kept).exceptAll(allg).count() == 0 and allg.exceptAll(lost.unionByName(kept)).count() == 0


def test_grid_rmse_law(spark, odd_dir):
    m = jobs.grid_rmse(spark, odd_dir).first()
    assert math.isclose(m["rmse"], m["matched_rmse"] * math.sqrt(m["matched"] / m["rows"]), rel_tol=1e-9)


def test_three_way_months(spark, odd_dir):
    df = jobs.build_features_three_way(spark, odd_dir)
    months = {r["split"]: r["m"] for r in df.groupBy("split").agg(F.collect_set("date_block_num").alias("m")).collect()}
    assert set(months["test"]) == {34} and set(months["val"]) == {33}


def test_split_laws(spark, odd_dir, t):
    df = jobs.split_sales(spark, odd_dir)
    in_range = t.sales.where(
        F.try_to_date(F.trim("date"), "yyyy-MM-dd").between("2000-01-01", "2015-10-31")
    ).count()
    assert df.count() == in_range
    assert df.where(F.col("split").isNull()).count() == 0


def test_baseline_is_clipped_sum(spark, odd_dir):
    units = jobs.sum_by_grid_id(spark, odd_dir)
    base = jobs.last_value_baseline(spark, odd_dir)
    j = units.join(base, "ID")
    assert j.count() == base.count() == units.count()
    bad = j.where(F.least(F.greatest("units", F.lit(0.0)), F.lit(20.0)) != F.col("item_cnt_month"))
    assert bad.count() == 0


def test_october_views_agree(spark, odd_dir):
    assert jobs.october_sales(spark, odd_dir).count() == jobs.october_sale_days(spark, odd_dir).count()
