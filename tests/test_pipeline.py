"""Restart behaviour of the staged forecast run and of the incremental merge; plan shapes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopcast import jobs
from shopcast.plans import features as ft
from shopcast.plans import incremental as inc
from shopcast.plans.model import BoostingSettings
from shopcast.sources.tables import RetailTables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_is_idempotent_and_exact(spark, odd_dir, scratch):
    t = RetailTables.load(spark, odd_dir)
    cutoff = dt.datetime(2015, 10, 15, tzinfo=dt.timezone.utc)
    table = os.path.join(scratch, "store")
    inc.merge_batch(t.sales.where(F.col("loaded_at") < F.lit(cutoff)), t.products, t.categories, table, "existing")
    new = t.sales.where(F.col("loaded_at") >= F.lit(cutoff))
    inc.merge_batch(new, t.products, t.categories, table, "new")
    once = _rows(inc.read_store(spark, table))
    inc.merge_batch(new, t.products, t.categories, table, "new")
    assert _rows(inc.read_store(spark, table)) == once
    want = ft.monthly_features(t.sales, t.products, t.categories)
    got = {(r[0], r[1], r[2]): r for r in once}
    exp = {(r[0], r[1], r[2]): tuple(r) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g[3] == e[3] and g[4:6] == e[4:6] and g[7:] == e[7:]
        assert (g[6] is None and e[6] is None) or abs(g[6] - e[6]) <= 1e-9 * max(1.0, abs(e[6]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_features_plan(spark, small_dir):
    df = jobs.monthly_features(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert physical.count("hashpartitioning") == 1  # one shuffle: the group-by; dimensions are broadcast
    assert "partial_sum" in physical
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    assert "GreaterThan(item_cnt_day,0.0)" in text
    assert "ReadSchema: struct<date:string,shop_id:bigint,item_id:bigint,item_price:double,item_cnt_day:double>" in text


def test_last_record_uses_partial_aggregation(spark, small_dir):
    physical = _plan(jobs.last_record_per_pair(spark, small_dir))
    assert "Window" not in physical and "partial_max" in physical


def test_results_survive_repartitioning(spark, small_dir):
    t = RetailTables.load(spark, small_dir)
    def rounded(df):
        # Sums of prices in another order differ in the last bits only.
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    base = rounded(ft.monthly_features(t.sales, t.products, t.categories))
    shuffled = rounded(ft.monthly_features(t.sales.repartition(7), t.products, t.categories))
    assert base == shuffled
