"""The month panel and the forecasts learnt from it never see their own month."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopcast import jobs
from shopcast.plans.features import monthly_features
from shopcast.plans.panel import grid_month_panel
from shopcast.operators.joins import item_info
from shopcast.session import output_root
from shopcast.sources.tables import RetailTables


def test_later_sales_never_change_earlier_features(spark, small_dir):
    t = RetailTables.load(spark, small_dir)
    info = item_info(t.products, t.categories)

    def known(sales):
        panel = grid_month_panel(monthly_features(sales, t.products, t.categories), t.grid, info)
        return panel.where("date_block_num <= 30").drop("item_cnt_month")

    whole, cut = known(t.sales), known(t.sales.where("trim(date) < '2015-06-01'"))
    assert whole.count() == 30 * t.grid.select("shop_id", "item_id").distinct().count()
    assert whole.exceptAll(cut).count() == cut.exceptAll(whole).count() == 0


def test_forecast_beats_last_months_units(spark, mid_dir):
    out = jobs.next_month_forecast(spark, mid_dir)
    grid = spark.read.parquet(os.path.join(mid_dir, "forecast_grid.parquet"))
    assert out.groupBy("date_block_num").count().where(F.col("count") == grid.count()).count() == 2
    assert out.where("forecast is null or forecast not between 0 and 20").count() == 0
    assert out.where("(date_block_num = 35) <> (actual is null)").count() == 0
    panel = jobs.grid_month_panel(spark, mid_dir).where("date_block_num = 34").select("shop_id", "item_id", "lag_1")
    lagged = grid.join(panel, ["shop_id", "item_id"]).select("ID", "lag_1").join(out.where("date_block_num = 34"), "ID")
    model, last = lagged.agg(F.avg(F.expr("pow(forecast - actual, 2)")), F.avg(F.expr("pow(lag_1 - actual, 2)"))).first()
    assert model < last
    folder = output_root(spark, mid_dir, "next_month_forecast")
    assert spark.read.json(f"{folder}/metrics").first()["rows"] == grid.count()
    assert spark.read.option("header", True).csv(f"{folder}/submission").count() == grid.count()
