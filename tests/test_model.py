"""Model jobs: checks that hold for any correct boosted-tree fit, plus a planted signal."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast import jobs
from shopcast.plans import model as mdl
from tests.compare import duckdb_result
from shopcast import expected_sql as X


def _rmse(rows, a, b):
    return math.sqrt(sum((r[a] - r[b]) ** 2 for r in rows) / len(rows))


@pytest.fixture(scope="module")
def run_dir(mid_dir):
    return mid_dir


def test_training_loss_falls(spark, run_dir):
    loss = [r["loss"] for r in jobs.training_loss(spark, run_dir).orderBy("tree").collect()]
    assert len(loss) == 50
    assert all(b <= a * (1 + 1e-9) for a, b in zip(loss, loss[1:]))
    train = jobs.train_forecaster(spark, run_dir)  # same run: the fitted model is reused
    feats = spark.read.parquet(
        os.path.join(jobs.output_root(spark, run_dir, "forecast"), "features")
    ).where("split = 'train' AND item_price IS NOT NULL")
    var = feats.agg(F.var_pop("item_cnt_month")).first()[0]
    assert loss[-1] < var
    assert train.count() > 0


def test_predictions_beat_mean(spark, run_dir):
    rows = jobs.train_forecaster(spark, run_dir).collect()
    assert all(math.isfinite(r["prediction"]) for r in rows)
    feats = spark.read.parquet(os.path.join(jobs.output_root(spark, run_dir, "forecast"), "features"))
    mean = feats.where("split = 'train' AND item_price IS NOT NULL").agg(F.avg("item_cnt_month")).first()[0]
    model_rmse = _rmse(rows, "item_cnt_month", "prediction")
    mean_rmse = math.sqrt(sum((r["item_cnt_month"] - mean) ** 2 for r in rows) / len(rows))
    assert model_rmse < mean_rmse


def test_roundtrip_is_exact(spark, run_dir):
    rows = jobs.model_roundtrip(spark, run_dir).collect()
    assert rows and all(r["saved"] is not None and r["saved"] == r["loaded"] for r in rows)


def test_clipped_predictions(spark, run_dir):
    clipped = {(r[0], r[1], r[2]): r["prediction"] for r in jobs.clipped_validation_predictions(spark, run_dir).collect()}
    raw = {(r[0], r[1], r[2]): r["prediction"] for r in jobs.train_forecaster(spark, run_dir).collect()}
    assert clipped.keys() == raw.keys()
    assert all(0.0 <= v <= 20.0 for v in clipped.values())
    assert all(clipped[k] == min(20.0, max(0.0, raw[k])) for k in raw)


def test_evaluate_counts_exact(spark, run_dir):
    m = jobs.evaluate_forecaster(spark, run_dir).first()
    _, rows = duckdb_result(
        run_dir,
        f"""WITH val AS (SELECT * FROM ({X.BUILD_FEATURES_SQL}) WHERE split = 'val')
            SELECT COUNT(*), COUNT(val.shop_id) FROM forecast_grid g
            LEFT JOIN val ON g.shop_id = val.shop_id AND g.item_id = val.item_id""",
    )
    assert (m["rows"], m["matched"]) == rows[0]
    _, zero = duckdb_result(
        run_dir,
        f"""WITH val AS (SELECT * FROM ({X.BUILD_FEATURES_SQL}) WHERE split = 'val')
            SELECT sqrt(avg(power(COALESCE(val.item_cnt_month, 0), 2))) FROM forecast_grid g
            LEFT JOIN val ON g.shop_id = val.shop_id AND g.item_id = val.item_id""",
    )
    assert math.isfinite(m["rmse"]) and m["rmse"] < zero[0][0]


def test_model_submission(spark, run_dir):
    rows = jobs.model_submission(spark, run_dir).collect()
    grid_n = spark.read.parquet(os.path.join(run_dir, "forecast_grid.parquet")).count()
    assert len(rows) == grid_n == len({r["ID"] for r in rows})
    assert all(0.0 <= r["item_cnt_month"] <= 20.0 for r in rows)
    feats = spark.read.parquet(os.path.join(jobs.output_root(spark, run_dir, "forecast"), "features"))
    val_pairs = feats.where("split = 'val'").select("shop_id", "item_id").distinct()
    grid = spark.read.parquet(os.path.join(run_dir, "forecast_grid.parquet"))
    unmatched = {r["ID"] for r in grid.join(val_pairs, ["shop_id", "item_id"], "left_anti").collect()}
    assert all(r["item_cnt_month"] == 0.0 and r["actual"] == 0.0 for r in rows if r["ID"] in unmatched)
    model_rmse = _rmse(rows, "actual", "item_cnt_month")
    zero_rmse = math.sqrt(sum(r["actual"] ** 2 for r in rows) / len(rows))
    assert model_rmse < zero_rmse
    out = os.path.join(jobs.output_root(spark, run_dir, "model_submission"), "submission")
    csv = spark.read.option("header", True).csv(out)
    assert csv.columns == ["ID", "item_cnt_month"] and csv.count() == grid_n


def test_planted_signal_is_learned(spark):
    # Made-up rows: the label is a step function of the price plus a month effect.
    rows = []
    for i in range(3000):
        price = float((i * 37) % 500)
        month = 1 + i % 12
        label = (12.0 if price > 250 else 2.0) + (3.0 if month in (11, 12) else 0.0)
        rows.append((i % 7, i % 97, month, label, 2014, month, price, "n", i % 5, "c"))
    schema = T.StructType(
        [
            T.StructField("shop_id", T.LongType()), T.StructField("item_id", T.LongType()),
            T.StructField("date_block_num", T.IntegerType()), T.StructField("item_cnt_month", T.DoubleType()),
            T.StructField("date_year", T.IntegerType()), T.StructField("date_month", T.IntegerType()),
            T.StructField("item_price", T.DoubleType()), T.StructField("item_name", T.StringType()),
            T.StructField("item_category_id", T.LongType()), T.StructField("item_category_name", T.StringType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    model = mdl.train(df)
    gbt = model.stages[-1]
    assert gbt.getNumTrees == 50 and all(t.depth <= 3 for t in gbt.trees)
    assert mdl.feature_columns(df) == [
        "shop_id", "item_id", "date_block_num", "date_year", "date_month", "item_price", "item_category_id"
    ]
    scored = mdl.predict(model, df).collect()
    assert _rmse(scored, "item_cnt_month", "prediction") < 1.0


def test_model_vs_baseline_agrees_with_both_measures(spark, run_dir):
    side = jobs.model_vs_baseline(spark, run_dir).first()
    model = jobs.evaluate_forecaster(spark, run_dir).first()
    base = jobs.baseline_grid_rmse(spark, run_dir).first()
    assert math.isclose(side["model_rmse"], model["rmse"], rel_tol=1e-9)
    assert math.isclose(side["baseline_rmse"], base["rmse"], rel_tol=1e-9)
    assert (side["rows"], side["matched"]) == (model["rows"], model["matched"]) == (base["rows"], base["matched"])
    assert 0.0 <= side["sold_share"] <= 1.0


def test_three_way_forecast_counts(spark, run_dir):
    m = jobs.three_way_forecast(spark, run_dir).first()
    _, rows = duckdb_result(
        run_dir,
        f"""WITH val AS (SELECT * FROM ({X.BUILD_FEATURES_THREE_WAY_SQL}) WHERE split = 'val')
            SELECT COUNT(*), COUNT(val.shop_id), sqrt(avg(power(COALESCE(val.item_cnt_month, 0), 2)))
            FROM forecast_grid g LEFT JOIN val ON g.shop_id = val.shop_id AND g.item_id = val.item_id""",
    )
    assert (m["rows"], m["matched"]) == rows[0][:2]
    assert math.isfinite(m["rmse"]) and m["rmse"] < rows[0][2]
