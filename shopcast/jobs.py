"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``daily_sales``, ``products``, ``product_categories`` and
``forecast_grid`` as Parquet. Jobs that write (split folders, feature tables,
submissions, metrics, models, streams) write under the session's shared
folder (see ``shopcast.session.output_root``), replacing their earlier output,
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.dates import date_parts, in_period, month_index, sale_day, text_in_period, utc_day
from shopcast.functions.values import clip
from shopcast.operators.aggregates import sum_by_grid_id as _sum_by_grid_id
from shopcast.operators.filters import (
    LAST_MONTH,
    THREE_WAY_SPLIT,
    TWO_WAY_SPLIT,
    filter_non_negative_sales as _filter_non_negative,
    filter_positive_sales as _filter_positive,
    flag_period,
    mask_and_drop,
    split_by_date,
)
from shopcast.operators.joins import item_info as _item_info
from shopcast.operators.ordering import with_position
from shopcast.plans import baseline as bl
from shopcast.plans import evaluation as ev
from shopcast.plans import features as ft
from shopcast.plans import incremental as inc
from shopcast.plans import ingest as ing
from shopcast.plans import model as mdl
from shopcast.plans import panel as pnl
from shopcast.plans import sales_store as sst
from shopcast.plans import selection as sel
from shopcast.plans.pipeline import ForecastRun, ForecastSettings, evaluate_scored
from shopcast.session import new_run, output_root
from shopcast.sources import sinks
from shopcast.sources.schemas import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    SALES_SCHEMA,
    SPLIT_FEATURE_SCHEMA,
    SPLIT_SALES_SCHEMA,
    TYPED_SALES_SCHEMA,
)
from shopcast.sources.tables import RetailTables
from shopcast.sources.versions import VersionedTable
from shopcast.streaming import baseline as sbl
from shopcast.streaming import features as sft
from shopcast.streaming import ingest as sing
from shopcast.streaming import split as ssp


def _tables(spark: SparkSession, tables_dir: str) -> RetailTables:
    return RetailTables.load(spark, tables_dir)


# ---------------------------------------------------------------- ingest


def ingest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw feed; write clean rows and a quarantine of unusable rows with a reason."""
    t = _tables(spark, tables_dir)
    out = output_root(spark, tables_dir, "ingest_sales")
    sinks.write_table(ing.typed_sales(t.sales), os.path.join(out, "clean"))
    sinks.write_table(ing.quarantined_sales(t.sales), os.path.join(out, "quarantine"))
    return spark.read.schema(TYPED_SALES_SCHEMA).parquet(os.path.join(out, "clean"))


def ingest_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and foreign-key checks of products, categories and grid, written as a report."""
    t = _tables(spark, tables_dir)
    out = os.path.join(output_root(spark, tables_dir, "ingest_dimensions"), "report")
    sinks.write_table(ing.dimension_checks(t.products, t.categories, t.grid).coalesce(1), out)
    return spark.read.parquet(out).select("table_name", "check_name", "bad_rows")


def parse_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text with the day it means and its row count."""
    t = _tables(spark, tables_dir)
    counts = t.sales.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("date", sale_day("date").alias("day"), "rows")


# ---------------------------------------------------------------- filters


def filter_positive_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a positive count: what the monthly totals are built from."""
    return _filter_positive(_tables(spark, tables_dir).sales)


def filter_non_negative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without returns, zero counts kept: what the last-value baseline looks at."""
    return _filter_non_negative(_tables(spark, tables_dir).sales)


def october_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of October 2015, flagged ``is_last_month``."""
    s = _tables(spark, tables_dir).sales.where(text_in_period("date", *LAST_MONTH))
    typed = s.select(sale_day("date").alias("date"), "shop_id", "item_id", "item_price", "item_cnt_day")
    return flag_period(typed, *LAST_MONTH, flag="is_last_month")


def october_sale_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale days of October 2015 records; other days masked to null and dropped."""
    s = _tables(spark, tables_dir).sales.where(text_in_period("date", *LAST_MONTH))
    days = s.select(sale_day("date").alias("date"))
    return mask_and_drop(days, "date", in_period("date", *LAST_MONTH))


def daily_month_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with a valid day: year, month and one-based month index."""
    s = _tables(spark, tables_dir).sales.withColumn("date", sale_day("date")).where(F.col("date").isNotNull())
    year, month = date_parts("date")
    return s.select(
        "date", "shop_id", "item_id", "item_cnt_day",
        year.alias("date_year"), month.alias("date_month"), month_index(year, month).alias("date_block_num"),
    )


# ---------------------------------------------------------------- splits


def _split(spark: SparkSession, tables_dir: str, job: str, ranges) -> DataFrame:
    t = _tables(spark, tables_dir)
    out = os.path.join(output_root(spark, tables_dir, job), "sales")
    sinks.write_splits(split_by_date(t.sales, ranges), out)
    return sinks.read_splits(spark, out, SPLIT_SALES_SCHEMA)


def split_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train [2000-01-01, 2015-10-01) and validation October 2015, one folder each."""
    return _split(spark, tables_dir, "split_sales", TWO_WAY_SPLIT)


def split_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train to August 2015, validation September 2015, test October 2015."""
    return _split(spark, tables_dir, "split_three_way", THREE_WAY_SPLIT)


# ---------------------------------------------------------------- features


def daily_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the train and validation ranges with its records and gross units (zeros when none)."""
    return ft.sales_calendar(_tables(spark, tables_dir).sales, spark, TWO_WAY_SPLIT)


def item_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their category; products whose category is missing or unknown are dropped."""
    t = _tables(spark, tables_dir)
    return _item_info(t.products, t.categories)


def monthly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly feature table over every record with a valid day (the flagship job)."""
    t = _tables(spark, tables_dir)
    return ft.monthly_features(t.sales, t.products, t.categories)


def sorted_monthly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with its 1-based position in (month, shop, item) order."""
    return with_position(monthly_features(spark, tables_dir), ["date_block_num", "shop_id", "item_id"])


def monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross units and record count per shop, item and month, before clipping and joins."""
    return ft.monthly_units(_tables(spark, tables_dir).sales)


def monthly_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean price per shop, item and month, missing prices skipped."""
    return ft.monthly_mean_price(_tables(spark, tables_dir).sales)


def monthly_first_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year and month of each shop-item-month group."""
    return ft.monthly_first_value(_tables(spark, tables_dir).sales)


def clipped_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units beside the same total clipped to the label range [0, 20]."""
    return ft.clipped_monthly_units(_tables(spark, tables_dir).sales)


def unmatched_monthly_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly groups lost in the item and category join, with the reason, so lost sales are visible."""
    t = _tables(spark, tables_dir)
    return ft.unmatched_monthly_groups(t.sales, t.products, t.categories)


def _build_features(spark: SparkSession, tables_dir: str, job: str, ranges, empty_splits) -> DataFrame:
    t = _tables(spark, tables_dir)
    feats = ft.split_features(split_by_date(t.sales, ranges), t.products, t.categories)
    out = os.path.join(output_root(spark, tables_dir, job), "features")
    sinks.write_feature_tables(feats, out, empty_splits=empty_splits)
    return sinks.read_splits(spark, out, SPLIT_FEATURE_SCHEMA)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation feature tables, written sorted, plus an empty test folder."""
    return _build_features(spark, tables_dir, "build_features", TWO_WAY_SPLIT, ("test",))


def build_features_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation (September 2015) and test (October 2015) feature tables."""
    return _build_features(spark, tables_dir, "build_features_three_way", THREE_WAY_SPLIT, ())


def validation_features(t: RetailTables) -> DataFrame:
    """Validation (October 2015) feature rows of the two-way split, as a plan."""
    feats = ft.split_features(split_by_date(t.sales, TWO_WAY_SPLIT[1:]), t.products, t.categories)
    return feats.drop("split")


# ---------------------------------------------------------------- baseline


def last_record_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-return record of each shop-item pair in October 2015."""
    return bl.last_records(_tables(spark, tables_dir).sales)


def grid_last_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid ID with its pair's last October 2015 record, or nulls."""
    t = _tables(spark, tables_dir)
    return bl.grid_last_record(t.grid, bl.last_records(t.sales))


def sum_by_grid_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units attached to each grid ID by its last record, unclipped; 0 when none."""
    return _sum_by_grid_id(grid_last_record(spark, tables_dir))


def last_value_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-value forecast per grid ID, written as the submission CSV."""
    t = _tables(spark, tables_dir)
    forecast = bl.last_value_forecast(t.grid, bl.last_records(t.sales))
    out = os.path.join(output_root(spark, tables_dir, "last_value_baseline"), "submission")
    sinks.write_submission(forecast, out)
    return spark.read.schema("ID BIGINT, item_cnt_month DOUBLE").option("header", True).csv(out)


def baseline_grid_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the last-value forecast against the October 2015 labels over the grid.

    The labels and the last records are both keyed by (shop_id, item_id), so
    the grid joins them on the same partitioning: one pass over the grid.
    """
    t = _tables(spark, tables_dir)
    labels = validation_features(t).select("shop_id", "item_id", F.col("item_cnt_month").alias("actual"))
    last = bl.last_records(t.sales).select("shop_id", "item_id", "item_cnt_day")
    keys = ["shop_id", "item_id"]
    scored = t.grid.select("ID", *keys).join(labels, keys, "left").join(last, keys, "left")
    forecast = clip(F.coalesce(F.col("item_cnt_day"), F.lit(0.0)))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.coalesce("actual", F.lit(0.0)) - forecast, 2))).alias("rmse"),
        F.count(F.lit(1)).alias("rows"),
        F.count("actual").alias("matched"),
    )


# ---------------------------------------------------------------- evaluation plumbing


def _standin_scored(t: RetailTables) -> DataFrame:
    return validation_features(t).withColumn("prediction", ev.standin_prediction())


def grid_join_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid left-joined to validation rows carrying the stand-in prediction."""
    t = _tables(spark, tables_dir)
    joined = ev.grid_join_scored(t.grid, _standin_scored(t))
    return joined.select("ID", "shop_id", "item_id", "item_cnt_month", "prediction")


def evaluation_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid row with its scored validation row, unmatched labels and predictions as 0, period stamped."""
    t = _tables(spark, tables_dir)
    return ev.evaluation_frame(t.grid, _standin_scored(t))


def grid_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in forecast error over the grid and over matched rows, written as metrics JSON."""
    t = _tables(spark, tables_dir)
    metrics = ev.grid_error(ev.evaluation_frame(t.grid, _standin_scored(t), keep_match_flag=True))
    out = os.path.join(output_root(spark, tables_dir, "grid_rmse"), "metrics")
    sinks.write_metrics(metrics, out)
    return spark.read.schema("rmse DOUBLE, matched_rmse DOUBLE, rows BIGINT, matched BIGINT").json(out)


# ---------------------------------------------------------------- model


def _forecast(spark: SparkSession, tables_dir: str, until: str):
    return ForecastRun(spark, tables_dir, output_root(spark, tables_dir, "forecast")).run(until)


def train_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 50 boosted trees on the train features; validation rows with a price, scored unclipped."""
    run = _forecast(spark, tables_dir, "train")
    return spark.read.parquet(run.path("val_predictions")).select(
        "shop_id", "item_id", "date_block_num", "item_cnt_month", "prediction"
    )


def training_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared training error after each of the trees."""
    run = _forecast(spark, tables_dir, "train")
    return spark.read.parquet(run.path("training_loss")).select("tree", "loss")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted model before saving beside those of the model loaded in a new session."""
    run = _forecast(spark, tables_dir, "train")
    out = os.path.join(output_root(spark, tables_dir, "model_roundtrip"), "loaded")
    other = spark.newSession()
    loaded_model = mdl.load_model(other, run.path("model"))
    val = other.read.schema(SPLIT_FEATURE_SCHEMA).parquet(run.path("features"))
    val = val.where(F.col("split") == "val").select(*FEATURE_COLUMNS)
    mdl.predict(loaded_model, mdl.training_rows(val)).select(
        *mdl.KEYS, F.col("prediction").alias("loaded")
    ).write.mode("overwrite").parquet(out)
    saved = spark.read.parquet(run.path("val_predictions")).select(*mdl.KEYS, F.col("prediction").alias("saved"))
    return saved.join(spark.read.parquet(out), mdl.KEYS, "full").select(*mdl.KEYS, "saved", "loaded")


def clipped_validation_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows with a price, scored by the trained model and clipped to [0, 20]."""
    run = _forecast(spark, tables_dir, "train")
    model = mdl.load_model(spark, run.path("model"))
    scored = mdl.predict(model, mdl.training_rows(run.features("val")), clip=True)
    return scored.select(*mdl.KEYS, "item_cnt_month", "prediction")


def evaluate_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid RMSE of the saved model over the validation month, written as metrics JSON."""
    return _forecast(spark, tables_dir, "evaluate").metrics()


def forecast_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, features, training and evaluation as one restartable run."""
    return _forecast(spark, tables_dir, "evaluate").metrics()


def model_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree model with a fresh seed: clipped forecasts per grid ID, metrics and submission CSV."""
    t = _tables(spark, tables_dir)
    run = _forecast(spark, tables_dir, "features")
    out = output_root(spark, tables_dir, "model_submission")
    settings = mdl.BoostingSettings(trees=100).with_random_seed()
    model = mdl.train(run.features("train"), settings)
    scored = mdl.predict(model, run.features("val"), clip=True, missing_price_as_zero=True)
    scored = scored.select("shop_id", "item_id", "item_cnt_month", "prediction")
    scored.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    scored = spark.read.parquet(os.path.join(out, "scored"))
    sinks.write_metrics(evaluate_scored(t.grid, scored), os.path.join(out, "metrics"))
    per_id = grid_left_join_scored(t.grid, scored)
    sinks.write_submission(per_id, os.path.join(out, "submission"))
    return per_id.select("ID", "item_cnt_month", "actual")


def grid_left_join_scored(grid: DataFrame, scored: DataFrame) -> DataFrame:
    """Per grid ID: forecast (0 when unmatched) and actual label (0 when unmatched)."""
    joined = grid.select("ID", "shop_id", "item_id").join(scored, ["shop_id", "item_id"], "left")
    return joined.select(
        "ID",
        F.coalesce("prediction", F.lit(0.0)).alias("item_cnt_month"),
        F.coalesce("item_cnt_month", F.lit(0.0)).alias("actual"),
    )


def grid_month_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of the grid in every month up to November 2015, with features known before that month."""
    t = _tables(spark, tables_dir)
    features = ft.monthly_features(t.sales, t.products, t.categories)
    return pnl.grid_month_panel(features, t.grid, _item_info(t.products, t.categories))


def next_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for November 2015 and, held out, October 2015 per grid ID; each learnt from earlier months only.

    Writes the November forecasts as a submission and October's error as a metrics file.
    """
    t = _tables(spark, tables_dir)
    out = output_root(spark, tables_dir, "next_month_forecast")
    sinks.write_table(grid_month_panel(spark, tables_dir), os.path.join(out, "panel"), ["date_block_num"])
    panel = spark.read.parquet(os.path.join(out, "panel"))
    held_out, coming = (pnl.forecast_month(panel, month) for month in (pnl.NEXT_MONTH - 1, pnl.NEXT_MONTH))
    per_id = t.grid.select("ID", *pnl.PAIR).join(held_out.union(coming), pnl.PAIR)
    sinks.write_table(per_id.select("ID", "date_block_num", "forecast", "actual"), os.path.join(out, "forecast"))
    forecast = spark.read.parquet(os.path.join(out, "forecast"))
    sinks.write_submission(forecast.where(F.col("date_block_num") == pnl.NEXT_MONTH), os.path.join(out, "submission"), "forecast")
    error = F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias("rmse")
    sinks.write_metrics(forecast.agg(error, F.count("actual").alias("rows")), os.path.join(out, "metrics"))
    return forecast


# ---------------------------------------------------------------- incremental and streaming

# Load time splitting the existing feature table from the new batch in the merge job.
MERGE_CUTOFF = "2015-10-15 00:00:00"


def incremental_features_merge(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Feature table of records loaded before the cutoff, then merged with the records loaded since."""
    t = _tables(spark, tables_dir)
    cutoff = F.lit(dt.datetime.fromisoformat(MERGE_CUTOFF).replace(tzinfo=dt.timezone.utc))
    table = new_run(spark, tables_dir, "incremental_features_merge", run)
    inc.merge_batch(t.sales.where(F.col("loaded_at") < cutoff), t.products, t.categories, table, "existing")
    inc.merge_batch(t.sales.where(F.col("loaded_at") >= cutoff), t.products, t.categories, table, "new")
    return inc.read_store(spark, table)


def versioned_feature_table(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The feature table after each month's load, every version kept: one row for each, with what the load changed."""
    t = _tables(spark, tables_dir)
    table = new_run(spark, tables_dir, "versioned_feature_table", run)
    # The feed is divided by load month once, so that each load reads its own records only.
    feed = VersionedTable(spark, os.path.join(table, "feed"))
    loads = feed.stage(t.sales.where(F.col("loaded_at").isNotNull()), F.trunc(utc_day("loaded_at"), "month"))
    for month, folders in sorted(loads.items()):
        inc.merge_batch(feed.read_folders(SALES_SCHEMA, folders), t.products, t.categories, table, month)
    report = inc.version_report(spark, table)
    return report.select(F.col("load").cast("date").alias("load_month"), "rows", "added", "updated", "units")


def compact_sales_store(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Store all deliveries by sale month, merge each month's files, and report every part."""
    store = new_run(spark, tables_dir, "compact_sales_store", run)
    sst.deliver(_tables(spark, tables_dir).sales, store)
    before = sst.part_sizes(spark, store).withColumnRenamed("files", "files_before")
    sst.compact(spark, store)
    after = sst.part_sizes(spark, store).select("part", F.col("files").alias("files_after"))
    return before.join(after, "part").select("part", "rows", "deliveries", "files_before", "files_after")


def recover_quarantined_sales(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Records quarantined for a date that is valid in another layout, moved to the typed sales."""
    store = new_run(spark, tables_dir, "recover_quarantined_sales", run)
    sst.deliver(_tables(spark, tables_dir).sales, store)
    return sst.recover_quarantined(spark, store)


def _feed(tables_dir: str) -> str:
    return RetailTables.paths(tables_dir)["sales"]


def stream_ingest_sales(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Streaming ingest of the feed: the clean typed table once every record has arrived."""
    out = new_run(spark, tables_dir, "stream_ingest_sales", run)
    sing.ingest_stream(spark, _feed(tables_dir), out)
    return sing.read_clean(spark, out)


def stream_split_sales(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Streaming split of the feed into the train and validation folders."""
    out = new_run(spark, tables_dir, "stream_split_sales", run)
    ssp.split_stream(spark, _feed(tables_dir), out)
    return ssp.read_split(spark, out)


def stream_monthly_features(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Monthly features kept current while the feed arrives."""
    t = _tables(spark, tables_dir)
    out = new_run(spark, tables_dir, "stream_monthly_features", run)
    sft.monthly_features_stream(spark, _feed(tables_dir), out, t.products, t.categories)
    return sft.read_features(spark, out)


def stream_last_value_baseline(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Last-value forecast per grid ID kept current while the feed arrives."""
    t = _tables(spark, tables_dir)
    out = new_run(spark, tables_dir, "stream_last_value_baseline", run)
    sbl.last_value_stream(spark, _feed(tables_dir), out)
    return sbl.read_forecast(spark, out, t.grid)


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric model features and label of the train feature rows; name columns dropped."""
    t = _tables(spark, tables_dir)
    feats = ft.split_features(split_by_date(t.sales, TWO_WAY_SPLIT[:1]), t.products, t.categories)
    return mdl.model_inputs(feats.drop("split"))


def model_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid RMSE of the trained model and of the last-value baseline side by side, over the same
    grid rows and October 2015 labels, with the share of grid rows that sold.

    The scored validation rows and the last records are both keyed by
    (shop_id, item_id), so the grid is joined to both on one partitioning.
    """
    t = _tables(spark, tables_dir)
    run = _forecast(spark, tables_dir, "train")
    model = mdl.load_model(spark, run.path("model"))
    scored = mdl.predict(model, run.features("val"), missing_price_as_zero=True)
    scored = scored.select("shop_id", "item_id", "item_cnt_month", "prediction")
    last = bl.last_records(t.sales).select("shop_id", "item_id", "item_cnt_day")
    keys = ["shop_id", "item_id"]
    joined = t.grid.select("ID", *keys).join(scored, keys, "left").join(last, keys, "left")
    actual = F.coalesce("item_cnt_month", F.lit(0.0))
    model_pred = F.coalesce("prediction", F.lit(0.0))
    base_pred = clip(F.coalesce("item_cnt_day", F.lit(0.0)))
    return joined.agg(
        F.sqrt(F.avg(F.pow(actual - model_pred, 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(actual - base_pred, 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("rows"),
        F.count("item_cnt_month").alias("matched"),
        F.avg(F.when(actual > 0, 1.0).otherwise(0.0)).alias("sold_share"),
    )


def three_way_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged run on the three-way split: trained through August 2015 and evaluated on
    September 2015 over the grid (rmse, rows, matched), with its own folders and markers."""
    out = output_root(spark, tables_dir, "three_way_forecast")
    return ForecastRun(spark, tables_dir, out, ForecastSettings(ranges=THREE_WAY_SPLIT)).run().metrics()


# ---------------------------------------------------------------- comparing forecasts


def tune_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings chosen on September 2015 and measured once on October 2015; the chosen model is saved."""
    t = _tables(spark, tables_dir)
    feats = build_features_three_way(spark, tables_dir)
    train, val, test = (feats.where(F.col("split") == s).drop("split") for s in ("train", "val", "test"))
    out = output_root(spark, tables_dir, "tune_forecaster")
    return sel.tune(train, val, test, t.grid, os.path.join(out, "model"))


# Validation months of the backtest: November 2014 to October 2015.
BACKTEST_MONTHS = range(23, 35)


def rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast repeated for each month of the last year, beside the last-value baseline."""
    t = _tables(spark, tables_dir)
    table = os.path.join(output_root(spark, tables_dir, "rolling_backtest"), "features")
    sinks.write_table(ft.monthly_features(t.sales, t.products, t.categories), table)
    return sel.backtest(spark.read.schema(FEATURE_SCHEMA).parquet(table), t.sales, t.grid, BACKTEST_MONTHS)


def forecast_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, forecasts and error of the trained model by shop and by category, over grid rows that sold."""
    run = _forecast(spark, tables_dir, "train")
    scored = mdl.predict(mdl.load_model(spark, run.path("model")), run.features("val"), missing_price_as_zero=True)
    levels = {"shop": "shop_id", "category": "item_category_id"}
    return sel.error_by_segment(scored, _tables(spark, tables_dir).grid, levels)
