"""A dense month-by-month history of every pair to forecast, and forecasts learnt from earlier months only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import BASE_YEAR
from shopcast.functions.values import clip
from shopcast.plans.model import LABEL, BoostingSettings, estimator, feature_columns

PAIR = ["shop_id", "item_id"]
LAGS = (1, 2, 3, 6, 12)
NEXT_MONTH = 35  # November 2015, the first month without sales


def grid_month_panel(
    features: DataFrame, grid: DataFrame, info: DataFrame, last: int = NEXT_MONTH, lags: Sequence[int] = LAGS
) -> DataFrame:
    """One row per distinct pair of ``grid`` and month from 1 to ``last``, with zeros where nothing sold.

    ``lag_k`` holds the units of ``k`` months earlier and ``last_price`` the
    latest known price of an earlier month, so a row knows nothing of its own
    month but the label, which is null in the ``last`` one.

    ``features`` (the monthly feature table) is gathered once per pair, as one
    small map of its months; the panel is unfolded from it without another shuffle.
    """
    month, price = F.col("date_block_num"), F.col("item_price")
    history = features.groupBy(*PAIR).agg(
        F.map_from_entries(F.collect_list(F.struct(month, LABEL))).alias("units"),
        F.sort_array(F.collect_list(F.when(price.isNotNull(), F.struct(month.alias("m"), price.alias("p"))))).alias("prices"),
    )
    # Each price holds from the month after its own up to the month of the next one.
    prices = F.col("prices")
    months_held = F.transform(
        prices, lambda x, i: F.array_repeat(x["p"], F.coalesce(F.get(prices, i + 1)["m"], F.lit(last)) - x["m"])
    )
    pairs = grid.select(*PAIR).distinct().join(info.select("item_id", "item_category_id"), "item_id", "left")
    known = pairs.join(history, PAIR, "left").select(
        *PAIR, "item_category_id", "units", F.get(prices, F.lit(0))["m"].alias("first"), F.flatten(months_held).alias("held")
    )
    rows = known.select("*", F.explode(F.sequence(F.lit(1), F.lit(last))).alias("date_block_num"))

    def units(months_ago: int):
        return F.coalesce(F.element_at("units", month - months_ago), F.lit(0.0))

    return rows.select(
        *PAIR,
        "date_block_num",
        (F.lit(BASE_YEAR) + F.floor((month - 1) / 12)).cast("int").alias("date_year"),
        ((month - 1) % 12 + 1).cast("int").alias("date_month"),
        F.when(month < last, units(0)).alias(LABEL),
        *[units(k).alias(f"lag_{k}") for k in lags],
        F.get("held", month - F.col("first") - 1).alias("last_price"),
        "item_category_id",
    )


def _complete(panel: DataFrame) -> DataFrame:
    """Trees can't split on missing values, so these become a value of their own."""
    return panel.fillna(-1, ["last_price", "item_category_id"])


def fit_before(panel: DataFrame, month: int, settings: BoostingSettings = BoostingSettings()) -> PipelineModel:
    """A model of the units, fitted on the panel's rows before ``month``."""
    rows = _complete(panel.where(F.col("date_block_num") < month))
    return estimator(feature_columns(rows), settings).fit(rows)


def forecast_month(panel: DataFrame, month: int, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """``forecast`` (within the label range) and ``actual`` units of every pair in ``month``, learnt from earlier months."""
    scored = fit_before(panel, month, settings).transform(_complete(panel.where(F.col("date_block_num") == month)))
    return scored.select(*PAIR, "date_block_num", clip("prediction").alias("forecast"), F.col(LABEL).alias("actual"))
