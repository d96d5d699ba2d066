"""Extending scored validation rows to the forecast grid and measuring error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.operators.aggregates import error_summary
from shopcast.operators.joins import grid_left_join
from shopcast.sources.schemas import FEATURE_COLUMNS

# Period stamped on every evaluation row: month 33 = September 2015.
EVALUATION_PERIOD = {"date_block_num": 33, "date_year": 2015, "date_month": 9}


def standin_prediction() -> Column:
    """A deterministic stand-in forecast, ``(item_id + shop_id) mod 27 - 3``, for checking the
    evaluation plumbing without a model. It exceeds both clip bounds."""
    return ((F.col("item_id") + F.col("shop_id")) % 27 - 3).cast("double")


def grid_join_scored(grid: DataFrame, scored: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Left join of the grid to scored rows on (shop_id, item_id); adds ``_matched``."""
    right = scored.withColumn("_matched", F.lit(True))
    joined = grid_left_join(grid.select("ID", "shop_id", "item_id"), right)
    return joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def evaluation_frame(
    grid: DataFrame,
    scored: DataFrame,
    label: str = "item_cnt_month",
    prediction: str = "prediction",
    period: dict[str, int] | None = None,
    keep_match_flag: bool = False,
) -> DataFrame:
    """Every grid row with its scored feature row: label and prediction 0 where
    unmatched, other columns left null, and the evaluation period stamped on all rows."""
    stamp = EVALUATION_PERIOD if period is None else period
    joined = grid_join_scored(grid, scored)
    filled = joined.withColumns(
        {
            label: F.coalesce(F.col(label), F.lit(0.0)),
            prediction: F.coalesce(F.col(prediction), F.lit(0.0)),
            **{k: F.lit(v).cast("int") for k, v in stamp.items()},
        }
    )
    cols = ["ID", *FEATURE_COLUMNS, prediction]
    if keep_match_flag:
        cols.append("_matched")
    return filled.select(*cols)


def grid_error(frame: DataFrame, label: str = "item_cnt_month", prediction: str = "prediction") -> DataFrame:
    """``rmse, matched_rmse, rows, matched`` of an evaluation frame carrying ``_matched``."""
    return error_summary(frame, label, prediction, matched="_matched").select("rmse", "matched_rmse", "rows", "matched")
