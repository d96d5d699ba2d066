"""Boosted regression trees on the monthly feature table.

Training and scoring are distributed jobs: the training rows stay in
executors, and only the fitted trees reach the driver.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.values import clip as clip_col
from shopcast.operators.filters import drop_name_columns
from shopcast.plans.boosting import TreeBoosting, fit_together

LABEL = "item_cnt_month"
# Columns never used as model inputs besides the label and name columns.
NON_FEATURES = ("split", "prediction")
KEYS = ["shop_id", "item_id", "date_block_num"]


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of the tree ensemble.

    ``learning_rate`` is the shrinkage applied to each tree's fit of the
    residual. Trees use exact-enough splits (``max_bins``) for identifier
    features, every row and every feature for each tree, and squared loss.
    """

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.1
    seed: int | None = 42
    max_bins: int = 256

    def with_random_seed(self) -> "BoostingSettings":
        return replace(self, seed=random.randrange(2**31))


def feature_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Model inputs: every column except the label, split and any ``_name`` column."""
    return [c for c in drop_name_columns(df).columns if c != label and c not in NON_FEATURES]


def model_inputs(train_features: DataFrame, label: str = LABEL) -> DataFrame:
    """Numeric features and ``label`` of the training rows; name columns dropped, null prices kept."""
    cols = feature_columns(train_features, label)
    return train_features.select(*cols, F.col(label).alias("label"))


def estimator(features: list[str], settings: BoostingSettings, label: str = LABEL) -> Pipeline:
    boosting = TreeBoosting(
        features, label, settings.trees, settings.depth, settings.learning_rate, settings.max_bins, settings.seed
    )
    return Pipeline(stages=[boosting])


def training_rows(features: DataFrame) -> DataFrame:
    """Rows the model can learn from: a known price (a missing one says nothing of the units)."""
    return features.where(F.col("item_price").isNotNull())


def train(train_features: DataFrame, settings: BoostingSettings = BoostingSettings(), label: str = LABEL) -> PipelineModel:
    rows = training_rows(train_features)
    return estimator(feature_columns(rows, label), settings, label).fit(rows)


def train_together(
    tables: Sequence[DataFrame], settings: Sequence[BoostingSettings], label: str = LABEL
) -> list[PipelineModel]:
    """The models that ``train`` gives for each table with its settings, fitted in common passes."""
    rows = [training_rows(t) for t in tables]
    fits = [(estimator(feature_columns(r, label), s, label).getStages()[0], r) for r, s in zip(rows, settings, strict=True)]
    return [PipelineModel([trees]) for trees in fit_together(fits)]


def first_trees(model: PipelineModel, trees: int) -> PipelineModel:
    """The model that a fit of fewer trees would have given."""
    return PipelineModel([*model.stages[:-1], model.stages[-1].first(trees)])


def predict(
    model: PipelineModel, rows: DataFrame, clip: bool = False, missing_price_as_zero: bool = False
) -> DataFrame:
    """Add ``prediction`` to each row.

    ``clip`` clamps predictions to the label range. With
    ``missing_price_as_zero`` a row without a price gets prediction 0 rather
    than a tree walk over a missing value.
    """
    scored = model.transform(rows)
    pred = F.col("prediction")
    if missing_price_as_zero:
        pred = F.when(F.col("item_price").isNull(), F.lit(0.0)).otherwise(pred)
    if clip:
        pred = clip_col(pred)
    return scored.withColumn("prediction", pred)


def training_loss(model: PipelineModel, train_features: DataFrame, label: str = LABEL) -> DataFrame:
    """Mean squared training error after each tree, one row per tree count.

    One distributed pass evaluates all prefixes of the ensemble; the result
    has one number per tree.
    """
    spark = train_features.sparkSession
    losses = model.stages[-1].losses(training_rows(train_features), label)
    schema = T.StructType([T.StructField("tree", T.IntegerType()), T.StructField("loss", T.DoubleType())])
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)], schema)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)
