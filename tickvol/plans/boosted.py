"""Queries for training, tuning and scoring with gradient-boosted trees."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.metrics import pinball_loss
from tickvol.jobs import (
    boosted,
    folds,
    own_models,
    pipelines,
    predict,
    promotion,
    search,
)
from tickvol.models.validation import CrossValidation
from tickvol.operators.splits import expanding_windows
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans.dataset import Dataset
from tickvol.sources import files
from tickvol.workspace import scratch_path, create_small_df

# Examples of a user-defined column and of cross-validation with a custom splitter and metric.
SPREAD2 = """if(least(bid_price2, ask_price2) > 0 AND greatest(bid_price2, ask_price2) < double('infinity'),
    ask_price2 - bid_price2, NULL) AS spread2"""
PINBALL_ON_WINDOWS = CrossValidation(
    splitter=partial(expanding_windows, n_blocks=7, gap=1),
    features=("vol", "vol2", "mean_spread2"),
    learner="rows",
    metric=partial(pinball_loss, quantile=0.9),
)

_WIDE_SCORES = """row_id string, vol double, vol2 double, local_vol double, vol_from_300 double, trade_vol double,
    total_shares bigint, mean_spread double, mean_depth double, mean_imbalance double, market_vol double,
    target double"""


def train_boosted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train boosted stumps on 70% of the buckets and return predictions for all buckets with test metrics."""
    return boosted.train_boosted(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "boosted")
    )


def train_wide_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Train depth-3 trees on ten features and return per-bucket predictions with test metrics."""
    predictions_df = boosted.train_wide_boosted(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "wide")
    )
    return predictions_df.drop("rounds", "mae", "mse")


def tune_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 10-trial random search over tree hyperparameters and return the cross-validation scores."""
    return _format_rmspe_trials(
        search.tune(spark, Dataset(spark, folder).inputs, scratch_path(spark, "tuning"))
    )


def adaptive_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Tune all boosting hyperparameters over 60 trials, sampling the last 40 based on earlier scores."""
    return _format_rmspe_trials(
        search.tune_adaptively(
            spark, Dataset(spark, folder).inputs, scratch_path(spark, "tuning")
        )
    )


def kfold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train five fold models with the latest tuned hyperparameters and return out-of-fold predictions."""
    dataset = Dataset(spark, folder)
    oof_df = folds.train_folds(
        spark,
        dataset.inputs,
        scratch_path(spark, "kfold"),
        runs=dataset.path("model_runs"),
    )
    return oof_df.drop("rounds", "fold_score")


def wide_tune_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 10-trial random search for the ten-feature model and return the cross-validated RMSE."""
    cv = CrossValidation(features=WIDE_FEATURES, learner="rows", metric="rmse")
    return search.tune(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "tuning"), splits=cv
    )


def wide_grouped_kfold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions using ten features, folds grouped by time ID and early stopping on MAE."""
    dataset = Dataset(spark, folder)
    output_path = scratch_path(spark, "kfold")
    cv = CrossValidation(
        splitter="time_grouped", features=WIDE_FEATURES, learner="rows", metric="mae"
    )
    oof_df = folds.train_folds(
        spark, dataset.inputs, output_path, runs=dataset.path("model_runs"), splits=cv
    )
    return oof_df.withColumnRenamed("fold_score", "fold_mae")


def tuned_fold_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train five fold models with all settings from the latest tuning run and return tree nodes with statistics."""
    dataset = Dataset(spark, folder)
    nodes_df = folds.publish_fold_models(
        spark, dataset.inputs, dataset.path("model_runs"), scratch_path(spark, "kfold")
    )
    return nodes_df.drop("default_left", "categories")


def retrain_promote_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on corrected labels, compare against the champion model and report the promotion decision."""
    dataset = Dataset(spark, folder)
    raw_labels_path = dataset.path("target_lines")
    champion = dataset.latest_models("single")
    output_path = scratch_path(spark, "retraining")
    registry_path = scratch_path(spark, "registry")
    return promotion.retrain_and_promote(
        spark, dataset.inputs, raw_labels_path, champion, output_path, registry_path
    )


def wide_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the ten-feature model, then score the test book and trades."""
    return Dataset(spark, folder).train_and_score(
        boosted.train_wide_boosted, _WIDE_SCORES
    )


def prediction_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the saved fold models' test predictions into a base value and per-feature contributions."""
    dataset = Dataset(spark, folder)
    output_path = scratch_path(spark, "contributions")
    return predict.explain(
        spark,
        dataset.inputs,
        dataset.path("book_test"),
        dataset.latest_models("kfold"),
        output_path,
    )


def tune_kfold_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune hyperparameters, train fold models and score the test book in a single run."""
    dataset = Dataset(spark, folder)
    return predict.tune_train_and_score(
        spark, dataset.inputs, dataset.path("book_test"), scratch_path(spark, "run")
    )


def boosted_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a single boosted model, then score the test book."""
    return Dataset(spark, folder).train_and_score(boosted.train_boosted)


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test book with the latest saved single model."""
    return _score_test_book(spark, folder, "single").select("row_id", "target")


def fold_ensemble_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test book by averaging the predictions of the latest saved fold models."""
    return _score_test_book(spark, folder, "kfold").selectExpr(
        "row_id",
        "bigint(size(fold_predictions)) AS n_models",
        "target",
        "array_min(fold_predictions) AS min_prediction",
        "array_max(fold_predictions) AS max_prediction",
    )


def fit_boosted_stumps(spark: SparkSession, folder: str) -> DataFrame:
    """Fit boosted stumps on all labelled data and return each round's split, leaf values and error metrics."""
    return boosted.fit_stumps(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "stumps")
    )


def boosted_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute learning curves for depth-2 boosted trees on five random 80/20 splits."""
    return search.cross_validate(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "validation")
    )


def custom_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score with stumps that also use the level-2 spread, validated by pinball loss on expanding windows with a gap."""
    dataset = Dataset(spark, folder)
    output_path = scratch_path(spark, "custom")
    inputs = replace(dataset.inputs, extra_columns=[SPREAD2])
    book_path = dataset.path("book_test")
    scored_df = own_models.validate_and_score(
        spark,
        inputs,
        book_path,
        output_path,
        splits=PINBALL_ON_WINDOWS,
        carry_extras=False,
    )
    return scored_df.drop("vol", "vol2")


def categorical_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test book using stumps with categorical stock splits and learned routing of null trade volatility."""
    dataset = Dataset(spark, folder)
    output_path = scratch_path(spark, "categorical")
    book_path = dataset.path("book_test")
    trades_path = dataset.path("trade_test")
    scored_df = own_models.train_with_categories(
        spark, dataset.inputs, book_path, output_path, trades_path
    )
    return scored_df.drop("stock_id").withColumnsRenamed(
        {"measured_trade_vol": "trade_vol", "best_loss": "best_rmspe"}
    )


def bagged_boosting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train each tree on a 50% subsample and return each bucket's sampling results, leaves and prediction."""
    return boosted.train_bagged(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "bagged")
    )


def pipeline_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a Spark ML pipeline, then score the test book."""
    dataset = Dataset(spark, folder)
    run_path = scratch_path(spark, "run")
    if pipelines.train_pipeline(spark, dataset.inputs, run_path).isEmpty():
        return create_small_df(spark, [], "row_id string, target double")
    pipeline_path = files.join(run_path, "pipeline")
    output_path = files.join(run_path, "scoring")
    return pipelines.score_with_pipeline(
        spark, dataset.path("book_test"), pipeline_path, output_path
    )


def selected_model_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test book with the linear or boosted pipeline that has the lowest RMSPE on held-out time IDs."""
    dataset = Dataset(spark, folder)
    run_path = scratch_path(spark, "run")
    if not (
        best_candidate := pipelines.select_pipeline(spark, dataset.inputs, run_path)
        .where("is_best")
        .first()
    ):
        return create_small_df(spark, [], "row_id string, target double, model string")
    pipeline_path = files.join(run_path, "pipeline")
    output_path = files.join(run_path, "scoring")
    scored_df = pipelines.score_with_pipeline(
        spark, dataset.path("book_test"), pipeline_path, output_path
    )
    return scored_df.withColumn("model", F.lit(best_candidate.model))


def _format_rmspe_trials(trials_df: DataFrame) -> DataFrame:
    column_mapping = {
        f"{stat}_score": f"{stat}_rmspe" for stat in ("mean", "median", "std")
    }
    return trials_df.drop("metric", "best_rounds").withColumnsRenamed(column_mapping)


def _score_test_book(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return predict.score(
        spark,
        dataset.path("book_test"),
        dataset.latest_models(kind),
        scratch_path(spark, "scoring"),
    )
