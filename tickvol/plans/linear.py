"""Queries for fitting, validating and scoring with the linear model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs import linear as jobs
from tickvol.jobs.own_models import validate_linear
from tickvol.models import linear_validation
from tickvol.operators import splits
from tickvol.operators.features import BOOK_FEATURES
from tickvol.plans.boosted import PINBALL_ON_WINDOWS, SPREAD2
from tickvol.plans.dataset import Dataset
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import materialize, scratch_path

N_FOLDS = 5


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares model on all labelled data and report its error metrics."""
    return jobs.fit_on_all(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "linear")
    )


def train_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the first 70% of the training rows and report training and validation metrics."""
    return jobs.train_linear(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "linear")
    )


def linear_epoch_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit by gradient descent with early stopping and return the training history and best coefficients."""
    return jobs.train_linear_by_epochs(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "linear")
    )


def fit_linear_rmspe(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a linear fit that minimizes RMSPE with the standard least-squares fit."""
    return linear_validation.compare_objectives(
        Dataset(spark, folder).training(), BOOK_FEATURES
    )


def linear_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the linear model, then score the test book."""
    return Dataset(spark, folder).train_and_score(jobs.fit_on_all)


def per_stock_linear_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test book, using a per-stock model for stocks with enough training data."""
    dataset = Dataset(spark, folder)
    scored_df = linear_validation.score_per_stock(
        dataset.training(), dataset.stored_features("book_test"), BOOK_FEATURES
    )
    return scored_df.drop(*BOOK_FEATURES)


def linear_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions and test scores for five random 80/20 splits."""
    cv_df = linear_validation.cross_validate(
        splits.shuffle_split(Dataset(spark, folder).training()), BOOK_FEATURES
    )
    return cv_df.select(
        "split_no", *BUCKET, "target", "weight", "is_test", "prediction", "split_rmspe"
    )


def linear_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions on the same folds as the boosted models, for comparison or blending."""
    return _out_of_fold(splits.kfold_split(Dataset(spark, folder).training(), N_FOLDS))


def time_grouped_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions with folds grouped by time ID to prevent train/test leakage."""
    folds_df = materialize(
        splits.grouped_kfold_split(
            Dataset(spark, folder).training(), "time_id", N_FOLDS
        ),
        "folds",
    )
    return _out_of_fold(folds_df)


def forward_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten features by forward selection with the linear model and report the selection cutoff."""
    return jobs.select_features(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "selection")
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a walk-forward backtest comparing linear model and naive baseline errors per time ID."""
    return jobs.walk_forward(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "backtest")
    )


def custom_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the linear baseline for ``custom_model_job`` with the same column, pinball loss and expanding windows."""
    dataset = Dataset(spark, folder)
    output_path = scratch_path(spark, "custom")
    inputs = replace(dataset.inputs, extra_columns=[SPREAD2])
    book_path = dataset.path("book_test")
    scored_df = validate_linear(
        spark,
        inputs,
        book_path,
        output_path,
        splits=PINBALL_ON_WINDOWS,
        carry_extras=False,
    )
    return scored_df.drop("vol", "vol2")


def _out_of_fold(folds_df: DataFrame) -> DataFrame:
    oof_df = linear_validation.cross_validate(
        splits.folds_as_splits(folds_df, N_FOLDS), BOOK_FEATURES
    ).where("is_test")
    return oof_df.selectExpr(
        *BUCKET, "fold", "target", "weight", "prediction", "split_rmspe AS fold_rmspe"
    )
