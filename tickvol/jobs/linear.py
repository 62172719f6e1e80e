"""Jobs around the linear model. Those that train one leave ``settings.json``, ``model.json`` and ``metrics.json``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.functions.numeric import is_finite
from tickvol.jobs.runs import RunFolder, TrainingInputs
from tickvol.models import backtest, linear, selection
from tickvol.models.store import save_model
from tickvol.models.validation import CrossValidation
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.splits import DEFAULT_SEED, weighted_tail_split
from tickvol.operators.training import WIDE_FEATURES
from tickvol.sources.writers import write_table
from tickvol.workspace import frees_scratch, materialize, create_small_df

logger = logging.getLogger(__name__)

_COEFFICIENTS_SCHEMA = ", ".join(
    f"{name} double" for name in linear.coefficient_names(BOOK_FEATURES)
)
_NON_UNIQUE_FIT_MESSAGE = "The least-squares fit is not unique, so no model was saved"


def load_labelled_rows(spark: SparkSession, inputs: TrainingInputs) -> DataFrame:
    """Materialize the distinct per-trade training rows with a finite target; ``weight`` counts their occurrences."""
    return materialize(
        inputs.distinct_rows(spark).where(is_finite("target")), "training-rows"
    )


@frees_scratch
def fit_on_all(spark: SparkSession, inputs: TrainingInputs, output: str) -> DataFrame:
    """Fit the linear model to all labelled data and save it."""
    schema = f"n_buckets bigint, total_weight bigint, {_COEFFICIENTS_SCHEMA}, mse double, r2 double, rmspe double"
    run = RunFolder(spark, output, "fit-linear", inputs)
    training_df = inputs.stored_weighted(spark)
    model = linear.fit_linear(training_df, BOOK_FEATURES)
    if model is None:
        logger.warning(_NON_UNIQUE_FIT_MESSAGE)
        return create_small_df(spark, [], schema)

    metric_names = ["mse", "r2", "rmspe"]
    scored_df = training_df.withColumn("prediction", model.prediction())
    n_buckets, total_weight, *metric_values = scored_df.agg(
        F.count("*"),
        F.sum("weight"),
        *metrics.measures(metric_names, "target", "prediction", "weight"),
    ).first()
    save_model(spark, model, run / "model.json")
    run.write_json("metrics.json", dict(zip(metric_names, metric_values)))
    return create_small_df(
        spark,
        [(n_buckets, total_weight, *model.coefficients().values(), *metric_values)],
        schema,
    )


@frees_scratch
def train_linear(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    validation_share: float = 0.3,
) -> DataFrame:
    """Train and save the linear model with the last rows held out, and return train and validation metrics."""
    schema = f"side string, n_rows bigint, {_COEFFICIENTS_SCHEMA}, mse double, mae double, mape double, r2 double"
    run = RunFolder(
        spark, output, "train-linear", inputs, validation_share=validation_share
    )
    split_df = materialize(
        weighted_tail_split(load_labelled_rows(spark, inputs), validation_share),
        "sides",
    )
    model = linear.fit_linear(split_df.where("NOT is_validation"), BOOK_FEATURES)
    if model is None:
        logger.warning(_NON_UNIQUE_FIT_MESSAGE)
        return create_small_df(spark, [], schema)

    metric_rows = (
        split_df.withColumn("prediction", model.prediction())
        .groupBy(F.expr("if(is_validation, 'validation', 'train') AS side"))
        .agg(
            F.sum("weight").alias("n_rows"),
            *metrics.measures(["mse", "mae", "mape"], "target", "prediction", "weight"),
            metrics.r2(
                "target", "prediction", "weight", smoothing=metrics.EPSILON
            ).alias("r2"),
        )
        .collect()
    )
    save_model(spark, model, run / "model.json")
    run.write_json("metrics.json", [row.asDict() for row in sorted(metric_rows)])
    return create_small_df(
        spark,
        [
            (*row[:2], *model.coefficients().values(), *row[2:])
            for row in sorted(metric_rows)
        ],
        schema,
    )


@frees_scratch
def train_linear_by_epochs(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    validation_share: float = 0.3,
    max_epochs: int = 300,
    patience: int = 20,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Train the linear model with early stopping on validation error, and save the model from the best epoch."""
    schema = f"""n_train bigint, n_validation bigint, train_mse array<double>, validation_mse array<double>,
        best_epoch int, {_COEFFICIENTS_SCHEMA}"""
    hyperparams = {
        "max_epochs": max_epochs,
        "patience": patience,
        "learning_rate": learning_rate,
    }
    run = RunFolder(
        spark,
        output,
        "train-linear-epochs",
        inputs,
        validation_share=validation_share,
        **hyperparams,
    )
    split_df = weighted_tail_split(load_labelled_rows(spark, inputs), validation_share)
    moments_df = split_df.groupBy("is_validation").agg(
        F.sum("weight").alias("n_rows"), *linear.moments(BOOK_FEATURES)
    )
    moment_rows = sorted(moments_df.collect())
    if len(moment_rows) < 2:
        logger.warning("One side of the split is empty, so no model was saved")
        return create_small_df(spark, [], schema)

    history = linear.train_by_epochs(*moment_rows, BOOK_FEATURES, **hyperparams)
    epoch_metrics = {
        name: getattr(history, name)
        for name in ("train_mse", "validation_mse", "best_epoch")
    }
    save_model(spark, history.model, run / "model.json")
    run.write_json("metrics.json", epoch_metrics)
    row = (
        *(moments.n_rows for moments in moment_rows),
        *epoch_metrics.values(),
        *history.model.coefficients().values(),
    )
    return create_small_df(spark, [row], schema)


@frees_scratch
def select_features(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    features: Sequence[str] = WIDE_FEATURES,
    n_folds: int = 5,
) -> DataFrame:
    """Run forward feature selection by cross-validated RMSPE, and write the list for the tuning and k-fold jobs.

    Folds are blocks of consecutive time ids. ``features.json`` lists the features up to and including the best step.
    """
    schema = "step_no int, feature string, scores array<double>, median_rmspe double, is_selected boolean"
    splits = CrossValidation(
        n_folds, splitter="time_blocks", features=features, learner="rows"
    )
    run = RunFolder(
        spark,
        output,
        "select-features",
        inputs,
        features,
        candidates=features,
        n_folds=n_folds,
    )
    folds_df = splits.folds(inputs.stored(spark, features), DEFAULT_SEED)
    steps = (
        selection.forward_selection(folds_df, features)
        if folds_df.select("fold").distinct().count() == n_folds
        else []
    )
    if not steps:
        logger.warning(
            "There are too few time ids or no usable features, so none were selected"
        )
        return create_small_df(spark, [], schema)

    n_selected = selection.find_best_step_index(steps) + 1
    run.write_json(
        "features.json",
        {"features": [step.feature for step in steps[:n_selected]], "learner": "rows"},
    )
    rows = [
        (step_no, *step, step.median, step_no <= n_selected)
        for step_no, step in enumerate(steps, 1)
    ]
    return create_small_df(spark, rows, schema)


@frees_scratch
def walk_forward(spark: SparkSession, inputs: TrainingInputs, output: str) -> DataFrame:
    """Backtest by forecasting each time id from a fit to the earlier ones, and write ``forecasts`` and ``errors``."""
    run = RunFolder(spark, output, "backtest", inputs)
    forecasts_df = backtest.walk_forward_forecasts(
        inputs.stored(spark, BOOK_FEATURES), BOOK_FEATURES
    )
    return write_table(
        backtest.walk_forward_errors(write_table(forecasts_df, run / "forecasts")),
        run / "errors",
    )
