"""Fit linear models by split, fold, stock and objective. Each fit expects a materialized, weighted training set."""

from __future__ import annotations

import typing
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.functions.numeric import ColumnOrName, is_finite, is_positive, stable_sum
from tickvol.models.linear import (
    LinearModel,
    coefficient_names,
    feature_value,
    fit_by_group,
    fit_linear,
    fitted_value,
    moment_names,
    moments,
    solve_normal_equations,
)
from tickvol.operators.membership import TRAIN_MASK, Splits
from tickvol.operators.skew import salted_join
from tickvol.workspace import create_small_df

# The loss to minimize: squared error, or squared error relative to the target.
Objective = Literal["mse", "rmspe"]

# Thresholds for fitting a per-stock model: the minimum bucket count and the collinearity tolerance.
MIN_STOCK_BUCKETS = 10
MIN_INDEPENDENCE = 1e-6


def cross_validate(splits_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit each split's training set, then add each row's ``prediction`` and its split's test ``split_rmspe``.

    Both are null if the solution is not unique. All splits are fitted in one pass and scored in another.
    """
    coefficients_df = _materialize_and_broadcast(
        fit_by_group(splits_df.where("NOT is_test"), ["split_no"], features)
    )
    prediction = fitted_value(features).alias("prediction")
    predictions_df = splits_df.join(coefficients_df, "split_no", "left").select(
        *splits_df.columns, prediction
    )
    score = metrics.rmspe("target", "prediction", "weight").alias("split_rmspe")
    return predictions_df.join(
        _materialize_and_broadcast(
            predictions_df.where("is_test").groupBy("split_no").agg(score)
        ),
        "split_no",
        "left",
    )


def fit_splits(
    splits: Splits, features: Mapping[str, ColumnOrName], objective: Objective = "mse"
) -> list[LinearModel]:
    """Fit every split's training set in a single pass. ``features`` maps feature names to columns.

    Rows are pre-aggregated by training mask, so a row's products are computed once however many splits it belongs
    to. Rows without a finite ``target`` or a positive ``weight`` are skipped, as are zero targets for RMSPE.
    """
    validate_objective(objective)
    sample_weight = F.expr(
        "try_divide(weight, pow(target, 2))" if objective == "rmspe" else "weight"
    ).alias("weight")
    input_cols = [f"x{i}" for i in range(len(features))]
    feature_exprs = (
        feature_value(column).alias(name)
        for name, column in zip(input_cols, features.values())
    )
    valid_df = splits.rows.select(
        TRAIN_MASK, "target", sample_weight, *feature_exprs
    ).where(is_finite("target") & is_positive("weight"))
    split_moments = (
        valid_df.groupBy(TRAIN_MASK)
        .agg(*moments(input_cols))
        .withColumn("split_no", F.expr(f"explode(sequence(0, {splits.n_splits - 1}))"))
        .where(f"getbit({TRAIN_MASK}, split_no) = 1")
        .groupBy("split_no")
        .agg(*(stable_sum(name).alias(name) for name in moment_names(input_cols)))
        .collect()
    )
    if len(split_moments) < splits.n_splits:
        raise ValueError(
            "a fit has no training row with a usable target and a positive weight"
        )
    return [
        LinearModel.from_moments(row, list(features)) for row in sorted(split_moments)
    ]


def validate_objective(objective: Objective) -> None:
    if objective not in typing.get_args(Objective):
        raise ValueError(
            f"there is no objective {objective!r}; choose from {', '.join(typing.get_args(Objective))}"
        )


def compare_objectives(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit one model per objective (MSE and RMSPE) and evaluate each on both metrics.

    Dividing the weights by the squared target reduces the RMSPE objective to weighted MSE.
    """
    stacked_df = train_df.selectExpr(
        "*",
        "stack(2, 'mse', double(weight), 'rmspe', weight / (target * target)) AS (objective, emphasis)",
    )
    coefficients_df = _materialize_and_broadcast(
        fit_by_group(stacked_df, ["objective"], features, "emphasis")
    ).dropna()
    return (
        stacked_df.join(coefficients_df, "objective")
        .groupBy("objective", *coefficient_names(features))
        .agg(
            *metrics.measures(
                ["mse", "rmspe"], "target", fitted_value(features), "weight"
            )
        )
    )


def score_per_stock(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score the materialized ``test_df`` with per-stock models, falling back to the pooled model.

    Adds ``model_scope`` (``stock`` or ``pooled``), the coefficients used and the ``prediction``.
    """
    coefficient_cols = coefficient_names(features)
    moments_df = train_df.groupBy("stock_id").agg(
        F.count("*").alias("n_buckets"), *moments(features)
    )
    coefficients_df = solve_normal_equations(
        moments_df.where(f"n_buckets >= {MIN_STOCK_BUCKETS}").drop("n_buckets"),
        features,
        MIN_INDEPENDENCE,
    )
    joined_df = salted_join(test_df, coefficients_df, ["stock_id"], "left").selectExpr(
        *test_df.columns,
        "if(intercept IS NULL, 'pooled', 'stock') AS model_scope",
        *coefficient_cols,
    )
    pooled_model = fit_linear(train_df, features)
    return (
        joined_df.fillna(pooled_model.coefficients()) if pooled_model else joined_df
    ).withColumn("prediction", fitted_value(features))


def _materialize_and_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame (one row per split or objective) and add a broadcast hint."""
    return F.broadcast(create_small_df(df.sparkSession, df.collect(), df.schema))
