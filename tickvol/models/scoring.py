"""Apply models to DataFrames.

Trees are evaluated on Arrow batches with NumPy. A ``CASE`` expression for hundreds of trees exceeds the JVM's
code size limits, and a join with the node table would multiply the row count by the number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.functions.numeric import ColumnOrName, stable_sum
from tickvol.models.binning import feature_column
from tickvol.models.linear import LinearModel
from tickvol.models.trees import TreeModel, to_feature_columns
from tickvol.workspace import ship_library

Model = LinearModel | TreeModel


def predict(model: TreeModel, features: Column | None = None) -> Column:
    """Return the model's prediction from the row's feature columns, or from the ``features`` struct if given."""
    ship_library(SparkSession.active())
    predict_udf = F.pandas_udf(
        lambda batch: pd.Series(model.predict(to_feature_columns(batch))), "double"
    )
    return predict_udf(feature_struct([model]) if features is None else features)


def predict_with_selected(models: Sequence[Model], model_no: ColumnOrName) -> Column:
    """Score each row with the model at index ``model_no``, such as the model for its fold."""
    if any(isinstance(model, LinearModel) for model in models):
        return F.get(predict_with_all(models), model_no)

    @F.pandas_udf("double")
    def predict_udf(features: pd.DataFrame, model_indices: pd.Series) -> pd.Series:
        predictions = np.full(len(model_indices), np.nan)
        for model_index, row_indices in model_indices.groupby(
            model_indices
        ).indices.items():
            predictions[row_indices] = models[model_index].predict(
                to_feature_columns(features.iloc[row_indices])
            )
        return pd.Series(predictions)

    return predict_udf(feature_struct(models), model_no)


def predict_with_all(models: Sequence[Model]) -> Column:
    """Return an array column with one prediction per model."""
    if any(isinstance(model, LinearModel) for model in models):
        return F.array(
            *(
                model.prediction() if isinstance(model, LinearModel) else predict(model)
                for model in models
            )
        )

    @F.pandas_udf("array<double>")
    def predict_udf(features: pd.DataFrame) -> pd.Series:
        columns = to_feature_columns(features)
        return pd.Series(
            list(np.column_stack([model.predict(columns) for model in models]))
        )

    return predict_udf(feature_struct(models))


def ensemble_predictions(features: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``fold_predictions``, one per model, and their mean as ``target``."""
    mean = F.expr(
        "aggregate(fold_predictions, 0D, (total, value) -> total + value) / size(fold_predictions)"
    )
    return features.withColumn("fold_predictions", predict_with_all(models)).withColumn(
        "target", mean
    )


def model_metrics(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute weighted error metrics for all models in a single pass. ``model_no`` is the index into ``models``."""
    scored_df = df.select(
        "target",
        "weight",
        F.posexplode(predict_with_all(models)).alias("model_no", "prediction"),
    )
    return scored_df.groupBy("model_no").agg(
        *metrics.measures(
            ["mae", "mse", "r2", "rmspe"], "target", "prediction", "weight"
        )
    )


def error_curve(df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the weighted ``rmse`` and ``rmspe`` after each ``round_no``. Targets must be positive.

    Errors are pre-aggregated per boosting round within each partition, so only partial sums are shuffled.
    """
    ship_library(df.sparkSession)

    def sum_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(model.trees), 2))
        total_weight = 0.0
        for batch in batches:
            target, weight = batch["target"].to_numpy(), batch["weight"].to_numpy(float)
            metric_weights = np.stack([weight, weight / target**2])
            staged_predictions = model.staged_predictions(
                to_feature_columns(batch[list(model.features)])
            )
            sums += [
                (metric_weights * (prediction - target) ** 2).sum(axis=1)
                for prediction in staged_predictions
            ]
            total_weight += weight.sum()
        if total_weight:
            yield pd.DataFrame(sums, columns=["rmse", "rmspe"]).assign(
                round_no=list(model.trees), weight=total_weight
            )

    features = (
        feature_column(name, name in model.categorical) for name in model.features
    )
    partial_sums_df = df.select(*features, "target", "weight").mapInPandas(
        sum_errors, "round_no int, rmse double, rmspe double, weight double"
    )
    metric_cols = [
        F.sqrt(stable_sum(name) / F.sum("weight")).alias(name)
        for name in ("rmse", "rmspe")
    ]
    return partial_sums_df.groupBy("round_no").agg(*metric_cols)


def feature_struct(models: Sequence[TreeModel]) -> Column:
    """Combine the models' features into a single struct column to pass to a prediction UDF."""
    ship_library(SparkSession.active())
    feature_specs = dict.fromkeys(
        (name, name in model.categorical) for model in models for name in model.features
    )
    if len(feature_specs) > len(dict(list(feature_specs))):
        raise ValueError(
            "models that read one feature as a number and as a category cannot be applied together"
        )
    return F.struct(*(feature_column(*spec) for spec in feature_specs))
