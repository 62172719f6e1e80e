"""Forecast error metrics as aggregate expressions, so they can be grouped by run, fold or stock.

Each metric takes a label, a prediction and an optional weight. A row with weight ``w`` is equivalent
to ``w`` copies of that row. Rows with a null label or prediction are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName, as_column, stable_sum

# Prevents division by zero in MAPE and in the linear job's smoothed R2.
EPSILON = 1e-7


def weighted_mean(col: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    col = as_column(col)
    terms = col if weight is None else col * as_column(weight)
    return F.try_divide(stable_sum(terms), _total_weight(col, weight))


def weighted_variance(col: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return the weighted population variance, or exactly 0 if there are fewer than two distinct values."""
    variance = weighted_mean(F.pow(col, 2), weight) - F.pow(
        weighted_mean(col, weight), 2
    )
    return F.when(F.min(col) < F.max(col), F.greatest(variance, F.lit(0.0))).otherwise(
        0.0
    )


def mae(
    label: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return the mean absolute error."""
    return weighted_mean(F.abs(_error(label, prediction)), weight)


def mse(
    label: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return the mean squared error."""
    return weighted_mean(F.pow(_error(label, prediction), 2), weight)


def rmse(
    label: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(label, prediction, weight))


def mape(
    label: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return the mean absolute percentage error, in percent."""
    return 100 * weighted_mean(
        F.abs(_error(label, prediction)) / F.greatest(F.abs(label), F.lit(EPSILON)),
        weight,
    )


def rmspe(
    label: ColumnOrName, prediction: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Return the root mean squared percentage error, as a fraction.

    A row with a zero label is skipped if its prediction is also zero. Otherwise its error is infinite.
    """
    error = _error(label, prediction)
    squared_relative_error = F.coalesce(
        F.pow(F.try_divide(error, label), 2), F.when(error != 0, math.inf)
    )
    return F.sqrt(weighted_mean(squared_relative_error, weight))


def pinball_loss(
    label: ColumnOrName,
    prediction: ColumnOrName,
    weight: ColumnOrName | None = None,
    quantile: float = 0.9,
) -> Column:
    """Return the mean quantile loss, scaling underprediction by ``quantile`` and overprediction by ``1 - quantile``."""
    error = _error(label, prediction)
    return weighted_mean(F.greatest(-quantile * error, (1 - quantile) * error), weight)


def r2(
    label: ColumnOrName,
    prediction: ColumnOrName,
    weight: ColumnOrName | None = None,
    smoothing: float = 0.0,
) -> Column:
    """Return the coefficient of determination: the fraction of label variance explained by the predictions.

    ``smoothing`` is added to the total sum of squares. Without it, the result is null for constant labels.
    """
    paired_label = F.when(F.isnotnull(prediction), as_column(label))
    variance = weighted_variance(paired_label, weight)
    if smoothing:
        variance += F.try_divide(F.lit(smoothing), _total_weight(paired_label, weight))
    return 1 - F.try_divide(mse(label, prediction, weight), variance)


MEASURES = {
    "mae": mae,
    "mse": mse,
    "rmse": rmse,
    "r2": r2,
    "mape": mape,
    "rmspe": rmspe,
}


def measures(
    names: list[str],
    label: ColumnOrName,
    prediction: ColumnOrName,
    weight: ColumnOrName | None = None,
) -> list[Column]:
    """Return the requested ``MEASURES`` as expressions for ``agg``, each aliased to its metric name."""
    label, prediction = as_column(label), as_column(prediction)
    weight = None if weight is None else as_column(weight)
    return [MEASURES[name](label, prediction, weight).alias(name) for name in names]


def _error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    return as_column(prediction) - as_column(label)


def _total_weight(col: Column, weight: ColumnOrName | None) -> Column:
    return (
        F.count(col)
        if weight is None
        else F.sum(F.when(F.isnotnull(col), as_column(weight)))
    )
