"""Weighted least squares from moments.

A single aggregation computes the sums of all pairwise products of 1, the features and the target. These sums are
additive, so one pass fits every stock, split or fold, and a streaming job can update a fit incrementally.
The normal equations are solved with column expressions, one fit per row.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName, as_column, is_finite, stable_sum

# A residual sum of squares is treated as zero below this tolerance, relative to the magnitude of its inputs.
_RANK_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and an intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def from_row(cls, row: Row | None, features: Sequence[str]) -> LinearModel | None:
        """Build a model from a ``solve_normal_equations`` row, or return None if the solution is not unique."""
        if row is None or row["intercept"] is None:
            return None
        return cls(
            tuple(features),
            tuple(row[f"w_{name}"] for name in features),
            row["intercept"],
        )

    @classmethod
    def from_moments(cls, moments_row: Row, features: Sequence[str]) -> LinearModel:
        """Fit a model to one row of ``moments``. Features that are constant or collinear with earlier ones get weight 0."""
        matrix = _mean_products(moments_row, len(features) + 2)
        magnitudes = np.sqrt(matrix.diagonal())
        pivots = []
        for pivot in range(len(features) + 1):
            if matrix[pivot, pivot] > _RANK_TOLERANCE * magnitudes[pivot] ** 2:
                factors = matrix[pivot + 1 :, pivot] / matrix[pivot, pivot]
                matrix[pivot + 1 :] -= np.outer(factors, matrix[pivot])
                magnitudes[pivot + 1 :] += np.abs(factors) * magnitudes[pivot]
                pivots.append(pivot)
        solution = np.zeros(len(features) + 1)
        for pivot in reversed(pivots):
            solution[pivot] = (
                matrix[pivot, -1] - matrix[pivot, :-1] @ solution
            ) / matrix[pivot, pivot]
        return cls(tuple(features), tuple(solution[1:].tolist()), float(solution[0]))

    def coefficients(self) -> dict[str, float]:
        return dict(
            zip(coefficient_names(self.features), [*self.weights, self.intercept])
        )

    def prediction(self, values: Sequence[Column] | None = None) -> Column:
        """Return the prediction expression over the feature columns, or over ``values`` if given."""
        terms = (
            feature_value(value) * weight
            for value, weight in zip(values or self.features, self.weights)
        )
        return sum(terms) + self.intercept


@dataclass(frozen=True)
class EpochHistory:
    """Training and validation MSE per epoch, and the model from the best epoch (1-based)."""

    train_mse: list[float]
    validation_mse: list[float]
    best_epoch: int
    model: LinearModel


def feature_value(column: ColumnOrName) -> Column:
    """Cast a feature to double, replacing null and non-finite values with zero."""
    value = as_column(column).cast("double")
    return F.when(is_finite(value), value).otherwise(0.0)


def coefficient_names(features: Sequence[str]) -> list[str]:
    return [*(f"w_{name}" for name in features), "intercept"]


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction expression for rows that include their own coefficient columns."""
    return F.expr(
        " + ".join([*(f"w_{name} * {name}" for name in features), "intercept"])
    )


def moment_names(features: Sequence[str]) -> list[str]:
    """Return the moment column names. ``m_i_j`` is ``sum(weight * v[i] * v[j])`` for ``v = [1, *features, target]``."""
    return [f"m_{i}_{j}" for i, j in _upper_triangle(0, len(features) + 1)]


def moments(features: Sequence[str], weight: str = "weight") -> list[Column]:
    """Return the aggregate expressions for ``moment_names``. The features and ``target`` must be finite."""
    variables = ["1D", *features, "target"]
    return [
        stable_sum(F.expr(f"double({weight}) * {variables[i]} * {variables[j]}")).alias(
            f"m_{i}_{j}"
        )
        for i, j in _upper_triangle(0, len(features) + 1)
    ]


def solve_normal_equations(
    moments_df: DataFrame, features: Sequence[str], min_independence: float = 0.0
) -> DataFrame:
    """Replace each row's moments with ``w_<feature>`` and ``intercept``, which are null if the solution is not unique.

    Near-collinear features also give nulls: each feature must have more than the fraction
    ``min_independence`` of its variance unexplained by the preceding features.
    """
    target_idx = len(features) + 1
    reduced_df = moments_df.withColumns(
        {f"_size_{k}": F.sqrt(f"m_{k}_{k}") for k in range(target_idx)}
    )
    # Gaussian elimination: the first step centres the moments, and each later step eliminates a feature.
    # ``_size`` tracks the magnitude of the terms that cancel, which determines the rounding error.
    for pivot in range(target_idx - 1):
        factors = {
            k: f"try_divide(m_{pivot}_{k}, m_{pivot}_{pivot})"
            for k in range(pivot + 1, target_idx + 1)
        }
        updates = {
            f"m_{i}_{j}": f"m_{i}_{j} - {factors[i]} * m_{pivot}_{j}"
            for i, j in _upper_triangle(pivot + 1, target_idx)
        }
        updates |= {
            f"_size_{k}": f"_size_{k} + abs({factors[k]}) * _size_{pivot}"
            for k in range(pivot + 1, target_idx)
        }
        if pivot == 0:
            updates |= {
                f"_scatter_{k}": updates[f"m_{k}_{k}"] for k in range(1, target_idx)
            }
        reduced_df = reduced_df.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )

    is_unique = " AND ".join(
        f"m_{k}_{k} > greatest({_RANK_TOLERANCE}D * pow(_size_{k}, 2), {min_independence}D * _scatter_{k})"
        for k in range(1, target_idx)
    )
    coefficient_cols = ["intercept", *(f"w_{name}" for name in features)]
    for k in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - m_{k}_{j} * {coefficient_cols[j]}" for j in range(k + 1, target_idx)
        )
        coefficient = (
            f"if({is_unique}, (m_{k}_{target_idx}{solved_terms}) / m_{k}_{k}, NULL)"
        )
        reduced_df = reduced_df.withColumn(coefficient_cols[k], F.expr(coefficient))
    return reduced_df.select(
        *moments_df.drop(*moment_names(features)).columns, *coefficient_names(features)
    )


def fit_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    weight: str = "weight",
) -> DataFrame:
    """Fit a model per group and return one row of coefficients for each."""
    return solve_normal_equations(
        df.groupBy(*group_cols).agg(*moments(features, weight)), features
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], weight: str = "weight"
) -> LinearModel | None:
    """Fit ``target`` by weighted least squares. Return None if the solution is not unique."""
    return LinearModel.from_row(
        fit_by_group(df, [], features, weight).first(), features
    )


def train_by_epochs(
    train: Row,
    validation: Row,
    features: Sequence[str],
    max_epochs: int,
    patience: int,
    learning_rate: float,
) -> EpochHistory:
    """Run full-batch gradient descent with early stopping, given the training and validation ``moments``.

    The model is initialized to the mean target. Gradients and errors are computed exactly from the moments, so no
    epoch rescans the data. Steps are taken in whitened feature space so correlated features don't slow convergence.
    """
    if not 0 < learning_rate <= 1 or max_epochs < 1 or patience < 1:
        raise ValueError(
            "the learning rate must lie in (0, 1], and epochs and patience must be positive"
        )
    moment_matrices = [
        _mean_products(row, len(features) + 2) for row in (train, validation)
    ]
    xtx = moment_matrices[0][:-1, :-1]
    xty = moment_matrices[0][:-1, -1]
    scale = np.sqrt(np.where(xtx.diagonal() > 0, xtx.diagonal(), 1))
    preconditioner = np.linalg.pinv(
        xtx / np.outer(scale, scale), _RANK_TOLERANCE
    ) / np.outer(scale, scale)

    coefficients = best_coefficients = np.append(xty[0], np.zeros(len(features)))
    errors, best_epoch = ([], []), 0
    while len(errors[0]) < min(max_epochs, best_epoch + patience):
        coefficients = coefficients - learning_rate * preconditioner @ (
            xtx @ coefficients - xty
        )
        residual_coefficients = np.append(coefficients, -1)
        for history, matrix in zip(errors, moment_matrices):
            history.append(
                max(float(residual_coefficients @ matrix @ residual_coefficients), 0.0)
            )
        if not best_epoch or errors[1][-1] < errors[1][best_epoch - 1]:
            best_coefficients = coefficients
            best_epoch = len(errors[1])
    return EpochHistory(
        *errors,
        best_epoch,
        LinearModel(
            tuple(features),
            tuple(best_coefficients[1:].tolist()),
            float(best_coefficients[0]),
        ),
    )


def _upper_triangle(first: int, last: int):
    return itertools.combinations_with_replacement(range(first, last + 1), 2)


def _mean_products(moments_row: Row, size: int) -> np.ndarray:
    products = [
        [moments_row[f"m_{min(i, j)}_{max(i, j)}"] for j in range(size)]
        for i in range(size)
    ]
    return np.array(products) / moments_row["m_0_0"]
