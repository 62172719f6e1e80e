"""Forward feature selection using the cross-validated RMSPE of least-squares fits.

The triangular factor R of a QR decomposition is sufficient to compute least-squares fits and errors on any subset of
columns. Spark reduces each fold to its R factor in a single pass, so evaluating candidates never rescans the data.
Unlike Gram matrices, the factors remain numerically stable for nearly collinear features.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.models.linear_validation import MIN_INDEPENDENCE
from tickvol.workspace import ship_library

# Medians within this relative tolerance of the minimum are tied. Ties go to the earlier feature or step.
SCORE_TIE_TOLERANCE = 1e-9


class SelectionStep(NamedTuple):
    """A selected feature and the per-fold RMSPE after adding it."""

    feature: str
    scores: list[float]

    @property
    def median(self) -> float:
        return statistics.median(self.scores)


def find_best_step_index(steps: Sequence[SelectionStep]) -> int:
    """Return the index of the first step whose median score is within tolerance of the minimum."""
    min_median = min(step.median for step in steps)
    return next(
        index
        for index, step in enumerate(steps)
        if step.median <= min_median * (1 + SCORE_TIE_TOLERANCE)
    )


def forward_selection(
    folds_df: DataFrame, features: Sequence[str]
) -> list[SelectionStep]:
    """Greedily add the best feature until none remain. ``folds_df`` is a materialized training set with ``fold``.

    Missing values are filled with 0. A feature is skipped if, in any fold's training set, it is constant or nearly
    collinear with the features already selected.
    """
    filled_df = folds_df.fillna(0, list(features))
    min_max_cols = [
        F.array(*(agg_fn(name).cast("double") for name in features))
        for agg_fn in (F.min, F.max)
    ]
    _, weights, mins, maxs = zip(
        *sorted(filled_df.groupBy("fold").agg(F.sum("weight"), *min_max_cols).collect())
    )
    absolute_r, relative_r = _fold_factors(filled_df, features)
    folds = range(len(weights))
    train_r = [np.vstack(np.delete(absolute_r, fold, axis=0)) for fold in folds]
    has_variance = np.all(
        [
            np.delete(mins, fold, 0).min(0) < np.delete(maxs, fold, 0).max(0)
            for fold in folds
        ],
        axis=0,
    )

    steps: list[SelectionStep] = []
    while True:
        selected = [1 + features.index(step.feature) for step in steps]
        candidates = [
            SelectionStep(
                name,
                [
                    _score(
                        train_r[k], relative_r[k], weights[k], [0, *selected, column]
                    )
                    for k in folds
                ],
            )
            for column, name in enumerate(features, 1)
            if has_variance[column - 1] and column not in selected
        ]
        if not (candidates := [step for step in candidates if None not in step.scores]):
            return steps
        steps.append(candidates[find_best_step_index(candidates)])


def _score(
    train_r: np.ndarray,
    relative_test_r: np.ndarray,
    test_weight: int,
    columns: list[int],
) -> float | None:
    """Fit on ``columns`` and return the test RMSPE, or None if the last column is nearly collinear with the others."""
    factor = np.linalg.qr(train_r[:, [*columns, -1]], mode="r")[:-1]
    if factor[-1, -2] ** 2 <= MIN_INDEPENDENCE * (factor[1:, -2] ** 2).sum():
        return None
    coefficients = np.linalg.solve(factor[:, :-1], factor[:, -1])
    errors = relative_test_r[:, columns] @ coefficients - relative_test_r[:, -1]
    return math.sqrt((errors**2).sum() / test_weight)


def _fold_factors(folds_df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute two R factors of (1, features, target) per fold, weighted for absolute and for relative error."""
    ship_library(folds_df.sparkSession)
    n_cols = len(features) + 2
    schema = "fold int, factors array<double>"

    def update_factors(factors: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
        previous = np.zeros((2, n_cols, n_cols)) if factors is None else factors
        return np.linalg.qr(np.concatenate([previous, rows], axis=1), mode="r")

    def to_record_batch(fold: int, factors: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"fold": pa.array([fold], pa.int32()), "factors": [factors.ravel()]}
        )

    def compute_partial_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factors = {}
        for batch in batches:
            fold, sqrt_weight, *columns = (
                column.to_numpy() for column in batch.columns
            )
            weighted_rows = (
                np.column_stack(columns)
                * np.stack([sqrt_weight, sqrt_weight / columns[-1]])[..., None]
            )
            for fold_no in np.unique(fold).tolist():
                factors[fold_no] = update_factors(
                    factors.get(fold_no), weighted_rows[:, fold == fold_no]
                )
        yield from (to_record_batch(*entry) for entry in factors.items())

    def merge_partial_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factors = None
        for batch in batches:
            partial_factors = (
                batch["factors"].flatten().to_numpy().reshape(-1, 2, n_cols, n_cols)
            )
            fold = batch["fold"][0].as_py()
            factors = update_factors(factors, np.concatenate(partial_factors, axis=1))
        yield to_record_batch(fold, factors)

    input_df = folds_df.selectExpr(
        "fold", "sqrt(weight) AS root", "1D AS one", *features, "target"
    )
    partial_factors_df = input_df.mapInArrow(compute_partial_factors, schema)
    fold_rows = sorted(
        partial_factors_df.groupBy("fold")
        .applyInArrow(merge_partial_factors, schema)
        .collect()
    )
    return (
        np.array([row.factors for row in fold_rows])
        .reshape(-1, 2, n_cols, n_cols)
        .swapaxes(0, 1)
    )
