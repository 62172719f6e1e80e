"""Brute-force reference implementation of stump boosting that evaluates every candidate split on every row."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd


def iter_candidate_splits(
    train: pd.DataFrame,
    rows: pd.DataFrame,
    feature: str,
    residual: np.ndarray,
    is_categorical: bool,
) -> Iterator:
    """Yield a left-child mask over ``rows`` for each candidate split on ``feature``, in tie-breaking order."""
    if not is_categorical:
        sorted_values = np.sort(train[feature].dropna())
        edge_indices = [
            -(-j * len(sorted_values) // 255) - 1
            for j in range(1, 255)
            if len(sorted_values)
        ]
        values = rows[feature].to_numpy(float)
        for threshold, nulls_left in itertools.product(
            sorted({*sorted_values[edge_indices], math.inf}), (True, False)
        ):
            yield np.where(np.isnan(values), nulls_left, values <= threshold)
        return
    weight_sums, residual_sums = (
        terms.groupby(train[feature]).sum().to_dict()
        for terms in (train.weight, train.weight * residual)
    )
    first, *others = sorted(
        weight_sums,
        key=lambda category: residual_sums[category] / weight_sums[category],
    )
    # Try every subset for low-cardinality features; otherwise only prefixes ordered by mean residual.
    sizes = range(len(others))
    subsets_by_size = (
        itertools.combinations(others, size) if len(others) < 8 else [others[:size]]
        for size in sizes
    )
    for subset in itertools.chain(*subsets_by_size):
        groups = [first, *subset], [
            category for category in others if category not in subset
        ]
        # Unseen categories go with the higher-weight group or, on a tie, the one with the lower weighted residual sum.
        left_categories = min(
            groups,
            key=lambda group: (
                sum(map(weight_sums.get, group)),
                -sum(map(residual_sums.get, group)),
            ),
        )
        yield rows[feature].isin(left_categories).to_numpy()


def boost_stumps(
    train: pd.DataFrame,
    test: pd.DataFrame,
    unseen: pd.DataFrame,
    features: Sequence[str],
    loss: Callable[[pd.DataFrame, np.ndarray], float],
    categorical: Sequence[str] = (),
) -> tuple[int, list[float], np.ndarray]:
    """Return the best round, the test loss per round, and the best predictions for ``test`` followed by ``unseen``."""
    rows = pd.concat([train, test, unseen])
    n_train = len(train)
    weight = train.weight.to_numpy(float)
    staged_preds = [np.full(len(rows), np.average(train.target, weights=weight))]
    min_gain = 1e-12 * weight @ (train.target - staged_preds[0][:n_train]) ** 2
    losses = []
    while not losses or len(losses) - np.argmin(losses) <= 20:
        residual = train.target.to_numpy() - staged_preds[-1][:n_train]
        left_masks = np.array(
            [
                *itertools.chain(
                    *(
                        iter_candidate_splits(
                            train, rows, f, residual, f in categorical
                        )
                        for f in features
                    )
                )
            ]
        )
        leaf_weights = np.stack(
            [left_masks[:, :n_train] * weight, ~left_masks[:, :n_train] * weight]
        )
        weight_sums = leaf_weights.sum(axis=2)
        leaf_values = leaf_weights @ residual / np.maximum(weight_sums, 1e-300)
        gains = (leaf_values**2 * weight_sums).sum(axis=0) * (weight_sums > 0).all(
            axis=0
        )
        if gains.max() <= min_gain:
            break
        best_split = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))[0]
        staged_preds.append(
            staged_preds[-1]
            + np.where(left_masks[best_split], *leaf_values[:, best_split])
        )
        losses.append(loss(test, staged_preds[-1][n_train : n_train + len(test)]))
    best_round = int(np.argmin(losses)) + 1 if losses else 0
    return (
        best_round,
        losses or [loss(test, staged_preds[0][0])],
        staged_preds[best_round][n_train:],
    )


def pinball(rows: pd.DataFrame, prediction: np.ndarray, quantile: float = 0.9) -> float:
    error = rows.target - prediction
    return np.average(
        np.maximum(quantile * error, (quantile - 1) * error), weights=rows.weight
    )
