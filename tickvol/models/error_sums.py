"""Compute the built-in error metrics from per-task partial sums, matching the definitions in ``metrics``."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from tickvol.functions.metrics import EPSILON
from tickvol.functions.numeric import stable_partial_sums, combine_partial_sums


def compute_error_sums(
    names: Sequence[str], label: np.ndarray, prediction: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return each metric's included weight and ``stable_partial_sums`` of losses, both additive across batches."""
    error = prediction - label

    def compute_sums(name: str) -> list[float]:
        losses = np.abs(error) if name in ("mae", "mape") else error**2
        included_weight = weight
        if name == "mape":
            losses /= np.maximum(np.abs(label), EPSILON)
        elif name == "rmspe":
            is_included = (label != 0) | (error != 0)
            losses = (error[is_included] / label[is_included]) ** 2
            included_weight = weight[is_included]
        return [included_weight.sum(), *stable_partial_sums(losses * included_weight)]

    with np.errstate(all="ignore"):
        return np.array([compute_sums(name) for name in names])


def errors_from_sums(names: Sequence[str], sums: np.ndarray) -> dict[str, float | None]:
    """Compute metrics from aggregated ``compute_error_sums`` results. A metric is None if its total weight is zero."""

    def compute_metric(name: str, weight: float, *partial_sums: float) -> float | None:
        if not weight:
            return None
        mean = combine_partial_sums(partial_sums) / weight
        return (
            math.sqrt(mean)
            if name in ("rmse", "rmspe")
            else 100 * mean if name == "mape" else mean
        )

    return {
        name: compute_metric(name, *totals)
        for name, totals in zip(names, sums.tolist(), strict=True)
    }
