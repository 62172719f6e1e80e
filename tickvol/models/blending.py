"""Find the weighted blend of several runs' forecasts that minimizes RMSPE."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_finite
from tickvol.operators.forecasts import run_errors
from tickvol.operators.pairs import pair_statistics
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import materialize, create_small_df

# Limits the size of the runs-by-runs Gram matrix used to solve for the weights.
MAX_BLENDED_RUNS = 2000

_SCHEMA = "run_id bigint, n_buckets bigint, own_rmspe double, blend_weight double, blend_rmspe double"


def blend_weights(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each run's optimal blend weight, using only the buckets forecast by every run.

    Weights sum to one, so the blend's relative error is the weighted sum of the runs' errors. Its mean
    square is therefore a quadratic form in the mean pairwise error products, which Spark aggregates.
    """
    spark = forecasts.sparkSession
    n_runs = (
        forecasts.where(is_finite("prediction")).select("run_id").distinct().count()
    )
    if n_runs > MAX_BLENDED_RUNS:
        raise ValueError(f"cannot blend {n_runs} runs; the limit is {MAX_BLENDED_RUNS}")
    errors_df = run_errors(forecasts, targets).withColumn(
        "n_runs", F.count("*").over(Window.partitionBy(*BUCKET))
    )
    complete_df = materialize(errors_df.where(F.col("n_runs") == n_runs), "run-errors")
    pair_stats_df = pair_statistics(complete_df, "run_id", BUCKET, "error")
    products = pair_stats_df.select("id_a", "id_b", "n", "mean_product").toArrow()
    if not products.num_rows:
        return create_small_df(spark, [], _SCHEMA)

    run_ids = np.unique(products["id_a"])
    a, b = (np.searchsorted(run_ids, products[name]) for name in ("id_a", "id_b"))
    gram = np.zeros((len(run_ids), len(run_ids)))
    gram[a, b] = gram[b, a] = products["mean_product"]
    weights = minimize_on_simplex(gram)
    n_buckets = products["n"][0].as_py()
    blend_rmspe = np.sqrt(max(weights @ gram @ weights, 0))
    runs = zip(run_ids, np.sqrt(gram.diagonal()), weights, strict=True)
    return create_small_df(
        spark,
        [(run_id, n_buckets, rmspe, w, blend_rmspe) for run_id, rmspe, w in runs],
        _SCHEMA,
    )


def minimize_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to one and minimize ``w @ gram @ w`` (Wolfe's method, 1976)."""
    weights = np.zeros(len(gram))
    weights[gram.diagonal().argmin()] = 1.0
    while True:
        gradient = gram @ weights
        loss = weights @ gradient
        if loss <= 0 or gradient.min() >= loss * (1 - 1e-12):
            return weights
        candidate = _descend(
            gram, weights, np.union1d(np.flatnonzero(weights), [gradient.argmin()])
        )
        # Use the same evaluation order as ``loss``, or rounding could make a no-op look like progress and loop forever.
        if candidate @ (gram @ candidate) >= loss:
            return weights
        weights = candidate


def _descend(gram: np.ndarray, weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Step towards the optimal weights for the active set, dropping runs whose weight reaches zero."""
    weights = weights.copy()
    while True:
        optimal = _solve_affine_weights(gram[np.ix_(active, active)])
        current = weights[active]
        negative_indices = np.flatnonzero(optimal < 0)
        if not len(negative_indices):
            weights[active] = optimal
            return weights
        step_sizes = current[negative_indices] / (
            current[negative_indices] - optimal[negative_indices]
        )
        weights[active] = np.maximum(
            current + step_sizes.min() * (optimal - current), 0
        )
        weights[active[negative_indices[step_sizes.argmin()]]] = 0
        active = np.delete(active, negative_indices[step_sizes.argmin()])


def _solve_affine_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for optimal weights of any sign that sum to one. Scaling keeps an outlier run from dominating."""
    scale = 1 / np.sqrt(gram.diagonal())
    constraint = (scale / scale.max())[:, None]
    kkt_matrix = np.block(
        [[gram * np.outer(scale, scale), constraint], [constraint.T, np.zeros((1, 1))]]
    )
    weights = (
        np.linalg.lstsq(kkt_matrix, np.eye(len(kkt_matrix))[-1], rcond=None)[0][:-1]
        * scale
    )
    return weights / weights.sum()
