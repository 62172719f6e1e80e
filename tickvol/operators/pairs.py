"""Pairwise statistics of series (stocks, runs) over their shared observations.

A self-join would emit a row per pair of series and observation. Instead, the series-by-observation matrix
is partitioned into tiles of bounded size. Each task reduces its tile to one partial aggregate per pair, and
the partials are then merged. This avoids skew from long series and from observations shared by many series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.operators.slicing import task_count
from tickvol.workspace import register_pickle_by_value

SERIES_PER_BLOCK = 256
CELLS_PER_TILE = 2_000_000

_SIDE_STATISTICS = {
    "id": "bigint",
    "mean": "double",
    "scatter": "double",
    "min": "double",
    "max": "double",
}
_TILE_COLUMNS = {
    "n": "bigint",
    "cross_scatter": "double",
    **{
        f"{name}_{side}": dtype
        for side in "ab"
        for name, dtype in {**_SIDE_STATISTICS, "nearer": "bigint"}.items()
    },
}


def pair_statistics(
    df: DataFrame,
    series_col: str,
    observation_cols: Sequence[str],
    value_col: str,
    margin: float = 0.0,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return one row per pair of series ``id_a <= id_b`` that share an observation, including self-pairs.

    ``df`` must be materialized, with at most one finite value per series and observation. Output columns:

    - ``n``: the number of shared observations. All other statistics are computed over these only.
    - ``correlation``: Pearson correlation; null if either series is constant.
    - ``mean_square_a``, ``mean_square_b``, ``mean_product``: the means of a*a, b*b and a*b.
    - ``nearer_a``, ``nearer_b``: how often that series is closer to zero than the other by more than ``margin``.
    """
    n_rows, n_series, n_observations = df.agg(
        F.count("*"),
        F.approx_count_distinct(series_col),
        F.approx_count_distinct(F.xxhash64(*observation_cols)),
    ).first()
    n_blocks = max(1, math.ceil(n_series / series_per_block))
    n_tasks = task_count(df.sparkSession, n_rows * n_blocks)
    n_shards = max(
        math.ceil(
            n_observations * min(n_series, 2 * series_per_block) / CELLS_PER_TILE
        ),
        math.ceil(n_tasks / n_blocks**2),
    )
    tile_keys = ["block_1", "block_2", "shard"]
    tiled = df.selectExpr(
        f"{series_col} AS id",
        *observation_cols,
        f"{value_col} AS value",
        f"pmod(hash({series_col}), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks - 1})) AS partner",
    ).selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS block_1",
        "greatest(block, partner) AS block_2",
        f"pmod(xxhash64({', '.join(observation_cols)}), {n_shards}) AS shard",
    )
    register_pickle_by_value(__name__)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _TILE_COLUMNS.items())
    tiles = tiled.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
    return _merge_tiles(
        tiles.applyInPandas(
            lambda pdf: _reduce_tile(pdf, list(observation_cols), margin), schema
        )
    )


def _reduce_tile(
    pdf: pd.DataFrame, observation_cols: list[str], margin: float
) -> pd.DataFrame:
    ids, first_row_idx, series_idx = np.unique(
        pdf["id"].to_numpy(), return_index=True, return_inverse=True
    )
    observation_idx = pdf.groupby(observation_cols).ngroup().to_numpy()
    matrix = np.full((len(ids), observation_idx.max() + 1), np.nan)
    matrix[series_idx, observation_idx] = pdf["value"].to_numpy()
    blocks = pdf["block"].to_numpy()[first_row_idx]
    is_diagonal_tile = pdf["block_1"].iat[0] == pdf["block_2"].iat[0]

    partials = []
    for idx_a, id_a in enumerate(ids):
        idx_b = np.flatnonzero(
            (ids >= id_a) & (is_diagonal_tile | (blocks != blocks[idx_a]))
        )
        observed_idx = np.flatnonzero(~np.isnan(matrix[idx_a]))
        values_b = matrix[np.ix_(idx_b, observed_idx)]
        has_overlap = ~np.isnan(values_b).all(axis=1)
        values_b = values_b[has_overlap]
        idx_b = idx_b[has_overlap]
        values_a = np.where(np.isnan(values_b), np.nan, matrix[idx_a, observed_idx])

        stats = {
            "id_a": np.full(len(idx_b), id_a),
            "id_b": ids[idx_b],
            "n": (~np.isnan(values_a)).sum(axis=1),
        }
        centred = {}
        for side, values, other_values in (
            ("a", values_a, values_b),
            ("b", values_b, values_a),
        ):
            stats[f"mean_{side}"] = np.nansum(values, axis=1) / stats["n"]
            centred[side] = values - stats[f"mean_{side}"][:, None]
            stats[f"scatter_{side}"] = np.nansum(centred[side] ** 2, axis=1)
            stats[f"min_{side}"] = np.fmin.reduce(values, axis=1)
            stats[f"max_{side}"] = np.fmax.reduce(values, axis=1)
            stats[f"nearer_{side}"] = (
                np.abs(other_values) - np.abs(values) > margin
            ).sum(axis=1)
        stats["cross_scatter"] = np.nansum(centred["a"] * centred["b"], axis=1)
        partials.append(stats)
    return pd.DataFrame(
        {
            name: np.concatenate([stats[name] for stats in partials])
            for name in _TILE_COLUMNS
        }
    )


def _merge_tiles(partials: DataFrame) -> DataFrame:
    """Merge per-tile centred sums (Chan, Golub and LeVeque, 1979), avoiding catastrophic cancellation."""
    window = Window.partitionBy("id_a", "id_b")
    pooled = {
        f"pooled_{side}": F.expr(f"sum(n * mean_{side})").over(window)
        / F.sum("n").over(window)
        for side in "ab"
    }
    aggs = [
        "sum(n) AS n",
        "sum(cross_scatter + n * (mean_a - pooled_a) * (mean_b - pooled_b)) AS cross_scatter",
    ]
    aggs.append("sum(cross_scatter + n * mean_a * mean_b) / sum(n) AS mean_product")
    for side in "ab":
        aggs += [
            f"sum(scatter_{side} + n * pow(mean_{side} - pooled_{side}, 2)) AS scatter_{side}",
            f"sum(scatter_{side} + n * pow(mean_{side}, 2)) / sum(n) AS mean_square_{side}",
            f"min(min_{side}) < max(max_{side}) AS varies_{side}",
            f"sum(nearer_{side}) AS nearer_{side}",
        ]
    correlation = F.expr(
        """if(varies_a AND varies_b AND scatter_a > 0 AND scatter_b > 0,
              greatest(-1D, least(1D, cross_scatter / sqrt(scatter_a) / sqrt(scatter_b))), NULL)"""
    )
    merged = (
        partials.withColumns(pooled).groupBy("id_a", "id_b").agg(*map(F.expr, aggs))
    )
    return merged.withColumn("correlation", correlation).drop(
        "cross_scatter", "scatter_a", "scatter_b", "varies_a", "varies_b"
    )
