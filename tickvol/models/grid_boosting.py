"""Gradient boosting for small feature sets, using a fixed number of passes over the data.

Histogram boosting depends only on binned feature values. Two features with 255 bins each, plus a missing-value bin,
have at most 65,536 combinations regardless of row count. Spark computes exact bin edges and aggregates all rows into
that grid once for all splits. The (trial, split) fits then run in parallel tasks on their grids, so even fifty fits
of up to 2,000 rounds need no additional pass over the data.

Aggregation discards individual rows. Options that need them, such as bagging, require ``row_boosting``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tickvol.functions.numeric import stable_sum
from tickvol.models import cells
from tickvol.models.binning import Bins, feature_column, compute_bins
from tickvol.models.hooks import Metric, is_built_in
from tickvol.models.params import N_BINS, BoostedFit, BoostingParams, KeepPolicy
from tickvol.models.trees import TreeModel
from tickvol.operators.membership import Splits
from tickvol.operators.slicing import array_literal, with_count_below
from tickvol.workspace import materialize, ship_library

# Maximum grid size per task, checked from the configuration before any data is read.
MAX_CELLS = 1 << 18

_FIT_SCHEMA = """trial_no int, split_no int, n_train bigint, n_test bigint, start double,
    train_rmse array<double>, test_rmse array<double>, test_rmspe array<double>, scores array<double>,
    nodes array<struct<
        tree_no: int, node_no: int, feature: string, threshold: double, leaf_value: double, default_left: boolean>>"""


def validate_grid(
    n_features: int, metric: str | Metric, categorical: Sequence[str] = ()
) -> None:
    """Raise ValueError if grid boosting does not support the features or the metric."""
    if (N_BINS + 1) ** n_features > MAX_CELLS or categorical:
        raise ValueError(
            f"these features may give more than {MAX_CELLS} cells; choose the learner rows"
        )
    if not is_built_in(metric, ("rmspe", "rmse")):
        raise ValueError("cells tell only RMSPE and RMSE; choose the learner rows")


class GridBooster:
    """Aggregates the splits' rows into a grid once, then fits any number of parameter sets on it.

    Rows must have the ``features``, a positive ``target`` and a ``weight``. Produces the same trees as ``RowBooster``.
    """

    def __init__(
        self, splits: Splits, features: Sequence[str], seed: int, metric: str = "rmspe"
    ):
        validate_grid(len(features), metric)
        self.n_splits = splits.n_splits
        self.seed = seed
        self.metric = metric
        self.bins = compute_bins(splits, features)
        self.grid = materialize(
            _aggregate_cells(_bin_splits(splits, self.bins), features), "grid"
        )

    def fit(
        self, trials: Sequence[BoostingParams], keep: KeepPolicy = "best"
    ) -> list[list[BoostedFit]]:
        """Fit every trial on every split. Results are indexed as ``result[trial_no][split_no]``."""
        if not all(params.is_plain for params in trials):
            raise ValueError(
                "a grid serves neither bagging, goss nor dart; choose the learner rows"
            )
        bins = self.bins
        seed = self.seed
        n_splits = self.n_splits
        metric = self.metric
        # Replicate each split's grid to just enough tasks to keep all cores busy, and shard the trials across them.
        n_shards = min(
            len(trials),
            math.ceil(
                2 * self.grid.sparkSession.sparkContext.defaultParallelism / n_splits
            ),
        )

        def fit_shard(key: tuple, grid: pd.DataFrame) -> pd.DataFrame:
            shard_no, split_no = divmod(int(key[0]), n_splits)
            is_test = grid["is_test"].to_numpy()
            values = {name: spec.of_split[split_no] for name, spec in bins.items()}
            train = cells.GridCells(grid[~is_test], values)
            test = cells.GridCells(grid[is_test], values) if is_test.any() else train
            rows = []
            for trial_no in range(shard_no, len(trials), n_shards):
                rng = np.random.default_rng([seed, split_no])
                fit = cells.boost(
                    train, test, trials[trial_no], rng, keep == "all", metric
                )
                if keep == "refit":
                    fit = cells.refit(
                        fit, cells.GridCells(grid, values), trials[trial_no], rng
                    )
                nodes = [] if keep == "none" else fit.model.nodes()
                curves = (fit.train_rmse, fit.test_rmse, fit.test_rmspe, fit.scores)
                rows.append(
                    (
                        trial_no,
                        split_no,
                        fit.n_train,
                        fit.n_test,
                        fit.start,
                        *curves,
                        nodes,
                    )
                )
            return pd.DataFrame(rows)

        ship_library(self.grid.sparkSession)
        results_df = (
            self.grid.withColumn(
                "lane", F.expr(f"explode(sequence(0, {n_shards - 1}))")
            )
            .withColumn("task_no", F.expr(f"lane * {n_splits} + split_no"))
            .repartitionById(n_shards * n_splits, "task_no")
            .groupBy("task_no")
            .applyInPandas(fit_shard, _FIT_SCHEMA)
        )
        fits = {
            (trial_no, split_no): BoostedFit(
                *fit_stats, TreeModel.from_nodes(list(bins), nodes), scores
            )
            for trial_no, split_no, *fit_stats, scores, nodes in results_df.collect()
        }
        return [
            [fits[trial_no, split_no] for split_no in range(n_splits)]
            for trial_no in range(len(trials))
        ]


def fit_on_grid(
    rows: DataFrame,
    is_test: Column,
    features: Sequence[str],
    params: BoostingParams,
    seed: int,
    keep: KeepPolicy = "best",
    metric: str = "rmspe",
) -> BoostedFit:
    """Fit a single model, holding out the ``is_test`` rows for early stopping."""
    return GridBooster(Splits.holdout(rows, is_test), features, seed, metric).fit(
        [params], keep
    )[0][0]


def _bin_splits(splits: Splits, bins: Mapping[str, Bins]) -> DataFrame:
    """Return each split's train and test rows with features replaced by its bin indices. Trees are unaffected."""
    df = splits.rows
    for name, spec in bins.items():
        value = feature_column(name, is_categorical=False)
        indexed_df = with_count_below(df, "_below", value, spec.values[1:-1].tolist())
        df = indexed_df.withColumn(
            name, F.when(value.isNull(), 0).otherwise(F.col("_below") + 1)
        )
    lookups = {
        name: array_literal(spec.bin_of_code().tolist(), ArrayType(IntegerType()))
        for name, spec in bins.items()
    }
    bin_columns = {
        name: F.get(F.get(lookup, "split_no"), name) for name, lookup in lookups.items()
    }
    return replace(splits, rows=df).by_side().withColumns(bin_columns)


def _aggregate_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate each cell's total weight, target mean and scatter (sum of squared deviations).

    The ``relative_*`` columns divide the weights by target**2, turning squared errors into squared relative errors.
    """
    sum_exprs = {
        "sum": "weight * target",
        "squares": "weight * target * target",
        "relative_weight": "weight / (target * target)",
        "relative_sum": "weight / target",
    }
    keys = ["split_no", "is_test", *features]
    totals_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS buckets"),
        F.expr("double(sum(weight)) AS weight"),
        F.expr("min(target) < max(target) AS varies"),
        *(stable_sum(F.expr(term)).alias(name) for name, term in sum_exprs.items()),
    )
    return totals_df.selectExpr(
        *keys,
        "buckets",
        "weight",
        "sum / weight AS mean",
        "if(varies, greatest(squares - sum * sum / weight, 0), 0) AS scatter",
        "relative_weight",
        "relative_sum / relative_weight AS relative_mean",
        "if(varies, greatest(weight - relative_sum * relative_sum / relative_weight, 0), 0) AS relative_scatter",
    )
