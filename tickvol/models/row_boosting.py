"""Distributed histogram-based gradient boosting for arbitrary features, splits and metrics.

Each pass over the ``row_blocks`` is shared by all trials and splits: it samples each fit's rows and aggregates the
histograms for the next level of its tree. Blocks store their rows' running predictions, so the cost of a pass does
not grow with the number of boosting rounds.

Built-in metrics are aggregated in the pass after each tree is completed. A custom metric is a Spark aggregate over the
test predictions after each round. Early stopping cannot trigger until patience is exhausted, so custom metric
evaluation is deferred until then, and a single aggregation scores all pending rounds of all fits.

MLlib's trees are unsuitable: they do not support leaf limits, regularization, early stopping patience or missing
values, and they fit one model at a time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.models import growth, sampling
from tickvol.models.binning import compute_bins
from tickvol.models.coded_trees import EncodedTree, leaf_numbers
from tickvol.models.hooks import METRICS, Metric, is_built_in, resolve_metric
from tickvol.models.params import BoostedFit, BoostingParams, KeepPolicy
from tickvol.models.row_batches import (
    TreeLevel,
    FitProgress,
    PassRequest,
    BoostingRounds,
    fixed_point_unit,
)
from tickvol.models.row_blocks import PassResult, RowBlocks
from tickvol.models.trees import Tree, TreeModel
from tickvol.operators.membership import Splits
from tickvol.sources.schemas import BUCKET

# Each task reads one block, one batch at a time. The batch row limit keeps the arrays in the CPU cache.
BLOCK_BYTES = 256 << 20
BATCH_BYTES = 16 << 20
BATCH_ROWS = 1 << 16

# DART: probability of skipping dropout in a round, per-tree drop rate, and cap on the expected number of dropped trees.
DART_SKIP, DART_DROP, DART_MAX_DROP = 0.5, 0.1, 50

# Passes between updates of the stored predictions. Until then, newly completed trees are sent with every pass.
_PASSES_PER_UPDATE = 16
# A DART round rescales dozens of trees, so update early once the passes exceed this many tree traversals.
_WALKS_PER_UPDATE = 1500
# In smaller blocks, per-bin histogram overhead outweighs the cost of processing the rows.
_MIN_ROWS_PER_BLOCK = 20_000


class RowBooster:
    """Bins the training data of each split, then fits multiple parameter sets concurrently.

    Rows must contain the ``features``, a finite ``target``, a positive ``weight``, and the sampling ``keys``. Each
    node learns a default direction for missing values. ``metric`` is a built-in metric name or a custom function;
    lower is better. A split with no test rows is evaluated on its training rows.
    """

    def __init__(
        self,
        splits: Splits,
        features: Sequence[str],
        seed: int,
        metric: str | Metric = "rmspe",
        categorical: Sequence[str] = (),
        keys: Sequence[str] = tuple(BUCKET),
        block_bytes: int = BLOCK_BYTES,
    ):
        self.seed = seed
        self.categorical = tuple(categorical)
        self.keys = keys
        self.block_bytes = block_bytes
        metric_cols = F.col("target"), F.col("prediction"), F.col("weight")
        score = resolve_metric(metric)(*metric_cols).cast("double").alias("score")
        self.measures = [score, *metrics.measures(["rmse", "rmspe"], *metric_cols)]
        self.summed_errors = (
            list(dict.fromkeys([metric, "rmse", "rmspe"]))
            if is_built_in(metric, METRICS)
            else []
        )

        stats_df = (
            splits.by_side()
            .groupBy("split_no", "is_test")
            .agg(
                *map(F.expr, ["count(*) AS n_rows", "double(sum(weight)) AS weight"]),
                *map(
                    F.expr,
                    ["double(min(target)) AS least", "double(max(target)) AS most"],
                ),
                metrics.weighted_mean("target", "weight").alias("mean"),
                metrics.weighted_variance("target", "weight").alias("variance"),
            )
        )
        self.sides = {(row.split_no, row.is_test): row for row in stats_df.collect()}
        if missing_train := [
            split_no
            for split_no in range(splits.n_splits)
            if (split_no, False) not in self.sides
        ]:
            raise ValueError(f"split {missing_train[0]} has no training rows")
        self.splits = splits.testing_on_training(
            set(range(splits.n_splits)) - {n for n, test in self.sides if test}
        )
        self.bins = compute_bins(splits, features, categorical)
        self.n_rows = splits.members().count()

    def fit(
        self, trials: Sequence[BoostingParams], keep: KeepPolicy = "best"
    ) -> list[list[BoostedFit]]:
        """Fit every trial on every split. Results are indexed as ``result[trial_no][split_no]``."""
        fits = [
            [
                _FitState(self, params, split_no)
                for split_no in range(self.splits.n_splits)
            ]
            for params in trials
        ]
        fits_by_no = dict(enumerate(itertools.chain(*fits)))
        with RowBlocks(
            self.splits, self.bins, self.keys, *self._layout(len(fits_by_no))
        ) as blocks:
            self._run(fits_by_no, blocks)
        return [[fit.result(keep) for fit in trial_fits] for trial_fits in fits]

    def _run(self, active: Mapping[int, _FitState], blocks: RowBlocks) -> None:
        while True:
            n_traversals = 0
            for _ in range(_PASSES_PER_UPDATE):
                if not (
                    requests := {
                        fit_no: fit.request()
                        for fit_no, fit in active.items()
                        if fit.can_grow
                    }
                ):
                    self._score(active, blocks)
                    break
                for fit_no, pass_result in blocks.sums(requests).items():
                    active[fit_no].take_answer(pass_result)
                    n_traversals += len(active[fit_no].progress.grown)
                if n_traversals > _WALKS_PER_UPDATE:
                    break
            if not (
                active := {
                    fit_no: fit
                    for fit_no, fit in active.items()
                    if fit.can_grow or fit.unscored
                }
            ):
                return
            blocks.update({fit_no: fit.hand_over() for fit_no, fit in active.items()})

    def _score(self, active: Mapping[int, _FitState], blocks: RowBlocks) -> None:
        if not (
            unscored := {
                fit_no: fit.unscored_rounds()
                for fit_no, fit in active.items()
                if fit.unscored
            }
        ):
            return
        predictions_df = blocks.predictions(unscored)
        for row in sorted(
            predictions_df.groupBy("fit_no", "round_no").agg(*self.measures).collect()
        ):
            active[row.fit_no].take_errors(row.score, row.rmse, row.rmspe)

    def _layout(self, n_fits: int) -> tuple[int, int]:
        """Return the block count and rows per batch. A count above the core count is rounded up to a multiple of it."""
        row_bytes = 2 * len(self.bins) + 8 * (5 + n_fits)
        n_cores = self.splits.rows.sparkSession.sparkContext.defaultParallelism
        min_blocks_for_memory = math.ceil(self.n_rows * row_bytes / self.block_bytes)
        n_blocks = max(
            min_blocks_for_memory, min(n_cores, self.n_rows // _MIN_ROWS_PER_BLOCK)
        )
        if n_blocks > n_cores:
            n_blocks += -n_blocks % n_cores
        return n_blocks, min(BATCH_ROWS, math.ceil(BATCH_BYTES / row_bytes))


def fit_on_rows(
    rows: DataFrame,
    is_test: Column,
    features: Sequence[str],
    params: BoostingParams,
    seed: int,
    keep: KeepPolicy = "best",
    **settings,
) -> BoostedFit:
    """Fit a single model, holding out the ``is_test`` rows for early stopping.

    ``settings`` are forwarded to ``RowBooster``.
    """
    [[fit]] = RowBooster(Splits.holdout(rows, is_test), features, seed, **settings).fit(
        [params], keep
    )
    if keep != "refit":
        return fit
    refit_params = replace(params, n_estimators=fit.best_round, patience=fit.best_round)
    refit = fit_on_rows(
        rows, F.lit(False), features, refit_params, seed, keep="all", **settings
    )
    return replace(fit, start=refit.start, model=refit.model)


class _BoostingRound(NamedTuple):
    """The prediction updates from one boosting round and the resulting ensemble."""

    changes: list[EncodedTree]
    trees: list[EncodedTree]


class _FitState:
    """Training state of a single fit, including its trees and learning curves."""

    def __init__(self, booster: RowBooster, params: BoostingParams, split_no: int):
        self.booster = booster
        self.params = params
        self.split_no = split_no
        self.rng = np.random.default_rng([booster.seed, split_no])
        self.train = booster.sides[split_no, False]
        n_test = booster.sides.get((split_no, True), self.train).n_rows
        self.curves = BoostedFit(
            self.train.n_rows, n_test, self.train.mean, [], [], [], None, []
        )
        self.reach = max(
            self.train.most - self.train.mean, self.train.mean - self.train.least
        )
        self.starting_error = growth.starting_error(
            self.train.weight, self.train.mean, self.train.variance
        )
        self.originals: list[Tree] = []
        self.trees: list[EncodedTree] = []
        self.best_trees: list[EncodedTree] = []
        self.unscored: list[_BoostingRound] = []
        self.progress = FitProgress(split_no, [], [])
        self.is_exhausted = False
        self._begin_round()

    @property
    def can_grow(self) -> bool:
        """Whether the fit needs another pass before scoring, to grow a tree or compute a new tree's training error."""
        return self._has_new_tree or self._needs_another_round

    def request(self) -> PassRequest:
        should_grow = self._needs_another_round
        has_new_tree = self._has_new_tree
        metric_names = self.booster.summed_errors if has_new_tree else []
        return PassRequest(
            split_no=self.split_no,
            start=self.train.mean,
            recent=self.progress.grown,
            untested=(
                [*self.progress.scored, *self.unscored[0].changes]
                if metric_names
                else []
            ),
            hidden=(
                [self.trees[tree_no] for tree_no in self.hidden] if should_grow else []
            ),
            draw=self.draw,
            reach=self.reach,
            units=self.grower.units,
            error_unit=self._error_unit if has_new_tree else None,
            measures=metric_names,
            wants_sizes=should_grow and self._needs_sizes,
            level=self._level() if should_grow and not self._needs_sizes else None,
        )

    def take_answer(self, pass_result: PassResult) -> None:
        if self._has_new_tree:
            self.curves.train_rmse.append(
                math.sqrt(
                    pass_result.squared_error * self._error_unit / self.train.weight
                )
            )
        if errors := pass_result.test_errors:
            self.take_errors(
                errors[self.booster.summed_errors[0]], errors["rmse"], errors["rmspe"]
            )
        if pass_result.least_large is not None:
            self.draw = self.draw._replace(least_large=pass_result.least_large)
        if pass_result.choices:
            self.grower.adopt(pass_result.choices)
            if not self.grower.wanted:
                self._end_round()

    def unscored_rounds(self) -> BoostingRounds:
        updates = [boosting_round.changes for boosting_round in self.unscored]
        return BoostingRounds(
            self.split_no, self.train.mean, len(self.curves.scores) + 1, updates
        )

    def take_errors(
        self, score: float | None, rmse: float | None, rmspe: float | None
    ) -> None:
        """Record the test metrics of the oldest unscored round. A null or NaN score is treated as infinity."""
        self.curves.scores.append(
            math.inf if score is None or math.isnan(score) else score
        )
        self.curves.test_rmse.append(rmse)
        self.curves.test_rmspe.append(rmspe)
        boosting_round = self.unscored.pop(0)
        self.progress.scored.extend(boosting_round.changes)
        if self.curves.best_round == len(boosting_round.trees):
            self.best_trees = boosting_round.trees

    def hand_over(self) -> FitProgress:
        progress, self.progress = self.progress, FitProgress(self.split_no, [], [])
        return progress

    def result(self, keep: KeepPolicy) -> BoostedFit:
        encoded_trees = {"all": self.trees, "none": []}.get(keep, self.best_trees)
        decoded_trees = [
            tree.decoded(original)
            for tree, original in zip(encoded_trees, self.originals)
        ]
        model = TreeModel.boosted(
            list(self.booster.bins),
            self.train.mean,
            decoded_trees,
            self.booster.categorical,
        )
        return replace(self.curves, model=model)

    @property
    def _has_new_tree(self) -> bool:
        return len(self.curves.train_rmse) < len(self.trees)

    @property
    def _needs_another_round(self) -> bool:
        last_round = min(
            self.params.n_estimators,
            max(len(self.best_trees), 1) + self.params.patience,
        )
        return len(self.trees) < last_round and not self.is_exhausted

    @property
    def _needs_sizes(self) -> bool:
        return self.params.boosting == "goss" and self.draw.least_large == math.inf

    @property
    def _error_unit(self) -> float:
        return float(fixed_point_unit(self.train.weight * self.reach**2))

    def _level(self) -> TreeLevel:
        grower, nodes = self.grower, self.grower.undecided
        slot_by_node = {node_no: slot for slot, node_no in enumerate(nodes)}
        outputs = [
            slot_by_node.get(node_no, len(nodes))
            for node_no in leaf_numbers(grower.tree)
        ]
        slot_tree = EncodedTree.of(grower.tree, self.booster.bins)._replace(
            outputs=outputs
        )
        return TreeLevel(
            nodes, slot_tree, list(grower.values), grower.n_bins, self.starting_error
        )

    def _begin_round(self) -> None:
        params = self.params
        train = self.train
        bins = self.booster.bins
        self.hidden = (
            _sample_dropped_trees(len(self.trees), self.rng)
            if params.boosting == "dart"
            else []
        )
        self.draw = sampling.RoundSample(params, self.booster.seed, len(self.trees) + 1)
        sampled_features = growth.sample_features(list(bins), params, self.rng)
        sum_bounds = growth.histogram_terms(
            self.reach, 1 / self.draw.least_chance, train.weight, train.n_rows, params
        )
        bin_values = {
            name: bins[name].of_split[self.split_no] for name in sampled_features
        }
        self.grower = growth.TreeGrower(
            bin_values, params, self.starting_error, fixed_point_unit(sum_bounds)
        )

    def _end_round(self) -> None:
        is_deterministic = self.params.is_plain and len(self.grower.values) == len(
            self.booster.bins
        )
        if self.trees and len(self.grower.tree) == 1 and is_deterministic:
            self.is_exhausted = True
            return
        # DART normalization: the new tree and the k dropped trees fit the same residual, so weight them 1 : k.
        tree_weight = 1 / (len(self.hidden) + 1)
        tree = EncodedTree.of(self.grower.tree, self.booster.bins).scaled(
            self.params.learning_rate * tree_weight
        )
        updates = [
            tree,
            *(self.trees[tree_no].scaled(-tree_weight) for tree_no in self.hidden),
        ]
        self.originals.append(self.grower.tree)
        self.trees = [*self.trees, tree]
        for tree_no in self.hidden:
            self.trees[tree_no] = self.trees[tree_no].scaled(1 - tree_weight)

        self.unscored.append(_BoostingRound(updates, self.trees))
        self.progress.grown.extend(updates)
        self.reach += max(map(abs, tree.outputs))
        self._begin_round()


def _sample_dropped_trees(n_trees: int, rng: np.random.Generator) -> list[int]:
    if rng.random() < DART_SKIP:
        return []
    return np.flatnonzero(
        rng.random(n_trees) < min(DART_DROP, DART_MAX_DROP / max(n_trees, 1))
    ).tolist()
