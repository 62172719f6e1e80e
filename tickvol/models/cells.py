"""Executor-side grid boosting: grow trees on pre-aggregated cells.

All rows in a cell have the same bins, so every tree predicts the same value for them. A cell's weighted mean and
scatter (sum of squared deviations) therefore yield the same splits, leaf values and errors as its rows would.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pandas as pd

from tickvol.models.growth import (
    TreeGrower,
    node_histograms,
    sample_features,
    starting_error,
    histogram_terms,
)
from tickvol.models.params import BoostedFit, BoostingParams
from tickvol.models.trees import EncodedColumn, Tree, TreeModel, rescale, walk


class GridCells:
    """A split's train or test cells, aggregated by ``GridBooster``. ``values`` holds each feature's bin values."""

    def __init__(self, pdf: pd.DataFrame, values: Mapping[str, np.ndarray]):
        pdf = pdf.sort_values([*values, "is_test"])
        self.values = values
        self.bins = {
            name: EncodedColumn(pdf[name].to_numpy(int), np.arange(len(edges)))
            for name, edges in values.items()
        }
        self.columns = {
            name: values[name][bins.codes] for name, bins in self.bins.items()
        }
        (
            self.buckets,
            self.weight,
            self.mean,
            self.relative_weight,
            self.relative_mean,
        ) = (
            pdf[name].to_numpy(float)
            for name in (
                "buckets",
                "weight",
                "mean",
                "relative_weight",
                "relative_mean",
            )
        )
        self.scatter = pdf["scatter"].sum()
        self.relative_scatter = pdf["relative_scatter"].sum()
        self.n_buckets, self.total_weight = int(self.buckets.sum()), self.weight.sum()

    def rmse(self, prediction: np.ndarray) -> float:
        return math.sqrt(
            (self.scatter + (self.weight * (prediction - self.mean) ** 2).sum())
            / self.total_weight
        )

    def rmspe(self, prediction: np.ndarray) -> float:
        cell_mean_sse = (
            self.relative_weight * (prediction - self.relative_mean) ** 2
        ).sum()
        return math.sqrt((self.relative_scatter + cell_mean_sse) / self.total_weight)

    def grow(
        self,
        features: list[str],
        terms: np.ndarray,
        params: BoostingParams,
        initial_error: float,
    ) -> Tree:
        grower = TreeGrower(
            {name: self.values[name] for name in features}, params, initial_error
        )
        bins = [self.bins[name] for name in features]
        while grower.wanted:
            grower.take(
                node_histograms(
                    grower.tree, grower.wanted, self.columns, bins, terms, grower.n_bins
                )
            )
        return grower.tree


def boost(
    train: GridCells,
    test: GridCells,
    params: BoostingParams,
    rng: np.random.Generator,
    keep_all: bool,
    metric: str,
) -> BoostedFit:
    """Boost with early stopping on the test error. Keep trees up to the best round, or all trees if ``keep_all``."""
    features = tuple(train.columns)
    base_score = float((train.weight * train.mean).sum() / train.total_weight)
    train_pred = np.full(len(train.mean), base_score)
    test_pred = np.full(len(test.mean), base_score)
    initial_error = starting_error(
        train.total_weight, base_score, train.rmse(train_pred) ** 2
    )

    trees = []
    best_round = 0
    train_rmse = []
    test_rmse = []
    test_rmspe = []
    scores = {"rmse": test_rmse, "rmspe": test_rmspe}[metric]
    while len(trees) < min(params.n_estimators, best_round + params.patience):
        sampled_features = sample_features(features, params, rng)
        terms = np.stack(
            histogram_terms(
                train.mean - train_pred, 1.0, train.weight, train.buckets, params
            )
        )
        tree = train.grow(sampled_features, terms, params, initial_error)
        if trees and len(tree) == 1 and len(sampled_features) == len(features):
            break

        trees.append(rescale(tree, params.learning_rate))
        train_pred = train_pred + walk(trees[-1], train.columns)
        test_pred = test_pred + walk(trees[-1], test.columns)
        train_rmse.append(train.rmse(train_pred))
        test_rmse.append(test.rmse(test_pred))
        test_rmspe.append(test.rmspe(test_pred))
        if not best_round or scores[-1] < scores[best_round - 1]:
            best_round = len(trees)

    model = TreeModel.boosted(
        features, base_score, trees if keep_all else trees[:best_round]
    )
    return BoostedFit(
        train.n_buckets,
        test.n_buckets,
        base_score,
        train_rmse,
        test_rmse,
        test_rmspe,
        model,
        scores,
    )


def refit(
    fit: BoostedFit,
    all_cells: GridCells,
    params: BoostingParams,
    rng: np.random.Generator,
) -> BoostedFit:
    """Retrain on the combined train and test data for the best number of rounds, keeping the learning curves."""
    refit_params = replace(params, n_estimators=fit.best_round, patience=fit.best_round)
    full_fit = boost(
        all_cells, all_cells, refit_params, rng, keep_all=True, metric="rmse"
    )
    return replace(fit, start=full_fit.start, model=full_fit.model)
