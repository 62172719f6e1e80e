"""Histogram-based split finding, independent of where the histograms are aggregated."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tickvol.models.params import DEEPEST_TREE, BoostingParams
from tickvol.models.trees import EncodedColumn, Columns, Node, Tree

# Relative tolerance for tied gains. Ties prefer the earlier feature, then the lower threshold, then missing going left.
GAIN_TIE_TOLERANCE = 1e-9
# Minimum split gain as a fraction of the initial error; anything less is rounding noise.
GAIN_FLOOR = 1e-12


class _Split(NamedTuple):
    gain: float
    node: Node
    leaf_values: tuple[float, float]
    right_is_lighter: bool


class BestSplits(NamedTuple):
    """The best split per node, or None if no split qualifies. ``root`` is node 1 as a leaf, if it was evaluated."""

    root: Node
    splits: dict[int, _Split | None]


class TreeGrower:
    """Grows one tree leaf-wise, always splitting the leaf with the highest gain.

    Histograms are requested a level at a time until ``wanted`` is empty. Only the lower-weight sibling is requested;
    the other is derived by histogram subtraction from the parent. For remote histograms, call ``choose`` on a grower
    on that machine and pass the result to this grower's ``adopt``.

    ``values`` holds each feature's bin values: missing in bin 0, followed by upper edges or categories.
    ``units`` is the scale factor from histogram entries to actual values, for each of the ``histogram_terms``.
    """

    def __init__(
        self,
        values: Mapping[str, np.ndarray],
        params: BoostingParams,
        initial_error: float,
        units: np.ndarray | float = 1.0,
    ):
        self.values = values
        self.params = params
        self.units = units
        self.n_bins = max(map(len, values.values()))
        self.tree: Tree = {1: Node()}
        self.wanted = [1]
        self._categorical = [
            i
            for i, bin_values in enumerate(values.values())
            if bin_values.dtype == object
        ]
        self._least_gain = max(params.min_split_gain, GAIN_FLOOR * initial_error)
        min_counts = [
            minimum
            for minimum in (params.min_data_in_leaf, params.min_child_samples)
            if minimum > 1
        ]
        self._minimums = np.reshape(
            [params.min_child_weight, *min_counts], (-1, 1, 1, 1)
        )
        self._splits: dict[int, _Split | None] = {}
        self._histograms: dict[int, np.ndarray] = {}
        self._root = Node()

    @property
    def undecided(self) -> list[int]:
        """The nodes awaiting split evaluation: those in ``wanted`` and their siblings."""
        return [
            node_no
            for requested in self.wanted
            for node_no in (requested, requested ^ 1)
            if node_no
        ]

    def take(self, histograms: Sequence[np.ndarray]) -> None:
        """Evaluate the ``node_histograms`` of the ``wanted`` nodes and grow the tree as far as known splits allow."""
        for node_no, histogram in zip(self.wanted, histograms, strict=True):
            self._decide(node_no, histogram)
            if node_no > 1:
                self._decide(node_no ^ 1, self._histograms[node_no // 2] - histogram)
        self._grow()

    def choose(
        self, nodes: Sequence[int], histograms: Sequence[np.ndarray]
    ) -> BestSplits:
        """Find the best splits for the ``undecided`` nodes of another grower with the same settings.

        With a single feature, every histogram can be derived from the root's, so the whole tree is built in one call.
        """
        for node_no, histogram in zip(nodes, histograms, strict=True):
            self._decide(node_no, histogram)
        if 1 in nodes and len(self.values) == 1:
            root = histograms[0][:, 0]
            bins = [EncodedColumn(np.arange(self.n_bins), np.arange(self.n_bins))]
            self._grow()
            while self.wanted and max(self.wanted).bit_length() <= DEEPEST_TREE:
                self.take(
                    node_histograms(
                        self.tree, self.wanted, self.values, bins, root, self.n_bins
                    )
                )
        return BestSplits(self._root, self._splits)

    def adopt(self, best_splits: BestSplits) -> None:
        """Merge in the splits for the ``undecided`` nodes and grow the tree as far as known splits allow."""
        self._splits |= best_splits.splits
        if 1 in best_splits.splits:
            self._root = best_splits.root
        self._grow()

    def _decide(self, node_no: int, histogram: np.ndarray) -> None:
        self._splits[node_no], self._histograms[node_no] = (
            self._best_split(histogram),
            histogram,
        )
        if node_no == 1:
            self._root = Node(
                leaf_value=float(
                    self._leaf_value(histogram[:, 0].sum(axis=1) * self.units)
                )
            )

    def _grow(self) -> None:
        self.tree, self.wanted, candidates, new_leaves, smaller_child = (
            {1: self._root},
            [],
            {},
            [1],
            1,
        )
        while (len(self.tree) + 1) // 2 < self.params.num_leaves:
            if new_leaves and smaller_child not in self._splits:
                self.wanted.append(smaller_child)
            candidates |= {
                node_no: self._splits[node_no]
                for node_no in new_leaves
                if self._splits.get(node_no)
            }
            if not candidates:
                break
            node_no = max(candidates, key=lambda leaf: candidates[leaf].gain)
            if node_no.bit_length() > DEEPEST_TREE:
                raise ValueError(
                    f"a tree would grow deeper than {DEEPEST_TREE} levels; lower max_depth"
                )
            split, children = candidates.pop(node_no), [2 * node_no, 2 * node_no + 1]
            self.tree[node_no] = split.node
            self.tree.update(
                zip(children, (Node(leaf_value=value) for value in split.leaf_values))
            )
            new_leaves = (
                children if node_no.bit_length() < self.params.max_depth else []
            )
            smaller_child = children[split.right_is_lighter]

    def _best_split(self, histogram: np.ndarray) -> _Split | None:
        """Evaluate every split point of every feature, trying missing values on both sides.

        Categories are sorted by mean residual first, since the optimal binary partition is a split point in that
        order (Fisher, "On grouping for maximum homogeneity", 1958).
        """
        bin_orders = {
            feature: _sort_bins_by_mean_residual(histogram[:, feature])
            for feature in self._categorical
        }
        cumulative = histogram.cumsum(axis=2)
        for feature, order in bin_orders.items():
            cumulative[:, feature] = histogram[:, feature, order].cumsum(axis=1)
        missing = histogram[..., :1]
        left_sums = np.stack(
            [cumulative, cumulative - missing] if missing[1].any() else [cumulative],
            axis=1,
        )
        units = np.reshape(self.units, (-1, 1, 1, 1))
        left = left_sums * units
        right = (cumulative[:, None, :, -1:] - left_sums) * units

        min_child_totals = np.minimum(left[1:], right[1:])
        is_valid = (min_child_totals[0] > 0) & (min_child_totals >= self._minimums).all(
            axis=0
        )
        # Skip bin 0: the last split point already isolates missing values by sending them right.
        is_valid[..., 0] = False
        gains = np.where(
            is_valid,
            self._merit(left) + self._merit(right) - self._merit(left[:, :1, :, -1:]),
            0,
        )
        if (best_gain := gains.max()) <= self._least_gain:
            return None
        is_best = np.moveaxis(gains >= best_gain * (1 - GAIN_TIE_TOLERANCE), 0, -1)
        feature, edge, missing_right = np.unravel_index(is_best.argmax(), is_best.shape)

        name = list(self.values)[feature]
        totals = [side[:, missing_right, feature, edge] for side in (left, right)]
        if feature not in bin_orders:
            node = Node(
                name, float(self.values[name][edge]), default_left=not missing_right
            )
        else:
            goes_left = np.isin(
                np.arange(self.n_bins), bin_orders[feature][missing_right : edge + 1]
            )
            node = self._category_node(
                name, goes_left, histogram[1, feature] > 0, *totals
            )
        leaf_values = tuple(float(self._leaf_value(side)) for side in totals)
        return _Split(
            float(best_gain), node, leaf_values, bool(totals[1][1] < totals[0][1])
        )

    def _category_node(
        self,
        name: str,
        goes_left: np.ndarray,
        is_present: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Node:
        """Build a categorical split. Unseen categories go to the higher-weight child, or the lower-valued on a tie."""
        default_left = bool(
            (left[1], -self._leaf_value(left)) >= (right[1], -self._leaf_value(right))
        )
        non_default_bins = np.flatnonzero(is_present & (goes_left != default_left))
        return Node(
            name,
            default_left=default_left,
            categories=frozenset(self.values[name][non_default_bins]),
        )

    def _leaf_value(self, totals: np.ndarray) -> float:
        thresholded_sum = math.copysign(
            max(abs(totals[0]) - self.params.reg_alpha, 0), totals[0]
        )
        return (
            thresholded_sum / (totals[1] + self.params.reg_lambda)
            if totals[1] > 0
            else 0.0
        )

    def _merit(self, totals: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized squared error for a leaf with these totals."""
        thresholded_sum = np.maximum(np.abs(totals[0]) - self.params.reg_alpha, 0)
        return thresholded_sum**2 / np.where(
            totals[1] > 0, totals[1] + self.params.reg_lambda, np.inf
        )


def starting_error(weight: float, mean: float, variance: float) -> float:
    """Return the squared error of predicting the mean, with a rounding-error floor for constant targets."""
    return weight * max(variance, GAIN_FLOOR * mean**2)


def sample_features(
    features: Sequence[str], params: BoostingParams, rng: np.random.Generator
) -> list[str]:
    """Sample the features for one tree according to ``colsample_bytree``."""
    count = max(1, math.floor(params.colsample_bytree * len(features) + 0.5))
    return [
        features[i] for i in sorted(rng.choice(len(features), count, replace=False))
    ]


def histogram_terms(
    residual: np.ndarray,
    multiplier: np.ndarray | float,
    weight: np.ndarray,
    buckets: np.ndarray,
    params: BoostingParams,
) -> list[np.ndarray]:
    """Return the terms to sum in histograms: weighted residual, weight, and any counts with a per-leaf minimum."""
    constraints = (
        (weight, params.min_data_in_leaf),
        (buckets, params.min_child_samples),
    )
    effective_weight = weight * multiplier if params.samples_rows else weight
    return [
        effective_weight * residual,
        effective_weight,
        *(term for term, minimum in constraints if minimum > 1),
    ]


def node_histograms(
    tree: Tree,
    nodes: Sequence[int],
    columns: Columns,
    bins: Sequence[EncodedColumn],
    terms: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum ``terms`` into an array indexed by node, term, feature and bin. Zero-weight rows are skipped."""
    rows_by_node = {1: np.flatnonzero(terms[1] > 0)}

    def get_row_indices(node_no: int) -> np.ndarray:
        if node_no not in rows_by_node:
            rows = get_row_indices(node_no // 2)
            parent = tree[node_no // 2]
            rows_by_node[node_no] = rows.compress(
                parent.sends_right(columns[parent.feature][rows]) == bool(node_no & 1)
            )
        return rows_by_node[node_no]

    histograms = np.zeros((len(nodes), len(terms), len(bins), n_bins), terms.dtype)
    for histogram, rows in zip(histograms, map(get_row_indices, nodes)):
        node_terms = terms.take(rows, axis=1)
        for feature, encoded in enumerate(bins):
            bin_indices = encoded.values.take(encoded.codes.take(rows))
            for totals, term in zip(histogram[:, feature], node_terms):
                np.add.at(totals, bin_indices, term)
    return histograms


def _sort_bins_by_mean_residual(histogram: np.ndarray) -> np.ndarray:
    """Return a feature's bin indices sorted by mean residual, with the missing-value bin first and empty bins last."""
    means = np.divide(
        histogram[0],
        histogram[1],
        out=np.full(histogram.shape[1], np.inf),
        where=histogram[1] > 0,
    )
    means[0] = -np.inf
    return np.argsort(means, kind="stable")
