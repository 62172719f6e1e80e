"""Per-batch computations for a boosting pass.

All sums use fixed-point arithmetic with a unit chosen before the pass. Integer addition is order-independent, so
the trees are bit-for-bit identical regardless of row order, partitioning or recomputation after a failure.
"""

from __future__ import annotations

import itertools
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from tickvol.models import growth, sampling
from tickvol.models.coded_trees import EncodedTree, add_encoded_tree_predictions
from tickvol.models.error_sums import compute_error_sums

_EMPTY_ARRAY = np.zeros(0)
# Filter out rows that no histogram needs once they exceed this fraction. Below it, summing them anyway is cheaper.
_IDLE_SHARE = 0.15
# Predictions are passed to Spark in chunks of this many rows.
PIECE_ROWS = 4096


class TreeLevel(NamedTuple):
    """The ``nodes`` to split in a partially grown tree. ``slots`` maps each row to an index into ``nodes``."""

    nodes: list[int]
    slots: EncodedTree
    features: list[str]
    n_bins: int
    starting_error: float


class PassRequest(NamedTuple):
    """The statistics that a pass should compute for one fit.

    Attributes:
        recent, untested: trees not yet applied to the cached training and test predictions, respectively.
        hidden: earlier trees that are dropped when fitting the next one.
        reach: upper bound on the absolute residual.
        units: fixed-point unit of each histogram term.
        error_unit: fixed-point unit of the sum of squared training errors, or None to skip that sum.
        measures: names of the test metrics to compute.
        wants_sizes: whether to compute a histogram of residual magnitudes.
        level: the nodes to find the best splits for, if any.
    """

    split_no: int
    start: float
    recent: list[EncodedTree]
    untested: list[EncodedTree]
    hidden: list[EncodedTree]
    draw: sampling.RoundSample
    reach: float
    units: np.ndarray
    error_unit: float | None
    measures: Sequence[str]
    wants_sizes: bool
    level: TreeLevel | None


class PartialSums(NamedTuple):
    """Partial aggregates for a ``PassRequest``. Fields that were not requested are empty."""

    squared_error: np.int64
    test_errors: np.ndarray
    histograms: np.ndarray

    def plus(self, other: PartialSums) -> PartialSums:
        return PartialSums(*map(np.add, self, other))


class BoostingRounds(NamedTuple):
    """Consecutive boosting rounds of a fit, each represented by the trees it adds to the predictions."""

    split_no: int
    start: float
    first_round_no: int
    changes: list[list[EncodedTree]]


class FitProgress(NamedTuple):
    """The trees that a fit has grown, and those it has scored, since the cached predictions were last updated."""

    split_no: int
    grown: list[EncodedTree]
    scored: list[EncodedTree]


@dataclass(frozen=True)
class EncodedRows:
    """Encoded features, targets, weights and sampling keys for a set of rows."""

    codes: dict[str, np.ndarray]
    target: np.ndarray
    weight: np.ndarray
    key: np.ndarray

    def marked(self, mask: np.ndarray, split_no: int) -> EncodedRows:
        indices = np.flatnonzero(mask & 1 << split_no != 0)
        codes = {name: column.take(indices) for name, column in self.codes.items()}
        return EncodedRows(
            codes,
            self.target.take(indices),
            self.weight.take(indices),
            self.key.take(indices),
        )

    def after(
        self, predictions: np.ndarray | None, trees: Sequence[EncodedTree]
    ) -> np.ndarray:
        return add_encoded_tree_predictions(
            np.zeros(len(self.target)) if predictions is None else predictions,
            trees,
            self.codes,
        )


@dataclass(frozen=True)
class RowBatch:
    """A batch of rows with each fit's cumulative tree predictions for training (``fitted``) and test (``tested``)."""

    rows: EncodedRows
    train_mask: np.ndarray
    test_mask: np.ndarray
    fitted: dict[int, np.ndarray] = field(default_factory=dict)
    tested: dict[int, np.ndarray] = field(default_factory=dict)

    def sums(
        self, requests: Mapping[int, PassRequest], code_to_bin: Mapping[str, np.ndarray]
    ) -> Iterator[tuple[int, PartialSums]]:
        for split_no, split_requests, train, test in self._by_split(requests):
            features = {
                name
                for request in split_requests.values()
                if request.level
                for name in request.level.features
            }
            bins = {
                name: code_to_bin[name][split_no].take(train.codes[name], mode="wrap")
                for name in features
            }
            for fit_no, request in split_requests.items():
                residual = (
                    train.target
                    - request.start
                    - train.after(self.fitted.get(fit_no), request.recent)
                )
                squared_error = np.int64(0)
                test_errors = _EMPTY_ARRAY
                if request.error_unit is not None:
                    squared_error = _to_fixed_point(
                        train.weight * residual**2, request.error_unit
                    ).sum()
                if request.measures:
                    prediction = request.start + test.after(
                        self.tested.get(fit_no), request.untested
                    )
                    test_errors = compute_error_sums(
                        request.measures, test.target, prediction, test.weight
                    )
                yield fit_no, PartialSums(
                    squared_error,
                    test_errors,
                    _histograms(request, train, bins, residual),
                )

    def staged_predictions(
        self, unscored_rounds: Mapping[int, BoostingRounds]
    ) -> Iterator[tuple[int, int, array, array, array]]:
        """Yield chunks of test targets, predictions and weights for each fit and round."""
        for _, split_rounds, _, test in self._by_split(unscored_rounds):
            for fit_no, rounds in split_rounds.items():
                test_predictions = self.tested.get(fit_no)
                for round_no, trees in enumerate(rounds.changes, rounds.first_round_no):
                    test_predictions = test.after(test_predictions, trees)
                    columns = test.target, rounds.start + test_predictions, test.weight
                    for offset in range(0, len(test_predictions), PIECE_ROWS):
                        chunks = (
                            array("d", column[offset : offset + PIECE_ROWS].tobytes())
                            for column in columns
                        )
                        yield fit_no, round_no, *chunks

    def updated(self, active_fits: Mapping[int, FitProgress]) -> RowBatch:
        """Return a copy with predictions updated for the active fits and dropped for all others."""
        train_predictions, test_predictions = {}, {}
        for _, split_fits, train, test in self._by_split(active_fits):
            for fit_no, progress in split_fits.items():
                train_predictions[fit_no] = train.after(
                    self.fitted.get(fit_no), progress.grown
                )
                test_predictions[fit_no] = test.after(
                    self.tested.get(fit_no), progress.scored
                )
        return replace(self, fitted=train_predictions, tested=test_predictions)

    def _by_split(
        self, fits: Mapping[int, PassRequest | BoostingRounds | FitProgress]
    ) -> Iterator[tuple[int, dict, EncodedRows, EncodedRows]]:
        """Group fits by split, yielding the split number, its fits, and their shared training and test rows."""
        sorted_fits = sorted(fits.items(), key=lambda item: item[1].split_no)
        for split_no, split_fits in itertools.groupby(
            sorted_fits, lambda item: item[1].split_no
        ):
            yield split_no, dict(split_fits), *(
                self.rows.marked(mask, split_no)
                for mask in (self.train_mask, self.test_mask)
            )


def fixed_point_unit(bound: np.ndarray | float) -> np.ndarray:
    """Return the smallest power-of-two unit for which a sum of magnitude up to ``bound`` fits in 62 bits."""
    return np.ldexp(1.0, np.frexp(bound)[1] - 62)


def _to_fixed_point(terms: np.ndarray, unit: float) -> np.ndarray:
    scaled = terms / unit
    return np.rint(scaled, out=scaled).astype(np.int64)


def _histograms(
    request: PassRequest,
    train: EncodedRows,
    bins: Mapping[str, np.ndarray],
    residual: np.ndarray,
) -> np.ndarray:
    """Return a weighted histogram of residual magnitudes, or the sampled rows' totals by node, term, feature and bin."""
    residual, level = (
        add_encoded_tree_predictions(residual, request.hidden, train.codes),
        request.level,
    )
    if request.wants_sizes:
        return sampling.residual_magnitude_histogram(
            residual, _to_fixed_point(train.weight, request.units[1]), request.reach
        )
    if not level:
        return _EMPTY_ARRAY

    # Rows outside the requested nodes go to an extra slot, which is dropped from the result.
    n_nodes, weight, indices = len(level.nodes), train.weight, None
    sampling_weight, slots = request.draw.emphasis(
        train.key, residual
    ), level.slots.walk(train.codes)
    is_sampled = weight * sampling_weight > 0
    is_active = is_sampled & (slots < n_nodes)
    if not is_sampled.all() or np.count_nonzero(is_active) < (1 - _IDLE_SHARE) * len(
        weight
    ):
        indices = np.flatnonzero(is_active)
    residual, sampling_weight, weight, slots = (
        _take_rows(column, indices)
        for column in (residual, sampling_weight, weight, slots)
    )

    terms = growth.histogram_terms(
        residual,
        sampling_weight,
        weight,
        np.broadcast_to(1.0, len(weight)),
        request.draw.params,
    )
    # Without sampling, the weight appears as two of the terms. Deduplicate so it is only summed once.
    term_keys = [(id(term), unit) for term, unit in zip(terms, request.units)]
    first_occurrences = [term_keys.index(key) for key in term_keys]
    fixed_point_terms = {
        i: _to_fixed_point(terms[i], request.units[i]) for i in set(first_occurrences)
    }

    totals = np.zeros((len(terms), len(level.features), n_nodes + 1, level.n_bins), int)
    offsets = slots * level.n_bins
    for feature_idx, name in enumerate(level.features):
        flat_indices = _take_rows(bins[name], indices) + offsets
        for term_idx, values in fixed_point_terms.items():
            np.add.at(totals[term_idx, feature_idx].reshape(-1), flat_indices, values)
    return np.ascontiguousarray(
        np.moveaxis(totals[first_occurrences, :, :n_nodes], 2, 0)
    )


def _take_rows(
    column: np.ndarray | float, indices: np.ndarray | None
) -> np.ndarray | float:
    return (
        column
        if indices is None or np.isscalar(column)
        else column.take(indices, mode="wrap")
    )
