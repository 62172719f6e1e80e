"""Hyperparameters and results of a gradient boosting fit."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

from tickvol.models.trees import TreeModel

# Which trees a fit returns: "best" keeps those through the best round; "refit" retrains that many on train and test
# combined, so no data is used only for early stopping; "all" keeps every tree; "none" is for when only scores matter.
KeepPolicy = Literal["best", "refit", "all", "none"]

BOOSTING_MODES = ("gbdt", "dart", "goss")

# Number of equal-sized bins that each feature is discretized into.
N_BINS = 255

# Node IDs are 32-bit integers, which limits the tree depth.
DEEPEST_TREE = 30

_BAGGING_FRACTIONS = (
    "bagging_fraction",
    "pos_bagging_fraction",
    "neg_bagging_fraction",
)


def default_depth(n_features: int) -> int:
    """Return the default tree depth: the integer square root of the number of features."""
    return math.isqrt(n_features)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for squared-error gradient boosting.

    Attributes:
        max_depth: maximum tree depth.
        num_leaves: maximum number of leaves. The leaf with the highest gain is always split first.
        n_estimators: maximum number of boosting rounds.
        patience: stop early after this many consecutive rounds without improving the best validation error.
        learning_rate: shrinkage factor applied to each tree's output.
        boosting: ``gbdt``; ``dart``, which randomly drops earlier trees when fitting each new one (Rashmi and
            Gilad-Bachrach, 2015); or ``goss``, which fits large residuals and a sample of the small
            ones (Ke et al., 2017).
        colsample_bytree: fraction of features sampled per tree; at least one feature is used.
        bagging_fraction: probability that a bucket is sampled for a tree. Resampled every round. Ignored by ``goss``.
        pos_bagging_fraction: multiplier on that probability for underpredicted buckets.
        neg_bagging_fraction: multiplier on that probability for overpredicted buckets.
        reg_alpha: L1 penalty on leaf values.
        reg_lambda: L2 penalty on leaf values.
        min_data_in_leaf: minimum weighted count of training rows in a leaf.
        min_child_samples: minimum number of distinct buckets in a leaf.
        min_child_weight: minimum total weight in a leaf, after sampling has reweighted the data.
        min_split_gain: minimum reduction in the sum of squared errors required to split.
    """

    max_depth: int = 1
    num_leaves: int = 1024
    n_estimators: int = 2000
    patience: int = 20
    learning_rate: float = 1.0
    boosting: str = "gbdt"
    colsample_bytree: float = 1.0
    bagging_fraction: float = 1.0
    pos_bagging_fraction: float = 1.0
    neg_bagging_fraction: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    min_data_in_leaf: int = 1
    min_child_samples: int = 1
    min_child_weight: float = 0.0
    min_split_gain: float = 0.0

    def __post_init__(self):
        count_fields = (
            "max_depth",
            "num_leaves",
            "n_estimators",
            "patience",
            "min_data_in_leaf",
            "min_child_samples",
        )
        fraction_fields = ("learning_rate", "colsample_bytree", *_BAGGING_FRACTIONS)
        non_negative_fields = (
            "reg_alpha",
            "reg_lambda",
            "min_child_weight",
            "min_split_gain",
        )
        rules = [
            (
                count_fields,
                "a positive integer",
                lambda value: type(value) is int and value > 0,
            ),
            (
                fraction_fields,
                "above 0 and at most 1",
                lambda value: type(value) in (int, float) and 0 < value <= 1,
            ),
            (
                non_negative_fields,
                "finite and not negative",
                lambda value: type(value) in (int, float) and 0 <= value < math.inf,
            ),
            (
                ("boosting",),
                f"one of {', '.join(BOOSTING_MODES)}",
                lambda value: value in BOOSTING_MODES,
            ),
        ]
        for names, requirement, is_valid in rules:
            for name in names:
                if not is_valid(getattr(self, name)):
                    raise ValueError(
                        f"{name} must be {requirement}, got {getattr(self, name)!r}"
                    )

    @property
    def samples_rows(self) -> bool:
        """Whether each tree is trained on a subsample of the rows."""
        return self.boosting == "goss" or any(
            getattr(self, name) < 1 for name in _BAGGING_FRACTIONS
        )

    @property
    def is_plain(self) -> bool:
        """Whether this is standard GBDT, with no row subsampling or tree dropout."""
        return self.boosting == "gbdt" and not self.samples_rows


@dataclass(frozen=True)
class BoostedFit:
    """A fitted model and its error metrics for each boosting round.

    ``n_train`` and ``n_test`` are bucket counts. If there is no test set, the training set is used instead.
    ``start`` is the initial constant prediction, which is included in the model's first tree. ``scores`` holds the
    test errors for the early stopping metric.
    """

    n_train: int
    n_test: int
    start: float
    train_rmse: list[float]
    test_rmse: list[float]
    test_rmspe: list[float]
    model: TreeModel
    scores: list[float]

    @property
    def best_score(self) -> float:
        return min(self.scores)

    @property
    def best_round(self) -> int:
        """The earliest boosting round with the lowest score (1-based)."""
        return self.scores.index(self.best_score) + 1

    @property
    def rounds_learnt(self) -> int:
        """The best round, or 0 if no split helped and the model is just the initial constant prediction."""
        return (
            self.best_round
            if any(len(tree) > 1 for tree in self.model.trees.values())
            else 0
        )

    @property
    def best_rmspe(self) -> float:
        """The test RMSPE after the best round."""
        return self.test_rmspe[self.best_round - 1]
