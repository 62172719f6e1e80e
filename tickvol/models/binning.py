"""Feature binning for tree models.

Each train/test split computes its bin edges from its own training rows only. Rows are encoded once against the union
of all splits' edges, and a small per-split lookup table maps each code to that split's bin.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.models.params import N_BINS
from tickvol.operators.distributions import quantile_edges
from tickvol.operators.membership import TRAIN_MASK, Splits

# Cardinality is capped because categories are serialized with the training passes and the model.
MAX_CATEGORIES = 50_000


@dataclass(frozen=True)
class Bins:
    """Bin definitions for one feature.

    Attributes:
        values: the value for each code: missing first, then categories or upper bin edges ending at infinity.
        of_split: for each split, the subset of ``values`` that defines its bins.
    """

    values: np.ndarray
    of_split: list[np.ndarray]

    @property
    def is_categorical(self) -> bool:
        return self.values.dtype == object

    def codes(self, column: pa.ChunkedArray) -> np.ndarray:
        if self.is_categorical:
            return (
                pc.index_in(column, pa.array(self.values, column.type))
                .to_numpy()
                .astype(np.uint16)
            )
        numbers = column.to_numpy()
        return np.where(
            np.isnan(numbers), 0, np.searchsorted(self.values[1:], numbers) + 1
        ).astype(np.uint16)

    def bin_of_code(self) -> np.ndarray:
        """Return a lookup table of bin indices, indexed by split and code."""
        if self.is_categorical:
            return np.tile(np.arange(len(self.values)), (len(self.of_split), 1))
        return np.array(
            [
                np.append(0, np.searchsorted(edges[1:], self.values[1:]) + 1)
                for edges in self.of_split
            ]
        )


def feature_column(name: str, is_categorical: bool) -> Column:
    """Cast a feature to its model input type: string if categorical, otherwise double with NaN replaced by null."""
    return F.expr(
        f"string(`{name}`) AS `{name}`"
        if is_categorical
        else f"nanvl(double(`{name}`), NULL) AS `{name}`"
    )


def compute_bins(
    splits: Splits, features: Sequence[str], categorical: Collection[str] = ()
) -> dict[str, Bins]:
    """Compute ``N_BINS`` exact quantile bins per numeric feature, and one bin per category for categorical features."""
    numeric = [name for name in features if name not in categorical]
    edges = (
        quantile_edges(splits.rows, numeric, N_BINS, TRAIN_MASK, splits.n_splits)
        if numeric
        else []
    )

    def build_bins(name: str) -> Bins:
        if name in categorical:
            values = np.array([None, *_collect_categories(splits.rows, name)], object)
            return Bins(values, [values] * splits.n_splits)
        feature_edges = [split_edges[name] for split_edges in edges]
        return Bins(
            _add_boundary_bins(np.concatenate(feature_edges)),
            list(map(_add_boundary_bins, feature_edges)),
        )

    return {name: build_bins(name) for name in features}


def _add_boundary_bins(edges: Sequence[float]) -> np.ndarray:
    """Prepend the missing-value bin and append an unbounded bin. Edges are clipped so no threshold is -inf."""
    return np.append(
        math.nan, np.unique(np.maximum([*edges, math.inf], -sys.float_info.max))
    )


def _collect_categories(df: DataFrame, name: str) -> list[str]:
    rows = (
        df.select(feature_column(name, True))
        .dropna()
        .distinct()
        .limit(MAX_CATEGORIES + 1)
        .collect()
    )
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"{name} has more than {MAX_CATEGORIES} categories; group them, or use it as a number"
        )
    return sorted(category for (category,) in rows)
