"""Additive regression tree ensembles and batch prediction."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class EncodedColumn:
    """A dictionary-encoded column. ``codes`` index into ``values``, so a node tests each distinct value only once."""

    codes: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.codes)

    def __getitem__(self, rows: np.ndarray) -> EncodedColumn:
        return EncodedColumn(self.codes[rows], self.values)


class Node(NamedTuple):
    """A leaf with a value, or a split node with a feature and either a threshold or a set of categories.

    Attributes:
        default_left: whether missing numeric values and categories outside the set, including unseen ones, go left.
        categories: the categories that take the non-default branch, as strings. Null is a separate category.
    """

    feature: str | None = None
    threshold: float | None = None
    leaf_value: float | None = None
    default_left: bool = True
    categories: frozenset[str | None] | None = None

    @property
    def can_decide(self) -> bool:
        """Whether the split is valid. An infinite threshold must separate missing from non-missing values."""
        is_missing_split = self.threshold == math.inf and not self.default_left
        return (
            self.categories is not None
            or is_missing_split
            or _is_finite(self.threshold)
        )

    def sends_right(self, column: np.ndarray | EncodedColumn) -> np.ndarray:
        if isinstance(column, EncodedColumn):
            return self.sends_right(column.values).take(column.codes)
        if self.categories is not None:
            return (
                np.fromiter(
                    map(self.categories.__contains__, column), bool, len(column)
                )
                == self.default_left
            )
        return (
            column > self.threshold
            if self.default_left
            else ~(column <= self.threshold)
        )


# Node 1 is the root. Node n has left child 2n (values <= threshold) and right child 2n + 1.
Tree = dict[int, Node]
Columns = Mapping[str, np.ndarray | EncodedColumn]


def to_feature_columns(features: pd.DataFrame) -> Columns:
    """Convert a feature batch to tree inputs: floats with NaN for null, and dictionary-encoded strings."""

    def convert_column(values: pd.Series) -> np.ndarray | EncodedColumn:
        if pd.api.types.is_numeric_dtype(values):
            return values.to_numpy(float)
        codes, categories = pd.factorize(values)
        return EncodedColumn(codes + 1, np.array([None, *categories], object))

    return {name: convert_column(values) for name, values in features.items()}


def walk(tree: Tree, columns: Columns, node_no: int = 1) -> np.ndarray | float:
    """Evaluate a tree on a batch of rows. Rows that reach an invalid or missing node get 0."""
    node = tree.get(node_no, Node())
    if node.feature not in columns:
        return node.leaf_value if _is_finite(node.leaf_value) else 0.0
    if not node.can_decide:
        return 0.0
    left = walk(tree, columns, 2 * node_no)
    right = walk(tree, columns, 2 * node_no + 1)
    return np.where(node.sends_right(columns[node.feature]), right, left)


def add_tree_predictions(
    predictions: np.ndarray, trees: Iterable[Tree], columns: Columns
) -> np.ndarray:
    """Return ``predictions`` plus the output of each tree."""
    return sum((walk(tree, columns) for tree in trees), predictions)


def rescale(tree: Tree, factor: float, offset: float = 0.0) -> Tree:
    """Return a copy of the tree with each leaf value multiplied by ``factor`` and then shifted by ``offset``."""
    return {
        node_no: (
            node if node.feature else Node(leaf_value=node.leaf_value * factor + offset)
        )
        for node_no, node in tree.items()
    }


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of trees keyed by ``tree_no``, with its input features and their ``categorical`` subset."""

    features: tuple[str, ...]
    trees: dict[int, Tree]
    categorical: tuple[str, ...] = ()

    @classmethod
    def from_nodes(
        cls,
        features: Sequence[str],
        nodes: Iterable[Sequence],
        categorical: Sequence[str] = (),
    ) -> TreeModel:
        """Build a model from rows of ``tree_no``, ``node_no`` and the fields of a ``Node``."""
        trees = defaultdict(dict)
        for tree_no, node_no, *node in nodes:
            trees[tree_no][node_no] = Node(*node)
        return cls(tuple(features), dict(sorted(trees.items())), tuple(categorical))

    @classmethod
    def boosted(
        cls,
        features: Sequence[str],
        start: float,
        trees: Sequence[Tree],
        categorical: Sequence[str] = (),
    ) -> TreeModel:
        """Build a model from boosted trees, adding the base score ``start`` to the first tree's leaves."""
        adjusted_trees = [*(rescale(tree, 1, start) for tree in trees[:1]), *trees[1:]]
        return cls(
            tuple(features), dict(enumerate(adjusted_trees, 1)), tuple(categorical)
        )

    def nodes(self) -> list[tuple]:
        """Flatten the trees into node rows; the inverse of ``from_nodes``."""
        return [
            (tree_no, node_no, *tree[node_no])
            for tree_no, tree in self.trees.items()
            for node_no in sorted(tree)
        ]

    def first(self, n_trees: int) -> TreeModel:
        return replace(self, trees=dict(itertools.islice(self.trees.items(), n_trees)))

    def staged_predictions(self, columns: Columns) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each tree."""
        predictions = self._zeros(columns)
        for tree in self.trees.values():
            predictions = predictions + walk(tree, columns)
            yield predictions

    def predict(self, columns: Columns) -> np.ndarray:
        return add_tree_predictions(self._zeros(columns), self.trees.values(), columns)

    def leaves(self, columns: Columns) -> np.ndarray:
        """Return the leaf index (``node_no``) of each row, with one column per tree."""
        index_trees = (
            {index: node._replace(leaf_value=index) for index, node in tree.items()}
            for tree in self.trees.values()
        )
        return np.column_stack(
            [
                (self._zeros(columns) + walk(tree, columns)).astype(np.int32)
                for tree in index_trees
            ]
        )

    def _zeros(self, columns: Columns) -> np.ndarray:
        return np.zeros(len(columns[self.features[0]]))


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)
