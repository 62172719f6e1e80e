"""Encoded trees for boosting passes: route rows by their feature codes, then look up the leaf values.

Trees are stored as plain tuples and lists, which are cheap to serialize on every pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tickvol.models.binning import Bins
from tickvol.models.trees import Node, Tree

Codes = Mapping[str, np.ndarray]


class EncodedTree(NamedTuple):
    """A tree's nested branches and its leaf ``outputs``, in ``leaf_numbers`` order.

    A branch is a leaf index or a ``(feature, condition, left, right)`` tuple. A numeric condition holds the highest
    code that goes left and whether missing values go left. A categorical condition has one byte per code, 1 for right.
    """

    branch: tuple | int
    outputs: list

    @classmethod
    def of(cls, tree: Tree, bins: Mapping[str, Bins]) -> EncodedTree:
        leaf_indices = {
            node_no: index for index, node_no in enumerate(leaf_numbers(tree))
        }

        def encode_branch(node_no: int) -> tuple | int:
            if node_no in leaf_indices:
                return leaf_indices[node_no]
            node = tree[node_no]
            values = bins[node.feature].values
            if node.categories is None:
                condition = (
                    int(values[1:].searchsorted(node.threshold, "right")),
                    node.default_left,
                )
            else:
                condition = node.sends_right(values).tobytes()
            return (
                node.feature,
                condition,
                encode_branch(2 * node_no),
                encode_branch(2 * node_no + 1),
            )

        return cls(
            encode_branch(1), [tree[node_no].leaf_value for node_no in leaf_indices]
        )

    def scaled(self, factor: float) -> EncodedTree:
        return EncodedTree(
            self.branch, [output * factor + 0.0 for output in self.outputs]
        )

    def decoded(self, original: Tree) -> Tree:
        """Return the original tree with its leaf values replaced by this tree's outputs."""
        return original | {
            leaf: Node(leaf_value=value)
            for leaf, value in zip(leaf_numbers(original), self.outputs)
        }

    def walk(self, codes: Codes) -> np.ndarray | np.number:
        leaf_indices = _leaf_positions(
            self.branch, codes, np.min_scalar_type(len(self.outputs)).type
        )
        return np.array(self.outputs).take(leaf_indices, mode="wrap")


def leaf_numbers(tree: Tree) -> list[int]:
    return [node_no for node_no, node in tree.items() if node.feature is None]


def add_encoded_tree_predictions(
    predictions: np.ndarray, trees: Sequence[EncodedTree], codes: Codes
) -> np.ndarray:
    """Return ``predictions`` plus the outputs of ``trees``, without modifying the input."""
    total = predictions.copy() if trees else predictions
    for tree in trees:
        total += tree.walk(codes)
    return total


def _leaf_positions(
    branch: tuple | int, codes: Codes, dtype: type
) -> np.ndarray | np.number:
    """Return each row's leaf index, using branchless arithmetic on narrow integers so NumPy can use SIMD."""
    if isinstance(branch, int):
        return dtype(branch)
    feature, condition, left, right = branch
    if isinstance(condition, bytes):
        goes_right = np.frombuffer(condition, bool).take(codes[feature])
    else:
        max_left_code, missing_left = condition
        goes_right = codes[feature] > max_left_code
        if not missing_left:
            goes_right |= codes[feature] == 0
    left = _leaf_positions(left, codes, dtype)
    right = _leaf_positions(right, codes, dtype)
    return left ^ (left ^ right) * goes_right.view(np.uint8)
