"""Boosted trees in the form in which a task applies them to a batch of patients."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from wardlake.model.features import FEATURES

# A feature's position among the model's inputs, and the least value that goes right.
Split = tuple[int, float]
SplitTest = Callable[[Split], np.ndarray]

# A model goes to every task whole, so by default a larger one is neither fitted nor imported.
MAX_TREES = 5_000


class Tree(NamedTuple):
    """Position i of each list describes node i, and node 0 is the root. A leaf has no split."""

    splits: list[Split | None]
    children: list[tuple[int, int]]
    values: np.ndarray
    covers: list[float]

    @classmethod
    def from_row(cls, row: Row) -> Tree:
        splits = [
            (FEATURES.index(feature), threshold) if left >= 0 else None
            for left, feature, threshold in zip(
                row.left_child, row.split_feature, row.threshold
            )
        ]
        children = list(zip(row.left_child, row.right_child))
        return cls(splits, children, np.array(row.leaf_value), row.cover)

    def reached_leaf(self, goes_right: SplitTest, node: int = 0) -> np.ndarray:
        if self.splits[node] is None:
            return np.int32(node)
        left, right = (
            self.reached_leaf(goes_right, child) for child in self.children[node]
        )
        return left + goes_right(self.splits[node]) * (right - left)


class Forest:
    """The trees of rows in the layout of `schemas.MODEL_TREES`."""

    def __init__(self, rows: Sequence[Row]):
        self.trees = [Tree.from_row(row) for row in rows]

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """The log-odds of each patient. `inputs` has a row per feature and a column per patient."""
        total = np.zeros(inputs.shape[1])
        goes_right = make_split_test(inputs)
        for tree in self.trees:
            total += tree.values.take(tree.reached_leaf(goes_right))
        return total


def make_split_test(inputs: np.ndarray) -> SplitTest:
    """A function that marks with 1 the patients who go right at a split. Many nodes share one."""
    return cache(lambda split: (inputs[split[0]] >= split[1]).view(np.uint8))
