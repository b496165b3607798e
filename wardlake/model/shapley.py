"""Exact Shapley values of the model margin, computed for a batch of patients within a task.

Absent features are marginalised using the cover (training weight) on each side of their splits.
A leaf's contribution to the Shapley values depends only on a patient's decisions at the few splits
on its path, so contributions are precomputed for every decision pattern and then looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wardlake.model.forest import Forest, Split, Tree, make_split_test

# 64 MB of doubles; 300 trees of depth 5 use at most a fifth of this limit.
MAX_TABLE_CELLS = 2**23


class _PathStep(NamedTuple):
    split: Split
    goes_right: int
    cover_share: float


_Path = tuple[_PathStep, ...]
_Leaf = tuple[_Path, float]


class _LookupTable(NamedTuple):
    """A leaf group's contributions by feature and pattern. Bit i is the decision at split i."""

    splits: list[Split]
    amounts: dict[int, np.ndarray]


def _iter_leaves(tree: Tree, node: int = 0, path: _Path = ()) -> Iterator[_Leaf]:
    """Yield each leaf's path and value, from left to right."""
    if tree.splits[node] is None:
        yield path, tree.values[node]
        return
    for goes_right, child in enumerate(tree.children[node]):
        step = _PathStep(
            tree.splits[node], goes_right, tree.covers[child] / tree.covers[node]
        )
        yield from _iter_leaves(tree, child, (*path, step))


def _unit_shapley_values(paths: Sequence[_Path], goes_right: np.ndarray) -> np.ndarray:
    """Compute Shapley values for unit-valued leaves, by leaf, level and column of `goes_right`.

    A leaf's value function is a product with one factor per feature: a 0/1 indicator of whether the
    patient follows the path if the feature is present, otherwise its cover fraction. The Shapley
    values of this product are polynomial integrals (Owen, 1972), which Gauss-Legendre quadrature
    evaluates exactly. Each feature's value is stored at the level of its first split.
    """
    depth = len(goes_right)
    indicators = np.ones((len(paths), *goes_right.shape))
    cover_fractions = np.ones((len(paths), depth, 1))
    branch_masks = np.stack([1 - goes_right, goes_right], axis=1)
    for leaf, path in enumerate(paths):
        features = [step.split[0] for step in path]
        for level, step in enumerate(path):
            first_level = features.index(features[level])
            indicators[leaf, first_level] *= branch_masks[level, step.goes_right]
            cover_fractions[leaf, first_level] *= step.cover_share

    integrals = np.zeros_like(indicators)
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = cover_fractions + (indicators - cover_fractions) * (point + 1) / 2
        integrals += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    return (indicators - cover_fractions) * integrals


def _lookups(leaves: Sequence[_Leaf], depth: int) -> list[_LookupTable]:
    """Build lookup tables for groups of adjacent leaves with at most `depth + 1` distinct splits."""
    leaf_patterns = (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
    unit_values = _unit_shapley_values([path for path, _ in leaves], leaf_patterns)
    group_patterns = np.arange(2 ** (depth + 1))

    lookups = [_LookupTable([], {})]
    for (path, value), tables in zip(leaves, unit_values):
        path_splits = [step.split for step in path]
        if len({*lookups[-1].splits, *path_splits}) > depth + 1:
            lookups.append(_LookupTable([], {}))
        splits, contributions = lookups[-1]
        splits += [split for split in dict.fromkeys(path_splits) if split not in splits]
        bit_positions = np.array([splits.index(split) for split in path_splits])
        pattern_indices = 2 ** np.arange(len(path_splits)) @ (
            group_patterns >> bit_positions[:, None] & 1
        )
        for (feature, _), table in zip(path_splits, value * tables[:, pattern_indices]):
            contributions[feature] = contributions.get(feature, 0) + table
    return lookups


class Explainer:
    """Shapley explainer. A patient's `contributions` plus `base_value` sum to the forest's margin.

    Falls back to a slower but equivalent per-leaf computation if the tables would be too large.
    """

    def __init__(self, forest: Forest, max_table_cells: int = MAX_TABLE_CELLS):
        leaves = [leaf for tree in forest.trees for leaf in _iter_leaves(tree)]
        self.base_value = math.fsum(
            value * math.prod(step.cover_share for step in path)
            for path, value in leaves
        )
        leaves = [(path, value) for path, value in leaves if path]
        depth = max((len(path) for path, _ in leaves), default=0)
        use_lookups = 0 < len(leaves) * depth * 2**depth <= max_table_cells
        self._lookups = _lookups(leaves, depth) if use_lookups else []
        self._untabulated = [] if use_lookups else leaves

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return Shapley values with the same shape as `inputs`: (n_features, n_patients)."""
        shapley_values = np.zeros(inputs.shape)
        goes_right = make_split_test(inputs)
        for splits, contributions in self._lookups:
            pattern = np.zeros(
                inputs.shape[1], np.min_scalar_type(2 ** len(splits) - 1)
            )
            for split in reversed(splits):
                pattern += pattern + goes_right(split)
            pattern = pattern.astype(np.intp)
            for feature, table in contributions.items():
                shapley_values[feature] += table.take(pattern)
        for path, value in self._untabulated:
            decisions = np.array([goes_right(step.split) for step in path])
            for step, unit_values in zip(
                path, _unit_shapley_values([path], decisions)[0]
            ):
                shapley_values[step.split[0]] += value * unit_values
        return shapley_values
