"""Exact per-case Shapley attributions (SHAP values) for a tree model.

The value function follows Lundberg et al. (Nature Machine Intelligence, 2020): the value of a
feature subset is the model's output when splits on those features use the case's values and all
other splits take the cover-weighted average of their children.

Each leaf is attributed independently. For a feature j on its path, let z_j be 1 if the case passes
all splits on j, and p_j the fraction of cover that passes them. With the leaf's value v,

    phi_i = v * (z_i - p_i) * integral over t from 0 to 1 of prod_{j != i} (p_j + t * (z_j - p_j)).

The integrand is a polynomial, so a few Gauss-Legendre points give the integral exactly. It depends
on a case only through its split outcomes, and is evaluated once per observed combination.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from caseload.boosting.batches import as_list_column, map_feature_batches
from caseload.boosting.forest import (
    SplitEvaluator,
    Forest,
    Test,
    Tree,
    make_split_evaluator,
)
from caseload.errors import ModelError

ADDITIVITY_TOLERANCE = 1e-8

_MIN_BATCH_ROWS = 30_000
# The splits above this many adjacent leaves fit in one integer bitmask at any allowed depth.
_LEAVES_PER_GROUP = 16


class _PathStep(NamedTuple):
    feature: int
    test: Test
    went_left: bool
    cover_share: float


def _iter_leaf_paths(
    tree: Tree, node_index: int = 0, path: tuple[_PathStep, ...] = ()
) -> Iterator[tuple[float, tuple[_PathStep, ...]]]:
    node = tree[node_index]
    if node.is_leaf:
        yield node.value, path
        return
    cover = tree[node.left].cover + tree[node.right].cover
    for child in (node.left, node.right):
        step = _PathStep(
            node.feature, node.test, child == node.left, tree[child].cover / cover
        )
        yield from _iter_leaf_paths(tree, child, (*path, step))


def base_value(forest: Forest) -> float:
    """Return the SHAP base value: the model's expected margin when no features are known."""
    return math.fsum(
        value * math.prod(step.cover_share for step in path)
        for tree in forest.trees
        for value, path in _iter_leaf_paths(tree)
    )


class _LeafGroup:
    """Adjacent leaves of one tree, stored as arrays indexed by [leaf, path feature].

    Short paths are padded with dummy features that always pass and do not affect attributions.
    """

    def __init__(self, leaves: Sequence[tuple[float, tuple[_PathStep, ...]]]):
        self.tests = list(
            dict.fromkeys(step.test for _, path in leaves for step in path)
        )
        path_features = [
            list(dict.fromkeys(step.feature for step in path)) for _, path in leaves
        ]
        shape = (len(leaves), max(map(len, path_features)), 1)
        self.values = np.array([value for value, _ in leaves]).reshape(-1, 1, 1)
        self.features = np.full(shape[:2], -1)
        self.left_bits, self.right_bits = np.zeros((2, *shape), np.int64)
        self.shares = np.ones(shape)
        for leaf, (_, path) in enumerate(leaves):
            for step in path:
                index = leaf, path_features[leaf].index(step.feature)
                direction_bits = self.left_bits if step.went_left else self.right_bits
                direction_bits[index] |= 1 << self.tests.index(step.test)
                self.features[index] = step.feature
                self.shares[index] *= step.cover_share
        points, weights = np.polynomial.legendre.leggauss(math.ceil(shape[1] / 2))
        self.quadrature = list(zip((points + 1) / 2, weights / 2, strict=True))

    def add_attributions(self, evaluate_split: SplitEvaluator, phi: np.ndarray) -> None:
        mask_type = np.min_scalar_type(1 << len(self.tests)).type
        masks = sum(
            evaluate_split(split) * mask_type(1 << n)
            for n, split in enumerate(self.tests)
        )
        mask_indices, unique_masks = pd.factorize(masks)
        left_masks = unique_masks.astype(np.int64)
        passes = ((~left_masks & self.left_bits) | (left_masks & self.right_bits)) == 0
        delta = passes - self.shares
        integral = 0.0
        for point, weight in self.quadrature:
            factors = self.shares + point * delta
            integral += weight * factors.prod(axis=1, keepdims=True) / factors
        attributions = self.values * delta * integral
        for feature in {feature for feature, _, _ in self.tests}:
            phi[feature] += sum(attributions[self.features == feature]).take(
                mask_indices
            )


class _Explainer:
    """Computes margins and attributions for a batch. Leaf groups are built once per task."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._base = base_value(forest)

    @cached_property
    def _branches(self) -> list[_LeafGroup]:
        split_trees = (tree for tree in self._forest.trees if not tree[0].is_leaf)
        return [
            _LeafGroup(leaves)
            for tree in split_trees
            for leaves in batched(_iter_leaf_paths(tree), _LEAVES_PER_GROUP)
        ]

    def __call__(self, features: np.ndarray) -> list[pa.Array]:
        margins = self._forest.margins(features)
        phi = np.zeros(features.shape)
        evaluate_split = make_split_evaluator(features)
        for leaf_group in self._branches:
            leaf_group.add_attributions(evaluate_split, phi)
        if not np.all(
            np.abs(self._base + phi.sum(axis=0) - margins) <= ADDITIVITY_TOLERANCE
        ):
            raise ModelError("the attributions of a case do not add up to its margin")
        return [pa.array(margins), as_list_column(phi)]


def explain(rows: DataFrame, forest: Forest, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols`, `margin` and `phi`, which holds one attribution per `features` entry.

    The job fails if the base value and attributions do not sum to the margin for every case.
    """
    output_types = {"margin": "double", "phi": "array<double>"}
    return map_feature_batches(
        rows, keep_cols, output_types, _Explainer(forest), _MIN_BATCH_ROWS
    )
