"""Brute-force reference implementations of the library's optimised algorithms."""

import math
from collections.abc import Collection, Sequence
from itertools import combinations

import numpy as np

from caseload.boosting.forest import Forest, Node, Tree


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    is_positive = np.asarray(labels) == 1
    y_score = np.asarray(scores)
    if is_positive.all() or not is_positive.any():
        return None
    return (
        float(
            np.sign(y_score[is_positive, np.newaxis] - y_score[~is_positive]).mean() + 1
        )
        / 2
    )


def goes_left(node: Node, value: float | None) -> bool:
    return (
        node.missing_left
        if value is None or math.isnan(value)
        else value < node.threshold
    )


def _expected_tree_output(
    tree: Tree, row: Sequence, feature_subset: Collection[int], node_index: int = 0
) -> float:
    node = tree[node_index]
    if node.is_leaf:
        return node.value
    if node.feature in feature_subset:
        child = node.left if goes_left(node, row[node.feature]) else node.right
        return _expected_tree_output(tree, row, feature_subset, child)
    children = (node.left, node.right)
    weighted_sum = sum(
        tree[n].cover * _expected_tree_output(tree, row, feature_subset, n)
        for n in children
    )
    return weighted_sum / sum(tree[n].cover for n in children)


def expected_forest_output(
    forest: Forest, row: Sequence, feature_subset: Collection[int]
) -> float:
    """Return the expected model output conditioned on the row's values for `feature_subset`."""
    return sum(
        _expected_tree_output(tree, row, feature_subset) for tree in forest.trees
    )


def predict_margin(forest: Forest, row: Sequence) -> float:
    return expected_forest_output(forest, row, range(len(row)))


def shapley_values(forest: Forest, row: Sequence) -> list[float]:
    features = range(len(row))
    subsets = (
        subset
        for size in range(len(row) + 1)
        for subset in combinations(features, size)
    )
    outputs = {
        frozenset(subset): expected_forest_output(forest, row, subset)
        for subset in subsets
    }
    return [
        sum(
            (outputs[subset | {feature}] - subset_output)
            / len(row)
            / math.comb(len(row) - 1, len(subset))
            for subset, subset_output in outputs.items()
            if feature not in subset
        )
        for feature in features
    ]
