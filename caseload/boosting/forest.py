"""Tree ensemble model and vectorized batch prediction."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Maximum depth at which node indices still fit in 16 bits.
MAX_DEPTH = 15

# Default size limit when loading a model, since the model is serialized to every task.
MAX_NODES = 1_000_000

# The same splits recur across trees, so each batch caches up to this many split results.
MAX_CACHED_SPLITS = 512

# A split condition: (feature index, threshold, whether nulls go left).
Test = tuple[int, float, bool]
# Maps a split condition to a boolean mask of the cases in a batch that go left.
SplitEvaluator = Callable[[Test], np.ndarray]


class Node(NamedTuple):
    """A leaf that adds `value` to the log-odds, or a split on the feature at index `feature`.

    Values below the threshold go left and all others go right; nulls go left if `missing_left`.
    `cover` is the training weight that reached the node.
    """

    cover: float
    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    missing_left: bool = False
    left: int = -1
    right: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.feature < 0

    @property
    def test(self) -> Test:
        return self.feature, self.threshold, self.missing_left


# The nodes of a tree, ordered with the root first and every parent before its children.
Tree = tuple[Node, ...]


def make_split_evaluator(features: np.ndarray) -> SplitEvaluator:
    """Build a cached split evaluator for a matrix of shape (features, rows), with NaN for null."""

    @lru_cache(MAX_CACHED_SPLITS)
    def goes_left(split: Test) -> np.ndarray:
        feature, threshold, missing_left = split
        return (
            ~(features[feature] >= threshold)
            if missing_left
            else features[feature] < threshold
        )

    return goes_left


def _predict_subtree_labels(
    tree: Tree, node_index: int, labels: np.ndarray, evaluate_split: SplitEvaluator
) -> np.ndarray:
    node = tree[node_index]
    if node.is_leaf:
        return labels[node_index]
    left = _predict_subtree_labels(tree, node.left, labels, evaluate_split)
    right = _predict_subtree_labels(tree, node.right, labels, evaluate_split)
    if left.ndim == right.ndim == 0 and left == right:
        return left
    # Branchless equivalent of np.where; much faster when split outcomes are unpredictable.
    return right ^ (left ^ right) * evaluate_split(node.test).view(np.uint8)


def predict_leaf_labels(
    tree: Tree, labels: np.ndarray, num_rows: int, evaluate_split: SplitEvaluator
) -> np.ndarray:
    """Return the `labels` entry for each case's leaf. Small unsigned dtypes are fastest."""
    return np.broadcast_to(
        _predict_subtree_labels(tree, 0, labels, evaluate_split), num_rows
    )


def predict_leaf_indices(
    tree: Tree, num_rows: int, evaluate_split: SplitEvaluator
) -> np.ndarray:
    """Return the index of the leaf that each case reaches."""
    node_indices = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
    return predict_leaf_labels(tree, node_indices, num_rows, evaluate_split)


def predict_tree_margin(
    tree: Tree, num_rows: int, evaluate_split: SplitEvaluator
) -> np.ndarray:
    """Return the tree's log-odds contribution for each case."""
    return np.array([node.value for node in tree]).take(
        predict_leaf_indices(tree, num_rows, evaluate_split)
    )


class Forest(NamedTuple):
    """A tree ensemble whose summed output, the *margin*, is the log-odds of death."""

    feature_names: tuple[str, ...]
    trees: tuple[Tree, ...]

    def outputs(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's margin contribution for a batch of cases."""
        evaluate_split = make_split_evaluator(features)
        return (
            predict_tree_margin(tree, features.shape[1], evaluate_split)
            for tree in self.trees
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the margin for each case in a batch."""
        return sum(self.outputs(features), np.zeros(features.shape[1]))

    def first(self, num_trees: int) -> "Forest":
        """Return the model truncated to its first `num_trees` trees."""
        return Forest(self.feature_names, self.trees[:num_trees])

    def splitting_on(self, feature: str) -> "Forest":
        """Return a model containing only the trees that split on `feature`."""
        index = self.feature_names.index(feature)
        trees = (
            tree for tree in self.trees if any(node.feature == index for node in tree)
        )
        return Forest(self.feature_names, tuple(trees))

    def thresholds(self, feature: str) -> list[float]:
        """Return the distinct, finite split thresholds for `feature` in ascending order."""
        index = self.feature_names.index(feature)
        values = {
            node.threshold
            for tree in self.trees
            for node in tree
            if node.feature == index
        }
        return sorted(filter(math.isfinite, values))

    def with_features(self, leading_names: Sequence[str]) -> "Forest":
        """Return the model reindexed for a feature array that starts with `leading_names`."""
        names = tuple(dict.fromkeys([*leading_names, *self.feature_names]))
        new_indices = [names.index(name) for name in self.feature_names]
        trees = (
            tuple(
                n if n.is_leaf else n._replace(feature=new_indices[n.feature])
                for n in tree
            )
            for tree in self.trees
        )
        return Forest(names, tuple(trees))
