"""Convert models to and from their storage and exchange format: a table with one row per node."""

from collections import defaultdict
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from caseload.boosting.forest import MAX_DEPTH, MAX_NODES, Forest, Node, Tree
from caseload.boosting.settings import Settings
from caseload.errors import ModelError
from caseload.operators.features import get_source_column
from caseload.runtime import create_local_df
from caseload.schema import TABLE_TYPES
from caseload.sources.workspace import Workspace

_NODE_TYPES = TABLE_TYPES["model_nodes"]
_LEAF_FEATURE = "Leaf"


def to_node_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Convert a model to a DataFrame of nodes, numbered from 0 within each tree."""
    rows = (
        (
            tree_no,
            node_no,
            node.is_leaf,
            _LEAF_FEATURE if node.is_leaf else forest.feature_names[node.feature],
            node.threshold,
            node.left,
            node.right,
            node.missing_left,
            node.value,
            node.cover,
        )
        for tree_no, tree in enumerate(forest.trees)
        for node_no, node in enumerate(tree)
    )
    return create_local_df(spark, rows, _NODE_TYPES).coalesce(1)


def from_node_table(nodes_df: DataFrame, max_nodes: int = MAX_NODES) -> Forest:
    """Build a model from a node table. Its features are those used in splits, sorted by name.

    Fails if the trees are malformed, exceed the size limits or use features not in the case data.
    """
    rows = nodes_df.selectExpr(*_NODE_TYPES).limit(max_nodes + 1).collect()
    if len(rows) > max_nodes:
        raise ModelError(f"the model has more than {max_nodes} nodes; see max_nodes")
    rows_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in rows:
        if any(value is None or value != value for value in row):
            raise ModelError(
                f"node {row.node_no} of tree {row.tree_no} has a null or NaN cell"
            )
        if rows_by_tree[row.tree_no].setdefault(row.node_no, row) != row:
            raise ModelError(
                f"tree {row.tree_no} has two different nodes {row.node_no}"
            )
    names = sorted({row.feature for row in rows if not row.is_leaf})
    for name in names:
        get_source_column(name)
    feature_indices = {name: index for index, name in enumerate(names)}
    trees = (
        _build_tree(tree_no, rows_by_tree[tree_no], feature_indices)
        for tree_no in sorted(rows_by_tree)
    )
    return Forest(tuple(names), tuple(trees))


def _build_tree(
    tree_no: int, rows: dict[int, Row], feature_indices: dict[str, int]
) -> Tree:
    """Build a tree breadth-first, validating that each row is visited exactly once."""
    unvisited, queue, tree = dict(rows), [(0, 0)], []
    for node_no, depth in queue:
        row = unvisited.pop(node_no, None)
        if row is None:
            raise ModelError(
                f"node {node_no} of tree {tree_no} is absent or has two parents"
            )
        if depth > MAX_DEPTH:
            raise ModelError(f"tree {tree_no} is more than {MAX_DEPTH} splits deep")
        if depth > 0 and row.cover <= 0:
            raise ModelError(f"node {node_no} of tree {tree_no} has no positive cover")
        if row.is_leaf:
            tree.append(Node(row.cover, row.leaf_value))
            continue
        split = (feature_indices[row.feature], row.threshold, row.missing_left)
        tree.append(Node(row.cover, 0.0, *split, left=len(queue), right=len(queue) + 1))
        queue += [(row.left_no, depth + 1), (row.right_no, depth + 1)]
    if unvisited:
        raise ModelError(f"node {min(unvisited)} of tree {tree_no} cannot be reached")
    return tuple(tree)


def save_model(
    workspace: Workspace,
    name: str,
    forest: Forest,
    settings: Settings | None = None,
    **metadata,
) -> DataFrame:
    """Save the node table with the ordered feature names and, if provided, the settings."""
    return workspace.write(
        name,
        to_node_table(workspace.spark, forest),
        feature_names=forest.feature_names,
        settings=settings and asdict(settings),
        **metadata,
    )


def load_model(workspace: Workspace, name: str, max_nodes: int = MAX_NODES) -> Forest:
    """Load a saved model and restore its original feature order."""
    table = workspace.table(name)
    return from_node_table(table.read(), max_nodes).with_features(
        table.details()["feature_names"]
    )
