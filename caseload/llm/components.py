"""Connected components of a graph with 64-bit node ids, computed by star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import list_sizes
from caseload.sources.folders import materialise


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace a task's edges with edges from each node to the minimum of its local component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def _merge_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        root_counts = list_sizes(batch["roots"])
        changed = batch["moved"].true_count > 0 or bool((root_counts > 1).any())
        nodes, roots = contract_edges(
            np.repeat(batch["node"].to_numpy(), root_counts),
            batch["roots"].flatten().to_numpy(),
        )
        yield pa.record_batch(
            {"node": nodes, "root": roots, "unsettled": np.full(len(nodes), changed)}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with the minimum node id of its component as `root`.

    Expects edges `(node, root)` with `node > root`. The minimum node itself has no output row.

    Each iteration repoints every edge to its root's minimum root, which halves long chains, and
    then merges each node's roots within tasks. These are the large-star and small-star steps of
    Kiveris et al. (2014). Rows are never grouped by star centre: the centre is only a join key, so
    adaptive query execution (AQE) can split skewed partitions.
    """
    edges = materialise(edges)
    while True:
        min_roots = edges.groupBy(F.col("node").alias("centre")).agg(
            F.min("root").alias("above")
        )
        # Use a derived key to reshuffle the aggregate; otherwise AQE cannot split a skewed join.
        min_roots = min_roots.select(F.bitwise_not("centre").alias("flipped"), "above")
        joined = edges.join(
            min_roots, F.bitwise_not("root") == F.col("flipped"), "left"
        )
        roots = joined.groupBy("node").agg(
            F.collect_set(F.coalesce("above", "root")).alias("roots"),
            F.bool_or(F.col("above").isNotNull()).alias("moved"),
        )
        merged = materialise(
            roots.mapInArrow(_merge_roots, "node long, root long, unsettled boolean")
        )
        edges = merged.drop("unsettled")
        if merged.filter("unsettled").count() == 0:
            return edges
