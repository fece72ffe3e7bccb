"""Exact top-k search by inner product, with no-random-access aggregation (Fagin et al., 2001).

Candidates are hash-partitioned into blocks. Within a block, the values of each dimension are sorted
by descending magnitude and scanned sequentially. The values read so far give each candidate a
partial score, and the next value in each list bounds the unread ones. A query terminates early once
no candidate outside its top k has an upper bound that reaches the k-th lower bound. Exact scores
are then computed for those k candidates only, and the results of all blocks are ranked together.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.batches import list_sizes
from caseload.llm.frames import column

_HITS_SCHEMA = (
    "query_id long, query_hash long, candidate_id long, score long, share_read double"
)
_BOUNDS_PER_BATCH = 1 << 18
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`; return null unless all are finite numbers."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(all_finite, F.transform(values, lambda value: F.floor(value * scale)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < list_sizes(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()), 1)


def _scan_sorted_lists(
    vectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the sorted list of each dimension, reading half of the remaining values per iteration.

    Yields the scan depth, the values read so far, and a bound on each unread value's magnitude.
    """
    count = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    order = np.argsort(-np.abs(vectors), axis=0)
    values = np.take_along_axis(vectors, order, axis=0)
    seen = np.zeros_like(vectors)
    unread = np.ones_like(vectors)
    depth = 0
    while depth < count:
        chunk = slice(depth, (depth + count + 1) // 2)
        seen[order[chunk], dimensions] = values[chunk]
        unread[order[chunk], dimensions] = 0
        depth = chunk.stop
        yield depth, seen, unread * (np.abs(values[depth]) if depth < count else 0)


def _find_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    excluded: np.ndarray,
    k: int,
    sentinel_score: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` vector indices and scan depth; ties go to the lower index.

    `excluded` holds one index range per query, which is scored as `sentinel_score`. Queries run in
    small batches. Bounds only tighten, so a vector ruled out for a whole batch is pruned from it.
    """
    count = len(vectors)
    top_indices = np.zeros((len(queries), k), int)
    depths = np.zeros(len(queries), int)
    num_batches = math.ceil(len(queries) * count / _BOUNDS_PER_BATCH)
    batches = zip(
        np.array_split(np.arange(len(queries)), num_batches), repeat(np.arange(count))
    )
    for depth, seen, unread_bounds in _scan_sorted_lists(vectors):
        pending = []
        for rows, indices in batches:
            # Scale the scores and subtract the indices so that no two bounds of a query tie.
            weights = queries[rows] * count
            active = indices if len(indices) < count else slice(None)
            scores = weights @ seen[active].T
            margin = np.abs(weights) @ unread_bounds[active].T
            self_matches = np.nonzero(
                (indices >= excluded[rows, :1]) & (indices < excluded[rows, 1:])
            )
            scores[self_matches], margin[self_matches] = sentinel_score * count, 0
            scores -= indices
            viable = _can_reach_top_k(scores, margin, k)
            done = np.count_nonzero(viable, axis=1) == k
            top_indices[rows[done]] = indices[np.nonzero(viable[done])[1]].reshape(
                -1, k
            )
            depths[rows[done]] = depth
            if not done.all():
                pending.append((rows[~done], indices[viable[~done].any(axis=0)]))
        if not (batches := pending):
            break
    return top_indices, depths


def _can_reach_top_k(
    partial_scores: np.ndarray, margin: np.ndarray, k: int
) -> np.ndarray:
    """Return whether each upper bound reaches the k-th highest lower bound of its query."""
    lower_bounds = partial_scores - margin
    lower_bounds.partition(-k, axis=1)
    return partial_scores + margin >= lower_bounds[:, -k, None]


def _search_block(
    k: int, skip_own_id: bool, queries: pa.Table, block: pa.Table
) -> pa.Table:
    names = [field.split()[0] for field in _HITS_SCHEMA.split(", ")]
    if not queries.num_rows or not block.num_rows:
        return pa.table([*[np.zeros(0, np.int64)] * 4, np.zeros(0)], names)
    block = block.sort_by("id")
    query_ids = queries["id"].to_numpy()
    ids = block["id"].to_numpy()
    width = int(max(1, *list_sizes(queries["vector"]), *list_sizes(block["vector"])))
    query_vectors, vectors = _to_matrix(queries["vector"], width), _to_matrix(
        block["vector"], width
    )

    # float64 represents every sum exactly up to 2**53. Fall back to Python integers beyond that.
    score_bound = width * _max_magnitude(query_vectors) * _max_magnitude(vectors) + 1
    exact_dtype = np.float64 if (score_bound + 1) * len(ids) < 1 << 53 else object
    query_vectors, vectors = query_vectors.astype(exact_dtype), vectors.astype(
        exact_dtype
    )

    excluded = np.column_stack(
        [np.searchsorted(ids, query_ids, side) for side in ("left", "right")]
    )
    k = min(k, len(ids))
    top_indices, depths = _find_top_k(
        query_vectors, vectors, excluded * skip_own_id, k, -score_bound
    )
    scores = np.column_stack(
        [(query_vectors * vectors[idx]).sum(axis=1) for idx in top_indices.T]
    )
    rows, ranks = np.nonzero(
        (ids[top_indices] != query_ids[:, None]) | (not skip_own_id)
    )
    hits = [
        query_ids[rows],
        queries["hash"].to_numpy()[rows],
        ids[top_indices[rows, ranks]],
        scores[rows, ranks].clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
        depths[rows] / len(ids),
    ]
    return pa.table(hits, names)


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<long>")
    )
    deduplicated = typed.toDF("id", "vector").dropna().distinct()
    return deduplicated.withColumn("hash", F.xxhash64("id", "vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Find each query's top `k` candidates by inner product, for integer ids and integer vectors.

    Returns `query_id`, a 1-based `rank`, the candidate's id, `score`, and `share_read`, the
    fraction of the block's sorted lists that the query scanned. Ties go to the smaller id, and a
    query with fewer than `k` candidates returns all of them. Each task holds about `block_rows`
    queries and as many candidates. The scan terminates early on lists with few large and many small
    values; dense isotropic vectors need a nearly full scan.

    Rows with a null id or vector are dropped. Rows are deduplicated on id and vector, so rows that
    only share an id are searched and ranked separately. Short vectors are zero-padded. Scores are
    clamped to the int64 range. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    num_groups = max(math.ceil(queries.count() / block_rows), 1)
    num_blocks = max(math.ceil(candidates.count() / block_rows), 1)
    query_df = _prepare_vectors(queries, id_col, vector_col).selectExpr(
        f"int(pmod(hash, {num_groups})) AS query_group",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        "*",
    )
    candidate_df = _prepare_vectors(candidates, id_col, vector_col).selectExpr(
        f"explode(sequence(0, {num_groups - 1})) AS query_group",
        f"int(pmod(hash, {num_blocks})) AS block",
        "id",
        "vector",
    )
    cogrouped = query_df.groupBy("query_group", "block").cogroup(
        candidate_df.groupBy("query_group", "block")
    )
    hits = cogrouped.applyInArrow(partial(_search_block, k, skip_own_id), _HITS_SCHEMA)

    query_window = Window.partitionBy("query_id", "query_hash")
    rank_window = query_window.orderBy(F.desc("score"), "candidate_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select(
        "query_id", "rank", F.col("candidate_id").alias(id_col), "score", "share_read"
    )
