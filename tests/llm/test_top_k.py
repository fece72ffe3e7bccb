import math
import random

import pytest
from pyspark.sql import functions as F

from caseload.llm import jobs, jobs_sql, top_k
from caseload.runtime import create_local_df
from tests.compare import assert_matches_sql
from tests.llm.corpora import sort_rows, collect_sorted_rows, with_conflicting_columns

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, {"vec_id": "bigint", "vector": "array<bigint>"})


def brute_force_top_k(
    queries, candidates, k: int, skip_own_id: bool = True
) -> list[tuple]:
    hits = []
    for query_id, query_vector in queries:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(hits)


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.NEAREST_EMBEDDINGS)


@pytest.mark.parametrize(
    ("reach", "skip_own_id"), [(1, True), (200, False), (10**9, True)]
)
def test_handles_ties_negatives_and_large_values_across_blocks(
    spark, reach, skip_own_id
):
    rng = random.Random(reach)
    rows = [
        (
            vec_id,
            [rng.randint(-reach, reach) for _ in range(rng.choice([0, 3, 4, 4, 4]))],
        )
        for vec_id in rng.sample(range(-500, 500), 150)
    ]
    result_df = top_k.top_inner_products(
        make_vectors_df(spark, rows[:50]),
        make_vectors_df(spark, rows),
        7,
        skip_own_id,
        block_rows=40,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows[:50], rows, 7, skip_own_id
    )


def test_scan_terminates_early_when_few_values_dominate(spark):
    rows = [
        (vec_id, [1000 // (1 + vec_id), -900 // (1 + vec_id)]) for vec_id in range(400)
    ]
    result_df = top_k.top_inner_products(
        make_vectors_df(spark, [(-1, [2, -1])]), make_vectors_df(spark, rows), 3
    )
    assert collect_sorted_rows(result_df, "vec_id") == [(0,), (1,), (2,)]
    assert result_df.first().share_read <= 0.5


def test_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, None),
        (None, [9, 9]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, rows), "id block score rank hash"
    )
    assert collect_sorted_rows(top_k.top_inner_products(df, df), *RESULT_COLUMNS) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
    ]


def test_quantize_returns_null_for_vectors_with_null_or_non_finite_values(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [1.0, -math.inf], []]
    df = create_local_df(
        spark, [(vector,) for vector in embeddings], {"embedding": "array<float>"}
    )
    actual = [row[0] for row in df.select(top_k.quantize(F.col("embedding"))).collect()]
    assert actual == [[128, -1], None, None, None, None, []]


def test_handles_empty_queries_or_candidates(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_k.top_inner_products(non_empty_df, empty_df).collect() == []
    assert top_k.top_inner_products(empty_df, non_empty_df).collect() == []
