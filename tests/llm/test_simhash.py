import random
from itertools import combinations

import pytest
import xxhash

from caseload.llm import jobs, simhash
from caseload.llm.frames import replicate_rows_by_key, row_key
from caseload.runtime import create_local_df, temporary_settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower_ascii,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def groups_of(fingerprints, radius: int = 2) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= radius and right not in groups[
            left
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = groups_of(value for _, value in doc_fingerprints)
    pairs_with_id = [pair for pair in doc_fingerprints if pair[0] is not None]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in pairs_with_id if other in groups[value]),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.build_covering_masks(radius)
    assert len(masks) == (2 << radius) - 1
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_clusters(spark):
    rng = random.Random(4)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(0, 64, 3), rng.randrange(2, 7)) for _ in range(400))
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    df = create_local_df(
        spark, [(value,) for value in fingerprints], {"fingerprint": "bigint"}
    )
    roots = [(value, min(group)) for value, group in groups_of(fingerprints).items()]
    clusters_df = simhash.cluster_fingerprints(df, max_bucket=8)
    assert collect_sorted_rows(clusters_df) == sort_rows(
        pair for pair in roots if pair[0] != pair[1]
    )


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    rows = collect_sorted_rows(jobs.read_documents(spark, sample_dir), "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert collect_sorted_rows(jobs.near_duplicates(spark, sample_dir)) == sort_rows(
        expected
    )


def test_groups_edge_case_rows_and_long_near_duplicates(spark):
    long_text = random_text(1, 40_000)
    rows = [*edge_case_rows(), (7, long_text), (5, f"{long_text} and MORE")]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint key root component_id"
    )
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in expected_groups(rows)
    ]
    assert collect_sorted_rows(simhash.find_near_duplicate_groups(docs)) == sort_rows(
        expected
    )
    assert expected[-2][2] == 5


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 80)
    other_text = random_text(2, 80)
    rows = [
        (3, text),
        (2, text.upper()),
        (2, text.upper()),
        (None, text),
        (None, other_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (9, " ")]), "key _key times _times"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, text.upper()),
        (8, None),
        (None, other_text),
    ]


def test_replicate_rows_by_key_shuffles_texts_once(spark):
    docs = documents(spark, edge_case_rows())
    key = row_key("doc_id", "text")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replicated_df = replicate_rows_by_key(
            docs, key, docs.select(key.alias("key")).selectExpr("*", "1 AS times")
        )
        plan = replicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2, "one for the texts and one for the choices"


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
