import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from caseload.errors import DataError
from caseload.llm import jobs, mixing
from caseload.runtime import create_local_df, temporary_settings
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def make_documents_df(spark, rows):
    return create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string", "source": "string"}
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Source 'B' has 4,000 words, 'a' 1,000, 'ä' 100 and null 900."""
    sizes_by_source = {
        "B": [2000, *[20] * 100],
        "a": [10] * 100,
        "ä": [50, 50, 0],
        None: [30] * 30,
    }
    rows = [
        (random_text(size, size), source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert mixing.allocate_capped_shares(Fraction(120), [3, 1, 2], [10, 100, 70]) == [
        10,
        40,
        70,
    ]
    assert mixing.allocate_capped_shares(Fraction(120), [1, 0, 1], [10, 100, 0]) == [
        10,
        0,
        0,
    ]
    assert mixing.allocate_capped_shares(Fraction(9), [2, 1], [100, 100]) == [6, 3]


def test_schedule_interleaves_sources_proportionally(spark):
    block_counts = [3000, 0, 1, 700, 1299]
    schedule = (
        mixing.build_source_schedule(spark, block_counts).orderBy("slot").collect()
    )
    assert [row.slot for row in schedule] == list(range(5000))
    seen = Counter()
    for row in schedule:
        assert row.block_no == seen[row.source_no]
        assert abs(row.block_no - row.slot * block_counts[row.source_no] / 5000) < 4
        seen[row.source_no] += 1
    assert [seen[source_no] for source_no in range(5)] == block_counts


def test_each_source_meets_its_target_word_count(docs):
    report = mixing.mix_sources(docs, **jobs.MIX_PARAMS).account().collect()
    targets = {"B": 5250, "a": 1750, "ä": 200, None: 1800}
    assert len(report) == docs.count()
    assert {row.source: row.target for row in report} == targets
    assert {
        s: sum(row.taken for row in report if row.source == s) for s in targets
    } == targets
    assert all(row.size <= row.taken <= 2 * row.size for row in report)


def test_blocks_are_full_and_independent_of_partitioning_and_row_order(spark, docs):
    params = {
        "weights": {"B": 1, "a": 1},
        "volume": 0.5,
        "max_epochs": 3,
        "block_words": 64,
    }
    schedule_df = mixing.mix_sources(docs, **params).schedule()
    segments = schedule_df.orderBy("slot", "block_offset").collect()
    block_offsets = defaultdict(int)
    doc_offsets = defaultdict(int)
    for segment in segments:
        assert segment.block_offset == block_offsets[segment.slot]
        assert segment.first_word == doc_offsets[segment.doc_id, segment.epoch]
        block_offsets[segment.slot] += segment.n_words
        doc_offsets[segment.doc_id, segment.epoch] += segment.n_words
    assert Counter(block_offsets.values()) == {64: 46, 1500 % 64: 2}

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        reordered_docs = make_documents_df(
            spark, random.Random(1).sample(docs.collect(), docs.count())
        )
        rerun_df = mixing.mix_sources(reordered_docs, **params).schedule()
        assert rerun_df.orderBy("slot", "block_offset").collect() == segments


def test_mixing_preserves_text_and_columns_of_edge_case_rows(spark):
    rows = [
        (*row, None if i % 2 else "s") for i, row in enumerate(edge_case_rows() * 2)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "size key taken target slot times"
    )
    mixed_df = mixing.mix_sources(docs, [1], volume=2, max_epochs=2).documents()
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(
        row for row in collect_sorted_rows(docs) * 2 if split_words(row[1])
    )


def test_raises_when_max_sources_is_exceeded(docs):
    with pytest.raises(DataError, match="max_sources"):
        mixing.mix_sources(docs, [1], max_sources=3)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, rows):
    report_df = mixing.mix_sources(
        make_documents_df(spark, rows), **jobs.MIX_PARAMS
    ).account()
    assert collect_sorted_rows(report_df) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
