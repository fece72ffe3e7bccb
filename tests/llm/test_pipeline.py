from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseload.llm import jobs
from caseload.sources.folders import materialise
from tests.llm.corpora import (
    documents,
    needs_tokenizers,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_quality import ENGLISH_TEXT
from tests.llm.test_simhash import expected_groups
from tests.llm.test_substrings import expected_dedup_rows

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    """Collect each stage's output for sample documents, edge cases and injected duplicates."""
    sample_df = jobs.read_documents(spark, sample_dir)
    clean_df = (
        jobs.document_quality(spark, sample_dir)
        .filter("kept")
        .join(sample_df, "doc_id")
    )
    original = clean_df.orderBy(F.desc("n_words")).first().text
    reversed_texts = [
        " ".join(split_words(original)[start::-2][:150]) for start in (-1, -2)
    ]
    duplicates = [
        original,
        f"{original} PS",
        *(f"{text}\n{ENGLISH_TEXT}" for text in reversed_texts),
    ]
    extra_df = documents(spark, [*edge_case_rows(), *enumerate(duplicates, 5000)])
    docs = sample_df.unionByName(extra_df, allowMissingColumns=True)
    docs = with_conflicting_columns(
        docs, "kept fingerprint n_words n_removed size key n_tokens _others"
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, sample_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_all_stages_except_last_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name][0].__fields__ == results["input"][0].__fields__
        assert {(row.kept, row.n_words, row.size) for row in results[name]} == {
            ("kept", "n_words", "size")
        }


def test_quality_filter_drops_short_texts_and_keeps_most_documents(results):
    filtered = results["quality_rules"]
    assert set(filtered) < set(results["input"]) and len(filtered) > 0.7 * len(
        results["input"]
    )
    assert min(len(split_words(row.text)) for row in filtered) >= 50


def test_near_dedup_keeps_one_document_per_group(results):
    groups = expected_groups(
        [(row.doc_id, row.text) for row in results["quality_rules"]]
    )
    doc_id_counts = Counter(row.doc_id for row in results["simhash_near_dedup"])
    assert doc_id_counts == Counter({group for _, _, group in groups})
    assert not doc_id_counts.keys() & {5000, 5001}


def test_substring_dedup_removes_repeated_passages(results):
    expected = expected_dedup_rows(
        [(row.doc_id, row.text) for row in results["simhash_near_dedup"]], 35
    )
    actual = {row.doc_id: row for row in results["substring_dedup"]}
    assert {i: split_words(row.text) for i, row in actual.items()} == {
        i: w for i, _, _, w in expected if w
    }
    assert "lighthouse" not in actual[5002].text and actual[5002].n_chars == len(
        actual[5002].text
    )


def test_mixing_upsamples_whole_documents_and_all_are_encoded(results):
    deduplicated = results["substring_dedup"]
    mixed = results["source_mixing"]
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in results["byte_bpe"]) == Counter(
        r.doc_id for r in mixed
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in results["byte_bpe"]
    )


@pytest.mark.parametrize(("number", "rows_left"), [(2, 12), (4, 15)])
def test_downstream_stages_handle_edge_case_rows(spark, number, rows_left):
    docs = documents(spark, edge_case_rows()).selectExpr("*", "bigint(NULL) AS n_chars")
    assert (
        len(corpus_pipeline.STAGES[number][1](spark, docs, "").collect()) == rows_left
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    jobs.read_documents(spark, sample_dir).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
