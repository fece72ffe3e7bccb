import os
from dataclasses import replace

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseload.llm import jobs
from caseload.llm.token_counts import CountCache, count_tokens
from caseload.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    documents,
    sort_rows,
    needs_tokenizers,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers


def load_reference_token_counter(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(jobs.COUNTING_VOCABULARY)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, tmp_path, name):
    rows = [*edge_case_rows(), (1, random_text(1, 30_000)), (2, "two words")]
    docs = with_conflicting_columns(
        documents(spark, rows), "key digest n_tokens n_bytes"
    )
    count = load_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), count(text), False)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(docs, Vocabulary.read(name), tmp_path)
    ) == sort_rows(expected)


def test_job_flags_documents_over_token_limit(spark, sample_dir):
    count = load_reference_token_counter(jobs.COUNTING_VOCABULARY)
    rows = collect_sorted_rows(jobs.read_documents(spark, sample_dir), "doc_id", "text")
    report_df = jobs.document_token_counts(spark, sample_dir)
    actual = collect_sorted_rows(report_df, "doc_id", "n_tokens", "over_limit")
    assert actual == sort_rows(
        (doc_id, count(text), count(text) > 2048) for doc_id, text in rows
    )


def test_appends_only_distinct_cache_misses(spark, tmp_path, vocabulary):
    cache = CountCache(spark, tmp_path, vocabulary.version())
    count_tokens(
        documents(spark, enumerate(["a b", " a\n\nb", "c"])), vocabulary, tmp_path
    )
    assert cache.counts().count() == 2

    # A digest cached by two jobs must not produce duplicate output rows.
    cache.append(cache.counts())
    second_run_df = count_tokens(
        documents(spark, enumerate(["a\tb", "d e f"])), vocabulary, tmp_path
    )
    assert collect_sorted_rows(second_run_df) == [(0, 3, 2, True), (1, 5, 3, False)]
    assert cache.counts().count() == 5


def test_vocabulary_version_depends_on_content_not_name(vocabulary):
    assert replace(vocabulary, name="copy.json").version() == vocabulary.version()
    assert (
        replace(vocabulary, content=vocabulary.content + b" ").version()
        != vocabulary.version()
    )


def test_handles_empty_input(spark, tmp_path, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary, tmp_path).count() == 0
