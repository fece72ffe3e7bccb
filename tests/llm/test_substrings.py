import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseload.llm import jobs, jobs_sql
from caseload.llm.substrings import doubling_lengths, remove_repeated_passages
from caseload.runtime import temporary_settings
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)


def expected_dedup_rows(rows, window: int) -> list[tuple]:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    expected = []
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(expected)


def collect_dedup_rows(df) -> list[tuple]:
    return sort_rows(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in df.collect()
    )


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(35) == [1, 2, 3, 5, 9, 18, 35]
    assert doubling_lengths(8) == [1, 2, 4, 8]


def test_job_matches_reference_sql_and_shuffles_texts_once(spark, sample_dir):
    report_df = jobs.repeated_passages(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, jobs_sql.REPEATED_PASSAGES)
    final_plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 3)


@pytest.mark.parametrize(
    ("window", "first_length", "blocks"), [(1, 8, 2), (13, 1, 5), (16, 8, 1)]
)
def test_matches_brute_force_on_repetitive_texts_with_two_word_vocabulary(
    spark, window, first_length, blocks
):
    rng = random.Random(window)
    rows = [
        (doc_id, random_text(doc_id, rng.randrange(60), vocabulary=2))
        for doc_id in range(80)
    ]
    rows += edge_case_rows()
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, first_length, blocks
    )
    assert collect_dedup_rows(deduplicated_df) == expected_dedup_rows(rows, window)


def test_removes_repeated_passages_and_preserves_all_other_bytes(spark):
    passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    prefix = random_text(3, 60_000)
    suffix = random_text(4, 9)
    rows = [
        (1, f"{prefix}\n\n{passage}\n{suffix}"),
        (2, f"  intro\t{passage.replace(' ', '\n ')}"),
        (3, f"a  {short_passage}\r\nb "),
        (4, f"c {short_passage} d"),
        (5, passage.upper()),
        (6, "la " * 36),
        (7, "di " * 35),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "block row N_WORDS payload")
    deduplicated_df = remove_repeated_passages(docs, blocks=3)
    preserved_columns = [name for name in docs.columns if name != "N_WORDS"]
    assert deduplicated_df.columns == [
        *preserved_columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    expected_changes = {
        1: (f"{prefix}\n\n{suffix}", [(60_000, 35)]),
        2: ("  intro\t", [(1, 35)]),
        6: ("", [(0, 36)]),
    }
    expected = [
        (doc_id, "row", *expected_changes.get(doc_id, (text, [])))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "row", "text", "removed_spans")
        == expected
    )


def test_many_identical_rows_do_not_cause_partition_skew(spark):
    text = random_text(1, 200)
    rows = [*[(None, text)] * 4000, (1, f"kept {text}"), (2, random_text(2, 50))]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduplicated_df = remove_repeated_passages(documents(spark, rows), blocks=40)
        actual = deduplicated_df.select(
            "doc_id", "n_removed", F.spark_partition_id()
        ).collect()
    assert Counter(row[:2] for row in actual) == {
        (None, 200): 4000,
        (1, 200): 1,
        (2, 0): 1,
    }
    assert max(Counter(row[2] for row in actual).values()) < len(rows) / 3


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
