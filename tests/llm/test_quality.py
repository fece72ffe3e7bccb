import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from caseload.llm import jobs, jobs_sql, quality
from caseload.llm.vocabularies import Vocabulary, load_tokenizer
from caseload.runtime import create_local_df
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    documents,
    needs_tokenizers,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

pytestmark = needs_tokenizers

# Synthetic prose samples.
ENGLISH_TEXT = (
    "The harbour opened early that morning, and the first boats were back before the market had "
    "set out its tables. Nobody could remember a calmer week in November. Children walked along "
    "the wall on their way to school, counting gulls, while their parents argued about the price "
    "of fuel and whether the old lighthouse would ever be painted again."
)
RUSSIAN_TEXT = (
    "Утром в городе шёл тёплый дождь, и люди спешили на работу под большими зонтами. Возле старого "
    "моста открылась новая библиотека, где каждый вечер читают книги для детей. Учитель истории "
    "рассказал нам, как раньше по этой реке возили лес и соль. После урока мы долго гуляли по "
    "набережной и говорили о том, куда поедем летом."
)


@pytest.fixture(scope="module")
def vocabularies() -> list[Vocabulary]:
    return [Vocabulary.read(name) for name in jobs.FERTILITY_VOCABULARIES]


def test_base_counts_match_reference_sql(spark, sample_dir, tmp_path):
    repeated_lines = "a b c d\n\n \na b c d\r\na b c d\n \nx x x x"
    extra_df = documents(
        spark,
        [
            *edge_case_rows()[:-4],
            (2000, repeated_lines),
            (2001, random_text(1, 50_000, 90)),
        ],
    )
    docs = jobs.read_documents(spark, sample_dir).unionByName(
        extra_df, allowMissingColumns=True
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.document_quality(spark, tmp_path)
    assert_matches_sql(
        report_df.select(report_df.columns[:7]), tmp_path, jobs_sql.BASE_QUALITY_COUNTS
    )


def test_fertility_metrics_match_sentencepiece(spark, vocabularies):
    tokenizer = SentencePieceProcessor(model_proto=vocabularies[0].content)
    docs = documents(spark, [*edge_case_rows(), (1, ENGLISH_TEXT), (2, RUSSIAN_TEXT)])
    metrics = quality.with_quality_metrics(docs, vocabularies[:1]).collect()
    assert len(metrics) == docs.count()
    for row in metrics:
        ids = [
            token for word in split_words(row.text) for token in tokenizer.encode(word)
        ]
        probabilities = [count / len(ids) for count in Counter(ids).values()]
        assert row.n_tokens == len(ids)
        assert row.fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / (len(ids) or 1)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )
        assert row.chars_per_token == (
            (row.word_chars - row.n_symbols) / len(ids) if ids else None
        )


def test_megabyte_word_is_measured_without_truncation(spark, vocabularies):
    [row] = quality.with_quality_metrics(
        documents(spark, [(1, "ab" * 500_000)]), vocabularies
    ).collect()
    assert (row.n_words, row.word_chars) == (
        1,
        1_000_000,
    ) and 2 <= row.chars_per_token <= 4


def test_json_and_tiktoken_formats_have_same_fallback_tokens():
    files = [
        Vocabulary.read(name) for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken")
    ]
    json_ids, tiktoken_ids = (
        set(load_tokenizer(file.suffix, file.content).fallback_ids()) for file in files
    )
    assert json_ids == tiktoken_ids and len(json_ids) >= 128


def test_each_rule_rejects_low_quality_text_with_expected_reason(spark, vocabularies):
    rng = random.Random(1)
    # Deliberately corrupted synthetic texts.
    runes = (
        "".join(chr(rng.randrange(0x16A0, 0x16EA)) for _ in "ab") for _ in range(20)
    )
    gibberish = ("".join(rng.choices("qxzjkQXZJK7", k=6)) for _ in range(60))
    cases = [
        (None, ENGLISH_TEXT),
        (None, RUSSIAN_TEXT),
        (None, " ".join(ENGLISH_TEXT.split()[:50])),
        ("too_short", " ".join(ENGLISH_TEXT.split()[:49])),
        ("too_short", None),
        ("repetitive", f"{ENGLISH_TEXT} {ENGLISH_TEXT}"),
        ("byte_fallback", " ".join([ENGLISH_TEXT, *runes])),
        ("short_tokens", " ".join(gibberish)),
        (
            "low_entropy",
            " ".join(rng.choices("buy now best free hot new win top".split(), k=60)),
        ),
    ]
    docs = documents(spark, enumerate(text for _, text in cases))
    result_df = quality.evaluate_quality(
        with_conflicting_columns(docs, "kept Reason script _band"), vocabularies
    )
    expected = [
        (doc_id, reason, not reason) for doc_id, (reason, _) in enumerate(cases)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "reason", "kept") == expected


def test_language_thresholds_override_script_thresholds_and_columns_are_preserved(
    spark, vocabularies
):
    rows = [
        (1, ENGLISH_TEXT, "xx"),
        (2, ENGLISH_TEXT, None),
        (3, ENGLISH_TEXT, "yy"),
        (3, ENGLISH_TEXT, "yy"),
    ]
    docs = create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string", "lang": "string"}
    )
    docs = with_conflicting_columns(docs, "kept n_words _row")
    strict_thresholds = {"xx": quality.QualityThresholds(7.0, 8.0, 0.0, 4.0)}
    filtered_df = quality.drop_low_quality(
        docs, vocabularies, language_bands=strict_thresholds
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id > 1")
    )
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_filter_decisions_match_labels(spark, study_dir):
    labels_df = spark.read.parquet(f"{study_dir}/labels.parquet")
    labeled_df = (
        jobs.document_quality(spark, study_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_handles_empty_input(spark, vocabularies):
    assert quality.evaluate_quality(documents(spark, []), vocabularies).collect() == []
