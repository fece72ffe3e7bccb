import math
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from caseload.llm import jobs
from caseload.llm.batches import sizes_to_offsets
from caseload.llm.hidden_markov import HiddenMarkovModel
from caseload.llm.language_model import fit_language_model, score_documents
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)

SEQUENCES = [[0, 3, 1], [2], [], [1, 1, 0, 2, 3], [3, 0, 0]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES).astype(int), sizes_to_offsets(
    [len(seq) for seq in SEQUENCES]
)


@pytest.fixture(params=[1, 2, 100], ids="segments of {}".format)
def toy_model(request, monkeypatch) -> HiddenMarkovModel:
    monkeypatch.setattr("caseload.llm.hidden_markov._SEGMENT_SYMBOLS", request.param)
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: math.prod(model.initial[list(path[:1])])
        * math.prod(model.transition[step] for step in pairwise(path))
        * math.prod(model.emission[pair] for pair in zip(symbols, path))
        for path in product(range(3), repeat=len(symbols))
    }


def tokenize(text: str | None) -> list:
    return [*split_words(lower_ascii(text)), None]


def expected_unigram_scores(
    counts: Counter, text: str | None
) -> tuple[int, int, float]:
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, abs=1e-7),
    )


def test_forward_algorithm_matches_brute_force(toy_model):
    expected = [
        math.log10(sum(path_probabilities(toy_model, seq).values()))
        for seq in SEQUENCES
    ]
    assert toy_model.log10_likelihoods(*PACKED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_brute_force(toy_model):
    expected = np.zeros((2 + 3 + 4, 3))
    for symbols in filter(None, SEQUENCES):
        paths = path_probabilities(toy_model, symbols)
        total = sum(paths.values())
        expected[0, 0] += math.log10(total)
        for path, probability in paths.items():
            rows = [
                1,
                *(2 + state for state in path[:-1]),
                *(5 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (rows, [*path, *path]), probability / total)
    assert toy_model.expected_counts(*PACKED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_peak_memory_is_bounded_by_group_size(monkeypatch):
    max_cells, rng = 1 << 21, np.random.default_rng(1)
    monkeypatch.setattr("caseload.llm.hidden_markov._CELLS_AT_ONCE", max_cells)
    transition = rng.dirichlet(np.ones(8), 8)
    emission = rng.dirichlet(np.ones(50), 8).T
    model = HiddenMarkovModel(transition[0], transition, emission)
    symbols = rng.integers(0, 50, 800_000)
    offsets = sizes_to_offsets([100] * 8000)
    tracemalloc.start()
    try:
        counts = model.expected_counts(symbols, offsets)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts[2 + 8 :].sum(axis=1) == pytest.approx(np.bincount(symbols))
    assert peak < 3 * max_cells * counts.itemsize


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, study_dir
):
    texts = dict(
        jobs.read_documents(spark, study_dir).select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out for token in tokenize(texts[i])
    )
    scores = jobs.language_model_scores(spark, study_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    assert {row.train_tokens for row in scores} == {counts.total()}
    for row in scores:
        assert row.held_out == (row.doc_id in held_out)
        expected = expected_unigram_scores(counts, texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == expected
    beats_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_hidden_states_learn_word_order(spark):
    rng = random.Random(1)
    word_classes = [
        "the a".split(),
        "cat dog owl".split(),
        "runs. sleeps. eats.".split(),
    ]
    texts = [
        " ".join(rng.choice(words) for words in word_classes * 20) for _ in range(31)
    ]
    train_df = documents(spark, enumerate(texts[1:])).coalesce(2)
    model = fit_language_model(train_df, states=6, iterations=8)
    assert all(current > previous for previous, current in pairwise(model.likelihoods))
    shuffled_text = " ".join(rng.sample(texts[0].split(), 60))
    scores_df = score_documents(
        documents(spark, [(0, texts[0]), (1, shuffled_text)]), model
    )
    original_row, shuffled_row = scores_df.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > shuffled_row.score + 5


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    rows = [*edge_case_rows(), (1, random_text(1, 30_000))]
    docs = with_conflicting_columns(
        documents(spark, rows), "score token count row rest"
    )
    counts = Counter(token for _, text in rows for token in tokenize(text))
    results = []
    for limit in (5, 10_000):
        model = fit_language_model(
            docs, iterations=1, symbol_words=5, broadcast_words=limit
        )
        scores = score_documents(docs, model).collect()
        results.append(
            sorted(scores, key=lambda row: (row.doc_id or 0, row.base_score))
        )
    joined, broadcast = results
    assert [row.score for row in joined] == pytest.approx(
        [row.score for row in broadcast]
    )
    assert len(joined) == len(rows) and all(-math.inf < row.score < 0 for row in joined)
    for doc_id, text in rows:
        assert (doc_id, *expected_unigram_scores(counts, text)) in [
            row[:4] for row in joined
        ]


def test_each_word_in_large_vocabulary_has_distinct_emissions(spark):
    # Two synthetic languages of 3,000 words each. All words have the same shape and frequency.
    rng = random.Random(1)
    vocab_a, vocab_b = ([f"{letter}{i:04}" for i in range(3000)] for letter in "ab")
    texts = [
        " ".join(rng.sample(words, len(words))) for words in [vocab_a, vocab_b] * 6
    ]
    model = fit_language_model(
        documents(spark, enumerate(texts)).coalesce(2), iterations=1
    )
    single_word_docs = documents(spark, enumerate(vocab_a + vocab_b))
    scores = score_documents(single_word_docs, model).collect()
    assert len({round(row.base_score, 11) for row in scores}) == 1
    assert len({round(row.score, 11) for row in scores}) == 6000


def test_training_results_match_for_broadcast_and_joined_emissions(spark):
    rows = [*edge_case_rows(), *((i, random_text(i, 700 * i)) for i in range(7))]
    train_df = documents(spark, rows).coalesce(2)
    unseen_rows = [(-1, random_text(99, 300, vocabulary=6000))]
    eval_df = documents(spark, enumerate(text for _, text in rows + unseen_rows))
    *joined_models, broadcast_model = (
        fit_language_model(train_df, iterations=2, broadcast_words=limit)
        for limit in (0, 500, 10_000)
    )
    expected = dict(
        score_documents(eval_df, broadcast_model).select("doc_id", "score").collect()
    )
    assert broadcast_model.states.tail is None
    for model in joined_models:
        assert model.states.tail.count() > 1000
        assert model.likelihoods == pytest.approx(
            broadcast_model.likelihoods, rel=1e-10
        )
        scores = dict(
            score_documents(eval_df, model).select("doc_id", "score").collect()
        )
        assert scores == pytest.approx(expected, rel=1e-10)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(documents(spark, []), iterations=1)
    assert score_documents(documents(spark, []), model).collect() == []
    [row] = score_documents(documents(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
