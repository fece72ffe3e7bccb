"""Quality filters based on tokenizer fertility: how efficiently published vocabularies encode text.

Prose produces fairly long and varied tokens. Noise, all-caps text and encoded data produce short
tokens, corrupted encodings trigger byte fallback, and filler text repeats the same few tokens.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import (
    BoundedCache,
    WorkerSingleton,
    sizes_to_offsets,
    list_sizes,
    sum_segments,
    to_strings,
    with_text_columns,
)
from caseload.llm.frames import column, unique_column_name
from caseload.llm.vocabularies import Vocabulary, load_tokenizer
from caseload.llm.words import WordOffsets


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that a text must meet to be kept. Entropy is in bits per token."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Lenient thresholds for vocabularies of 30,000 to 50,000 tokens, which cover Latin script best.
SCRIPT_THRESHOLDS = {
    "latin": QualityThresholds(1.7, 8.0, 0.1, 4.0),
    "cyrillic": QualityThresholds(1.3, 8.0, 0.1, 4.0),
    "greek": QualityThresholds(0.8, 8.0, 0.3, 4.0),
    "hebrew": QualityThresholds(0.7, 8.0, 0.3, 4.0),
    "arabic": QualityThresholds(0.7, 8.0, 0.3, 4.0),
    "indic": QualityThresholds(0.3, 8.0, 1.0, 3.0),
    "cjk": QualityThresholds(0.5, 4.0, 0.7, 4.0),
    "hangul": QualityThresholds(0.5, 4.0, 0.7, 4.0),
    "other": QualityThresholds(0.3, 8.0, 1.0, 3.0),
}
# Overrides for languages that these vocabularies cover better than others in the same script.
LANGUAGE_THRESHOLDS = {
    "en": QualityThresholds(1.85, 8.0, 0.05, 4.0),
    "de": QualityThresholds(1.9, 8.0, 0.1, 4.0),
}

# UTF-8 lead byte ranges for the letters of each script. Indic includes Thai and Lao.
_LEAD_BYTES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "cyrillic": [(0xD0, 0xD3)],
    "greek": [(0xCE, 0xCF)],
    "hebrew": [(0xD7, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "indic": [(0xE0, 0xE0)],
    "cjk": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
    "other": [(0xD4, 0xD6), (0xDC, 0xDF), (0xE1, 0xE1)],
}
# UTF-8 lead byte ranges for non-whitespace characters.
_WORD_LEAD_BYTES = [(0x00, 0x08), (0x0E, 0x1F), (0x21, 0x7F), (0xC0, 0xFF)]
_SYMBOLS = list(b"#*$%&|<>")

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, vocabulary string, n_tokens long, fallback_share double, token_entropy double
"""


def _count_bytes(histograms: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return sum(histograms[:, low : high + 1].sum(axis=1) for low, high in ranges)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, n_distinct: int) -> int:
    """Count the words covered by a trigram that occurs more than once in the same text."""
    bigrams = word_ids[:-2] * n_distinct + word_ids[1:-1]
    if n_distinct**3 >= 1 << 63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n_distinct + word_ids[2:]
    order = trigrams.argsort()
    sorted_trigrams = trigrams[order]
    duplicate_idx = np.flatnonzero(sorted_trigrams[1:] == sorted_trigrams[:-1])
    if not len(duplicate_idx):
        return 0
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[
        np.append(order[duplicate_idx], order[duplicate_idx + 1])[:, None]
        + np.arange(3)
    ] = True
    return int(is_covered.sum())


def _compute_entropies(token_ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Compute each text's token entropy from flattened token IDs and per-text token counts."""
    keys = np.repeat(np.arange(len(n_tokens)) << 32, n_tokens)
    keys |= token_ids
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = keys >> 32
    probabilities = counts / n_tokens[text_indices]
    return np.bincount(
        text_indices, -probabilities * np.log2(probabilities), len(n_tokens)
    )


class _MetricsCalculator:
    """Compute metrics for batches of texts using the given vocabularies, caching tokens per word."""

    def __init__(self, vocab_files: list[tuple[str, str, bytes]]) -> None:
        self._names = [name for name, _, _ in vocab_files]
        self._tokenizers = [
            load_tokenizer(suffix, content) for _, suffix, content in vocab_files
        ]
        self._fallback_ids = [
            np.array(tokenizer.fallback_ids(), int) for tokenizer in self._tokenizers
        ]
        self._tokens = BoundedCache(self._encode)

    def _encode(self, words: pa.LargeBinaryArray) -> pa.StructArray:
        word_batches = list(batched(to_strings(words), 4096))
        id_list_type = pa.list_(pa.int32())
        encodings = [
            pa.chunked_array(
                map(tokenizer.encode_words, word_batches), id_list_type
            ).combine_chunks()
            for tokenizer in self._tokenizers
        ]
        return pa.StructArray.from_arrays(encodings, self._names)

    def _fertility(
        self, words: WordOffsets, word_ids: np.ndarray, distinct_words: pa.Array
    ) -> list[np.ndarray]:
        encodings = self._tokens(distinct_words).flatten()
        token_counts = np.array(
            [sum_segments(list_sizes(ids)[word_ids], words.bounds) for ids in encodings]
        )
        best_vocab = token_counts.argmin(axis=0)
        n_tokens = token_counts.min(axis=0)
        n_fallback = np.zeros(len(best_vocab))
        entropy = np.zeros(len(best_vocab))
        for vocab_idx, id_lists in enumerate(encodings):
            is_selected = best_vocab == vocab_idx
            ids = (
                id_lists.take(word_ids[np.repeat(is_selected, words.counts)])
                .flatten()
                .to_numpy()
            )
            is_fallback = np.isin(ids, self._fallback_ids[vocab_idx], kind="table")
            n_fallback += sum_segments(
                is_fallback, sizes_to_offsets(n_tokens * is_selected)
            )
            entropy += _compute_entropies(ids, n_tokens * is_selected)
        return [
            np.take(self._names, best_vocab),
            n_tokens,
            n_fallback / np.maximum(n_tokens, 1),
            entropy,
        ]

    def measure(self, texts: pa.LargeBinaryArray) -> list:
        """Compute the `_METRICS_SCHEMA` columns for a batch of texts."""
        words = WordOffsets(texts)
        raw_texts = texts.to_pylist()
        histograms = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in raw_texts
            ]
        )
        letters_per_script = [
            _count_bytes(histograms, ranges) for ranges in _LEAD_BYTES.values()
        ]
        word_ids, distinct_words = words.coded()
        word_ids_per_text = np.split(word_ids.astype(np.int64), words.bounds[1:-1])
        return [
            words.counts,
            _count_bytes(histograms, _WORD_LEAD_BYTES),
            histograms[:, _SYMBOLS].sum(axis=1),
            [_count_duplicate_lines(text) for text in raw_texts],
            [
                _count_repeated_words(ids, len(distinct_words))
                for ids in word_ids_per_text
            ],
            np.take(list(_LEAD_BYTES), np.argmax(letters_per_script, axis=0)),
            *self._fertility(words, word_ids, distinct_words),
        ]


def with_quality_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], text_col: str = "text"
) -> DataFrame:
    """Add quality metrics computed over each full text, in one pass and without a shuffle.

    - `n_words`, `word_chars`, `n_symbols`: the number of words, of code points in words, and of
      characters in `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in trigrams that occur more than once in the text.
    - `script`: the script with the most letters. Ties and texts without letters default to Latin.
    - `vocabulary`: the vocabulary that encodes the words in the fewest tokens (the first, if tied).
      It determines `n_tokens`, `fallback_share` (the fraction of raw byte tokens), `token_entropy`
      and `chars_per_token`. Symbols count toward tokens but not characters. Whitespace is not
      encoded, so layout has no effect.

    For null or blank text, `chars_per_token` is null and all other numeric metrics are 0. Existing
    columns with these names are overwritten.
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    calculator = WorkerSingleton(
        docs.sparkSession,
        [astuple(vocab) for vocab in vocabularies],
        _MetricsCalculator,
    )
    metrics_df = with_text_columns(
        docs, text_col, lambda batch: calculator.get().measure(batch), _METRICS_SCHEMA
    )
    chars_per_token = F.expr("try_divide(word_chars - n_symbols, n_tokens)")
    return metrics_df.withColumn("chars_per_token", chars_per_token)


def _lookup_thresholds(
    key: Column, thresholds_by_key: Mapping[str, QualityThresholds]
) -> Column:
    """Return the thresholds for a language or script as a struct, or null if none are defined."""
    lookup_expr = F.lit(None)
    for name, thresholds in thresholds_by_key.items():
        literals = (
            F.lit(float(getattr(thresholds, field.name))).alias(field.name)
            for field in fields(thresholds)
        )
        lookup_expr = F.when(key == name, F.struct(*literals)).otherwise(lookup_expr)
    return lookup_expr


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    language_bands: Mapping[str, QualityThresholds] = LANGUAGE_THRESHOLDS,
    script_bands: Mapping[str, QualityThresholds] = SCRIPT_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Add the `with_quality_metrics` columns, followed by `base_failed`, `reason` and `kept`.

    A text fails the base rules if it has too few words or too many words in repeated trigrams.
    Other texts are checked against their language's thresholds in `language_bands`, falling back to
    their script's thresholds. `script_bands` overrides individual entries of `SCRIPT_THRESHOLDS`.
    `reason` names the first rule that failed.

    Thresholds are inclusive. Null or blank text fails as too short. The language column may be null
    or missing. Rows are evaluated independently, so duplicate rows get the same result and empty
    input returns an empty result.
    """
    temp_language_col = unique_column_name(docs, "language")
    thresholds_col = unique_column_name(docs, "band")
    language = column(language_col) if language_col in docs.columns else F.lit(None)
    tagged_df = docs.withColumn(temp_language_col, language.cast("string"))
    resolved_thresholds = F.coalesce(
        _lookup_thresholds(F.col(temp_language_col), language_bands),
        _lookup_thresholds(F.col("script"), {**SCRIPT_THRESHOLDS, **script_bands}),
    )
    thresholds = F.col(thresholds_col)
    is_too_short = F.col("n_words") < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(F.col("fallback_share") > thresholds.max_fallback_share, "byte_fallback")
        .when(F.col("chars_per_token") < thresholds.min_chars_per_token, "short_tokens")
        .when(F.col("chars_per_token") > thresholds.max_chars_per_token, "long_tokens")
        .when(F.col("token_entropy") < thresholds.min_entropy, "low_entropy")
    )
    result_columns = {
        "base_failed": is_too_short | is_repetitive,
        "reason": reason,
        "kept": reason.isNull(),
    }
    metrics_df = with_quality_metrics(tagged_df, vocabularies, text_col).withColumn(
        thresholds_col, resolved_thresholds
    )
    return metrics_df.withColumns(result_columns).drop(
        temp_language_col, thresholds_col
    )


def drop_low_quality(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], **rules
) -> DataFrame:
    """Return the rows that pass `evaluate_quality` under `rules`, with all columns unchanged."""
    row_col = unique_column_name(docs, "row")
    evaluated_df = evaluate_quality(
        docs.withColumn(row_col, F.struct("*")), vocabularies, **rules
    )
    return evaluated_df.filter("kept").select(f"{row_col}.*")
