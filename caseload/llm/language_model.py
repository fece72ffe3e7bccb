"""Score documents with a hidden Markov model (HMM) and a unigram baseline.

Each text is tokenized into words, with A to Z lowercased, plus one end token. The hidden states
emit every word seen at least five times, with no limit on the number of such words. A rarer word
is emitted as its word shape and then drawn from the word counts for that shape, so the model
covers the whole vocabulary.

A token is a 60-bit word hash followed by 4 shape bits. The vocabulary is kept as a DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import (
    WorkerSingleton,
    binary_array,
    sizes_to_offsets,
    list_array,
    sum_segments,
    iter_text_slices,
    with_text_columns,
)
from caseload.llm.frames import column
from caseload.llm.hidden_markov import (
    SYMBOL_DTYPE,
    DistributedHmm,
    baum_welch,
    unpack_sequences,
)
from caseload.llm.words import WordOffsets
from caseload.runtime import temporary_settings
from caseload.sources.folders import materialise

# A word shape combines one of four endings (digit, end of sentence, other punctuation, anything
# else) with one of four length buckets. Symbol IDs are assigned to shapes first, then to the end
# token and the frequent words.
_NUM_SHAPES = 16
_ENDINGS = np.zeros(256, np.int64)
_ENDINGS[list(punctuation.encode())] = 1
_ENDINGS[list(b".!?")] = 2
_ENDINGS[list(digits.encode())] = 3
_END_TOKEN = 0
_SHAPE_TOKENS = _NUM_SHAPES + np.arange(_NUM_SHAPES)

_MIN_SYMBOL_COUNT = 5
_SEQUENCE_SCHEMA = "symbols binary, rest array<long>"
_PARTIAL_SCORES_SCHEMA = (
    f"n_tokens long, n_known long, base_score double, score double, {_SEQUENCE_SCHEMA}"
)
# Each training step materializes its result, so its shuffle files are not read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_LIMIT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}
# Prevent local data from being embedded in the query plan as one object per row.
_NO_LOCAL_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": "0"}


def _tokens(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return the flattened tokens with per-text offsets."""
    words = WordOffsets(texts, lower=True)
    length_bucket = np.minimum((words.ends - words.starts - 1) >> 2, 3)
    shapes = length_bucket << 2 | _ENDINGS[words.data[words.ends - 1]]
    tokens = words.hashes().view(np.int64) & -_NUM_SHAPES | shapes
    return np.insert(tokens, words.bounds[1:], _END_TOKEN), sizes_to_offsets(
        words.counts + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_counts = (
            np.unique_counts(_tokens(texts)[0])
            for texts in iter_text_slices(batch["text"])
        )
        partial_counts = pa.concat_tables(
            pa.table(list(pair), ["token", "count"]) for pair in slice_counts
        )
        totals = partial_counts.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches(1 << 16)


class _Lexicon:
    """Lookup table of the most frequent tokens and their counts.

    The end token comes first. The leading entries have dedicated HMM symbols.
    """

    def __init__(self, head: tuple[np.ndarray, np.ndarray, int]) -> None:
        tokens, counts, self._own_symbols = head
        self._index = pd.Index(tokens)
        self._counts = np.append(counts, 0)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        indices = self._index.get_indexer(tokens)
        has_symbol = (indices >= 0) & (indices < self._own_symbols)
        symbols = np.where(
            has_symbol, indices + _NUM_SHAPES, tokens & (_NUM_SHAPES - 1)
        )
        return symbols.astype(SYMBOL_DTYPE), self._counts[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `likelihoods` holds the symbols' log10 likelihood before each update."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    least_for_symbol: int
    shape_totals: np.ndarray
    lexicon: WorkerSingleton
    states: DistributedHmm
    likelihoods: list[float]


def _find_count_threshold(count_histogram: pd.DataFrame, max_words: int) -> int:
    """Return the lowest count threshold that selects at most `max_words` words."""
    cumulative_words = (
        count_histogram.groupby("count")["words"]
        .sum()
        .sort_index(ascending=False)
        .cumsum()
    )
    counts_over_limit = cumulative_words.index[cumulative_words > max_words]
    return int(counts_over_limit[0]) + 1 if len(counts_over_limit) else 1


def _build_sequence_columns(
    tokens: np.ndarray, offsets: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> list[pa.Array]:
    """Build the `_SEQUENCE_SCHEMA` columns. A later join resolves tokens not in the lexicon."""
    is_tail = counts == 0
    packed = np.where(is_tail, ~symbols, symbols).view(np.uint8)
    tail_tokens = list_array(tokens[is_tail], sizes_to_offsets(is_tail)[offsets])
    return [binary_array(packed, offsets * SYMBOL_DTYPE.itemsize), tail_tokens]


def _encode(
    batches: Iterator[pa.RecordBatch], lexicon: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    """Encode each slice of texts as one row, so each tail token is looked up once per slice."""
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            tokens, offsets = _tokens(texts)
            symbols, tail_tokens = _build_sequence_columns(
                tokens, offsets, *lexicon.get().look_up(tokens)
            )
            arrays = symbols.cast(pa.binary()), tail_tokens.flatten()
            columns = [
                list_array(values, np.array([0, len(values)])) for values in arrays
            ]
            yield pa.record_batch(columns, ["symbols", "rest"])


def _with_row_id(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.drop("text").withColumn("row", F.monotonically_increasing_id())


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    symbol_words: int | None = None,
    broadcast_words: int = 1 << 19,
    seed: int = 0,
    text_col: str = "text",
) -> LanguageModel:
    """Count tokens and train the HMM, using all documents in every iteration.

    Every word seen at least five times gets its own emission probabilities, unless `symbol_words`
    limits the model size. Counts and emissions for at most `broadcast_words` words are broadcast
    to the executors and the rest are joined, which affects performance but not scores. The word
    count histogram is collected to the driver and has at most `32 * sqrt(tokens)` small rows.

    Null or blank text yields only an end token. Duplicate rows are all counted. Words with equal
    counts are treated the same. With empty input, the states are uniform and every word is unknown.
    """
    if states < 1 or min(symbol_words or 0, broadcast_words) < 0:
        raise ValueError(
            "states must be positive, symbol_words and broadcast_words not negative"
        )
    spark = docs.sparkSession
    texts_df = docs.select(column(text_col).cast("string").alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "token long, count long")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        vocabulary_df = materialise(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )

    words_df = vocabulary_df.where(F.col("token") != _END_TOKEN)
    shape = F.col("token").bitwiseAND(_NUM_SHAPES - 1).alias("shape")
    count_histogram = (
        words_df.groupBy(shape, "count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .to_pandas()
    )
    min_head_count = _find_count_threshold(count_histogram, broadcast_words)
    head_df = vocabulary_df.where(
        (F.col("count") >= min_head_count) | (F.col("token") == _END_TOKEN)
    )
    tokens, counts = (values.to_numpy() for values in head_df.toArrow().columns)
    n_end_tokens = int(counts[tokens == _END_TOKEN].sum())
    is_word = tokens != _END_TOKEN
    order = np.lexsort((tokens[is_word], -counts[is_word]))
    tokens = tokens[is_word][order]
    counts = counts[is_word][order]

    min_symbol_count = _MIN_SYMBOL_COUNT
    if symbol_words is not None:
        min_symbol_count = max(
            _find_count_threshold(count_histogram, symbol_words), min_symbol_count
        )
    n_token_symbols = 1 + int((counts >= min_symbol_count).sum())
    tokens = np.append(_END_TOKEN, tokens)
    counts = np.append(n_end_tokens, counts)
    lexicon = WorkerSingleton(spark, (tokens, counts, n_token_symbols), _Lexicon)
    rare_bins = count_histogram[count_histogram["count"] < min_symbol_count]
    words_per_shape = np.bincount(rare_bins["shape"], rare_bins["words"], _NUM_SHAPES)
    tokens_per_shape = np.bincount(
        rare_bins["shape"], rare_bins["words"] * rare_bins["count"], _NUM_SHAPES
    )

    head_symbols = {
        "token": np.append(_SHAPE_TOKENS, tokens[:n_token_symbols]),
        "count": np.append(tokens_per_shape.astype(np.int64), counts[:n_token_symbols]),
        "symbol": np.arange(_NUM_SHAPES + n_token_symbols),
    }
    tail_df = words_df.where(
        F.col("count").between(min_symbol_count, min_head_count - 1)
    )
    with temporary_settings(spark, _NO_LOCAL_RELATION_CONF):
        alphabet_df = spark.createDataFrame(pa.table(head_symbols))
    alphabet_df = materialise(
        alphabet_df.unionByName(tail_df, allowMissingColumns=True)
    )
    encode = partial(_encode, lexicon=lexicon)
    sequences_df = _with_row_id(
        texts_df.mapInArrow(encode, "symbols array<binary>, rest array<long>")
    )
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF | _ARROW_BATCH_LIMIT_CONF):
        hmm, likelihoods = baum_welch(
            sequences_df, alphabet_df, states, iterations, seed
        )
    return LanguageModel(
        vocabulary=vocabulary_df,
        train_tokens=n_end_tokens
        + int(count_histogram["words"] @ count_histogram["count"]),
        distinct_tokens=(n_end_tokens > 0) + int(count_histogram["words"].sum()),
        least_for_symbol=min_symbol_count,
        shape_totals=tokens_per_shape + words_per_shape + 1,
        lexicon=lexicon,
        states=hmm,
        likelihoods=likelihoods,
    )


def _score_counts(texts: pa.LargeBinaryArray, lexicon: WorkerSingleton) -> list:
    """Build the `_PARTIAL_SCORES_SCHEMA` columns: scores from lexicon counts, plus the sequences."""
    tokens, offsets = _tokens(texts)
    symbols, counts = lexicon.get().look_up(tokens)
    log_weights = np.log10(counts + 1)
    sums = (
        sum_segments(x, offsets)
        for x in (counts > 0, log_weights, log_weights * (symbols < _NUM_SHAPES))
    )
    return [
        np.diff(offsets),
        *sums,
        *_build_sequence_columns(tokens, offsets, symbols, counts),
    ]


def _score_with_hmm(head: WorkerSingleton, shape_totals: np.ndarray) -> Column:
    """Return each row's log10 HMM likelihood minus the log10 total weight of each shape emitted."""
    log_shape_totals = np.log10(shape_totals)

    def score(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for hmm, symbols, offsets, symbol_ids, _ in unpack_sequences(
                head.get(), *columns
            ):
                shape_idx = np.flatnonzero(
                    symbols < np.searchsorted(symbol_ids, _NUM_SHAPES)
                )
                log_norms = sum_segments(
                    log_shape_totals[symbol_ids[symbols[shape_idx]]],
                    shape_idx.searchsorted(offsets),
                )
                yield pa.array(hmm.log10_likelihoods(symbols, offsets) - log_norms)

    return F.arrow_udf(score, "double")(F.array("symbols"), "rest", "joined")


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the log10 probability of the whole text, summed exactly over all state paths; scaling
    prevents underflow at any length. Within its shape, a word with count `c` has weight `c + 1`,
    and unknown words share an extra weight of 1. `base_score` is the sum of
    `log10((c + 1) / (N + V + 1))` for `N` training tokens, of which `V` are distinct. `n_known`
    counts the tokens seen in training.

    Null or blank text is scored as an end token. Duplicate rows and rows with a null ID are
    preserved. Other columns are ignored, and empty input returns an empty result.
    """
    texts_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    score_counts = partial(_score_counts, lexicon=model.lexicon)
    scored_df = materialise(
        _with_row_id(
            with_text_columns(texts_df, "text", score_counts, _PARTIAL_SCORES_SCHEMA)
        )
    )
    log_weight = F.log10(F.col("count") + 1)
    is_rare = F.col("count") < model.least_for_symbol
    tail_scores_df = (
        scored_df.select("row", F.explode("rest").alias("token"))
        .join(model.vocabulary.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(F.count("*"), F.sum(log_weight), F.sum(F.when(is_rare, log_weight)))
        .toDF("row", "known", "weight", "rare_weight")
    )
    hmm_score = _score_with_hmm(model.states.head, model.shape_totals)
    unigram_log_norm = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    return (
        model.states.join_tail(scored_df)
        .join(tail_scores_df.hint("shuffle_hash"), "row", "left")
        .fillna(0, ["known", "weight", "rare_weight"])
        .select(
            F.col("id").alias(id_col),
            "n_tokens",
            (F.col("n_known") + F.col("known")).alias("n_known"),
            (
                F.expr("base_score + weight") - F.col("n_tokens") * unigram_log_norm
            ).alias("base_score"),
            (F.expr("score + rare_weight") + hmm_score).alias("score"),
        )
    )
