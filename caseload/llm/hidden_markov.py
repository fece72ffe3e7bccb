"""A hidden Markov model of symbol sequences, trained by Baum-Welch over a DataFrame.

The vocabulary may be of any size. Emission probabilities for its head are broadcast, while those
for its tail stay in a table keyed by token. Each input row has a unique id `row`, a list `symbols`
of packed sequences, and a list `rest` of tokens outside the head. A non-negative symbol is an index
into the head. A negative symbol `s` refers to the next token of `rest`, falling back to head index
`~s` if that token is missing from the tail.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import (
    WorkerSingleton,
    as_bytes,
    sizes_to_offsets,
    flatten_binary,
    list_sizes,
    sum_segments,
    slice_by_size,
)
from caseload.sources.folders import partitioned_meanwhile, materialise

SYMBOL_DTYPE = np.dtype("<i4")

_CELLS_AT_ONCE = 1 << 21
_ROWS_PER_BATCH = 1 << 15
_SEGMENT_SYMBOLS = 2048
# Few enough steps that the product of probabilities does not underflow between rescalings.
_STEPS_PER_SCALING = 4
_SYMBOLS_PER_BATCH = 1 << 21
_SYMBOLS_PER_TASK = 1 << 24
_INITIAL_TRANSITION_BIAS = 0.9
_JOINED_EMISSIONS_TYPE = "array<struct<token: long, emission: array<double>>>"


class _PackedSequences:
    """Sequences of descending length in time-major order: all first symbols, all second, and so on.

    This lets one vectorised step of a recursion advance every active sequence.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.bounds = sizes_to_offsets(lengths)
        timesteps = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], lengths)
        step_offsets = sizes_to_offsets(np.bincount(timesteps))
        self.steps = list(pairwise(step_offsets.tolist()))
        self.places = step_offsets[timesteps] + np.repeat(
            np.arange(len(lengths)), lengths
        )
        self.symbols = np.empty(len(timesteps), np.intp)
        self.symbols[self.places] = symbols[np.repeat(starts, lengths) + timesteps]


def _batch_by_length(
    symbols: np.ndarray, offsets: np.ndarray, rows: np.ndarray, n_states: int
) -> Iterator[tuple[np.ndarray, _PackedSequences]]:
    """Batch the given non-empty sequences by length, yielding their indices and packed symbols."""
    lengths = np.diff(offsets)
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    for batch in slice_by_size(lengths[rows], _CELLS_AT_ONCE // n_states):
        yield rows[batch], _PackedSequences(
            symbols, offsets[rows[batch]], lengths[rows[batch]]
        )


class _Segments(NamedTuple):
    """Sequences split into segments of bounded length that can be processed in parallel.

    Sequence `i` spans segments `firsts[i]:firsts[i + 1]`. A segment's `priors` are the probabilities
    of its first state given all preceding symbols. Its `futures` are backward probabilities,
    proportional to the probability of all following symbols given its last state. `crossings` are
    the expected transition counts across segment boundaries.
    """

    bounds: np.ndarray
    firsts: np.ndarray
    priors: np.ndarray
    futures: np.ndarray
    crossings: np.ndarray


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities `initial[state]`, `transition[state, next]`, `emission[symbol, state]`."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def _transfers(self, packed: _PackedSequences) -> np.ndarray:
        """Return each sequence's transfer matrix: its likelihood by [first, last] state, up to scale."""
        n_states = len(self.initial)
        transfers = np.tile(np.eye(n_states), (len(packed.bounds) - 1, 1, 1))
        emissions = self.emission.take(packed.symbols, axis=0)[:, None]
        for step, (start, end) in enumerate(packed.steps, start=1):
            active = transfers[: end - start]
            propagated = (
                np.dot(active.reshape(-1, n_states), self.transition)
                if start
                else active
            )
            np.multiply(
                propagated.reshape(active.shape), emissions[start:end], out=active
            )
            if step % _STEPS_PER_SCALING == 0:
                active *= 1 / active.sum(axis=(1, 2), keepdims=True)
        return transfers / transfers.sum(axis=(1, 2), keepdims=True)

    def _segments(self, symbols: np.ndarray, offsets: np.ndarray) -> _Segments:
        """Split long sequences into segments, using transfer matrices to keep inference exact."""
        n_states = len(self.initial)
        n_segments = -(-np.diff(offsets) // _SEGMENT_SYMBOLS)
        first_segments = sizes_to_offsets(n_segments)
        seq_ids = np.repeat(np.arange(len(n_segments)), n_segments)
        positions = np.arange(len(seq_ids)) - first_segments[seq_ids]
        boundaries = np.append(
            offsets[seq_ids] + positions * _SEGMENT_SYMBOLS, offsets[-1]
        )
        transfers = {}
        for rows, packed in _batch_by_length(
            symbols, boundaries, np.flatnonzero(n_segments[seq_ids] > 1), n_states
        ):
            transfers.update(zip(rows.tolist(), self._transfers(packed), strict=True))

        priors = np.tile(self.initial, (len(seq_ids), 1))
        betas = np.ones((len(seq_ids), n_states))
        boundary_counts = np.zeros((n_states, n_states))
        continuation_rows = np.flatnonzero(positions).tolist()
        for row in continuation_rows:
            priors[row] = _normalize(
                priors[row - 1] @ transfers[row - 1] @ self.transition, 0
            )
        for row in reversed(continuation_rows):
            backward_weights = self.transition * (transfers[row] @ betas[row])
            betas[row - 1] = _normalize(backward_weights.sum(axis=1), 0)
            pair_weights = (priors[row - 1] @ transfers[row - 1])[
                :, None
            ] * backward_weights
            boundary_counts += pair_weights / pair_weights.sum()
        return _Segments(boundaries, first_segments, priors, betas, boundary_counts)

    def _groups(
        self, symbols: np.ndarray, segments: _Segments
    ) -> Iterator[tuple[np.ndarray, _PackedSequences]]:
        return _batch_by_length(
            symbols, segments.bounds, np.arange(len(segments.priors)), len(self.initial)
        )

    def _forward(
        self, packed: _PackedSequences, prior: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward algorithm from each sequence's initial state distribution.

        Returns `(alpha, scales)`. At each symbol, `alpha` is the state distribution given the symbols
        so far, and the scale is the probability of that symbol given all preceding ones.
        """
        alpha = self.emission.take(packed.symbols, axis=0)
        scales = np.empty((len(alpha), 1))
        ones = np.ones((len(self.initial), 1))
        for start, end in packed.steps:
            alpha_t = alpha[start:end]
            alpha_t *= prior[: end - start]
            alpha_t /= np.dot(alpha_t, ones, out=scales[start:end])
            prior = np.dot(alpha_t, self.transition)
        return alpha, scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, using the scaled forward algorithm."""
        segments = self._segments(symbols, offsets)
        scores = np.zeros(len(segments.priors))
        for rows, packed in self._groups(symbols, segments):
            scales = self._forward(packed, segments.priors[rows])[1]
            scores[rows] = sum_segments(
                np.log10(scales.ravel())[packed.places], packed.bounds
            )
        return sum_segments(scores, segments.firsts)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step and return a count matrix that can be summed across tasks.

        There is one column per state. Row 0 holds the log10 likelihood in its first cell and row 1
        the initial state counts, followed by transition counts per state and emission counts per symbol.
        """
        n_states = len(self.initial)
        counts = np.zeros((2 + n_states + len(self.emission), n_states))
        segments = self._segments(symbols, offsets)
        counts[2 : 2 + n_states] = segments.crossings
        for rows, packed in self._groups(symbols, segments):
            self._add_counts(counts, segments, rows, packed)
        return counts

    def _add_counts(
        self,
        counts: np.ndarray,
        segments: _Segments,
        rows: np.ndarray,
        packed: _PackedSequences,
    ) -> None:
        """Accumulate E-step counts for one batch of segments, freeing its arrays before the next."""
        n_states = len(self.initial)
        transposed = np.ascontiguousarray(self.transition.T)
        state_probs, scales = self._forward(packed, segments.priors[rows])
        evidence = self.emission.take(packed.symbols, axis=0)
        evidence /= scales
        last_indices = packed.places[packed.bounds[1:] - 1]
        beta = segments.futures[rows]
        beta /= (state_probs[last_indices] * beta).sum(axis=1, keepdims=True)
        state_probs[last_indices] *= beta
        evidence[last_indices] *= beta
        pair_weights = np.zeros((n_states, n_states))
        for (start, end), (prev_start, _) in pairwise(reversed(packed.steps)):
            step_evidence = evidence[start:end]
            prev_step = slice(prev_start, prev_start + end - start)
            prev_probs = state_probs[prev_step]
            pair_weights += np.dot(prev_probs.T, step_evidence)
            beta = np.dot(step_evidence, transposed)
            prev_probs *= beta
            evidence[prev_step] *= beta
        counts[0, 0] += np.log10(scales).sum()
        counts[1] += state_probs[: len(rows)][np.isin(rows, segments.firsts)].sum(
            axis=0
        )
        counts[2 : 2 + n_states] += pair_weights * self.transition
        for start in range(0, len(state_probs), _ROWS_PER_BATCH):
            chunk = slice(start, start + _ROWS_PER_BATCH)
            flat_indices = (
                packed.symbols[chunk, None] * n_states + np.arange(n_states)
            ).ravel()
            np.add.at(
                counts[2 + n_states :].ravel(), flat_indices, state_probs[chunk].ravel()
            )


class SequenceBatch(NamedTuple):
    """Concatenated sequences, with a model restricted to the symbols they use.

    The model's first symbols map to the ascending head indices in `places`, and the rest to `tokens`.
    """

    model: HiddenMarkovModel
    symbols: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    tokens: np.ndarray


def _unpack_batch(
    head: HiddenMarkovModel,
    packed: pa.LargeBinaryArray,
    tail_tokens: pa.Array,
    tail_emissions: pa.Array,
) -> SequenceBatch:
    data, offsets = flatten_binary(packed)
    head_size, n_states = head.emission.shape
    tokens, emissions = tail_emissions.flatten().flatten()
    tokens, first_indices = np.unique(tokens.to_numpy(), return_index=True)
    emissions = emissions.flatten().to_numpy().reshape(-1, n_states)[first_indices]
    symbols = data.view(SYMBOL_DTYPE).copy()
    is_tail = symbols < 0
    tail_indices = pd.Index(tokens).get_indexer(tail_tokens.flatten().to_numpy())
    symbols[is_tail] = np.where(
        tail_indices < 0, ~symbols[is_tail], head_size + tail_indices
    )

    used = np.zeros(head_size + len(tokens), bool)
    used[symbols] = True
    head_indices = np.flatnonzero(used[:head_size])
    symbols = (used.cumsum(dtype=SYMBOL_DTYPE) - 1)[symbols]
    model = replace(
        head, emission=np.concatenate([head.emission[head_indices], emissions])
    )
    return SequenceBatch(
        model, symbols, offsets // SYMBOL_DTYPE.itemsize, head_indices, tokens
    )


def unpack_sequences(
    head: HiddenMarkovModel,
    symbols: pa.Array,
    tail_tokens: pa.Array,
    tail_emissions: pa.Array,
) -> Iterator[SequenceBatch]:
    """Decode the `symbols`, `rest` and `joined` columns into batches, without splitting rows."""
    lengths = (
        np.diff(flatten_binary(as_bytes(symbols.flatten()))[1]) // SYMBOL_DTYPE.itemsize
    )
    for rows in slice_by_size(
        sum_segments(lengths, sizes_to_offsets(list_sizes(symbols))), _SYMBOLS_PER_BATCH
    ):
        yield _unpack_batch(
            head,
            as_bytes(symbols[rows].flatten()),
            tail_tokens[rows],
            tail_emissions[rows],
        )


def _explode_tail_tokens(sequences: DataFrame) -> DataFrame:
    return sequences.select("row", F.explode(F.array_distinct("rest")).alias("token"))


@dataclass(frozen=True)
class DistributedHmm:
    """A broadcast HMM for the vocabulary head, and an optional `(token, emission)` table for the tail."""

    head: WorkerSingleton
    tail: DataFrame | None

    def join_tail(
        self,
        sequences: DataFrame,
        row_tokens: DataFrame | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Add a `joined` column with the emission probabilities of each row's tail tokens.

        `row_tokens` optionally supplies the `(row, token)` pairs known to match. Sequences already
        partitioned by `row` into `n_partitions` partitions are not reshuffled.
        """
        if self.tail is None:
            return sequences.withColumn(
                "joined", F.lit(None).cast(_JOINED_EMISSIONS_TYPE)
            )
        row_tokens = (
            _explode_tail_tokens(sequences) if row_tokens is None else row_tokens
        )
        matched = row_tokens.join(self.tail.hint("shuffle_hash"), "token")
        partitioned = (
            matched.repartition(n_partitions, "row")
            if n_partitions
            else matched.repartition("row")
        )
        entries = F.collect_list(F.struct("token", "emission"))
        row_emissions = partitioned.groupBy("row").agg(entries.alias("joined"))
        return sequences.join(row_emissions.hint("shuffle_hash"), "row", "left")


def _state_columns(n_states: int) -> list[str]:
    return [f"state{state}" for state in range(n_states)]


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], head: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    """Yield expected counts, keyed by `token` for the tail and by matrix row (`line`) otherwise."""
    head_size, n_states = head.get().emission.shape

    def to_record_batches(
        key_col: str, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        for start in range(0, len(nonzero_rows), _ROWS_PER_BATCH):
            rows = nonzero_rows[start : start + _ROWS_PER_BATCH]
            null_keys = dict.fromkeys(
                ["line", "token"], pa.nulls(len(rows), pa.int64())
            )
            by_state = dict(zip(_state_columns(n_states), counts[rows].T, strict=True))
            yield pa.record_batch(null_keys | {key_col: keys[rows]} | by_state)

    # Workers are reused, so release the memory Arrow retained from earlier tasks' text batches.
    pa.default_memory_pool().release_unused()
    totals = np.zeros((2 + n_states + head_size, n_states))
    for batch in batches:
        for chunk in unpack_sequences(head.get(), *batch.columns):
            counts = chunk.model.expected_counts(chunk.symbols, chunk.bounds)
            matrix_rows = np.append(
                np.arange(2 + n_states), 2 + n_states + chunk.places
            )
            totals[matrix_rows] += counts[: len(matrix_rows)]
            yield from to_record_batches(
                "token", chunk.tokens, counts[len(matrix_rows) :]
            )
            del chunk, counts
    yield from to_record_batches("line", np.arange(len(totals)), totals)


def _sum_partial_counts(partial_counts: DataFrame, n_states: int) -> DataFrame:
    """Sum the counts from all tasks after the shuffle, skipping map-side aggregation.

    Keys rarely repeat within a task, so map-side aggregation would buffer all counts to save few rows.
    """
    by_key = partial_counts.repartition("line", "token").groupBy("line", "token")
    return by_key.sum(*_state_columns(n_states)).toDF(*partial_counts.columns)


def _perturb_frequencies(vocabulary: DataFrame, n_states: int, seed: int) -> DataFrame:
    """Multiply token frequencies by per-state lognormal noise, treating head and tail identically."""

    def uniform(draw: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("token", F.lit(seed), F.lit(draw)), 12)
        return (bits + 0.5) / 2.0**52

    def lognormal(state: int) -> Column:
        radius = F.sqrt(-2 * F.log(uniform(2 * state)))
        angle = 2 * np.pi * uniform(2 * state + 1)
        return F.exp(radius * F.cos(angle))

    return _build_weight_table(
        vocabulary, [F.col("frequency") * lognormal(state) for state in range(n_states)]
    )


def _build_weight_table(vocabulary: DataFrame, weights: list[Column]) -> DataFrame:
    """Build a table of per-state weights for each symbol, keyed as in `_compute_expected_counts`."""
    matrix_row = F.col("symbol") + 2 + len(weights)
    token = F.when(F.isnull("symbol"), F.col("token"))
    state_cols = _state_columns(len(weights))
    return vocabulary.select(matrix_row, token, *weights).toDF(
        "line", "token", *state_cols
    )


def _init_transition_matrix(n_states: int) -> np.ndarray:
    """Bias half the states towards self-transitions and the rest towards a cycle.

    This lets a few iterations learn both document-level features, such as language, and word order.
    """
    sticky_states, cyclic_states = np.split(np.arange(n_states), [n_states // 2])
    successors = np.append(sticky_states, np.roll(cyclic_states, -1))
    return (
        _INITIAL_TRANSITION_BIAS * np.eye(n_states)[successors]
        + (1 - _INITIAL_TRANSITION_BIAS) / n_states
    )


def _split(
    weights: DataFrame, head_size: int, n_states: int
) -> tuple[np.ndarray, np.ndarray, DataFrame | None]:
    """Split a weight table into its non-emission rows and the head and tail emission probabilities."""
    state_cols = _state_columns(n_states)
    matrix = np.zeros((2 + n_states + head_size, n_states))
    matrix_rows, *columns = (
        weights.where("line IS NOT NULL").select("line", *state_cols).toArrow().columns
    )
    for state, values in enumerate(columns):
        matrix[matrix_rows.to_numpy(), state] = values.to_numpy()
    leading_rows, head = np.split(matrix, [2 + n_states])

    tail = weights.where("line IS NULL")
    tail_size, *tail_totals = tail.agg(F.count("*"), *map(F.sum, state_cols)).first()
    if not tail_size:
        return leading_rows, _normalize(head, axis=0), None
    totals = head.sum(axis=0) + tail_totals
    tail_probs = (
        F.col(name) / total
        for name, total in zip(state_cols, totals.tolist(), strict=True)
    )
    return (
        leading_rows,
        head / totals,
        tail.select("token", F.array(*tail_probs).alias("emission")),
    )


def baum_welch(
    sequences: DataFrame,
    vocabulary: DataFrame,
    n_states: int,
    iterations: int,
    seed: int,
) -> tuple[DistributedHmm, list[float]]:
    """Fit an HMM to all sequences and return it with each iteration's log10 likelihood.

    `vocabulary` has each `token` with its `count` and its head index `symbol` (null in the tail).
    In each iteration, tasks compute expected counts for their sequences, and Spark aggregates them
    into one row per token. Only the head is collected to the driver. Smoothing with a weak prior,
    based on symbol frequencies for emissions, keeps every probability above 0.
    """
    spark = sequences.sparkSession
    state_cols = _state_columns(n_states)
    aggregates = F.count("*"), F.count("symbol"), F.sum("count")
    vocab_size, head_size, total_tokens = vocabulary.agg(*aggregates).first()
    vocabulary = vocabulary.withColumn(
        "frequency", (F.col("count") + 1) / (total_tokens + vocab_size)
    )
    prior = _build_weight_table(
        vocabulary, [F.col("frequency") * vocab_size / n_states] * n_states
    )
    schema = ", ".join(
        ["line long", "token long", *(f"{name} double" for name in state_cols)]
    )
    # Every task emits counts for most of the head, so shuffle cost would dominate small tasks.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // _SYMBOLS_PER_TASK
    )

    def broadcast_model(*params: np.ndarray) -> WorkerSingleton:
        return WorkerSingleton(spark, params, lambda arrays: HiddenMarkovModel(*arrays))

    _, emission, tail = _split(
        _perturb_frequencies(vocabulary, n_states, seed), head_size, n_states
    )
    initial = np.full(n_states, 1 / n_states)
    transition = _init_transition_matrix(n_states)
    model = DistributedHmm(broadcast_model(initial, transition, emission), tail)
    likelihoods = []
    row_tokens = None
    with partitioned_meanwhile(sequences, n_partitions, "row") as partitioned:
        if tail is not None:
            row_tokens = materialise(
                _explode_tail_tokens(partitioned).join(
                    tail.hint("shuffle_hash"), "token", "semi"
                )
            )
        for _ in range(iterations):
            inputs = model.join_tail(partitioned, row_tokens, n_partitions).select(
                "symbols", "rest", "joined"
            )
            e_step = partial(_compute_expected_counts, head=model.head)
            partial_counts = inputs.mapInArrow(e_step, schema).unionByName(prior)
            total_counts = materialise(_sum_partial_counts(partial_counts, n_states))
            model.head.release()
            counts, emission, tail = _split(total_counts, head_size, n_states)
            likelihoods.append(float(counts[0, 0]))
            initial = _normalize(counts[1] + 1 / n_states, axis=0)
            transition = _normalize(counts[2:] + 1 / n_states, axis=1)
            model = DistributedHmm(broadcast_model(initial, transition, emission), tail)
    return model, likelihoods
