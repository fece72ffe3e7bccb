"""Substring deduplication across a corpus using prefix doubling.

A window can repeat only if both of its halves do. Short windows are therefore counted first, and
two adjacent repeated windows form a candidate of twice the length at the next level.

Documents are partitioned into blocks once, and every level reuses that shuffle. At each level, a
block sends the packed hashes of its distinct candidates to their hash buckets. Each bucket replies
with one bit per hash, indicating whether another block also sent it. Positions are never exchanged
between blocks, and even a passage that fills a third of the corpus is sent only once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.llm.batches import (
    as_bytes,
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    list_array,
    sum_segments,
)
from caseload.llm.frames import column
from caseload.llm.words import WordOffsets, combine_hashes
from caseload.runtime import get_parallelism
from caseload.sources.folders import materialise

_MESSAGE_SCHEMA = "bucket int, block int, payload binary"
_OUTPUT_SCHEMA = """
    text string, n_words long, n_removed long,
    removed_spans array<struct<first_word: long, n_words: long>>
"""
_MIN_BLOCK_BYTES = 2 << 20
_MAX_BLOCK_BYTES = 128 << 20
_ROW_BYTES = 32


def doubling_lengths(window: int) -> list[int]:
    """Return lengths from 1 to `window`, doubling each step (minus one where halves overlap)."""
    return [1] if window == 1 else [*doubling_lengths((window + 1) // 2), window]


def _build_messages(
    buckets: np.ndarray, blocks: np.ndarray, payloads: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "block": pa.array(blocks, pa.int32()),
            "payload": payloads.cast(pa.binary()),
        }
    )


class _WindowHashes:
    """Hashes of the windows starting at each word of a block, computed for increasing lengths."""

    def __init__(self, words: WordOffsets, window: int) -> None:
        self._longer = iter(doubling_lengths(window)[1:])
        self._length, self._hashes = 1, words.hashes()
        self._halves = self._hashes, self._hashes

    def hashes(self, length: int) -> np.ndarray:
        """Double the window length up to `length` and return the hashes.

        Hashes of windows that cross a document boundary are meaningless.
        """
        while self._length < length:
            next_length = next(self._longer)
            shift = next_length - self._length
            self._halves = self._hashes[:-shift], self._hashes[shift:]
            self._length, self._hashes = next_length, combine_hashes(*self._halves)
        return self._hashes

    def second_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return secondary 64-bit hashes for the windows of the current length at `starts`."""
        left, right = self._halves
        return combine_hashes(~right[starts], left[starts])


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-block and per-bucket steps for each level of the repeated-window search."""

    window: int
    buckets: int

    def _hash_type(self, length: int) -> type:
        """Use 32-bit hashes at intermediate levels, where collisions add work but remove no text."""
        return np.uint64 if length == self.window else np.uint32

    def _address(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range-partition sorted hashes and return the bucket ids and hash count per bucket."""
        shift = np.uint64(32)
        return np.unique(
            (sorted_hashes >> shift) * np.uint64(self.buckets) >> shift,
            return_counts=True,
        )

    def _ask(
        self, block_id: int, windows: _WindowHashes, candidates: np.ndarray, length: int
    ) -> pa.Table:
        """Build a block's requests to the hash buckets.

        One extra message round-trips the candidate bitmap through a bucket reserved for the block.
        """
        starts = np.flatnonzero(candidates)
        if not len(starts):
            return _build_messages([], [], pa.nulls(0))
        hashes = windows.hashes(length)[starts]
        if length == self.window:
            distinct, first_indices = np.unique(hashes, return_index=True)
            request_hashes = windows.second_hashes(starts[first_indices])
        else:
            hashes.sort()
            distinct = hashes[np.append(True, hashes[1:] != hashes[:-1])]
            request_hashes = distinct.astype(self._hash_type(length))
        buckets, sizes = self._address(distinct)
        bitmap = np.packbits(candidates)
        payloads = binary_array(
            np.append(bitmap, request_hashes.view(np.uint8)),
            sizes_to_offsets(np.append(len(bitmap), sizes * request_hashes.itemsize)),
        )
        buckets = np.append(-1 - block_id, buckets.astype(np.int64))
        return _build_messages(buckets, np.full(len(buckets), block_id), payloads)

    def answer(self, length: int, messages: pa.Table) -> pa.Table:
        """Build a bucket's replies: one bit per hash, set if it was received more than once."""
        if messages["bucket"][0].as_py() < 0:
            return messages
        data, offsets = flatten_binary(as_bytes(messages["payload"]))
        hashes = np.frombuffer(data.tobytes(), self._hash_type(length))
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets) // hashes.itemsize
        bit_positions, reply_offsets = _compute_bit_offsets(sizes)
        bits = np.zeros(8 * reply_offsets[-1], bool)
        bits[bit_positions] = (np.bincount(codes) > 1)[codes]
        replies = binary_array(np.packbits(bits), reply_offsets)
        return _build_messages(
            messages["bucket"].to_numpy(), messages["block"].to_numpy(), replies
        )

    def _repeated(
        self, words: WordOffsets, windows: _WindowHashes, length: int, replies: pa.Table
    ):
        """Return a mask of words that start a repeated window, using replies and local counts."""
        data, offsets = flatten_binary(as_bytes(replies.sort_by("bucket")["payload"]))
        mask = np.unpackbits(data[: offsets[1]], count=len(words.starts)).view(bool)
        starts = np.flatnonzero(mask)
        distinct, codes, local_counts = np.unique(
            windows.hashes(length)[starts], return_inverse=True, return_counts=True
        )
        bit_positions, _ = _compute_bit_offsets(self._address(distinct)[1])
        in_other_blocks = np.unpackbits(data[offsets[1] :]).view(bool)[bit_positions]
        mask[starts] = (in_other_blocks | (local_counts > 1))[codes]
        return mask

    def begin(self, length: int, block: pa.Table) -> pa.Table:
        """Build requests for all initial-length windows in texts of at least `window` words."""
        words = _sort_and_tokenize_block(block)[1]
        candidates = (words.room() >= length) & np.repeat(
            words.counts >= self.window, words.counts
        )
        return self._ask(
            _get_block_id(block), _WindowHashes(words, self.window), candidates, length
        )

    def extend(
        self, length: int, next_length: int, block: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Build requests for windows whose halves both repeat. Blocks with none stop early."""
        if not replies.num_rows:
            return _build_messages([], [], pa.nulls(0))
        words = _sort_and_tokenize_block(block)[1]
        windows = _WindowHashes(words, self.window)
        repeated = self._repeated(words, windows, length, replies)
        candidates = (
            repeated
            & np.roll(repeated, length - next_length)
            & (words.room() >= next_length)
        )
        return self._ask(_get_block_id(block), windows, candidates, next_length)

    def finish(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove all words covered by repeated full-length windows from a block's texts."""
        block, words = _sort_and_tokenize_block(block)
        starts = np.zeros(0, np.int64)
        if replies.num_rows:
            windows = _WindowHashes(words, self.window)
            starts = np.flatnonzero(
                self._repeated(words, windows, self.window, replies)
            )
        return pa.table(
            {"row": block["row"], **_remove_spans(words, starts, self.window)}
        )


def _get_block_id(block: pa.Table) -> int:
    return block["block"][0].as_py()


def _sort_and_tokenize_block(block: pa.Table) -> tuple[pa.Table, WordOffsets]:
    """Sort a block by text and tokenize it, so word offsets do not depend on shuffle order."""
    block = block.sort_by("text")
    return block, WordOffsets(as_bytes(block["text"]))


def _compute_bit_offsets(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit positions and byte offsets for byte-aligned replies of `sizes` bits."""
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    bit_offsets = sizes_to_offsets(sizes)
    shifts = np.repeat((8 * byte_offsets - bit_offsets)[:-1], sizes)
    return np.arange(bit_offsets[-1]) + shifts, byte_offsets


def _remove_spans(
    words: WordOffsets, starts: np.ndarray, window: int
) -> dict[str, pa.Array]:
    """Remove the windows at word indices `starts` and return the `_OUTPUT_SCHEMA` columns."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (np.diff(starts) > window) | (np.diff(doc_indices) > 0)
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window
    doc_indices = doc_indices[is_new_span]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))

    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word_starts, words.text_bounds[doc_indices + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    output_offsets = (
        words.text_bounds - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
    )

    removed_spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[doc_indices], span_ends - span_starts],
        ["first_word", "n_words"],
    )
    return {
        "text": binary_array(words.data[keep_mask], output_offsets)
        .cast(pa.binary())
        .view(pa.string()),
        "n_words": words.counts,
        "n_removed": sum_segments(span_ends - span_starts, span_offsets),
        "removed_spans": list_array(removed_spans, span_offsets),
    }


def _assign_blocks(df: DataFrame, blocks: int | None) -> tuple[DataFrame, int]:
    """Map `(lot, row, text)` rows to `(block, row, text)` and return them with the block count.

    Block size scales with the square root of the corpus size, keeping about 16 hashes per message.
    Rows with the same id and text share the partition hash `lot`. If such duplicates would exceed
    the block size, rows are partitioned by position instead, and materialised so that assignments
    are stable across levels and retries.
    """
    key_stats = df.groupBy("lot").agg(
        F.sum(F.expr(f"{_ROW_BYTES} + coalesce(octet_length(text), 0)")).alias("bytes"),
        F.count("*").alias("copies"),
    )
    summary = key_stats.selectExpr("sum(bytes)", "max(IF(copies > 1, bytes, 0))")
    total_bytes, hot_key_bytes = summary.fillna(0).first()
    block_bytes = min(
        max(math.isqrt(100 * total_bytes), _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES
    )
    min_blocks = min(get_parallelism(df.sparkSession), 1 + (total_bytes >> 16))
    blocks = blocks or max(math.ceil(total_bytes / block_bytes), min_blocks)
    partition_key = (
        "lot"
        if hot_key_bytes <= block_bytes
        else "xxhash64(monotonically_increasing_id())"
    )
    partitioned = df.selectExpr(
        f"int(pmod({partition_key}, {blocks})) AS block", "row", "text"
    )
    return (
        partitioned if hot_key_bytes <= block_bytes else materialise(partitioned)
    ), blocks


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    first_length: int = 8,
    blocks: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Matching uses the original
    input. Returns every row with its cleaned text, `n_words` (before removal), `n_removed` and
    `removed_spans` (zero-based word positions). Each span is removed with its trailing whitespace;
    all other bytes are preserved. Existing columns with these names are replaced.

    The search starts at the first doubling length of at least `first_length`, since nearly all
    shorter windows repeat in a large corpus. Each block stops when it has no candidates left or
    reaches `window`, whose repeats cover all longer ones. `first_length` and the number of `blocks`
    affect only performance. Full windows are compared on 64 hash bits and bucketed on separate
    bits, so the false positive rate stays below 1e-12 per window as the corpus grows.

    Null and short texts are unchanged. Duplicate rows match each other, so all of them have their
    words removed. Ids are only used to distribute duplicates across blocks and may be null. A very
    long text increases the size of its block. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    lengths = [n for n in doubling_lengths(window) if n >= min(first_length, window)]
    text = column(text_col).cast("string")
    # In the passthrough struct, the text column is replaced by an is-null flag.
    passthrough = (
        text.isNull() if name == text_col else column(name) for name in docs.columns
    )
    row = F.struct(*(value.alias(f"c{i}") for i, value in enumerate(passthrough)))
    keyed = docs.select(F.xxhash64(column(id_col), text), row, text).toDF(
        "lot", "row", "text"
    )
    partitioned, blocks = _assign_blocks(keyed, blocks)
    search = _RepeatSearch(window, buckets=blocks)

    def run_level(
        messages: DataFrame, length: int, next_step: Callable, schema: StructType | str
    ):
        """Compute replies per bucket, then apply `next_step` to each block and its replies."""
        replies = messages.groupBy("bucket").applyInArrow(
            lambda requests: search.answer(length, requests), _MESSAGE_SCHEMA
        )
        cogrouped = partitioned.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_replies: next_step(block, block_replies), schema
        )

    initial_length = lengths[0]
    messages = partitioned.groupBy("block").applyInArrow(
        lambda block: search.begin(initial_length, block), _MESSAGE_SCHEMA
    )
    for length, next_length in pairwise(lengths):
        messages = run_level(
            messages,
            length,
            partial(search.extend, length, next_length),
            _MESSAGE_SCHEMA,
        )
    output_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    cleaned = run_level(
        messages,
        window,
        search.finish,
        StructType([partitioned.schema["row"], *output_schema]),
    )

    stats_cols = output_schema.names[1:]
    columns = {name: F.col(f"row.c{i}") for i, name in enumerate(docs.columns)}
    columns[text_col] = F.when(~columns[text_col], F.col("text"))
    retained_cols = (
        value.alias(name)
        for name, value in columns.items()
        if name.lower() not in stats_cols
    )
    return cleaned.select(*retained_cols, *stats_cols)
