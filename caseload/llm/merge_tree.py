"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Each leaf stores `rank << 32 | position` for the token pair starting at that position, and each
internal node stores the minimum of its subtree. The root is therefore the leftmost pair with the
lowest rank. A merge updates three leaves: those of the left token, the right token and the
preceding active token. A piece of `n` bytes takes `O(n log n)` steps. Positions start at 1, with
a sentinel at each end that never merges.
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from caseload.llm.batches import sizes_to_offsets, flatten_binary, list_array

_EMPTY_TOKEN = (1 << 31) - 1
_NO_PAIR = _EMPTY_TOKEN << 32
_POSITION_MASK = (1 << 32) - 1

# Pieces of similar length are merged in batches of this many tree leaves. A batch is vectorized
# only if it has enough rows.
_LEAVES_PER_BATCH = 1 << 17
_MIN_VECTORIZED_ROWS = 8


class PairRanks:
    """Lookup tables mapping adjacent token pairs to merged tokens, and single bytes to tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.of_byte = np.array([ranks[bytes([value])] for value in range(256)])
        self.of_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        entries = [
            *sorted(self.of_pair.items()),
            (_NO_PAIR | _EMPTY_TOKEN, _EMPTY_TOKEN),
        ]
        self._pairs, self._ranks = np.array(entries).T.copy()

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `_EMPTY_TOKEN` if the pair cannot be merged."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], _EMPTY_TOKEN
        )


def _build_trees(ids: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Build a segment tree per token row, rooted at 1, with children of `i` at `2i` and `2i + 1`."""
    width = ids.shape[1]
    trees = np.full((len(ids), 2 * width), _NO_PAIR)
    trees[:, width:-1] = ranks.of_pairs(ids[:, :-1], ids[:, 1:]) << 32 | np.arange(
        width - 1
    )
    while width > 1:
        children = trees[:, width : 2 * width]
        width //= 2
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees


def _merge_vectorized(rows: np.ndarray, ranks: PairRanks) -> None:
    """Merge a batch of token rows in place, applying one merge per unfinished row at each step."""
    width = rows.shape[1]
    trees = _build_trees(rows, ranks).ravel()
    ids = rows.ravel()
    next_idx = np.arange(len(ids)) + 1
    prev_idx = np.arange(len(ids)) - 1
    row_offsets = np.arange(len(rows)) * width

    def update(indices: np.ndarray, rank: np.ndarray | int) -> None:
        positions = indices - row_offsets
        tree_offsets = 2 * row_offsets
        node = positions + width
        min_value = rank << 32 | positions
        trees[tree_offsets + node] = min_value
        for _ in range(width.bit_length() - 1):
            min_value = np.minimum(min_value, trees[tree_offsets + (node ^ 1)])
            node >>= 1
            trees[tree_offsets + node] = min_value

    while len(row_offsets := row_offsets[trees[2 * row_offsets + 1] < _NO_PAIR]):
        best_pair = trees[2 * row_offsets + 1]
        merged_id = best_pair >> 32
        left = row_offsets + (best_pair & _POSITION_MASK)
        predecessor = prev_idx[left]
        right = next_idx[left]
        successor = next_idx[right]
        ids[left], ids[right] = merged_id, _EMPTY_TOKEN
        next_idx[left], prev_idx[successor] = successor, left
        update(right, _EMPTY_TOKEN)
        update(left, ranks.of_pairs(merged_id, ids[successor]))
        update(predecessor, ranks.of_pairs(ids[predecessor], merged_id))


def _merge_single_row(row: np.ndarray, ranks: PairRanks) -> None:
    """Merge one row in place, avoiding the NumPy call overhead that dominates for one long piece."""
    width, get_rank = len(row), ranks.of_pair.get
    tree = memoryview(_build_trees(row[None], ranks)[0])
    ids = memoryview(row)
    next_idx = array("i", range(1, width + 1))
    prev_idx = array("i", range(-1, width - 1))

    def update(position: int, rank: int) -> None:
        node = position + width
        min_value = rank << 32 | position
        while node and tree[node] != min_value:
            tree[node] = min_value
            min_value = min(min_value, tree[node ^ 1])
            node >>= 1

    while (best_pair := tree[1]) < _NO_PAIR:
        merged_id = best_pair >> 32
        left = best_pair & _POSITION_MASK
        predecessor = prev_idx[left]
        right = next_idx[left]
        successor = next_idx[right]
        ids[left], ids[right] = merged_id, _EMPTY_TOKEN
        next_idx[left], prev_idx[successor] = successor, left
        update(right, _EMPTY_TOKEN)
        update(left, get_rank(merged_id << 32 | ids[successor], _EMPTY_TOKEN))
        update(predecessor, get_rank(ids[predecessor] << 32 | merged_id, _EMPTY_TOKEN))


def merge_pieces(pieces: pa.LargeBinaryArray, ranks: PairRanks) -> pa.ListArray:
    """Tokenize each piece by merging its leftmost lowest-rank pair until no merges remain."""
    data, piece_offsets = flatten_binary(pieces)
    tokens = ranks.of_byte[data]
    lengths = np.diff(piece_offsets)
    widths = 1 << np.frexp(lengths + 1)[1].astype(np.int64)
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero(widths == width)
        batch_size = max(_LEAVES_PER_BATCH // width, 1)
        for batch_indices in np.split(
            bucket, range(batch_size, len(bucket), batch_size)
        ):
            offsets = np.arange(-1, width - 1)
            token_mask = (offsets >= 0) & (offsets < lengths[batch_indices, None])
            token_indices = (piece_offsets[batch_indices, None] + offsets)[token_mask]
            rows = np.full(token_mask.shape, _EMPTY_TOKEN)
            rows[token_mask] = tokens[token_indices]
            if len(rows) >= _MIN_VECTORIZED_ROWS:
                _merge_vectorized(rows, ranks)
            else:
                for row in rows:
                    _merge_single_row(row, ranks)
            tokens[token_indices] = rows[token_mask]
    is_active = tokens != _EMPTY_TOKEN
    return list_array(
        tokens[is_active].astype(np.int32), sizes_to_offsets(is_active)[piece_offsets]
    )
