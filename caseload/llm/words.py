"""Split a batch of texts into words on ASCII whitespace: space, tab, LF, VT, FF and CR."""

import numpy as np
import pyarrow as pa
import xxhash

from caseload.llm.batches import binary_array, sizes_to_offsets, flatten_binary

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values to 64 bits; the hash is bijective in each argument."""
    mixed = first * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= _GOLDEN_RATIO_64
    return mixed


class WordOffsets:
    """Byte offsets of the words in a batch of texts.

    `data` holds the concatenated texts, with text `i` starting at byte `text_bounds[i]`. Word `j` is
    `data[starts[j]:ends[j]]`, and text `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    If `lower` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.LargeBinaryArray, lower: bool = False) -> None:
        self.data, self.text_bounds = flatten_binary(texts)
        if lower:
            self.data = self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32)
        self._in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def room(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def coded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning their indices and the distinct words."""
        words = binary_array(
            self.data[self._in_word], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        padded = self.data.tobytes() + bytes(16)
        uint64_view = np.ndarray(len(self.data) + 8, "<u8", padded, strides=1)
        head = uint64_view[self.starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        hashes = combine_hashes(head, lengths.view(np.uint64))

        over_8_bytes = np.flatnonzero(lengths > 8)
        tail = uint64_view[self.starts[over_8_bytes] + 8]
        tail &= _BYTE_PREFIX_MASKS.take(lengths[over_8_bytes] - 8, mode="clip")
        hashes[over_8_bytes] = combine_hashes(tail, hashes[over_8_bytes])

        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(),
            self.ends[over_16_bytes].tolist(),
            strict=True,
        )
        digests = [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans]
        hashes[over_16_bytes] = np.array(digests, np.uint64)
        return hashes
