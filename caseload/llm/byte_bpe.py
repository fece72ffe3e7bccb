"""Shuffle-free byte-level BPE encoding and decoding using the ranks in a `.tiktoken` file."""

import sys
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.errors import DataError
from caseload.llm.batches import (
    SLICE_BYTES,
    BoundedCache,
    WorkerSingleton,
    binary_array,
    sizes_to_offsets,
    flatten_binary,
    list_array,
    list_sizes,
    slice_by_size,
    to_strings,
    with_text_columns,
)
from caseload.llm.frames import column
from caseload.llm.merge_tree import PairRanks, merge_pieces
from caseload.llm.vocabularies import SPLIT_PATTERN, Vocabulary, parse_ranks
from caseload.llm.words import is_space

# No version of Unicode will assign this code point.
_UNASSIGNED = 0xFFFF

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


@cache
def _find_unsupported_characters() -> str:
    """Return the characters assigned in the Unicode tables of `regex` but not of tiktoken."""
    from tiktoken import Encoding

    code_points = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    single_bytes = {bytes([value]): value for value in range(256)}
    encoder = Encoding(
        "gaps", pat_str=r"\p{Cn}", mergeable_ranks=single_bytes, special_tokens={}
    )
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}]+", "", code_points)
    return bytes(encoder.encode_ordinary(assigned_chars)).decode()


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(lists.flatten(), sizes_to_offsets(list_sizes(lists))[offsets])


class _Codec:
    """Encodes batches of texts and decodes batches of token ID lists."""

    def __init__(self, tables: tuple[bytes, str], pattern: str) -> None:
        content, unsupported_chars = tables
        ranks = parse_ranks(content)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 2)), pa.large_binary()
        )
        self._pair_ranks = PairRanks(ranks)
        self._pattern = regex.compile(pattern)
        self._newer = frozenset(unsupported_chars)
        self._stand_ins = dict.fromkeys(map(ord, unsupported_chars), _UNASSIGNED)
        self._run_ids = BoundedCache(self._encode_runs)

    def _run_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of cacheable text segments that can be pre-tokenized independently.

        Matches of the default pattern never cross from non-whitespace into whitespace, so segments
        end there. With any other pattern, each text is a single segment.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            space_mask = is_space(data)
            is_boundary[2:-1] = space_mask[2:] & ~space_mask[1:-1]
            multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
            suffixes = data[multibyte_ends - 1].astype(int) << 8 | data[multibyte_ends]
            is_boundary[
                multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)] + 1
            ] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _split(self, segment: str) -> list[str]:
        """Pre-tokenize a segment, treating characters unsupported by tiktoken as unassigned."""
        if self._newer.isdisjoint(segment):
            return self._pattern.findall(segment)
        matches = self._pattern.finditer(segment.translate(self._stand_ins))
        return [segment[match.start() : match.end()] for match in matches]

    def _encode_runs(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        matches, counts = [], []
        for segment in to_strings(segments, "surrogateescape"):
            segment_matches = self._split(segment)
            matches += segment_matches
            counts.append(len(segment_matches))
        pieces = [match.encode(errors="surrogateescape") for match in matches]
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        merged_ids = merge_pieces(dict_encoded.dictionary, self._pair_ranks)

        # A piece found in the vocabulary becomes one token, even if no merge sequence produces it.
        exact_ids = pc.index_in(dict_encoded.dictionary, value_set=self._tokens)
        ids = pc.if_else(
            exact_ids.is_valid(),
            list_array(exact_ids, np.arange(len(exact_ids) + 1)),
            merged_ids,
        )
        return _concat_lists(
            ids.take(dict_encoded.indices), sizes_to_offsets(np.array(counts, int))
        )

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        data, text_offsets = flatten_binary(texts)
        segment_offsets = self._run_bounds(data, text_offsets)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        ids = self._run_ids(segments.dictionary).take(segments.indices)
        return _concat_lists(ids, np.searchsorted(segment_offsets, text_offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_lists = list_array(tokens, sizes_to_offsets(list_sizes(id_lists)))
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )


def _broadcast_codec(
    spark: SparkSession, vocabulary: Vocabulary, pattern: str
) -> WorkerSingleton:
    if vocabulary.suffix != ".tiktoken":
        raise ValueError(f"{vocabulary.name} is not a file of ranks")
    ranks = parse_ranks(vocabulary.content)
    if any(bytes([value]) not in ranks for value in range(256)):
        raise DataError(f"{vocabulary.name} lacks a token for some single byte")
    tables = vocabulary.content, _find_unsupported_characters()
    return WorkerSingleton(spark, tables, partial(_Codec, pattern=pattern))


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Append `token_ids` for each text and, if `decode_again`, the round-tripped `decoded` bytes.

    BPE merges are applied separately to each match of `pattern`, which must have no capturing
    groups. Ties in rank go to the leftmost pair. Special token strings are treated as ordinary
    text. Letters and digits follow the Unicode version of the installed tiktoken.

    Null or empty text produces an empty list. Rows are encoded independently, so duplicate rows get
    identical IDs and empty input gives empty output. Existing columns with the same names are
    replaced.
    """
    codec = _broadcast_codec(df.sparkSession, vocabulary, pattern)

    def encode_batch(texts: pa.LargeBinaryArray) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)] if decode_again else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if decode_again else "")
    return with_text_columns(df, text_col, encode_batch, schema)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded` with the bytes of each ID list, which may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list with a null or unknown ID decodes to null.
    """
    codec = _broadcast_codec(df.sparkSession, vocabulary, SPLIT_PATTERN)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(list_sizes(id_lists), SLICE_BYTES):
                yield codec.get().decode(id_lists[row_slice])

    return df.withColumn("decoded", decode_udf(column(ids_col)))
