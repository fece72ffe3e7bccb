import hashlib
import random
import sys
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm import byte_bpe, jobs
from caseload.llm.merge_tree import PairRanks, merge_pieces
from caseload.llm.vocabularies import SPLIT_PATTERN, Vocabulary, parse_ranks
from caseload.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    needs_tokenizers,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers

TOY_TOKENS = [b"aaa", b"ab", b"aa", b"ba", b"abab", b"bb", b"aab", b"aaaa", b"bab"]
TOY_RANKS = {
    token: n for n, token in enumerate([*TOY_TOKENS, *map(int.to_bytes, range(256))])
}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(jobs.ENCODING_VOCABULARY)


def load_reference_encoder(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
    ranks = parse_ranks(vocabulary.content)
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def naive_bpe_encode(piece: bytes) -> list[int]:
    parts = [bytes([value]) for value in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (TOY_RANKS[pair], index)
            for index, pair in enumerate(pairs)
            if pair in TOY_RANKS
        ]
        if not candidates:
            return [TOY_RANKS[part] for part in parts]
        index = min(candidates)[1]
        parts[index : index + 2] = [pairs[index]]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=40).map(str.encode)), st.sampled_from([1, 8]))
def test_merges_leftmost_lowest_rank_pair_first(pieces, n_copies):
    merged = merge_pieces(
        pa.array(pieces * n_copies, pa.large_binary()), PairRanks(TOY_RANKS)
    )
    assert (
        merged.to_pylist() == [naive_bpe_encode(piece) for piece in pieces] * n_copies
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, pattern):
    rng = random.Random(1)
    alphabet = "  \n\t\r'stl1é!à\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}漢"
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(900)
    ]
    rows = [
        *enumerate([*fuzz_texts, random_text(1, 500_000), "ab" * 20_000, " " * 3000]),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids decoded _derived"
    )
    decoded = byte_bpe.decode(
        byte_bpe.encode(docs, vocabulary, pattern), vocabulary
    ).toArrow()
    reference_encode = load_reference_encoder(vocabulary, pattern)
    assert decoded["token_ids"].to_pylist() == [
        reference_encode(text) for _, text in rows
    ]
    assert decoded["decoded"].to_pylist() == [(text or "").encode() for _, text in rows]


def test_splits_recent_unicode_letters_and_digits_like_tiktoken(spark, vocabulary):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(f"{char}'s {char}1" for char in batch)
        for batch in batched(alphanumerics[::7], 500)
    ]
    encoded = byte_bpe.encode(documents(spark, enumerate(texts)), vocabulary).toArrow()
    assert encoded["token_ids"].to_pylist() == list(
        map(load_reference_encoder(vocabulary), texts)
    )


def test_invalid_utf8_round_trips(spark, vocabulary):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs = spark.sql("SELECT CAST(X'61ff20c3' AS STRING) AS text")
    assert (
        byte_bpe.encode(docs, vocabulary, decode_again=True).first().decoded
        == b"a\xff \xc3"
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64, 65], None, [], [64, -1], [10**6], [None]]
    token_ids_df = create_local_df(
        spark, [(ids,) for ids in id_lists], {"token_ids": "array<int>"}
    )
    decoded = byte_bpe.decode(token_ids_df.coalesce(1), vocabulary).toArrow()["decoded"]
    assert decoded.to_pylist() == [b"ab", b"", b"", None, None, None]


def test_encoded_documents_returns_token_counts_and_digests(
    spark, sample_dir, vocabulary
):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference_encode = load_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in collect_sorted_rows(
        jobs.read_documents(spark, sample_dir), "doc_id", "text"
    ):
        ids = reference_encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                compute_digest(" ".join(map(str, ids))),
                compute_digest(text),
            )
        )
    assert collect_sorted_rows(jobs.encoded_documents(spark, sample_dir)) == sort_rows(
        expected
    )


def test_encode_handles_empty_input(spark, vocabulary):
    assert byte_bpe.encode(documents(spark, []), vocabulary).collect() == []
