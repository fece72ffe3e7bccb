import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from caseload.llm.batches import BoundedCache, as_bytes, sum_segments, slice_by_size
from caseload.llm.components import connected_components
from caseload.llm.words import WordOffsets
from caseload.runtime import create_local_df, temporary_settings
from tests.llm.corpora import lower_ascii, split_words


@given(st.lists(st.none() | st.text("aZ \t\n\v\f\r\0\x1cé"), min_size=2))
def test_word_offsets_respect_text_boundaries(texts):
    offsets = WordOffsets(as_bytes(pa.array(texts, pa.string()))[1:], lower=True)
    expected = [split_words(lower_ascii(text)) for text in texts[1:]]
    codes, distinct_words = offsets.coded()
    assert offsets.counts.tolist() == [len(words) for words in expected]
    assert distinct_words.take(codes).to_pylist() == [
        word.encode() for words in expected for word in words
    ]


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "ab\0"
    }
    hashes = WordOffsets(
        as_bytes(pa.array([" ".join(words), "\n".join(words)]))
    ).hashes()
    assert len(set(hashes)) == len(words) == len(hashes) // 2


def test_sum_segments_and_slice_by_size_handle_empty_and_oversized_rows():
    assert sum_segments(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert list(slice_by_size(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_bounded_cache_computes_only_misses_and_stays_correct_when_full():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys.to_pylist())
        return pc.binary_length(keys)

    cache = BoundedCache(compute_lengths, max_bytes=100)
    for keys in (["a", "bb"], ["bb", "ccc", "a"]):
        assert cache(as_bytes(pa.array(keys))).to_pylist() == [len(key) for key in keys]
    assert computed_keys == [b"a", b"bb", b"ccc"]
    for _ in range(2):
        assert cache(as_bytes(pa.array(["a" * n for n in range(50)]))).to_pylist() == [
            *range(50)
        ]


def test_connected_components_handles_chain_and_star_across_partitions(spark):
    chain = random.Random(1).sample(range(-500, 500), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(
            create_local_df(spark, edges, {"node": "long", "root": "long"})
        )
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 1000) for node in (*range(1001, 1100), 2000)]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)
