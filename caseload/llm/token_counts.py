"""Token counting with a cache keyed by content digest to avoid re-encoding the same text."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.batches import (
    BoundedCache,
    WorkerSingleton,
    sum_segments,
    iter_text_slices,
    to_strings,
    with_text_columns,
)
from caseload.llm.frames import (
    KEYED_ROW_BYTES,
    with_join_hint,
    column,
    skew_left_join,
    row_key,
)
from caseload.llm.vocabularies import Vocabulary, load_tokenizer
from caseload.llm.words import WordOffsets
from caseload.runtime import create_local_df
from caseload.schema import to_ddl
from caseload.sources.folders import matching_paths, materialise

_COUNT_TYPES = {"digest": "binary", "n_tokens": "bigint"}

# Tokenizers need on the order of 100 times a text's size in memory, so keep batches small.
_ENCODE_BATCH_SIZE = 32 << 10


@dataclass(frozen=True)
class CountCache:
    """Persistent cache of `(digest, n_tokens)` rows for one tokenizer version.

    Each append writes a separate Parquet directory, which is read only once it has a `_SUCCESS`
    marker. Jobs can therefore share a cache, and partial output from failed jobs is ignored.
    """

    spark: SparkSession
    folder: str
    tokenizer_version: str

    @property
    def _home(self) -> str:
        return f"{str(self.folder).rstrip('/')}/tokenizer={self.tokenizer_version}"

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(_COUNT_TYPES)).parquet(*paths)

    def counts(self) -> DataFrame:
        """Read all cached counts. Concurrent jobs may have written duplicate digests."""
        markers = matching_paths(self.spark, f"{self._home}/*/_SUCCESS")
        if not markers:
            return create_local_df(self.spark, [], _COUNT_TYPES)
        return self._read(*(marker.removesuffix("/_SUCCESS") for marker in markers))

    def append(self, counts: DataFrame) -> DataFrame:
        """Write new counts to the cache and return a DataFrame backed by the written files."""
        path = f"{self._home}/{uuid.uuid4().hex}"
        counts.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return self._read(path)


def _compute_digests(texts: pa.LargeBinaryArray, by_word: bool) -> list[list]:
    raw_texts = texts.to_pylist()
    contents = (b" ".join(text.split()) for text in raw_texts) if by_word else raw_texts
    digests = [
        hashlib.blake2b(content, digest_size=16).digest() for content in contents
    ]
    return [digests, [len(text) for text in raw_texts]]


def _make_token_counter(
    file: tuple[str, bytes], by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps an array of texts to their token counts."""
    tokenizer = load_tokenizer(*file)

    def count(texts: pa.LargeBinaryArray) -> pa.Array:
        chunks = (
            to_strings(chunk) for chunk in iter_text_slices(texts, _ENCODE_BATCH_SIZE)
        )
        return pa.array(
            [len(ids) for chunk in chunks for ids in tokenizer.encode(chunk)],
            pa.int64(),
        )

    cached_count = BoundedCache(count)

    def count_by_word(texts: pa.LargeBinaryArray) -> pa.Array:
        words = WordOffsets(texts)
        codes, distinct_words = words.coded()
        return pa.array(
            sum_segments(cached_count(distinct_words).to_numpy()[codes], words.bounds)
        )

    return count_by_word if by_word else count


def _encode_cache_misses(
    batches: Iterator[pa.RecordBatch], counter: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Deduplicate: rows with the same id and text share a join key, so the join returns them all.
        codes = batch["digest"].dictionary_encode().indices.to_numpy()
        first_indices = np.unique(codes, return_index=True)[1]
        misses = batch.take(first_indices) if len(first_indices) < len(batch) else batch
        counts = pa.concat_arrays(
            [counter.get()(chunk) for chunk in iter_text_slices(misses["text"])]
        )
        yield pa.record_batch({"digest": misses["digest"], "n_tokens": counts})


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `n_bytes`, `n_tokens` and a `from_cache` flag.

    Each text's digest is looked up in the counts cached in `cache_dir` for this tokenizer version.
    One text per missing digest is encoded, and its count is appended to the cache.

    Texts are normalised before hashing only when this cannot change the count: whitespace is
    trimmed and collapsed if the tokenizer ignores spacing. Such tokenizers are also applied word by
    word, with memoisation. Counts match the tokenizer library's on the full text, at any length.

    Null text is treated as empty and has 0 tokens. Duplicate rows and rows with a null id are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    by_word = vocabulary.ignores_spacing()
    cache = CountCache(spark, cache_dir, vocabulary.version())
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        column(text_col).cast("string").alias("text"),
    )
    digest_fn = partial(_compute_digests, by_word=by_word)
    hashed = with_text_columns(texts, "text", digest_fn, "digest binary, n_bytes long")
    hashed = materialise(hashed.drop("text"))

    distinct_digests = hashed.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("count")
    )
    cached_counts = (
        cache.counts().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    lookup_results = materialise(distinct_digests.join(cached_counts, "digest", "left"))
    hits = lookup_results.filter("n_tokens IS NOT NULL")
    counts = hits.selectExpr("digest", "n_tokens", "true AS from_cache")

    misses = lookup_results.filter("n_tokens IS NULL").select("key", "digest")
    if miss_count := misses.count():
        file = vocabulary.suffix, vocabulary.content
        counter = WorkerSingleton(
            spark, file, partial(_make_token_counter, by_word=by_word)
        )
        uncached = texts.join(
            with_join_hint(misses, miss_count * KEYED_ROW_BYTES), "key"
        ).drop("key")
        new_counts = uncached.mapInArrow(
            partial(_encode_cache_misses, counter=counter), to_ddl(_COUNT_TYPES)
        )
        counts = counts.union(
            cache.append(new_counts.distinct()).selectExpr("*", "false")
        )

    return skew_left_join(hashed, counts, "digest", loads=lookup_results).select(
        F.col("key.id").alias(id_col), "n_bytes", "n_tokens", "from_cache"
    )
