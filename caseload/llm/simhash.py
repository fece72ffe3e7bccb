"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

The bit masks follow Pagh (2016): every pair of fingerprints within the Hamming radius matches on
all bits of at least one mask, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import sizes_to_offsets, list_sizes, with_text_columns
from caseload.llm.components import connected_components, contract_edges
from caseload.llm.frames import column, skew_left_join, replicate_rows_by_key, row_key
from caseload.operators.lookup import Lookup
from caseload.sources.folders import materialise

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a `fingerprint` column with each text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single
    shingle; null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.LargeBinaryArray) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return [np.frombuffer(packed, "<i8")]

    return with_text_columns(docs, text_col, compute_fingerprints, "fingerprint long")


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build signed masks such that any `radius` free bits are excluded by at least one mask.

    Free bits are those outside `fixed_mask`. Each is assigned a non-zero vector of `radius + 1`
    bits. The mask for a vector `v` contains the fixed bits and the free bits whose vector has an
    odd dot product with `v`. For any `radius` vectors, some `v` is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_values = [-(1 << bit) if bit == 63 else 1 << bit for bit in free_bits]
    assignments = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(bit_values)
    ]
    return [
        fixed_mask
        | sum(
            value
            for value, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _assign_hash_tables(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each `(mask, fingerprint)` row to the LSH tables covering its mask's free bits."""
    refined_masks = F.map_from_arrays(
        F.lit(masks).cast("array<long>"),
        F.array(
            *(
                F.lit(build_covering_masks(radius, mask)).cast("array<long>")
                for mask in masks
            )
        ),
    )
    entries = members.select(
        F.explode(refined_masks[F.col("mask")]).alias("mask"), "fingerprint"
    )
    return entries.withColumn("bucket", F.expr("fingerprint & mask"))


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Bucket fingerprints so that every pair within `radius` shares at least one bucket.

    Buckets larger than `max_bucket` are split using covering masks on their free bits. Each split
    removes more than half of the free bits.
    """
    keys = ["mask", "bucket"]
    entries = _assign_hash_tables(
        fingerprints.selectExpr("0L AS mask", "fingerprint"), [0], radius
    )
    levels = []
    while True:
        oversized = materialise(
            entries.groupBy(*keys).count().filter(F.col("count") > max_bucket)
        )
        flagged = Lookup.measure(oversized, keys).attach(entries)
        within_limit = flagged.filter("count IS NULL").groupBy(*keys)
        levels.append(within_limit.agg(F.collect_list("fingerprint").alias("members")))
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if not masks:
            return (
                reduce(DataFrame.union, levels)
                .filter("size(members) > 1")
                .select("members")
            )
        entries = materialise(
            _assign_hash_tables(
                flagged.filter("count IS NOT NULL"), masks, radius
            ).distinct()
        )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find pairs within Hamming distance `radius` per bucket and emit only a spanning forest."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = list_sizes(batch["members"])
        bucket_ends = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
        indices, offset = np.arange(len(members)), 1
        nodes = roots = members[:0]
        while len(indices := indices[indices + offset < bucket_ends[indices]]):
            left = members[indices]
            right = members[indices + offset]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            nodes = np.append(nodes, left[is_match])
            roots = np.append(roots, right[is_match])
            if len(nodes) > 2 * len(members):
                nodes, roots = contract_edges(nodes, roots)
            offset += 1
        yield pa.record_batch(
            list(contract_edges(nodes, roots)), names=["node", "root"]
        )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 512
) -> DataFrame:
    """Cluster distinct `fingerprint` values into connected components by Hamming distance.

    Returns `(node, root)` for every fingerprint except the smallest in its component, which is the
    `root`. `max_bucket` limits the work per bucket and does not affect the result.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError("max_distance must lie between 0 and log2(max_bucket)")
    build_edges = partial(_link_buckets, radius=max_distance)
    buckets = _build_candidate_buckets(fingerprints, max_distance, max_bucket)
    return connected_components(buckets.mapInArrow(build_edges, "node long, root long"))


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return `(key, fingerprint)` rows, and each fingerprint's `root`, `first` row and `count`."""
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    hashed = materialise(with_fingerprints(keyed, shingle_words).drop("text"))
    first_row = F.min(F.struct(F.isnull("key.id").alias("unnamed"), "key")).alias(
        "first"
    )
    distinct = materialise(
        hashed.groupBy("fingerprint").agg(first_row, F.count("*").alias("count"))
    )
    roots = cluster_fingerprints(distinct, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered = distinct.join(roots, "fingerprint", "left")
    return hashed, clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    Fingerprints are deduplicated first, so search cost depends only on the distinct values.

    Null and blank texts share fingerprint 0 and are matched normally. Duplicate rows are preserved.
    Rows with a null id are also matched normally; `component_id` is null if every id in the group
    is null. Other columns are ignored, and empty input produces an empty result.
    """
    hashed, clustered = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    clustered = materialise(clustered)
    labels = materialise(
        clustered.groupBy("root").agg(F.min("first.key.id").alias("component_id"))
    )
    labelled = clustered.join(labels, "root").select("fingerprint", "component_id")
    return skew_left_join(hashed, labelled, "fingerprint", loads=clustered).select(
        F.col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text. Among rows with identical id and text, an arbitrary one is kept.
    """
    _, clustered = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = clustered.groupBy("root").agg(F.min("first")["key"].alias("key"))
    return replicate_rows_by_key(
        docs, row_key(id_col, text_col), canonical_keys.withColumn("times", F.lit(1))
    )
