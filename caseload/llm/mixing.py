"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words from one source. A golden-ratio
sequence assigns a source to every slot, so any contiguous range of slots contains each source in
approximately its target proportion. Each source's documents are shuffled, concatenated and split
into blocks, and its n-th block goes in its n-th slot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.errors import DataError
from caseload.llm.batches import with_text_columns
from caseload.llm.frames import column, replicate_rows_by_key, row_key
from caseload.llm.words import WordOffsets
from caseload.runtime import create_local_df, get_parallelism
from caseload.sources.folders import materialise

_QUOTA_TYPES = {
    "source_no": "int",
    "source": "string",
    "source_size": "bigint",
    "target": "double",
    "quota": "bigint",
}
_ROW_KEY_COLUMNS = ["key", "copy_no"]


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap proportionally."""
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    positive_indices = (i for i, weight in enumerate(exact_weights) if weight > 0)
    for i in sorted(positive_indices, key=lambda i: caps[i] / exact_weights[i]):
        shares[i] = min(total * exact_weights[i] / remaining_weight, Fraction(caps[i]))
        total = total - shares[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return shares


def find_golden_ratio_stride(n_slots: int) -> int:
    """Find a stride that is coprime to `n_slots` and near `n_slots` divided by the golden ratio.

    A coprime stride visits every residue once, so each source gets exactly as many slots as it has
    blocks. The candidate with the smallest sum of partial quotients has the lowest discrepancy bound.
    """

    def sum_partial_quotients(stride: int) -> float:
        dividend, divisor, total = n_slots, stride, 0
        while divisor:
            total += dividend // divisor
            dividend, divisor = divisor, dividend % divisor
        return total if dividend == 1 else math.inf

    ideal_stride = (math.isqrt(5 * n_slots * n_slots) - n_slots) // 2
    candidates = range(max(1, ideal_stride - 64), ideal_stride + 65)
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _with_offsets(
    df: DataFrame, group_cols: list[str], order_cols: list[str], amount: Column
) -> DataFrame:
    """Add `offset`, the sum of `amount` over the preceding rows in each group.

    The `stripe` column must be non-decreasing in the sort order. To scale to large groups, only
    the per-stripe totals of a group are combined in a single task.
    """

    def exclusive_prefix_sum(
        value: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    stripe_keys = [*group_cols, "stripe"]
    totals_df = df.groupBy(*stripe_keys).agg(F.sum(amount).alias("total"))
    offsets_df = totals_df.select(
        *stripe_keys,
        exclusive_prefix_sum(F.col("total"), group_cols, ["stripe"]).alias("offset"),
    )
    offset = F.col("offset") + exclusive_prefix_sum(amount, stripe_keys, order_cols)
    return df.join(offsets_df, stripe_keys).withColumn("offset", offset).drop("stripe")


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Interleave the sources, returning `(slot, source_no, block_no)` for every block."""
    cumulative_counts = np.cumsum(block_counts, dtype=np.int64)
    n_slots = sum(block_counts)
    modulus = max(n_slots, 1)

    @F.arrow_udf("int")
    def lookup_source(points: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(cumulative_counts, points.to_numpy(), "right"), pa.int32()
        )

    point = (
        F.col("id").cast("decimal(19)") * find_golden_ratio_stride(modulus) % modulus
    )
    slots_df = spark.range(n_slots, numPartitions=1 + (n_slots >> 20)).select(
        F.col("id").alias("slot"),
        lookup_source(point.cast("long")).alias("source_no"),
        F.floor(F.col("id") / modulus * get_parallelism(spark)).alias("stripe"),
    )
    ranked_df = _with_offsets(materialise(slots_df), ["source_no"], ["slot"], F.lit(1))
    return ranked_df.select("slot", "source_no", F.col("offset").alias("block_no"))


def _split_into_blocks(
    documents_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments in each block of each source, reshuffling for every epoch."""
    n_stripes = get_parallelism(documents_df.sparkSession)
    epochs_df = (
        documents_df.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
        .withColumn("lot", F.xxhash64(*_ROW_KEY_COLUMNS, "epoch", F.lit(seed)))
        .withColumn("stripe", F.floor(F.col("lot") / 2.0**64 * n_stripes))
        .drop("target")
    )
    offsets_df = _with_offsets(
        epochs_df, ["source_no", "epoch"], ["lot", *_ROW_KEY_COLUMNS], F.col("size")
    )
    block_no_expr = (
        f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
    )
    return (
        offsets_df.withColumn("start", F.expr("epoch * source_size + offset"))
        .filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn("block_no", F.expr(block_no_expr))
        .withColumn("first", F.greatest("start", F.col("block_no") * block_words))
        .selectExpr(
            *_ROW_KEY_COLUMNS,
            "source_no",
            "source",
            "block_no",
            "epoch",
            f"first % {block_words} AS block_offset",
            "first - start AS first_word",
            f"least(stop, (block_no + 1) * {block_words}) - first AS n_words",
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned source mix, available as a schedule, a usage report or sampled documents."""

    _docs: DataFrame
    _key: Column
    _id_col: str
    _documents: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the document segments assigned to each `slot`.

        Each row places `n_words` words of a document, starting from `first_word`, at `block_offset`.
        Slots are numbered consecutively from 0. Only the last block of a source may be partial.
        """
        doc_id = F.col("key.id").alias(self._id_col)
        return self._pieces.select(
            "slot", "source", "block_offset", doc_id, "epoch", "first_word", "n_words"
        )

    def _taken(self) -> DataFrame:
        usage_df = self._pieces.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        return self._documents.join(usage_df, _ROW_KEY_COLUMNS, "left").fillna(
            {"taken": 0}
        )

    def account(self) -> DataFrame:
        """Return a usage report with one row per input row.

        The columns are the ID, `size`, `source_size`, `target`, `taken` (words sampled) and `source`.
        """
        doc_id = F.col("key.id").alias(self._id_col)
        return self._taken().select(
            doc_id, "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row, untruncated and with all columns, once per time it is sampled.

        The document cut off by a source's quota is included if at least half of it is scheduled.
        """
        n_copies = F.sum(F.expr("(2 * taken + size) DIV (2 * size)")).alias("times")
        copy_counts_df = self._taken().filter("size > 0").groupBy("key").agg(n_copies)
        return replicate_rows_by_key(self._docs, self._key, copy_counts_df)


def _count_words_by_source(
    doc_sizes_df: DataFrame, max_sources: int
) -> dict[str | None, int]:
    """Return the word count per source, with sources in code point order and null last."""
    rows = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(rows) > max_sources:
        raise DataError(f"there are more than max_sources={max_sources} sources")
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source or "")))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
    max_sources: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `volume` times the total word count, allocated across sources by weight.

    `weights` maps sources to weights, and omitted sources default to 0. A sequence of weights is
    assigned cyclically to the sources in code point order, with null last. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to sources below their caps.
    Each source contributes its target, rounded to a whole word, and none of its documents repeats
    until all have been sampled. The mix is deterministic given the rows and `seed`. The source list
    is held in driver memory, so exceeding `max_sources` raises `DataError`.

    Null is treated as its own source. Null or blank text has size 0 and is never sampled. Long texts
    span multiple blocks. Duplicate rows and rows with a null ID are all counted. Empty input
    produces an empty mix.
    """
    is_mapping = isinstance(weights, Mapping)
    if not weights or min(weights.values() if is_mapping else weights) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if volume < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "volume must not be negative; max_epochs and block_words must be positive"
        )
    spark = docs.sparkSession
    key = row_key(id_col, text_col, source_col)
    texts_df = docs.select(key, column(source_col).cast("string"), column(text_col))
    word_counts_df = with_text_columns(
        texts_df.toDF("key", "source", "text"),
        "text",
        lambda batch: [WordOffsets(batch).counts],
        "size long",
    )
    copy_counts_df = word_counts_df.groupBy("key", "source", "size").count()
    doc_sizes_df = materialise(
        copy_counts_df.selectExpr("*", "explode(sequence(1, count)) AS copy_no").drop(
            "count"
        )
    )

    source_sizes = _count_words_by_source(doc_sizes_df, max_sources)
    source_weights = (
        [weights.get(source, 0) for source in source_sizes]
        if is_mapping
        else cycle(weights)
    )
    targets = allocate_capped_shares(
        Fraction(volume) * sum(source_sizes.values()),
        list(islice(source_weights, len(source_sizes))),
        [max_epochs * size for size in source_sizes.values()],
    )
    quota_rows = [
        (source_no, source, size, float(target), round(target))
        for source_no, ((source, size), target) in enumerate(
            zip(source_sizes.items(), targets, strict=True)
        )
    ]
    quotas_df = create_local_df(spark, quota_rows, _QUOTA_TYPES).withColumnRenamed(
        "source", "listed"
    )
    documents_df = doc_sizes_df.join(
        F.broadcast(quotas_df), F.expr("source <=> listed")
    ).drop("listed")

    slots_df = build_source_schedule(
        spark, [-(-round(target) // block_words) for target in targets]
    )
    segments_df = _split_into_blocks(documents_df, block_words, seed).join(
        slots_df, ["source_no", "block_no"]
    )
    return MixPlan(docs, key, id_col, documents_df, segments_df)
