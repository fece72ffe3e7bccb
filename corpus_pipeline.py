"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import byte_bpe, jobs, mixing, quality, simhash, substrings
from caseload.llm.frames import column, unique_column_name
from caseload.llm.vocabularies import Vocabulary
from caseload.runtime import repartition_small_scan
from caseload.sources.folders import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail the fertility check for every vocabulary."""
    vocabularies = [Vocabulary.read(name) for name in jobs.FERTILITY_VOCABULARIES]
    return quality.drop_low_quality(
        repartition_small_scan(docs, "doc_id"), vocabularies
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, **jobs.NEAR_DUPLICATE_PARAMS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update n_chars, and drop documents whose words were all removed.

    Null and short texts pass through unchanged. Duplicate rows count as duplicate passages.
    """
    metadata_col = unique_column_name(docs, "others")
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias(metadata_col)
    )
    deduped_df = substrings.remove_repeated_passages(packed_df, jobs.PASSAGE_WORDS)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col(metadata_col).n_chars
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    updated_df = filtered_df.withColumn(
        metadata_col, F.col(metadata_col).withField("n_chars", n_chars)
    )
    return updated_df.select("text", f"{metadata_col}.*").select(
        *map(column, docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row each time a document is sampled into the mix, preserving its doc_id.

    A null source is treated as a separate source. Texts with no words are never sampled.
    """
    return mixing.mix_sources(docs, **jobs.MIX_PARAMS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and record whether they decode back to the original.

    Null text is encoded as an empty string.
    """
    vocabulary = Vocabulary.read(jobs.ENCODING_VOCABULARY)
    encoded_df = byte_bpe.encode(
        repartition_small_scan(docs, "doc_id"), vocabulary, decode_again=True
    )
    check_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return encoded_df.withColumns(check_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared checkpoint directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
