"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Each job reports on every row of its input table. Generated text and ids are reported as hashes, so
that two runs can be compared without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import (
    byte_bpe,
    language_model,
    mixing,
    quality,
    simhash,
    site_templates,
    substrings,
    token_counts,
    top_k,
)
from caseload.llm.vocabularies import Vocabulary
from caseload.runtime import repartition_small_scan
from caseload.sources.folders import new_scratch_path
from caseload.sources.tables import table_path

COUNTING_VOCABULARY = "word_bpe_49k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

NEAR_DUPLICATE_PARAMS = {"shingle_words": 3, "max_distance": 2}
PASSAGE_WORDS = 35
MIX_PARAMS = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_small_scan(
        read_documents(spark, data_dir).select("doc_id", "text", *more), "doc_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id of its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), **NEAR_DUPLICATE_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length `limit`.

    Reuse the same `cache_dir` across runs to tokenize only new texts.
    """
    counts = token_counts.count_tokens(
        _read_texts(spark, data_dir),
        Vocabulary.read(COUNTING_VOCABULARY),
        cache_dir or new_scratch_path(spark),
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "from_cache")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every row of `pages`, removing site template boilerplate."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    return site_templates.extract_main_text(repartition_small_scan(pages, "page_id"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each vec_id divisible by `query_every`."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_k.top_inner_products(queries, vectors, k).drop("share_read")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility, filter result and any rejection reasons."""
    vocabularies = [Vocabulary.read(name) for name in FERTILITY_VOCABULARIES]
    texts = _read_texts(spark, data_dir, "lang")
    evaluated = quality.evaluate_quality(texts, vocabularies).drop("text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\t-\r]", " "))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return per-document word counts and a hash of the remaining text."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = substrings.remove_repeated_passages(texts, PASSAGE_WORDS)
    text_hash = F.sha2(_normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on about 6/7 of the documents.

    A document is held out if the CRC-32 of its id modulo 7 equals 2.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    texts = _read_texts(spark, data_dir)
    model = language_model.fit_language_model(texts.filter(~held_out))
    return language_model.score_documents(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    vocabulary = Vocabulary.read(ENCODING_VOCABULARY)
    encoded = byte_bpe.encode(
        _read_texts(spark, data_dir), vocabulary, decode_again=True
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's target."""
    return mixing.mix_sources(read_documents(spark, data_dir), **MIX_PARAMS).account()
