"""Small synthetic corpora for tests."""

import os
import random
import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.runtime import create_local_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the folder of vocabularies",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "two  words ",
    "\nMiXed Case\tÄÖ äö İ ΣΑΣ\r\n",
    "no\N{NO-BREAK SPACE}break \x1c\x85 wide\N{IDEOGRAPHIC SPACE} \n\n  space\N{EM SPACE}\t",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a \0 nul\0 😀😀 漢字かな 한글",
    "it's <|endoftext|> they'LL<|startoftext|>12345 #*$ %&|<>",
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random words with no long duplicate passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, {"doc_id": "bigint", "text": "string"})


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return the edge-case texts, plus a duplicate row, an ID with two texts and two null-ID rows."""
    text = random_text(-1, 60)
    last_id = first_id + len(EDGE_CASE_TEXTS)
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (last_id, text),
        (last_id, text),
        (last_id, random_text(9001, 60)),
        (None, text),
        (None, random_text(9002, 60)),
    ]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(name) for name in [*column_names.split(), "odd.name `x`"]}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
