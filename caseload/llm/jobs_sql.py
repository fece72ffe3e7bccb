"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
)"""


def _build_repeated_positions_cte(window_size: int, partition_by: str) -> str:
    """Build CTEs for the word positions covered by n-grams that repeat within a `partition_by` group."""
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
    )
    QUALIFY count(*) OVER ahead = {window_size}
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + {window_size})) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)
)"""


NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE}, {_build_repeated_positions_cte(35, "passage")},
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

# Covers only the leading columns of `document_quality`; the others require a tokenizer.
BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, {_build_repeated_positions_cte(3, "doc_id, passage")},
repeats AS (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""
