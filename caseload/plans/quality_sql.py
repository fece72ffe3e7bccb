"""DuckDB reference queries for the `quality` jobs."""

from caseload.plans.shared_sql import (
    CASE_DAY,
    CONFIRMED_CTE,
    IS_MISSING,
    MISSING_COUNT,
    UNION_ALL,
    render_each,
)
from caseload.schema import STUDY_COLUMNS

_MISSING_KIND = """CASE WHEN {0} IS NULL THEN 'N' WHEN {0}::VARCHAR = 'Unknown' THEN 'U'
    WHEN {0}::VARCHAR = 'Missing' THEN 'M' ELSE '.' END"""
_PATTERNS_CTE = f"""patterns AS (
    SELECT concat({render_each(_MISSING_KIND, STUDY_COLUMNS)}) AS gap_pattern, {MISSING_COUNT} AS gap_count,
        count(*) AS cases
    FROM confirmed GROUP BY ALL)"""

MISSING_KIND_COUNTS = """'{0}' AS column_name, count(*) AS total_rows,
    count(*) FILTER ({0} IS NULL) AS null_cells,
    count(*) FILTER ({0}::VARCHAR = 'Unknown') AS unknown_cells,
    count(*) FILTER ({0}::VARCHAR = 'Missing') AS missing_cells"""

REGISTER_PROFILE = f"WITH {CONFIRMED_CTE} " + UNION_ALL.join(
    f"""SELECT '{column}' AS column_name, {position} AS column_no,
        '{"bigint" if column == "county_fips_code" else "string"}' AS data_type,
        count(*) AS total_rows, count({column}) AS non_null FROM confirmed"""
    for position, column in enumerate(STUDY_COLUMNS, start=1)
)

_NUMERIC_COUNTS = f"""SELECT '{{0}}' AS column_name, count(*) FILTER (NOT {IS_MISSING}) AS filled_cells,
    count(*) FILTER (regexp_full_match(trim({{0}}::VARCHAR, ' '),
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS numeric_cells FROM confirmed"""
NUMERIC_COLUMNS = f"""WITH {CONFIRMED_CTE}
SELECT *, filled_cells = numeric_cells AS is_numeric
FROM ({render_each(_NUMERIC_COUNTS, STUDY_COLUMNS, UNION_ALL)})"""

GAPS_TO_NULL = f"""WITH {CONFIRMED_CTE}
SELECT case_id, {render_each(f"CASE WHEN NOT {IS_MISSING} THEN {{0}} END AS {{0}}", STUDY_COLUMNS)},
    27 - {MISSING_COUNT} AS filled_cells
FROM confirmed"""

_SHARE = "round_even(1000 * {0}_cells / nullif(total_rows, 0), 0) / 1000 AS {0}_share"
MISSING_PROFILE = f"""WITH {CONFIRMED_CTE},
closed AS (FROM confirmed WHERE death_yn IS NULL OR death_yn NOT IN ('Unknown', 'Missing'))
SELECT *, {render_each(_SHARE, ["null", "unknown", "missing"])}
FROM ({render_each(f"SELECT {MISSING_KIND_COUNTS} FROM closed", STUDY_COLUMNS, UNION_ALL)})"""

RETENTION_CURVE = f"""WITH {CONFIRMED_CTE}, filled AS (SELECT 27 - {MISSING_COUNT} AS cells FROM confirmed)
SELECT *, cases / nullif((SELECT count(*) FROM filled), 0) AS share
FROM (SELECT range::INT AS min_filled, (SELECT count(*) FROM filled WHERE cells >= range) AS cases
    FROM range(28))"""


def _build_correlation_query(codes_by_kind: dict[str, str]) -> str:
    indicators = ", ".join(
        f"('{column}', {position}, '{kind}', '{codes}')"
        for position, column in enumerate(STUDY_COLUMNS, start=1)
        for kind, codes in codes_by_kind.items()
    )
    matches_kind = "contains({0}.letters, gap_pattern[{0}.place])"
    return f"""WITH {CONFIRMED_CTE}, {_PATTERNS_CTE},
    indicators (name, place, kind, letters) AS (VALUES {indicators}),
    counted AS (
        SELECT a.name AS column_a, a.kind AS kind_a, b.name AS column_b, b.kind AS kind_b,
            coalesce(sum(cases) FILTER ({matches_kind.format("a")}), 0)::BIGINT AS cells_a,
            coalesce(sum(cases) FILTER ({matches_kind.format("b")}), 0)::BIGINT AS cells_b,
            coalesce(sum(cases) FILTER ({render_each(matches_kind, "ab", " AND ")}), 0)::BIGINT AS cells_both,
            sum(cases) AS n
        FROM indicators AS a JOIN indicators AS b ON a.name < b.name LEFT JOIN patterns ON true
        GROUP BY ALL)
    SELECT * EXCLUDE (n), (n * cells_both - cells_a * cells_b)
        / nullif(sqrt((n - cells_a) * cells_a * (n - cells_b) * cells_b), 0) AS correlation
    FROM counted"""


MISSING_KIND_CORRELATION = _build_correlation_query(
    {"null": "N", "unknown": "U", "missing": "M"}
)

MISSING_CORRELATION = f"""
SELECT column_a, column_b, cells_a AS gaps_a, cells_b AS gaps_b, cells_both AS gaps_both,
    correlation
FROM ({_build_correlation_query({"any": "NUM"})})"""

MISSING_PATTERNS = f"""WITH {CONFIRMED_CTE}, {_PATTERNS_CTE}
SELECT *, cases / sum(cases) OVER () AS share, rank() OVER (ORDER BY cases DESC) AS frequency_rank
FROM patterns"""

COMPLETENESS_BY_STATE_MONTH = f"""WITH {CONFIRMED_CTE}
SELECT CASE WHEN NOT {IS_MISSING.format("res_state")} THEN res_state END AS res_state,
    strftime({CASE_DAY}, '%Y-%m') AS case_month, count(*) AS cases,
    count(*) FILTER (gaps = 0) AS complete_cases, avg((gaps = 0)::INT) AS complete_share,
    avg(gaps) AS mean_gaps
FROM (SELECT *, {MISSING_COUNT} AS gaps FROM confirmed) GROUP BY 1, 2"""

_SELECTION_COUNTS = f"""SELECT '{{0}}' AS column_name, {{0}} AS category,
    count(*) FILTER (kept) AS kept_cases, count(*) FILTER (NOT kept) AS dropped_cases
    FROM marked WHERE NOT {IS_MISSING} GROUP BY ALL"""
_COMPARED_COLUMNS = set(STUDY_COLUMNS) - {
    "cdc_case_earliest_dt",
    "county_fips_code",
    "res_state",
}
COMPLETE_CASE_BIAS = f"""WITH {CONFIRMED_CTE},
marked AS (SELECT *, {MISSING_COUNT} = 0 AS kept FROM confirmed)
SELECT *, kept_cases / nullif(sum(kept_cases) OVER own, 0) AS kept_share,
    dropped_cases / nullif(sum(dropped_cases) OVER own, 0) AS dropped_share
FROM ({render_each(_SELECTION_COUNTS, sorted(_COMPARED_COLUMNS), UNION_ALL)})
WINDOW own AS (PARTITION BY column_name)"""
