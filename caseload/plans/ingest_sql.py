"""DuckDB reference queries for the `ingest` jobs, run against the raw line tables."""

from caseload.plans.shared_sql import COUNTY_CTE
from caseload.schema import CASE_FIELDS

NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null')"

# Split each line into comma-terminated fields; it is well-formed if they cover the entire line.
SPLIT_LINES_CTE = """
cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),') AS pieces
    FROM {}),
unquoted AS (
    SELECT *, [CASE WHEN piece[1] = '"' THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END
        FOR piece IN pieces] AS cells
    FROM cut)"""

VALIDATED_CASE_LINES_CTE = f"""{SPLIT_LINES_CTE.format("case_file_lines")},
judged AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty'
        WHEN len(cells) <> 32 OR array_to_string(pieces, '') <> line_text || ',' THEN 'malformed'
        WHEN cells[28] IN {NULL_TOKENS} THEN 'accepted'
        WHEN regexp_full_match(cells[28], '[0-9]{{1,18}}([.]0)?') THEN 'accepted'
        ELSE 'bad_code' END AS verdict
    FROM unquoted)"""

_HEADER = ",".join(CASE_FIELDS)
CASE_FILE_AUDIT = f"""WITH {VALIDATED_CASE_LINES_CTE}
SELECT file_name, bool_or(line_no = 1 AND starts_with(line_text, chr(65279))) AS has_bom,
    bool_or(line_no = 1 AND line_text IN ('{_HEADER}', chr(65279) || '{_HEADER}')) AS header_ok,
    count(*) FILTER (line_no <> 1) AS body_lines,
    count(*) FILTER (verdict = 'empty') AS empty_lines,
    count(*) FILTER (verdict = 'malformed') AS malformed_lines,
    count(*) FILTER (verdict = 'bad_code') AS bad_code_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines
FROM judged GROUP BY file_name"""

LOAD_COUNTY_DIMENSION = f"WITH {COUNTY_CTE} FROM county"
