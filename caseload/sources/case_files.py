"""Parse the case register's CSV files and assign a validation status to every line."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.sql_text import literal, alias_expressions
from caseload.schema import CASE_FIELDS
from caseload.sources import commas
from caseload.sources.folders import stored_meanwhile
from caseload.sources.lines import (
    BYTE_ORDER_MARK,
    HEADER_TEXT,
    IS_HEADER,
    IS_FIRST_LINE,
    POSITION_COLUMNS,
    with_line_positions,
    with_line_numbers,
)

HEADER = ",".join(CASE_FIELDS)
LINE_STATUSES = ("empty", "malformed", "bad_code", "accepted")

_FIPS_COLUMN = "county_fips_code"
_IS_HEADER_OK = f"{HEADER_TEXT} = {literal(HEADER)}"
_FIELD_PATTERNS = [
    commas.CODE_FIELD_PATTERN if f == _FIPS_COLUMN else commas.ANY_FIELD_PATTERN
    for f in CASE_FIELDS
]

# Evaluates to one of `LINE_STATUSES`. A valid line needs only one regex match.
_LINE_STATUS_EXPR = (
    f"CASE WHEN {commas.matches_fields(_FIELD_PATTERNS)} THEN 'accepted' "
    "WHEN line_text = '' THEN 'empty' "
    f"WHEN {commas.matches_fields([commas.ANY_FIELD_PATTERN] * len(CASE_FIELDS))} THEN 'bad_code' "
    "ELSE 'malformed' END"
)


def audit_files(lines: DataFrame) -> DataFrame:
    """Aggregate numbered lines to one row per file: header checks and line counts by status."""
    aggregations = {
        "has_bom": f"bool_or({IS_HEADER} AND startswith(line_text, {literal(BYTE_ORDER_MARK)}))",
        "header_ok": f"bool_or({IS_HEADER} AND {_IS_HEADER_OK})",
        "body_lines": f"count_if(NOT {IS_HEADER})",
        **{
            f"{status}_lines": f"count_if(NOT {IS_HEADER} AND verdict = '{status}')"
            for status in LINE_STATUSES
        },
    }
    validated = lines.selectExpr("*", f"{_LINE_STATUS_EXPR} AS verdict")
    return validated.groupBy("file_name").agg(*alias_expressions(aggregations))


class ParsedCaseFiles:
    """The result of parsing a set of case files.

    `records` has `file_name` and the typed fields of every accepted line. `rejected` and
    `bad_headers` have the raw lines, with `file_name`, `line_no` and a `reason`.
    """

    def __init__(self, parsed: DataFrame):
        self._parsed = parsed
        self._accepted = parsed.filter("verdict = 'accepted'")
        self.records = self._accepted.select("file_name", *CASE_FIELDS)
        invalid = parsed.filter("verdict IN ('malformed', 'bad_code', 'bad_header')")
        errors = with_line_numbers(invalid.drop(*CASE_FIELDS), parsed).selectExpr(
            "file_name", "line_no", "verdict AS reason", "line_text"
        )
        self.rejected = errors.filter("reason != 'bad_header'")
        self.bad_headers = errors.filter("reason = 'bad_header'")

    def register(self) -> DataFrame:
        """Return the accepted records, using each one's global line number as its `case_id`."""
        numbered = with_line_numbers(self._accepted, self._parsed)
        return numbered.selectExpr("line_id AS case_id", *CASE_FIELDS)


@contextmanager
def open_delivery(scanned: DataFrame) -> Iterator[ParsedCaseFiles]:
    """Validate and parse scanned lines in one pass, materialising the result for the `with` block.

    Raw text is never cached or shuffled: it is retained only for lines that are not accepted.
    """
    header_status = f"IF({_IS_HEADER_OK}, 'header', 'bad_header')"
    record_expr = f"IF(verdict = 'accepted', {commas.split_fields(CASE_FIELDS)}, NULL)"
    parsed = (
        with_line_positions(scanned)
        .selectExpr(
            "*", f"IF({IS_FIRST_LINE}, {header_status}, {_LINE_STATUS_EXPR}) AS verdict"
        )
        .selectExpr(
            *POSITION_COLUMNS,
            "verdict",
            "IF(verdict = 'accepted', NULL, line_text) AS line_text",
            f"inline(array({record_expr}))",
        )
        .withColumn(_FIPS_COLUMN, F.expr(commas.parse_code(_FIPS_COLUMN)))
    )
    with stored_meanwhile(parsed) as materialised:
        yield ParsedCaseFiles(materialised)
