"""Parse the published county CSV file and validate every line."""

import csv
from typing import NamedTuple

from pyspark.sql import DataFrame

from caseload.errors import SchemaError
from caseload.functions.coding import is_decimal_number
from caseload.schema import TABLE_TYPES
from caseload.sources import commas
from caseload.sources.lines import HEADER_TEXT, IS_HEADER

# County table column -> its header labels across versions of the published file.
FILE_LABELS = {
    "object_id": ("FID", "OBJECTID"),
    "fips": ("FIPS",),
    "county_name": ("NAME",),
    "state": ("STATE",),
    "population": ("POPULATION",),
    "sqmi": ("SQMI",),
    "pop_sqmi": ("POP_SQMI",),
}


class ParsedCountyFile(NamedTuple):
    """The result of parsing the county file: county rows and rejected lines to quarantine."""

    counties: DataFrame
    rejected: DataFrame


def _parse_header(lines: DataFrame) -> list[str]:
    headers = lines.filter(IS_HEADER).selectExpr(HEADER_TEXT).distinct().take(2)
    if len(headers) != 1:
        raise SchemaError("the county file needs one header, the same in all its parts")
    return next(csv.reader(headers[0]))


def _find_column_index(labels: list[str], column: str) -> int:
    indices = [
        index for index, label in enumerate(labels) if label in FILE_LABELS[column]
    ]
    if not indices:
        raise SchemaError(
            f"the county file lacks the column {' or '.join(FILE_LABELS[column])}"
        )
    return indices[0]


def parse_county_lines(lines: DataFrame) -> ParsedCountyFile:
    """Parse numbered lines by header label, ignoring extra columns and empty lines.

    A FIPS code may be null, have leading zeros or end in '.0'. An unparseable number, such as '*',
    becomes null. A line is rejected as 'malformed' if its fields do not match the header, as
    'bad_code' if its FIPS code is invalid, and as 'bad_id' if its id is missing or invalid.
    """
    labels = _parse_header(lines)
    indices = {column: _find_column_index(labels, column) for column in FILE_LABELS}
    patterns = [commas.ANY_FIELD_PATTERN] * len(labels)
    patterns_with_fips = [
        *patterns[: indices["fips"]],
        commas.CODE_FIELD_PATTERN,
        *patterns[indices["fips"] + 1 :],
    ]
    cells = commas.split_fields(f"cell_{index}" for index in range(len(labels)))

    def cast_column(column: str) -> str:
        cell = f"cells.cell_{indices[column]}"
        type_name = TABLE_TYPES["counties"][column]
        if column == "fips":
            return commas.parse_code(cell)
        if type_name == "double":
            return f"IF({is_decimal_number(cell)}, double({cell}), NULL)"
        return f"try_cast({cell} AS {type_name})"

    parsed = (
        lines.filter(f"NOT {IS_HEADER} AND line_text != ''")
        .selectExpr(
            "*", f"IF({commas.matches_fields(patterns)}, {cells}, NULL) AS cells"
        )
        .selectExpr(
            "*",
            "CASE WHEN cells IS NULL THEN 'malformed' "
            f"WHEN NOT {commas.matches_fields(patterns_with_fips)} THEN 'bad_code' "
            f"WHEN {cast_column('object_id')} IS NULL THEN 'bad_id' END AS reason",
        )
    )
    return ParsedCountyFile(
        parsed.filter("reason IS NULL").selectExpr(
            *(f"{cast_column(c)} AS {c}" for c in FILE_LABELS)
        ),
        parsed.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line_text"
        ),
    )
