"""Parse the wide, semicolon-separated station files into the station tables.

Columns are resolved by header label, so they may appear in any order. Quoting is not supported
and values are not trimmed.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from caseload.errors import SchemaError
from caseload.functions.sql_text import literal, format_literals, alias_expressions
from caseload.schema import MONTHS, PERIOD_COLUMNS, TABLE_TYPES, ANNUAL_PERIOD
from caseload.sources.lines import HEADER_TEXT, IS_HEADER

_SEPARATOR = ";"
_STATION_LABELS = ("STATION", "NAME", "STATE", "YRS")

_FILE_NAMES = {
    "station_temperature": "temperature.csv",
    "station_wind": "wind.csv",
    "station_humidity": "humidity.csv",
}

# Table -> column suffix -> (monthly header label template, annual header label).
_READING_LABELS = {
    "station_temperature": {"": ("{month}.00", "ANN")},
    "station_wind": {"": ("{month}", "ANN")},
    "station_humidity": {
        "_m": ("{month}-M", "ANNUAL-M"),
        "_a": ("{month}-A", "ANNUAL-A"),
    },
}

_INTEGER = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"


class ParsedStationFiles(NamedTuple):
    """The result of parsing station files: wide tables by name and rejected lines to quarantine."""

    tables: dict[str, DataFrame]
    rejected: DataFrame


def parse_station_lines(lines: DataFrame) -> ParsedStationFiles:
    """Parse numbered lines; raise if any of the three files or a required column is missing."""
    headers = _collect_headers(lines)
    tables = {}
    rejected = []
    for table, file_name in _FILE_NAMES.items():
        if file_name not in headers:
            raise SchemaError(f"there is no {file_name} with a header")
        parsed = _parse_file(lines, table, headers[file_name].split(_SEPARATOR))
        tables[table] = parsed.filter("reason IS NULL").selectExpr(*TABLE_TYPES[table])
        rejected.append(
            parsed.filter("reason IS NOT NULL").select(
                "file_name", "line_no", "reason", "line_text"
            )
        )
    return ParsedStationFiles(tables, reduce(DataFrame.union, rejected))


def _collect_headers(lines: DataFrame) -> dict[str, str]:
    header_rows = (
        lines.filter(
            f"{IS_HEADER} AND file_name IN ({format_literals(_FILE_NAMES.values())})"
        )
        .groupBy("file_name")
        .agg(
            *alias_expressions(
                {"header": f"min({HEADER_TEXT})", "other_header": f"max({HEADER_TEXT})"}
            )
        )
        .collect()
    )
    for row in header_rows:
        if row.header != row.other_header:
            raise SchemaError(f"the parts of {row.file_name} have different headers")
    return {row.file_name: row.header for row in header_rows}


def _get_reading_labels(table: str) -> dict[str, str]:
    """Map each reading column of a station table to its header label."""
    labels = {}
    for suffix, (monthly, annual) in _READING_LABELS[table].items():
        labels |= {
            PERIOD_COLUMNS[month] + suffix: monthly.format(month=month)
            for month in MONTHS
        }
        labels[PERIOD_COLUMNS[ANNUAL_PERIOD] + suffix] = annual
    return labels


def _parse_file(lines: DataFrame, table: str, labels: list[str]) -> DataFrame:
    """Parse one file's data lines into the table's columns, setting `reason` on invalid lines."""
    file_name = _FILE_NAMES[table]
    readings = _get_reading_labels(table)
    missing = [
        label for label in (*_STATION_LABELS, *readings.values()) if label not in labels
    ]
    if missing:
        raise SchemaError(f"{file_name} lacks the columns {', '.join(missing)}")

    def get_cell(label: str) -> str:
        return f"get(cells, {labels.index(label)})"

    def parse_number(cell: str, pattern: str, type_name: str) -> str:
        return f"try_cast(IF({cell} RLIKE {literal(pattern)}, {cell}, NULL) AS {type_name})"

    decimals = (
        f"transform(cells, cell -> {parse_number('cell', _PLAIN_DECIMAL, 'DOUBLE')})"
    )
    column_exprs = {
        "station_id": parse_number(get_cell("STATION"), _INTEGER, "BIGINT"),
        "station_name": f"nullif({get_cell('NAME')}, '')",
        "state": f"nullif({get_cell('STATE')}, '')",
        "record_years": parse_number(get_cell("YRS"), _INTEGER, "INT"),
        **{
            column: f"get(decimals, {labels.index(label)})"
            for column, label in readings.items()
        },
    }
    return (
        lines.filter(
            f"file_name = {literal(file_name)} AND NOT {IS_HEADER} AND line_text != ''"
        )
        .selectExpr("*", f"split(line_text, '{_SEPARATOR}') AS cells")
        .selectExpr("*", f"{decimals} AS decimals")
        .selectExpr(
            "*", *(f"{expr} AS {column}" for column, expr in column_exprs.items())
        )
        .selectExpr(
            "*",
            f"CASE WHEN size(cells) != {len(labels)} THEN 'malformed' "
            "WHEN station_id IS NULL THEN 'bad_station' END AS reason",
        )
    )
