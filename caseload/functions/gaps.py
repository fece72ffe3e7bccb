"""Expressions for detecting the three kinds of missing value in a case form.

A value is null after a storage fault, 'Unknown' when that was the answer, and 'Missing' when the
question was not answered. Markers must match exactly, so 'unknown' is not treated as missing.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from caseload.functions.sql_text import literal

MISSING_MARKERS = {"unknown": "Unknown", "missing": "Missing"}
MISSING_KINDS = ("null", *MISSING_MARKERS)


def is_string_column(frame: DataFrame, column: str) -> bool:
    """Return whether the column has string type. For other types, only null counts as missing."""
    return isinstance(frame.schema[column].dataType, StringType)


def has_missing_kind(frame: DataFrame, column: str, kind: str) -> str:
    """Build a null-safe predicate for missing values of `kind`, one of `MISSING_KINDS`."""
    if kind == "null":
        return f"({column} IS NULL)"
    return (
        f"({column} <=> {literal(MISSING_MARKERS[kind])})"
        if is_string_column(frame, column)
        else "false"
    )


def is_present(frame: DataFrame, column: str) -> str:
    """Build a null-safe predicate for values that are neither null nor a missing marker."""
    markers = MISSING_MARKERS.values() if is_string_column(frame, column) else ()
    conditions = [
        f"{column} IS NOT NULL",
        *(f"{column} != {literal(marker)}" for marker in markers),
    ]
    return f"({' AND '.join(conditions)})"


def missing_as_null(frame: DataFrame, column: str) -> str:
    """Replace every kind of missing value with null."""
    if not is_string_column(frame, column):
        return column
    is_marker = " OR ".join(
        has_missing_kind(frame, column, kind) for kind in MISSING_MARKERS
    )
    return f"IF({is_marker}, NULL, {column})"


def is_complete(frame: DataFrame, columns: Iterable[str]) -> str:
    """Build a filter for rows with no missing values in `columns`. Supports predicate pushdown."""
    return f"({' AND '.join(is_present(frame, column) for column in columns)})"


def has_gap(frame: DataFrame, columns: Iterable[str]) -> str:
    """Build the negation of `is_complete`, for use in a projection or as a grouping key."""
    values = _to_marker_array(frame, columns)
    conditions = (
        f"array_contains({values}, {literal(marker)})"
        for marker in MISSING_MARKERS.values()
    )
    return f"({' OR '.join(conditions)})"


def filled_cells(frame: DataFrame, columns: Iterable[str]) -> str:
    """Count the non-missing values across `columns` in each row."""
    values = _to_marker_array(frame, columns)
    for marker in MISSING_MARKERS.values():
        values = f"array_remove({values}, {literal(marker)})"
    return f"size({values})"


def _to_marker_array(frame: DataFrame, columns: Iterable[str]) -> str:
    """Build a string array in which all missing values, including nulls, are `MISSING_MARKERS`.

    Looping over an array generates a third as much code as one predicate per column, so the JVM
    compiles it sooner and wide projections stay below its size limit for compilation.
    """
    marker = literal(MISSING_MARKERS["missing"])
    values = (
        (
            f"coalesce({column}, {marker})"
            if is_string_column(frame, column)
            else f"nvl2({column}, '', {marker})"
        )
        for column in columns
    )
    return f"array({', '.join(values)})"
