"""Compare job output against a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                # Without can_have_nan, DuckDB infers from Parquet statistics that a file has no NaNs.
                files = path / "*.parquet" if path.is_dir() else path
                scan = f"read_parquet('{files}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return (
        exact_values,
        [round(value, 7) for value in row if isinstance(value, float)],
        repr(row),
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_equal, found, expected))
    return found == expected


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(column_type: pa.DataType) -> str:
        is_list = pa.types.is_list(column_type)
        return f"list of {column_type.value_type}" if is_list else str(column_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(found) == _column_types(
        expected
    ), f"{_column_types(found)} is not {_column_types(expected)}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for found_row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert _values_equal(
            found_row, expected_row
        ), f"{found_row} is not {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    assert_tables_equal(result_df.toArrow(), run_sql(data_dir, query))


def assert_dataframes_equal(found: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(found.toArrow(), expected.toArrow())
