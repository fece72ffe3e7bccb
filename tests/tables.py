"""Build test rows, DataFrames and data directories. All patients and places are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caseload.schema import CASE_FIELDS, CONFIRMED_STATUS, FLAGS, MONTHS, TABLE_TYPES

CASE_HEADER = ",".join(CASE_FIELDS)
STATION_HEADERS = {
    file_name: ";".join(["STATION", "NAME", "STATE", "YRS", *value_columns])
    for file_name, value_columns in {
        "temperature.csv": [*(f"{month}.00" for month in MONTHS), "ANN"],
        "wind.csv": [*map(str, MONTHS), "ANN"],
        "humidity.csv": [
            f"{period}-{time_of_day}"
            for period in [*MONTHS, "ANNUAL"]
            for time_of_day in "MA"
        ],
    }.items()
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STORED_TYPES = {
    **TABLE_TYPES,
    "model_nodes": {"node_id": "bigint", **TABLE_TYPES["model_nodes"]},
}


def make_case(case_id: int, **overrides) -> dict:
    """Build a confirmed, complete case, defaulting to a survivor with every flag set to "No"."""
    return {
        "case_id": case_id,
        **dict.fromkeys(CASE_FIELDS),
        **dict.fromkeys(FLAGS, "No"),
        "current_status": CONFIRMED_STATUS,
        "race_ethnicity_combined": "White, Non-Hispanic",
        "cdc_case_earliest_dt": "2020-07-04",
        "sex": "Female",
        "county_fips_code": 48001,
        "res_state": "TX",
        "age_group": "40 - 49 Years",
        **overrides,
    }


def make_revision(
    revision_id: int, case_id: int, day: int, withdrawn=False, **overrides
) -> dict:
    """Build a case revision dated the given day of March 2021."""
    metadata = {"revision_id": revision_id, "revised_at": datetime(2021, 3, day)}
    return {**metadata, "withdrawn": withdrawn, **make_case(case_id, **overrides)}


def make_station(
    table_name: str,
    station_id: int,
    state: str | None,
    reading: float | None,
    **overrides,
) -> dict:
    """Build a station row with `reading` in every value column that is not overridden."""
    metadata = {
        "station_id": station_id,
        "station_name": "Field",
        "state": state,
        "record_years": 30,
    }
    return {**dict.fromkeys(TABLE_TYPES[table_name], reading), **metadata, **overrides}


def make_county(
    object_id: int, fips: int | None, pop_sqmi: float | None, **overrides
) -> dict:
    defaults = {
        "county_name": "Lake",
        "state": "TX",
        "population": 1000.0,
        "sqmi": 10.0,
    }
    return {
        "object_id": object_id,
        "fips": fips,
        "pop_sqmi": pop_sqmi,
        **defaults,
        **overrides,
    }


def make_prediction(
    entry_id: int, death_yn: int | None, probability: float | None, **overrides
) -> dict:
    metadata = {
        "trial_id": 1,
        "holdout": "test",
        "scored_at": datetime(2021, 3, 1, 12),
        **overrides,
    }
    return {
        "entry_id": entry_id,
        "death_yn": death_yn,
        "probability": probability,
        **metadata,
    }


def make_case_line(**overrides: str) -> str:
    """Build a CSV line for a case file. Overrides are inserted verbatim, without escaping."""
    record = {
        **make_case(0),
        "race_ethnicity_combined": '"White, Non-Hispanic"',
        **overrides,
    }
    return ",".join(
        "" if record[field] is None else str(record[field]) for field in CASE_FIELDS
    )


def make_station_line(
    file_name: str, station_id: int | str, state: str, reading: str
) -> str:
    """Build a station file line with `reading` in every value column."""
    num_value_columns = STATION_HEADERS[file_name].count(";") - 3
    return ";".join(
        [str(station_id), "Field", state, "30", *[reading] * num_value_columns]
    )


def files_to_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Convert file contents to table rows, one per line."""
    rows = (
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    )
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def write_files(
    directory: Path, files: Mapping[str, Iterable[str]], line_ending: str = "\n"
) -> str:
    for file_name, lines in files.items():
        (directory / file_name).parent.mkdir(parents=True, exist_ok=True)
        (directory / file_name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(directory)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in _STORED_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `data_dir`. Tables that are not provided are written empty."""
    for table_name in TABLE_TYPES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as a list of values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]
