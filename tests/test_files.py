"""Tests for source file ingestion. The malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import AnalysisException

from caseload.errors import DataError, SchemaError
from caseload.plans import ingest, stages
from caseload.runtime import temporary_settings
from caseload.schema import CASE_FIELDS
from caseload.sources.commas import NULL_TOKENS
from caseload.sources.lines import numbered, scan_files
from caseload.sources.tables import read_table
from caseload.sources.workspace import Workspace
from tests import awkward
from tests.compare import assert_dataframes_equal
from tests.tables import (
    CASE_HEADER,
    STATION_HEADERS,
    make_case_line,
    files_to_line_rows,
    values,
    write_data_dir,
    write_files,
)

COUNTY_FILE = [
    "\N{BYTE ORDER MARK}FIPS,NAME,CROPS,STATE,OBJECTID,POPULATION,SQMI,POP_SQMI",
    '048001,"Lake, ""Upper""",3,TX,2,-99,NA,NaN',
    "36061,Isle,0,NY,1,70,0.01,7000.0",
]


@pytest.fixture
def case_dir(tmp_path) -> str:
    return write_files(
        tmp_path / "cases", {"first +100%.csv": awkward.MALFORMED_CASE_FILE}
    )


@pytest.fixture
def climate_dir(tmp_path) -> str:
    return write_files(tmp_path / "climate", awkward.build_climate_files())


@pytest.fixture
def county_file(tmp_path) -> str:
    return (
        write_files(tmp_path / "county", {"counties.csv": COUNTY_FILE})
        + "/counties.csv"
    )


def test_lines_are_numbered_across_splits_part_files_and_compressed_files(
    spark, tmp_path
):
    long_file = [f"line {i}" if i % 7 else "" for i in range(400)]
    write_files(
        tmp_path, {"a.csv": long_file, "file_name=x%3A1/part-0": ["h", "b"]}, "\r\n"
    )
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    expected = [
        *(("a.csv", line_no, text) for line_no, text in enumerate(long_file, start=1)),
        ("x:1", 1, "h"),
        ("x:1", 2, "b"),
        ("z.csv.gz", 1, "packed"),
    ]
    with (
        temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}),
        numbered(scan_files(spark, tmp_path)) as lines_df,
    ):
        assert lines_df.rdd.getNumPartitions() > 5
        actual = values(lines_df, "line_id", "file_name", "line_no", "line_text")
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_well_formed_csv_records_round_trip(spark, tmp_path):
    rng = random.Random(3)
    tokens = ['"', ",", " ", "\\", "#", "é", "NA", "null", "'", "\t", "\r"]

    def random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    records = [
        {**{field: random_text() for field in CASE_FIELDS}, "county_fips_code": i}
        for i in range(300)
    ]
    records[0]["res_county"] = 'a "long", note ' * 20_000
    buffer = io.StringIO()
    csv.DictWriter(buffer, CASE_FIELDS).writerows(records[:150])
    csv.DictWriter(buffer, CASE_FIELDS, quoting=csv.QUOTE_ALL).writerows(records[150:])
    input_dir = write_files(
        tmp_path, {"a.csv": [CASE_HEADER, *buffer.getvalue().split("\r\n")]}
    )

    loaded_df = (
        ingest.load_case_files(spark, input_dir)
        .drop("file_name")
        .orderBy("county_fips_code")
    )
    assert [row.asDict() for row in loaded_df.collect()] == [
        {
            field: None if value in NULL_TOKENS else value
            for field, value in record.items()
        }
        for record in records
    ]


def test_invalid_lines_are_quarantined_and_rerun_is_idempotent(
    spark, case_dir, tmp_path
):
    ingest.load_case_files(spark, case_dir, tmp_path / "out")
    records_df = ingest.load_case_files(spark, case_dir, tmp_path / "out", strict=True)
    assert values(records_df, "county_fips_code", "res_county", "sex", "hosp_yn") == [
        (36061, None, "Female", " NA"),
        (48001, None, "Female", "No"),
        (48001, None, "Female", "No"),
        (48001, 'a "b",NA,', None, "No"),
    ]
    rejected_df = Workspace(spark, tmp_path / "out").read("rejected_case_lines")
    assert set(values(rejected_df, "file_name")) == {"first +100%.csv"}
    assert dict(values(rejected_df, "line_no", "reason")) == {
        **dict.fromkeys([7, 9, 10, 11], "malformed"),
        **dict.fromkeys([8, 12], "bad_code"),
    }


def test_invalid_header_is_reported_and_fails_strict_load(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["other,columns", make_case_line()]}
    )
    workspace = Workspace(spark, tmp_path / "out")
    with pytest.raises(DataError, match="wrong headers: 1"):
        ingest.load_case_files(spark, input_dir, workspace.root, strict=True)
    assert values(workspace.read("bad_headers"), "file_name") == ["a.csv"]
    assert not workspace.table(ingest.CASE_RECORDS).exists()


def test_load_and_audit_both_preserve_embedded_carriage_returns(spark, tmp_path):
    files = {
        "a.csv": [
            CASE_HEADER,
            make_case_line(res_county='"a\rb"'),
            make_case_line(res_county="c\rd"),
        ]
    }
    data_dir = write_data_dir(
        tmp_path / "data", case_file_lines=files_to_line_rows(files)
    )
    assert values(ingest.case_file_audit(spark, data_dir), "accepted_lines") == [2]
    loaded_df = ingest.load_case_files(
        spark, write_files(tmp_path / "in", files, "\r\n")
    )
    assert values(loaded_df, "res_county", "death_yn") == [
        ("a\rb", "No"),
        ("c\rd", "No"),
    ]


def test_hidden_files_are_reported_and_fail_strict_load(spark, tmp_path):
    file_names = [
        "a.csv",
        "_second.csv",
        "march/.third.csv",
        "_SUCCESS",
        "_temporary/0/_part",
    ]
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(file_names, [CASE_HEADER, make_case_line()])
    )
    assert ingest.load_case_files(spark, input_dir, tmp_path / "out").count() == 1
    skipped_paths = values(
        Workspace(spark, tmp_path / "out").read("skipped_files"), "file_path"
    )
    assert [path.partition("/in/")[2] for path in skipped_paths] == [
        "_second.csv",
        "march/.third.csv",
    ]
    with pytest.raises(DataError, match="files hidden"):
        ingest.load_case_files(spark, input_dir, strict=True)


def test_station_columns_are_resolved_by_name(spark, tmp_path):
    columns = STATION_HEADERS["wind.csv"].split(";")
    fields = [
        "7",
        "Field",
        "TX",
        "30",
        *(f"{month}.5" for month in range(1, 13)),
        "0.5",
    ]
    files = {file_name: [header] for file_name, header in STATION_HEADERS.items()}
    files["wind.csv"] = [
        ";".join(columns[::-1]),
        ";".join(fields[::-1]),
        ";".join(fields),
        "1;2",
    ]
    input_dir = write_files(tmp_path / "in", files)

    readings_df = ingest.load_climate_files(spark, input_dir, tmp_path / "out")
    assert values(readings_df, *readings_df.columns) == [
        (7, "TX", "wind_speed", month, month + 0.5) for month in range(13)
    ]
    rejected_df = Workspace(spark, tmp_path / "out").read("rejected_station_lines")
    assert values(rejected_df, "line_no", "reason") == [
        (3, "bad_station"),
        (4, "malformed"),
    ]


@pytest.mark.parametrize(
    ("changed", "message"),
    [
        (
            {"wind.csv": [STATION_HEADERS["wind.csv"].replace(";7;", ";July;")]},
            "columns 7",
        ),
        ({"wind.csv": []}, "no wind.csv"),
        ({"later/wind.csv": ["STATION"]}, "different headers"),
    ],
)
def test_station_files_require_valid_headers(spark, tmp_path, changed, message):
    input_dir = write_files(tmp_path, awkward.build_climate_files() | changed)
    with pytest.raises(SchemaError, match=message):
        ingest.load_climate_files(spark, input_dir)


def test_county_columns_are_resolved_by_name(spark, county_file):
    lookup_df = ingest.load_county_file(spark, county_file, strict=True)
    assert values(lookup_df, *lookup_df.columns) == [
        (36061, "Isle", "NY", 70.0, 0.01, 7000.0, 1),
        (48001, 'Lake, "Upper"', "TX", -99.0, None, None, 1),
    ]


def test_invalid_county_lines_are_quarantined_and_fail_strict_load(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"counties.csv": awkward.build_county_file()}
    )
    lookup_df = ingest.load_county_file(spark, input_dir, tmp_path / "out")
    assert values(lookup_df, *lookup_df.columns) == [
        (6037, "Lake", "TX", 1000.0, 10.5, None, 2),
        (48001, 'Lake, "Upper"', "TX", 1000.0, 10.5, 50.5, 1),
    ]
    rejected_df = Workspace(spark, tmp_path / "out").read("rejected_county_lines")
    assert dict(values(rejected_df, "line_no", "reason")) == {
        **dict.fromkeys([7, 12], "bad_code"),
        8: "bad_id",
        **dict.fromkeys([9, 10, 11], "malformed"),
    }
    with pytest.raises(DataError, match="unreadable lines: 6"):
        ingest.load_county_file(spark, input_dir, strict=True)


def test_imported_tables_feed_downstream_jobs(
    spark, case_dir, climate_dir, county_file, tmp_path
):
    data_dir = tmp_path / "data"
    input_dirs = {"case_dir": case_dir, "climate_dir": climate_dir}
    row_counts_df = ingest.import_study_files(
        spark, data_dir, county_file=county_file, **input_dirs
    )
    assert dict(row_counts_df.collect()) == {
        "case_reports": 4,
        "counties": 2,
        **dict.fromkeys(
            ["station_temperature", "station_wind", "station_humidity"], 10
        ),
    }
    assert values(read_table(spark, data_dir, "case_reports"), "case_id") == [
        2,
        3,
        4,
        5,
    ]
    assert_dataframes_equal(
        stages.enriched_case_stage(spark, data_dir).drop("case_id"),
        ingest.prepare_from_files(spark, data_dir, **input_dirs),
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.import_study_files(
            spark, data_dir, county_file=county_file, **input_dirs
        )


def test_preparation_resumes_after_interruption(
    spark, awkward_dir, case_dir, climate_dir, tmp_path, stop_at
):
    def prepare():
        return ingest.prepare_from_files(
            spark,
            awkward_dir,
            tmp_path / "out",
            case_dir=case_dir,
            climate_dir=climate_dir,
        )

    with stop_at(stages, "write_enriched_cases"):
        prepare()
    assert values(prepare(), "avg_temp", "pop_density") == [
        (None, 7000.0),
        *[(0.33, 50.5)] * 2,
    ]
    for stage in (ingest.CASE_RECORDS, ingest.STATION_READINGS, stages.COMPLETE_CASES):
        assert (
            Workspace(spark, tmp_path / "out").table(stage).superseded_folders() == []
        )

    corrected_lines = [
        line.replace(",TX,", ",VI,") for line in awkward.MALFORMED_CASE_FILE
    ]
    write_files(tmp_path / "cases", {"first +100%.csv": corrected_lines})
    assert "TX" not in values(prepare(), "res_state")
