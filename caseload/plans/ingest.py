"""Load raw files into typed tables. Malformed lines are quarantined, never dropped."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import DataError
from caseload.functions.sql_text import literal
from caseload.operators.climate import unpivot_station_readings
from caseload.operators.counties import deduplicate_by_code
from caseload.plans import stages
from caseload.plans.inputs import read_counties
from caseload.runtime import run_concurrently
from caseload.sources import case_files
from caseload.sources.climate_files import parse_station_lines
from caseload.sources.county_file import parse_county_lines
from caseload.sources.folders import fingerprint
from caseload.sources.lines import numbered, scan_files, skipped_files
from caseload.sources.tables import create_table, read_table, table_path
from caseload.sources.workspace import Workspace

CASE_RECORDS = "case_records"
STATION_READINGS = "station_readings"


def report_skipped_files(
    workspace: Workspace, folder: str, strict: bool = False
) -> DataFrame:
    """Report the files in `folder` that Spark skips because their names start with `_` or `.`."""
    skipped = skipped_files(workspace.spark, folder)
    return workspace.report(
        "skipped_files", skipped, "files hidden by a leading _ or .", strict
    )


@contextmanager
def _open_validated_cases(
    workspace: Workspace, case_dir: str, strict: bool
) -> Iterator[case_files.ParsedCaseFiles]:
    """Yield the parsed case files after reporting skipped files, bad headers and rejected lines."""
    with case_files.open_delivery(
        scan_files(workspace.spark, case_dir)
    ) as parsed_cases:
        run_concurrently(
            workspace.spark,
            partial(report_skipped_files, workspace, case_dir, strict),
            partial(
                workspace.report,
                "bad_headers",
                parsed_cases.bad_headers,
                "wrong headers",
                strict,
            ),
            partial(
                workspace.report,
                "rejected_case_lines",
                parsed_cases.rejected,
                "unreadable lines",
            ),
        )
        yield parsed_cases


@contextmanager
def _open_validated_counties(
    workspace: Workspace, county_file: str, strict: bool
) -> Iterator[DataFrame]:
    """Yield the parsed county table after reporting rejected lines."""
    with numbered(scan_files(workspace.spark, county_file)) as lines:
        parsed = parse_county_lines(lines)
        workspace.report(
            "rejected_county_lines", parsed.rejected, "unreadable lines", strict
        )
        yield parsed.counties


@contextmanager
def _open_validated_stations(
    workspace: Workspace, climate_dir: str
) -> Iterator[dict[str, DataFrame]]:
    """Yield the parsed station files as wide tables after reporting rejected lines."""
    with numbered(scan_files(workspace.spark, climate_dir)) as lines:
        parsed = parse_station_lines(lines)
        workspace.report("rejected_station_lines", parsed.rejected, "unreadable lines")
        yield parsed.tables


def _write_case_records(workspace: Workspace, case_dir: str, strict: bool) -> DataFrame:
    with _open_validated_cases(workspace, case_dir, strict) as parsed_cases:
        return workspace.write(CASE_RECORDS, parsed_cases.records)


def _write_station_readings(workspace: Workspace, climate_dir: str) -> DataFrame:
    with _open_validated_stations(workspace, climate_dir) as tables:
        return workspace.write(STATION_READINGS, unpivot_station_readings(tables))


def _write_county_lookup(
    workspace: Workspace, counties: DataFrame, strict: bool
) -> DataFrame:
    code_issues = stages.report_county_codes(workspace, counties)
    if strict and (duplicate := code_issues.filter("fips IS NOT NULL").first()):
        raise DataError(
            f"county code {duplicate.fips} has {duplicate.source_rows} rows"
        )
    return workspace.write("county_lookup", deduplicate_by_code(counties))


def case_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and count the lines by parse status for each file in `case_file_lines`."""
    return case_files.audit_files(read_table(spark, data_dir, "case_file_lines"))


def load_case_files(
    spark: SparkSession,
    case_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a directory of case CSV files into the `case_records` table.

    Malformed lines go to `rejected_case_lines` with their file, line number and rejection reason.
    Files with an unexpected header are reported, as are files skipped because their names start
    with `_` or `.`. Either fails the job in strict mode.
    """
    return _write_case_records(Workspace(spark, out_dir), case_dir, strict)


def load_climate_files(
    spark: SparkSession, climate_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder with temperature.csv, wind.csv and humidity.csv as `station_readings`.

    Unreadable lines go to `rejected_station_lines`. An absent column label fails the job.
    """
    return _write_station_readings(Workspace(spark, out_dir), climate_dir)


def load_county_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate the county table by FIPS code and write it as a lookup table.

    Duplicate and null codes are reported, and a duplicate code fails the job in strict mode.
    """
    return _write_county_lookup(
        Workspace(spark, out_dir), read_counties(spark, data_dir), strict
    )


def load_county_file(
    spark: SparkSession,
    county_file: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the published county CSV file into a lookup table with one row per FIPS code.

    Malformed lines go to `rejected_county_lines`. In strict mode, malformed lines or duplicate
    codes fail the job.
    """
    workspace = Workspace(spark, out_dir)
    with _open_validated_counties(workspace, county_file, strict) as counties:
        return _write_county_lookup(workspace, counties, strict)


def import_study_files(
    spark: SparkSession,
    data_dir: str,
    *,
    case_dir: str,
    climate_dir: str,
    county_file: str,
    strict: bool = False,
) -> DataFrame:
    """Create the data directory that other jobs read, from raw case, station and county files.

    A case's id is its line number, counted across all files in path order. Validation reports go
    to the `import` subdirectory. Existing tables are never overwritten. The result has one row
    per table, with its row count.
    """
    workspace = Workspace(spark, f"{data_dir}/import")
    with (
        _open_validated_counties(workspace, county_file, strict) as counties,
        _open_validated_stations(workspace, climate_dir) as stations,
        _open_validated_cases(workspace, case_dir, strict) as parsed_cases,
    ):
        tables = {
            "case_reports": parsed_cases.register(),
            **stations,
            "counties": counties,
        }
        create_tasks = (
            partial(create_table, data_dir, *table) for table in tables.items()
        )
        stored_tables = dict(
            zip(tables, run_concurrently(spark, *create_tasks), strict=True)
        )
    row_counts = (
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS table_rows")
        for name, df in stored_tables.items()
    )
    return reduce(DataFrame.union, row_counts)


def prepare_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    case_dir: str,
    climate_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Build and write the enriched cohort from raw case and station files and the county table.

    A rerun with the same `out_dir` reuses every stage whose inputs have not changed.
    """
    counties = read_counties(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    case_workspace = workspace.depending_on(fingerprint(spark, case_dir), strict)
    climate_workspace = workspace.depending_on(fingerprint(spark, climate_dir))
    enrichment_workspace = case_workspace.depending_on(
        climate_workspace.recipe, fingerprint(spark, table_path(data_dir, "counties"))
    )

    def build_complete_cases() -> DataFrame:
        records = case_workspace.stage(
            CASE_RECORDS, _write_case_records, case_dir, strict
        )
        register = records.drop("file_name")
        return case_workspace.stage(
            stages.COMPLETE_CASES, stages.write_complete_cases, register
        )

    complete_cases, readings = run_concurrently(
        spark,
        build_complete_cases,
        partial(
            climate_workspace.stage,
            STATION_READINGS,
            _write_station_readings,
            climate_dir,
        ),
    )
    return enrichment_workspace.stage(
        stages.ENRICHED_CASES,
        stages.write_enriched_cases,
        complete_cases,
        readings,
        counties,
        strict,
    )
