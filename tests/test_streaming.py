"""Tests for streaming jobs with incremental input, out-of-order records and restarts."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from caseload.errors import DataError
from caseload.sources.output import OutputTable
from caseload.sources.workspace import Workspace
from caseload.streaming import cases, cases_sql, monitors, monitors_sql
from caseload.streaming.sinks import Pace
from tests import awkward
from tests.compare import assert_matches_sql
from tests.tables import (
    CASE_HEADER,
    append_rows,
    make_case,
    make_case_line,
    make_revision,
    values,
    write_data_dir,
    write_files,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = [
    (cases.stream_enriched_cases, "case_reports", cases_sql.STREAM_ENRICHED_CASES),
    (cases.stream_high_risk_cases, "case_reports", cases_sql.STREAM_HIGH_RISK_CASES),
    (
        monitors.stream_weekly_outcomes,
        "case_reports",
        monitors_sql.STREAM_WEEKLY_OUTCOMES,
    ),
    (
        monitors.stream_missing_profile,
        "case_reports",
        monitors_sql.STREAM_MISSING_PROFILE,
    ),
    (monitors.stream_daily_metrics, "holdout_log", monitors_sql.STREAM_DAILY_METRICS),
    (
        monitors.stream_case_revisions,
        "case_revisions",
        monitors_sql.STREAM_CASE_REVISIONS,
    ),
]


def crash_after_writing(monkeypatch) -> None:
    """Inject a failure after the sink writes a batch but before Spark commits it to the checkpoint."""
    original_write = OutputTable._write

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("lost power")

    monkeypatch.setattr(OutputTable, "_write", write_and_crash)


@pytest.mark.parametrize(
    ("job", "table", "statement"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_output_is_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, job, table, statement
):
    tables = awkward.build_all_tables()
    rows = random.Random(1).sample(tables[table], len(tables[table]))
    data_dir = write_data_dir(tmp_path / "data", **{**tables, table: rows[0::3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        crash_after_writing(patch)
        job(spark, data_dir, tmp_path / "out")
    append_rows(data_dir, table, rows[1::3])
    append_rows(data_dir, table, rows[2::3])
    result_df = job(spark, data_dir, tmp_path / "out", pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, data_dir, statement)


@pytest.mark.parametrize(
    ("job", "table", "statement"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_reads_partitioned_table(
    spark, awkward_dir, tmp_path, job, table, statement
):
    shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{table}.*")
    )
    source_df = spark.read.parquet(f"{awkward_dir}/{table}.parquet")
    partition_column = "holdout" if table == "holdout_log" else "res_state"
    source_df.write.partitionBy(partition_column).parquet(
        f"{tmp_path}/data/{table}.parquet"
    )
    assert_matches_sql(job(spark, tmp_path / "data"), awkward_dir, statement)


def test_watcher_ingests_each_file_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    assert cases.watch_case_files(spark, input_dir, out_dir).count() == 0

    # The malformed line is synthetic test data.
    lines = [
        CASE_HEADER,
        make_case_line(),
        make_case_line(),
        make_case_line(sex="Unknown"),
        "cut,short",
    ]
    write_files(input_dir, {"a.csv": lines})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        crash_after_writing(patch)
        cases.watch_case_files(spark, input_dir, out_dir)
    write_files(input_dir, {"b.csv": lines[:2], "c.csv": lines[1:3], "_d.csv": lines})
    staged_df = cases.watch_case_files(
        spark, input_dir, out_dir, pace=ONE_FILE_PER_BATCH
    )

    assert values(staged_df, "file_name") == ["a.csv", "a.csv", "b.csv", "c.csv"]
    quarantine_df = Workspace(spark, out_dir).read(cases.QUARANTINE)
    assert values(quarantine_df, "file_name", "line_no", "reason") == [
        ("a.csv", 5, "malformed"),
        ("c.csv", 1, "bad_header"),
    ]
    assert (
        Workspace(spark, out_dir)
        .read("skipped_files")
        .first()
        .file_path.endswith("/_d.csv")
    )


def test_stream_retains_and_reports_unmatched_cases(spark, tmp_path):
    reports = [
        make_case(1),
        make_case(2, county_fips_code=9),
        make_case(3, res_state="NH"),
    ]
    data_dir = write_data_dir(
        tmp_path, **{**awkward.build_all_tables(), "case_reports": reports}
    )
    assert cases.stream_enriched_cases(spark, data_dir, tmp_path / "out").count() == 3
    unmatched_df = Workspace(spark, tmp_path / "out").read(cases.UNMATCHED_CASES)
    assert values(unmatched_df, *unmatched_df.columns) == [
        (2, "counties", "9"),
        (3, "station_wind", "NH"),
    ]


def test_heavily_duplicated_revision_is_counted_once(spark, tmp_path):
    revisions = [make_revision(2, 1, 9, death_yn="Yes")] * 25_000 + [
        make_revision(3, 1, 4)
    ]
    original_conf = spark.conf.getAll
    status_df = monitors.stream_case_revisions(
        spark, write_data_dir(tmp_path, case_revisions=revisions)
    )
    assert values(status_df, "revision_id", "death_yn", "revisions") == [(2, "Yes", 2)]
    assert spark.conf.getAll == original_conf


def test_stream_rejects_existing_output_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    Workspace(spark, tmp_path).table("weekly_outcomes").append(spark.range(1), 0)
    with pytest.raises(DataError, match="is gone"):
        monitors.stream_weekly_outcomes(spark, awkward_dir, tmp_path)
