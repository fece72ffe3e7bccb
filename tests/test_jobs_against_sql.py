"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

from functools import partial

import pytest

from caseload.cli import find_jobs
from caseload.plans import (
    cohort_sql,
    environment_sql,
    holdout_sql,
    ingest_sql,
    quality_sql,
    revisions_sql,
    stages_sql,
    stored_model_sql,
)
from caseload.runtime import run_concurrently
from caseload.streaming import cases_sql, monitors_sql
from tests.compare import assert_matches_sql

_SQL_MODULES = (
    cohort_sql,
    environment_sql,
    holdout_sql,
    ingest_sql,
    quality_sql,
    revisions_sql,
    stages_sql,
    stored_model_sql,
    cases_sql,
    monitors_sql,
)

JOBS = find_jobs()

# Each reference query is a constant named after its job, in uppercase.
STATEMENTS = {
    name.lower(): statement
    for module in _SQL_MODULES
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}


def compare(spark, name: str, data_dir: str) -> None:
    try:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark, *(partial(compare, spark, name, data_dir) for data_dir in data_dirs)
    )
