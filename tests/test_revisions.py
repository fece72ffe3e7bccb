import pytest
from caseload.operators import revisions as revision_operators
from caseload.operators.cohort import select_complete_cases
from caseload.plans import revisions, stages
from caseload.plans.inputs import CohortOptions
from caseload.sources import folders
from caseload.sources.output import OutputTable
from caseload.sources.workspace import Workspace
from tests.compare import assert_dataframes_equal
from tests.tables import append_rows, make_case, make_revision, values, write_data_dir


def test_late_arriving_revision_does_not_overwrite_newer_one(spark, tmp_path, stop_at):
    case_reports = [make_case(1), make_case(2), make_case(3), make_case(4)]
    out_dir = tmp_path / "out"
    first_dir = write_data_dir(
        tmp_path / "first",
        case_reports=case_reports,
        case_revisions=[
            make_revision(1, 1, 20, death_yn="Yes"),
            make_revision(2, 2, 20, withdrawn=True),
        ],
    )
    second_dir = write_data_dir(
        tmp_path / "second",
        case_revisions=[
            make_revision(3, 1, 10),
            make_revision(4, 2, 10),
            make_revision(5, 3, 10, death_yn=None),
        ],
    )

    def collect_outcomes(cases_df):
        return values(cases_df, "case_id", "revision_id", "death_yn")

    first_outcomes = collect_outcomes(
        revisions.merge_case_revisions(spark, first_dir, out_dir)
    )
    assert first_outcomes == [(1, 1, "Yes"), (3, None, "No"), (4, None, "No")]

    with stop_at(folders, "publish_text"):
        revisions.merge_case_revisions(spark, second_dir, out_dir)
    ledger_df = Workspace(spark, out_dir).read(revisions.LEDGER)
    assert (
        collect_outcomes(revision_operators.get_current_cases(ledger_df))
        == first_outcomes
    )

    for data_dir in (second_dir, first_dir):
        merged_df = revisions.merge_case_revisions(spark, data_dir, out_dir)
        assert collect_outcomes(merged_df) == [
            (1, 1, "Yes"),
            (3, 5, None),
            (4, None, "No"),
        ]


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path, stop_at
):
    stage_table = Workspace(spark, tmp_path).table(stages.COMPLETE_CASES)
    with stop_at(OutputTable, "upsert"):
        revisions.refresh_complete_case_stage(spark, awkward_dir, tmp_path)
    changes_df = revisions.refresh_complete_case_stage(spark, awkward_dir, tmp_path)
    assert set(values(changes_df, "change_type")) == {"insert", "update", "delete"}
    merged_df = revisions.merge_case_revisions(spark, awkward_dir).drop("revision_id")
    assert_dataframes_equal(stage_table.read(), select_complete_cases(merged_df))

    write_count = stage_table.next_number()
    assert_dataframes_equal(
        revisions.refresh_complete_case_stage(spark, awkward_dir, tmp_path), changes_df
    )
    assert stage_table.next_number() == write_count


def test_merge_and_refresh_include_new_case_reports(spark, tmp_path):
    case_revisions = [
        make_revision(1, 1, 20, withdrawn=True),
        make_revision(2, 4, 20, death_yn="Yes"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        case_reports=[make_case(1), make_case(2)],
        case_revisions=case_revisions,
    )
    for new_cases in ([], [make_case(3), make_case(4)]):
        append_rows(data_dir, "case_reports", new_cases)
        merged_df = revisions.merge_case_revisions(spark, data_dir, tmp_path / "out")
        revisions.refresh_complete_case_stage(spark, data_dir, tmp_path / "out")
    stage_df = Workspace(spark, tmp_path / "out").read(stages.COMPLETE_CASES)
    for df in (merged_df, stage_df):
        assert values(df, "case_id", "death_yn") == [(2, "No"), (3, "No"), (4, "Yes")]
