"""Incrementally update stored tables with revised, new and withdrawn cases."""

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import revisions
from caseload.operators.cohort import select_complete_cases
from caseload.plans.inputs import KNOWN_REVISIONS, read_register, record_revisions
from caseload.plans.stages import COMPLETE_CASES
from caseload.sources.folders import fingerprint, materialise
from caseload.sources.output import OutputTable
from caseload.sources.tables import table_path
from caseload.sources.workspace import Workspace

LEDGER = "register"
STAGE_CHANGES = "stage_changes"

_KEY = ["case_id"]


def _sync_from_register(
    workspace: Workspace, name: str, reported: DataFrame, data_dir: str
) -> OutputTable:
    """Create a table from register rows, or upsert new rows if the register's files have changed."""
    table = workspace.table(name)
    revisions_table = workspace.table(KNOWN_REVISIONS)
    register_fingerprint = fingerprint(
        workspace.spark, table_path(data_dir, "case_reports")
    )
    details = {"register": register_fingerprint, "revised": True}
    if not table.exists():
        table.replace(reported, details)
    elif table.details().get("register") != register_fingerprint:
        known_revisions = (
            revisions_table.read() if revisions_table.exists() else reported.limit(0)
        )
        ids = materialise(
            revisions.find_new_or_changed_ids(reported, table.read(), known_revisions)
        )
        upserts = reported.join(ids, _KEY, "left_semi").select(reported.columns)
        table.upsert(upserts, table.next_number(), _KEY, details=details)
    return table


def merge_case_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the stored register and return the current cases.

    The first run loads the full register. Later runs add new cases and tolerate out-of-order or
    duplicate revisions. Only a withdrawal removes a case. A merge writes only the changed cases,
    and readers see the previous version of the table until it commits.
    """
    workspace = Workspace(spark, out_dir)
    reported = revisions.initialise_ledger(read_register(spark, data_dir))
    ledger = _sync_from_register(workspace, LEDGER, reported, data_dir)
    upserts = revisions.get_ledger_upserts(
        ledger.read(), record_revisions(workspace, data_dir)
    )
    ledger.upsert(upserts, ledger.next_number(), _KEY, details=ledger.details())
    return revisions.get_current_cases(ledger.read())


def refresh_complete_case_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply revisions to the complete-case stage and return the inserts, updates and deletes.

    The stage is first created if missing, or synced with new register cases. Revisions from
    earlier feeds are retained, so a stale revision never overwrites a newer one. Only changed
    cases are written. The job is idempotent: rerunning after an interruption, or with the same
    revisions, returns the same changes and applies them once.
    """
    workspace = Workspace(spark, out_dir)
    reported = select_complete_cases(read_register(spark, data_dir))
    stage = _sync_from_register(workspace, COMPLETE_CASES, reported, data_dir)
    latest_revisions = record_revisions(workspace, data_dir)
    refresh = workspace.depending_on(workspace.table(KNOWN_REVISIONS).next_number())
    if refresh.is_finished(STAGE_CHANGES, COMPLETE_CASES):
        return refresh.read(STAGE_CHANGES)
    changes = refresh.write(
        STAGE_CHANGES, revisions.compute_stage_changes(stage.read(), latest_revisions)
    )
    stage.upsert(
        changes.filter("change_type != 'delete'").selectExpr(*reported.columns),
        stage.next_number(),
        _KEY,
        deleted=changes.filter("change_type = 'delete'"),
        details={**stage.details(), "recipe": refresh.recipe},
    )
    return changes
