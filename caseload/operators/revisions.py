"""Apply late-arriving corrections to the case register.

Each revision is a full case record. The latest `revised_at` takes precedence, with ties broken by
the highest `revision_id`, so out-of-order and duplicate deliveries do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.functions.sql_text import alias_expressions
from caseload.operators.cohort import IS_CONFIRMED
from caseload.operators.keyed import deduplicate_within_batches, keep_max_by_key
from caseload.operators.missing import with_complete_flag
from caseload.schema import CASE_FIELDS, STUDY_COLUMNS

_REVISION_ORDER_COLUMNS = ("revised_at", "revision_id")
_STUDY_COLUMNS_STRUCT = f"struct({', '.join(STUDY_COLUMNS)})"


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision for each case."""
    return keep_max_by_key(revisions_df, ["case_id"], _REVISION_ORDER_COLUMNS)


def initialise_ledger(register_df: DataFrame) -> DataFrame:
    """Convert the register to a ledger with one row per case, using the revision schema.

    The ledger stores revision timestamps and keeps withdrawn cases as tombstones. Otherwise, a
    stale revision arriving in a later merge would overwrite a newer one.
    """
    return register_df.selectExpr(
        "bigint(NULL) AS revision_id",
        "case_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS revised_at",
        "false AS withdrawn",
        *CASE_FIELDS,
    )


def get_ledger_upserts(ledger_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the revisions that update an existing ledger row or insert a new one.

    Only previously revised rows can hold a newer version, so the rest of the ledger is skipped.
    """
    version_expr = f"struct({', '.join(_REVISION_ORDER_COLUMNS)})"
    current_versions_df = ledger_df.filter("revision_id IS NOT NULL").selectExpr(
        "case_id", f"{version_expr} AS standing"
    )
    return (
        get_latest_revisions(revisions_df)
        .join(current_versions_df, "case_id", "left")
        .filter(f"standing IS NULL OR {version_expr} > standing")
        .selectExpr(*ledger_df.columns)
    )


def get_current_cases(ledger_df: DataFrame) -> DataFrame:
    """Return the ledger's non-withdrawn cases, each with its latest revision ID."""
    return ledger_df.filter("NOT withdrawn").selectExpr(
        "case_id", "revision_id", *CASE_FIELDS
    )


def apply_revisions(
    register_df: DataFrame, latest_revisions_df: DataFrame
) -> DataFrame:
    """Apply the output of `get_latest_revisions` to the register."""
    unrevised_df = register_df.join(
        latest_revisions_df.select("case_id"), "case_id", "left_anti"
    )
    return unrevised_df.unionByName(
        get_current_cases(latest_revisions_df).drop("revision_id")
    )


def find_new_or_changed_ids(
    source_df: DataFrame, target_df: DataFrame, revised_df: DataFrame
) -> DataFrame:
    """Return the IDs of unrevised source cases that are new or changed relative to the target."""
    id_and_hash = [
        "case_id",
        f"xxhash64(to_json(struct({', '.join(source_df.columns)}))) AS content",
    ]
    return (
        source_df.selectExpr(*id_and_hash)
        .join(target_df.selectExpr(*id_and_hash), ["case_id", "content"], "left_anti")
        .join(revised_df.select("case_id"), "case_id", "left_anti")
        .select("case_id")
    )


def compute_stage_changes(
    stage_df: DataFrame, latest_revisions_df: DataFrame
) -> DataFrame:
    """Derive inserts, updates and deletes for the complete cases from `get_latest_revisions`.

    The staged table is filtered to the revised IDs first, which avoids shuffling it as long as
    there are few of them.
    """
    affected_df = stage_df.join(
        latest_revisions_df.select("case_id"), "case_id", "left_semi"
    )
    is_eligible = f"NOT withdrawn AND {IS_CONFIRMED} AND is_complete"
    revised_df = with_complete_flag(latest_revisions_df, STUDY_COLUMNS).selectExpr(
        "case_id",
        "revision_id",
        f"IF({is_eligible}, {_STUDY_COLUMNS_STRUCT}, NULL) AS revised",
    )
    return (
        revised_df.join(
            affected_df.selectExpr("case_id", f"{_STUDY_COLUMNS_STRUCT} AS staged"),
            "case_id",
            "left",
        )
        .filter("revised IS DISTINCT FROM staged")
        .selectExpr(
            "case_id",
            "CASE WHEN staged IS NULL THEN 'insert' WHEN revised IS NULL THEN 'delete' "
            "ELSE 'update' END AS change_type",
            "revision_id",
            "coalesce(revised, staged) AS answers",
        )
        .selectExpr("case_id", "change_type", "revision_id", "answers.*")
    )


def get_latest_status(revisions_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `fields` from each case's latest revision, with the count of distinct revisions.

    Supports streaming input. The state store holds one small entry per revision and one per case,
    so a heavily revised case does not accumulate state under a single key. There is no watermark,
    because revisions must be applied no matter how late they arrive.
    """
    struct_fields = ", ".join([*_REVISION_ORDER_COLUMNS, *fields])
    return (
        deduplicate_within_batches(
            revisions_df.selectExpr("case_id", *_REVISION_ORDER_COLUMNS, *fields),
            "revision_id",
        )
        .dropDuplicates(["revision_id"])
        .groupBy("case_id")
        .agg(
            *alias_expressions(
                {"latest": f"max(struct({struct_fields}))", "revisions": "count(*)"}
            )
        )
        .selectExpr("case_id", "latest.*", "revisions")
        .drop("revised_at")
    )
