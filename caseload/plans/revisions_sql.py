"""DuckDB SQL equivalents of the jobs in `revisions`."""

from caseload.plans.shared_sql import (
    CASE_FIELDS_SQL,
    IS_COMPLETE,
    IS_CONFIRMED,
    STUDY_COLUMNS_SQL,
)

LATEST_REVISIONS_CTE = """deciding AS (
    FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY revised_at DESC, revision_id DESC) = 1
)"""

MERGE_CASE_REVISIONS = f"""WITH {LATEST_REVISIONS_CTE}
SELECT case_id, revision_id, {CASE_FIELDS_SQL} FROM deciding WHERE NOT withdrawn
UNION ALL SELECT case_id, NULL, {CASE_FIELDS_SQL} FROM case_reports ANTI JOIN deciding USING (case_id)"""

_STAGE = f"SELECT case_id, {STUDY_COLUMNS_SQL} FROM {{0}} WHERE {IS_CONFIRMED} AND {IS_COMPLETE}"
REFRESH_COMPLETE_CASE_STAGE = f"""WITH {LATEST_REVISIONS_CTE}, merged AS ({MERGE_CASE_REVISIONS}),
old_stage AS ({_STAGE.format("case_reports")}),
new_stage AS ({_STAGE.format("merged")}),
changes AS (
    SELECT *, CASE WHEN case_id IN (SELECT case_id FROM old_stage) THEN 'update' ELSE 'insert' END
        AS change_type
    FROM (FROM new_stage EXCEPT FROM old_stage)
    UNION ALL SELECT *, 'delete' FROM old_stage ANTI JOIN new_stage USING (case_id))
SELECT case_id, change_type, revision_id, {STUDY_COLUMNS_SQL}
FROM changes JOIN (SELECT case_id, revision_id FROM deciding) USING (case_id)"""
