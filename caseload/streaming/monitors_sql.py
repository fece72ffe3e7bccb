"""DuckDB reference queries for the final output of the streaming jobs in `monitors`."""

from caseload.plans.holdout_sql import DEFAULT_CONFUSION_COUNTS, VALID_PREDICTIONS_CTE
from caseload.plans.quality_sql import MISSING_KIND_COUNTS
from caseload.plans.revisions_sql import LATEST_REVISIONS_CTE
from caseload.plans.shared_sql import (
    CASE_DAY,
    CONFIRMED_CTE,
    F1,
    MORTALITY,
    UNION_ALL,
    YES_COUNT,
    render_each,
)
from caseload.schema import STUDY_COLUMNS

_STATE = "nullif(nullif(res_state, 'Unknown'), 'Missing')"

STREAM_WEEKLY_OUTCOMES = f"""WITH {CONFIRMED_CTE}
SELECT {_STATE} AS res_state, date_trunc('week', {CASE_DAY})::DATE AS week_start,
    count(*) AS cases, {YES_COUNT.format("hosp_yn")} AS hospitalised, {YES_COUNT.format("death_yn")} AS deaths,
    {MORTALITY} AS mortality
FROM confirmed WHERE {CASE_DAY} IS NOT NULL GROUP BY 1, 2"""

_BY_STATE = f"SELECT {_STATE} AS reporting_state, {MISSING_KIND_COUNTS} FROM confirmed GROUP BY ALL"
STREAM_MISSING_PROFILE = f"""WITH {CONFIRMED_CTE}
SELECT *, (null_cells + unknown_cells + missing_cells) / total_rows AS gap_share
FROM ({render_each(_BY_STATE, STUDY_COLUMNS, UNION_ALL)})"""

STREAM_DAILY_METRICS = f"""WITH {VALID_PREDICTIONS_CTE}
SELECT trial_id, holdout, scored_at::DATE AS scored_on, {DEFAULT_CONFUSION_COUNTS},
    (tp + tn) / count(*) AS accuracy, {F1} AS f1
FROM usable GROUP BY 1, 2, 3"""

STREAM_CASE_REVISIONS = f"""WITH {LATEST_REVISIONS_CTE},
counted AS (
    SELECT case_id, count(DISTINCT revision_id) AS revisions FROM case_revisions GROUP BY ALL)
SELECT case_id, revision_id, withdrawn, current_status, hosp_yn, icu_yn, death_yn, revisions
FROM deciding JOIN counted USING (case_id)"""
