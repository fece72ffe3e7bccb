"""Stateful streaming jobs that maintain running counts and latest values.

Reports can arrive months late and must still update their week, so no watermark is set.
The count aggregations keep one state entry per group (e.g. state and week, or trial and day)
regardless of input volume, and use partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from caseload.functions import coding, gaps
from caseload.operators import metrics
from caseload.operators.cohort import select_confirmed_cases
from caseload.operators.missing import count_missing_values
from caseload.operators.outcomes import aggregate_outcomes
from caseload.operators.revisions import get_latest_status
from caseload.schema import OUTCOME, STUDY_COLUMNS
from caseload.sources.tables import stream_table
from caseload.sources.workspace import Workspace
from caseload.streaming.sinks import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_CONF,
    Pace,
    upsert_groups,
)

_STATUS_FIELDS = ("withdrawn", "current_status", "hosp_yn", "icu_yn", OUTCOME)


def _read_confirmed_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return select_confirmed_cases(
        stream_table(spark, data_dir, "case_reports", pace.files_per_batch)
    )


def stream_weekly_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain weekly counts of confirmed cases, admissions and deaths per state."""
    cases_df = _read_confirmed_stream(spark, data_dir, pace)
    keys = ["res_state", "week_start"]
    dated_df = cases_df.selectExpr(
        f"{gaps.missing_as_null(cases_df, 'res_state')} AS res_state",
        f"{coding.week_start('cdc_case_earliest_dt')} AS week_start",
        "hosp_yn",
        OUTCOME,
    ).filter("week_start IS NOT NULL")
    weekly_df = aggregate_outcomes(dated_df, keys, ["hospitalised", "deaths"])
    return upsert_groups(
        weekly_df, Workspace(spark, out_dir), "weekly_outcomes", keys, pace
    )


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track null, 'Unknown' and 'Missing' counts per reporting state and study column."""
    cases_df = _read_confirmed_stream(spark, data_dir, pace)
    with_state_df = cases_df.selectExpr(
        "*", f"{gaps.missing_as_null(cases_df, 'res_state')} AS reporting_state"
    )
    profile_df = count_missing_values(
        with_state_df, STUDY_COLUMNS, ["reporting_state"]
    ).selectExpr(
        "*", "(null_cells + unknown_cells + missing_cells) / total_rows AS gap_share"
    )
    keys = ["reporting_state", "column_name"]
    return upsert_groups(
        profile_df, Workspace(spark, out_dir), "gap_profile", keys, pace
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each trial's daily accuracy and F1 as its predictions are logged."""
    predictions_df = stream_table(spark, data_dir, "holdout_log", pace.files_per_batch)
    dated_df = metrics.filter_valid_predictions(predictions_df).selectExpr(
        "*", "date(scored_at) AS scored_on"
    )
    keys = ["trial_id", "holdout", "scored_on"]
    daily_df = metrics.with_accuracy_and_f1(metrics.confusion_counts(dated_df, keys))
    return upsert_groups(
        daily_df, Workspace(spark, out_dir), "daily_metrics", keys, pace
    )


def stream_case_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each revised case's latest status and outcome, handling duplicate and late revisions."""
    revisions_df = stream_table(spark, data_dir, "case_revisions", pace.files_per_batch)
    latest_df = get_latest_status(revisions_df, _STATUS_FIELDS)
    workspace = Workspace(spark, out_dir)
    return upsert_groups(
        latest_df, workspace, "case_status", ["case_id"], pace, ROCKSDB_STATE_CONF
    )
