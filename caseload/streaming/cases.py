"""Stateless streaming jobs that clean, enrich and score incoming cases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseload.boosting.scoring import with_probability
from caseload.operators import cohort, enrichment
from caseload.operators.features import with_raw_sex
from caseload.plans import inputs
from caseload.plans.ingest import report_skipped_files
from caseload.plans.inputs import DEFAULT_MODEL_SOURCE, ModelSource
from caseload.plans.stored_model import PREDICTS_DEATH, score_enriched
from caseload.runtime import cached, run_concurrently, create_local_df
from caseload.schema import CASE_TYPES, EXPOSURES, OUTCOME
from caseload.sources.case_files import open_delivery
from caseload.sources.folders import list_hidden_paths
from caseload.sources.lines import stream_files
from caseload.sources.tables import stream_table
from caseload.sources.workspace import Workspace
from caseload.streaming.sinks import (
    AVAILABLE_NOW,
    Pace,
    append_rows,
    read_result,
    run_batches,
)

DELIVERED_CASES = "delivered_complete_cases"
QUARANTINE = "quarantined_lines"
ARRIVED_CASES = "arrived_enriched_cases"
UNMATCHED_CASES = "unmatched_cases"
HIGH_RISK_CASES = "high_risk_cases"


def _read_cohort_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return cohort.select_cohort(
        stream_table(spark, data_dir, "case_reports", pace.files_per_batch)
    )


def _append_all(
    workspace: Workspace, batch_id: int, tables: dict[str, DataFrame]
) -> None:
    append_tasks = (
        partial(workspace.table(name).append, df, batch_id)
        for name, df in tables.items()
    )
    run_concurrently(workspace.spark, *append_tasks)


def watch_case_files(
    spark: SparkSession,
    case_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest confirmed, complete cases from each new file in `case_dir` exactly once.

    Malformed lines and unexpected headers go to the `quarantined_lines` table. Files that cannot
    be read because their name begins with `_` or `.` are listed in `skipped_files`.
    """
    workspace = Workspace(spark, out_dir)
    reported_paths = set()

    def report_new_hidden_files() -> None:
        if new_hidden_paths := set(list_hidden_paths(spark, case_dir)) - reported_paths:
            report_skipped_files(workspace, case_dir)
            reported_paths.update(new_hidden_paths)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with open_delivery(batch_df) as delivery:
            tables = {
                DELIVERED_CASES: cohort.select_complete_cases(delivery.records),
                QUARANTINE: delivery.rejected.union(delivery.bad_headers),
            }
            _append_all(workspace, batch_id, tables)
        if pace.watch_every:
            report_new_hidden_files()

    lines_df = stream_files(spark, case_dir, pace.files_per_batch)
    report_new_hidden_files()
    run_batches(lines_df, workspace, DELIVERED_CASES, write_batch, pace)
    empty_df = create_local_df(spark, [], {"file_name": "string", **CASE_TYPES})
    return read_result(
        workspace, DELIVERED_CASES, cohort.select_confirmed_cases(empty_df)
    )


def stream_enriched_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich incoming cohort cases with climate and population density data.

    Cases with no matching state or county lookup row are kept and also listed in `unmatched_cases`.
    """
    workspace = Workspace(spark, out_dir)
    readings = inputs.read_readings(spark, data_dir)
    counties = inputs.read_counties(spark, data_dir)
    exposures, known_keys, cohort_df = run_concurrently(
        spark,
        partial(enrichment.Exposures.prepare, readings, counties),
        partial(enrichment.known_key_lookup, readings, counties),
        partial(_read_cohort_stream, spark, data_dir, pace),
    )
    enriched_df = exposures.enrich(cohort_df).selectExpr(
        "case_id", "res_state", "county_fips_code", OUTCOME, "date_month", *EXPOSURES
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            unmatched_df = enrichment.find_unmatched_cases(batch_df, known_keys)
            _append_all(
                workspace,
                batch_id,
                {ARRIVED_CASES: batch_df, UNMATCHED_CASES: unmatched_df},
            )

    run_batches(enriched_df, workspace, ARRIVED_CASES, write_batch, pace)
    return read_result(workspace, ARRIVED_CASES, enriched_df)


def stream_high_risk_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming cohort cases with a saved model and keep those predicted to be fatal."""
    choices = model.choices(spark)
    forest, exposures, reports_df = run_concurrently(
        spark,
        partial(model.load, spark, data_dir),
        partial(inputs.read_exposures, spark, data_dir, choices),
        partial(stream_table, spark, data_dir, "case_reports", pace.files_per_batch),
    )
    cases_df = with_raw_sex(cohort.select_cohort(reports_df, choices.excluded_states))
    scored_df = score_enriched(
        exposures.enrich(cases_df), forest, ["case_id", "res_state", "age_group"]
    )
    high_risk_df = with_probability(scored_df.filter(PREDICTS_DEATH)).drop("margin")
    return append_rows(high_risk_df, Workspace(spark, out_dir), HIGH_RISK_CASES, pace)
