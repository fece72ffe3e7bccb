"""Persisted pipeline stages, from the raw register to the model table.

Each `write_*` function runs one stage on any input, so the full study and the file ingestion
pipeline can both chain them. The jobs below run a single stage on a data directory.
"""

from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caseload.errors import DataError
from caseload.functions.coding import encode_yes_no
from caseload.operators import cohort, enrichment, features
from caseload.operators.counties import find_invalid_codes
from caseload.operators.revisions import apply_revisions
from caseload.operators.sampling import DEFAULT_SEED, count_classes, with_split
from caseload.plans import inputs
from caseload.plans.inputs import DEFAULT_COHORT_OPTIONS, CohortOptions, Sources
from caseload.runtime import cached, run_concurrently
from caseload.schema import OUTCOME
from caseload.sources.folders import stored_meanwhile
from caseload.sources.workspace import Workspace

COMPLETE_CASES = "complete_cases"
ENRICHED_CASES = "enriched_cases"
MODEL_TABLE = "model_table"
SPLIT = "split"


class ModelTable(NamedTuple):
    """Cases with a 0/1 outcome and a `features` array, plus feature names and cohort options."""

    rows: DataFrame
    feature_names: list[str]
    choices: CohortOptions

    def split(self, seed: int) -> "ModelTable":
        """Return a copy with a `split_name` assigned to every case."""
        return self._replace(rows=with_split(self.rows, "case_id", seed))


def write_complete_cases(
    workspace: Workspace, register: DataFrame, revised: bool = False
) -> DataFrame:
    """Write the confirmed, complete cases. Overwriting a revised stage requires `revised=True`."""
    stage = workspace.table(COMPLETE_CASES)
    if not revised and stage.exists() and stage.details().get("revised"):
        raise DataError(
            f"{stage.path} holds revisions: choose `revised`, or another folder"
        )
    return workspace.write(
        COMPLETE_CASES, cohort.select_complete_cases(register), revised=revised
    )


def write_enriched_cases(
    workspace: Workspace,
    complete: DataFrame,
    readings: DataFrame,
    counties: DataFrame,
    strict: bool = False,
    choices: CohortOptions = DEFAULT_COHORT_OPTIONS,
) -> DataFrame:
    """Write the study area's complete cases, encoded and joined to climate and population density.

    Invalid county codes and unmatched join keys are reported; the latter fail the stage in strict
    mode. The stage is published only if the joins preserve the row count. The input is scanned
    once: an `Observation` counts it during the write, and validation reads the written rows.
    """
    exposures, _ = run_concurrently(
        workspace.spark,
        partial(enrichment.Exposures.prepare, readings, counties),
        partial(report_county_codes, workspace, counties),
    )
    cases = choices.cases(complete)
    observation = Observation()

    def validate_output(output_df: DataFrame) -> None:
        _require_same_count(cases, observation, output_df.count())
        unmatched = enrichment.unmatched_keys(
            output_df, enrichment.list_lookup_keys(readings, counties)
        )
        workspace.report(
            "unmatched_keys", unmatched, "keys without a lookup row", strict
        )

    observed_cases = cases.observe(observation, F.expr("count(*) AS cases"))
    return workspace.write(
        ENRICHED_CASES, exposures.enrich(observed_cases), validate_output
    )


def _require_same_count(
    cases: DataFrame, observation: Observation, actual_count: int
) -> None:
    """Raise on a row count mismatch, recounting first as task retries can inflate the observation."""
    matches_observation = actual_count > 0 and actual_count == observation.get["cases"]
    if not matches_observation and actual_count != (expected_count := cases.count()):
        raise DataError(f"enrichment turned {expected_count} cases into {actual_count}")


def report_county_codes(workspace: Workspace, counties: DataFrame) -> DataFrame:
    """Write and return a report of duplicate and null county codes."""
    invalid_codes = find_invalid_codes(counties)
    return workspace.report(
        "county_code_problems", invalid_codes, "repeated or null county codes"
    )


def enriched_cohort(sources: Sources, choices: CohortOptions) -> DataFrame:
    """Return the enriched cohort without writing or validating it."""
    exposures = enrichment.Exposures.prepare(sources.readings, sources.counties)
    return exposures.enrich(
        choices.cases(cohort.select_complete_cases(sources.register))
    )


def write_model_table(
    workspace: Workspace,
    enriched: DataFrame,
    choices: CohortOptions,
    *extra_columns: str,
) -> ModelTable:
    """Encode the labelled, enriched cases as features and write them with the feature names.

    The cases are scanned twice; the first pass only collects the categorical levels.
    """
    cases = enriched.filter(f"{OUTCOME} IS NOT NULL")
    feature_names = features.learn_feature_names(
        cases, choices.sex_levels, choices.max_levels
    )
    encoded = features.encode(
        cases, feature_names, ["case_id", OUTCOME, *extra_columns]
    )
    workspace.write(
        "feature_names",
        features.build_feature_index(workspace.spark, feature_names).coalesce(1),
    )
    model_df = workspace.write(
        MODEL_TABLE, encoded, feature_names=feature_names, choices=asdict(choices)
    )
    return ModelTable(model_df, feature_names, choices)


def write_cohort_table(
    workspace: Workspace, sources: Sources, choices: CohortOptions
) -> ModelTable:
    """Write the model table directly from the sources, scanning the register once."""
    with stored_meanwhile(enriched_cohort(sources, choices)) as enriched:
        return write_model_table(workspace, enriched, choices)


def read_model_table(workspace: Workspace) -> ModelTable:
    """Read the table written by `write_model_table`."""
    table = workspace.table(MODEL_TABLE)
    details = table.details()
    return ModelTable(
        table.read(), details["feature_names"], CohortOptions(**details["choices"])
    )


def write_split(workspace: Workspace, split_df: DataFrame) -> DataFrame:
    """Write each case's outcome and train/validation/test assignment."""
    return workspace.write(SPLIT, split_df.selectExpr("case_id", OUTCOME, "split_name"))


def complete_case_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    revised: bool = False,
) -> DataFrame:
    """Filter the register to confirmed, complete cases, optionally applying revisions first."""
    workspace = Workspace(spark, out_dir)
    register = inputs.read_register(spark, data_dir)
    if revised:
        register = apply_revisions(
            register, inputs.record_revisions(workspace, data_dir)
        )
    return write_complete_cases(workspace, register, revised)


def export_complete_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the complete cases to CSV for tools without Parquet support, and read them back."""
    export = Workspace(spark, out_dir).table("complete_cases_csv", file_format="csv")
    return export.replace(
        cohort.select_complete_cases(inputs.read_register(spark, data_dir))
    )


def enriched_case_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    choices: CohortOptions = DEFAULT_COHORT_OPTIONS,
    strict: bool = False,
) -> DataFrame:
    """Enrich each cohort case with monthly state climate and county population density."""
    workspace, (register, readings, counties) = inputs.open_study(
        spark, data_dir, out_dir, choices
    )
    complete = cohort.select_complete_cases(register)
    return write_enriched_cases(
        workspace, complete, readings, counties, strict, choices
    )


def export_enriched_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    choices: CohortOptions = DEFAULT_COHORT_OPTIONS,
) -> DataFrame:
    """Export the enriched stage to CSV files with headers, and read them back losslessly.

    Nulls are written as empty fields and empty strings as `""`. A rerun overwrites the export.
    """
    workspace, sources = inputs.open_study(spark, data_dir, out_dir, choices)
    export = workspace.table("enriched_cases_csv", file_format="csv")
    return export.replace(enriched_cohort(sources, choices))


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    choices: CohortOptions = DEFAULT_COHORT_OPTIONS,
) -> DataFrame:
    """Build and write the model table of outcomes and features, one-hot encoding race and age."""
    return write_cohort_table(
        *inputs.open_study(spark, data_dir, out_dir, choices), choices
    ).rows


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and unadjusted correlation with death."""
    enriched = inputs.read_enriched_outcomes(spark, data_dir)
    feature_names = features.learn_feature_names(enriched)
    return features.describe_features(
        features.encode(enriched, feature_names, [OUTCOME]), feature_names
    )


def split_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled cohort cases 3:1:1 into train, validation and test sets.

    Every model job uses this split when given the same seed.
    """
    cases = cohort.select_labelled_cases(inputs.read_cohort(spark, data_dir))
    with cached(
        cases.selectExpr("case_id", f"{encode_yes_no(OUTCOME)} AS {OUTCOME}")
    ) as outcomes:
        return write_split(
            Workspace(spark, out_dir), with_split(outcomes, "case_id", seed)
        )


def split_balance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count deaths and survivors in the train, validation and test sets.

    The split is not stratified and deaths are rare, so check the class balance before relying on
    the test F1 score.
    """
    class_counts = count_classes(
        split_assign(spark, data_dir, out_dir, seed=seed), ["split_name"]
    )
    return class_counts.selectExpr("*", "deaths / (deaths + survivors) AS mortality")
