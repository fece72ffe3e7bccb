"""Input readers and options shared across jobs."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseload.boosting.forest import MAX_NODES, Forest
from caseload.boosting.node_table import from_node_table, load_model
from caseload.operators import climate, cohort, revisions
from caseload.operators.counties import filter_known_population
from caseload.operators.enrichment import Exposures
from caseload.operators.features import MAX_LEVELS, with_raw_sex
from caseload.operators.metrics import filter_valid_predictions
from caseload.runtime import run_concurrently
from caseload.schema import STATION_TABLES
from caseload.sources.folders import fingerprint
from caseload.sources.tables import read_table, table_path
from caseload.sources.workspace import Workspace

MODEL = "model"
KNOWN_REVISIONS = "known_revisions"


@dataclass(frozen=True)
class CohortOptions:
    """Options for preparing the cohort. The defaults match the study.

    `known_density` drops counties without a positive population, so that their cases get a null
    density instead of -99. `sex_levels` one-hot encodes the raw sex values instead of using 0/1.
    `revised` applies revisions to the register. `max_levels` caps the number of indicator columns.
    """

    excluded_states: Sequence[str] = cohort.EXCLUDED_STATES
    known_density: bool = False
    sex_levels: bool = False
    revised: bool = False
    max_levels: int = MAX_LEVELS

    def counties(self, counties: DataFrame) -> DataFrame:
        """Return the county rows to use for the density lookup."""
        return filter_known_population(counties) if self.known_density else counties

    def cases(self, cases: DataFrame) -> DataFrame:
        """Filter cases to the study area and prepare them for enrichment."""
        study_area_cases = cohort.filter_to_study_area(cases, self.excluded_states)
        return with_raw_sex(study_area_cases) if self.sex_levels else study_area_cases


DEFAULT_COHORT_OPTIONS = CohortOptions()


@dataclass(frozen=True)
class ModelSource:
    """Where a job loads its trained model from: `model_dir` if set, else the `model_nodes` table."""

    model_dir: str | None = None
    max_nodes: int = MAX_NODES

    def load(self, spark: SparkSession, data_dir: str) -> Forest:
        """Load the model, validating that it is complete and uses only known features."""
        if self.model_dir:
            return load_model(Workspace(spark, self.model_dir), MODEL, self.max_nodes)
        return from_node_table(
            read_table(spark, data_dir, "model_nodes"), self.max_nodes
        )

    def choices(self, spark: SparkSession) -> CohortOptions:
        """Return the options for preparing new cases the same way as the model's training data."""
        metadata = (
            Workspace(spark, self.model_dir).table(MODEL).details()
            if self.model_dir
            else {}
        )
        return replace(CohortOptions(**metadata.get("choices", {})), revised=False)


DEFAULT_MODEL_SOURCE = ModelSource()


class Sources(NamedTuple):
    """The study's source DataFrames."""

    register: DataFrame
    readings: DataFrame
    counties: DataFrame


def read_concurrently(
    spark: SparkSession, data_dir: str, *readers: Callable[[SparkSession, str], Any]
) -> list[Any]:
    """Run several of this module's readers concurrently, since each blocks on small Spark jobs."""
    return run_concurrently(
        spark, *(partial(reader, spark, data_dir) for reader in readers)
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the register and its lookup tables, validating every schema before any table is used."""
    return Sources(
        *read_concurrently(spark, data_dir, read_register, read_readings, read_counties)
    )


def record_revisions(workspace: Workspace, data_dir: str) -> DataFrame:
    """Upsert the revisions in `data_dir` into the workspace ledger and return the latest per case.

    Withdrawals are kept as tombstones, so a late-arriving revision never overrides a newer one.
    """
    spark = workspace.spark
    ledger = workspace.table(KNOWN_REVISIONS)
    feed = read_table(spark, data_dir, "case_revisions")
    metadata = {"feed": fingerprint(spark, table_path(data_dir, "case_revisions"))}
    if not ledger.exists():
        ledger.replace(revisions.get_latest_revisions(feed), metadata)
    elif ledger.details() != metadata:
        upserts = revisions.get_ledger_upserts(ledger.read(), feed)
        ledger.upsert(upserts, ledger.next_number(), ["case_id"], details=metadata)
    return ledger.read()


def open_source_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Open a workspace whose stages are invalidated when the register or its lookup tables change."""
    if not out_dir:
        return Workspace(spark)
    paths = (
        table_path(data_dir, name)
        for name in ("case_reports", *STATION_TABLES, "counties")
    )
    return Workspace(spark, out_dir).depending_on(fingerprint(spark, *paths))


def open_study(
    spark: SparkSession, data_dir: str, out_dir: str | None, choices: CohortOptions
) -> tuple[Workspace, Sources]:
    """Return a workspace and the study sources with `choices` applied.

    The workspace's stages are invalidated when the sources or `choices` change.
    """
    register, readings, counties = read_sources(spark, data_dir)
    workspace = open_source_workspace(spark, data_dir, out_dir).depending_on(
        asdict(choices)
    )
    if choices.revised:
        register = revisions.apply_revisions(
            register, record_revisions(workspace, data_dir)
        )
        workspace = workspace.depending_on(
            workspace.table(KNOWN_REVISIONS).next_number()
        )
    return workspace, Sources(register, readings, choices.counties(counties))


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reported cases."""
    return read_table(spark, data_dir, "case_reports")


def read_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and study columns of confirmed cases, including cases with missing values."""
    return cohort.select_confirmed_cases(read_register(spark, data_dir))


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cohort with its raw, unencoded values."""
    return cohort.select_cohort(read_register(spark, data_dir))


def read_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all county rows, including those with duplicate FIPS codes."""
    return read_table(spark, data_dir, "counties")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three wide station tables and unpivot them into a single readings table."""
    tables = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in STATION_TABLES)
    )
    return climate.unpivot_station_readings(
        dict(zip(STATION_TABLES, tables, strict=True))
    )


def read_exposures(
    spark: SparkSession, data_dir: str, choices: CohortOptions = DEFAULT_COHORT_OPTIONS
) -> Exposures:
    """Read and prepare the climate and density lookup tables."""
    readings, counties = read_concurrently(
        spark, data_dir, read_readings, read_counties
    )
    return Exposures.prepare(readings, choices.counties(counties))


def read_enriched_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, encode and enrich the cohort cases with a known outcome."""
    exposures, cases = read_concurrently(spark, data_dir, read_exposures, read_cohort)
    return exposures.enrich(cohort.select_labelled_cases(cases))


def read_predictions(
    spark: SparkSession, data_dir: str, holdout: str | None = None
) -> DataFrame:
    """Read the valid rows of the prediction log, optionally filtered to one holdout set."""
    predictions = filter_valid_predictions(read_table(spark, data_dir, "holdout_log"))
    return (
        predictions
        if holdout is None
        else predictions.filter(predictions.holdout == holdout)
    )
