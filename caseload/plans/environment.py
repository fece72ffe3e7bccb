"""Jobs that summarise climate and population density and relate them to case outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import climate, counties, enrichment, exposure, outcomes
from caseload.plans.inputs import (
    read_cohort,
    read_confirmed,
    read_counties,
    read_enriched_outcomes,
    read_readings,
)
from caseload.sources.workspace import Workspace

_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def climate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide station tables into the long format used when loading station files."""
    return read_readings(spark, data_dir)


def state_month_climate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the lookup table of mean temperature, wind and humidity by state and month."""
    lookup = climate.aggregate_monthly_climate(read_readings(spark, data_dir))
    return Workspace(spark, out_dir).write("state_month_climate", lookup)


def weather_by_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    excluded_states: Sequence[str] = climate.CLIMATE_EXCLUDED_STATES,
    strict: bool = False,
) -> DataFrame:
    """Aggregate and write the annual climate of each state that has a humidity station.

    An excluded state with no humidity station is reported, and fails the job in strict mode.
    """
    readings = read_readings(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    unmatched_states = climate.absent_states(readings, excluded_states)
    workspace.report(
        "absent_states", unmatched_states, "excluded states without a station", strict
    )
    return workspace.write(
        "weather_by_state", climate.aggregate_annual_climate(readings, excluded_states)
    )


def state_climate_extremes(
    spark: SparkSession, data_dir: str, *, places: int = 2
) -> DataFrame:
    """List the hottest, coldest, windiest and calmest states, with temperatures also in Celsius."""
    return climate.find_climate_extremes(
        climate.aggregate_annual_climate(read_readings(spark, data_dir)), places
    )


def national_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national population, area and density from counties with a positive population."""
    return counties.compute_overall_density(read_counties(spark, data_dir))


def county_density_extremes(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """List the most and the least densely populated counties, keeping ties."""
    return counties.find_density_extremes(read_counties(spark, data_dir), places)


def county_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's confirmed cases and deaths per 100,000 people, alongside its density."""
    return counties.compute_burden(
        read_confirmed(spark, data_dir), read_counties(spark, data_dir)
    )


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cohort's unmatched states and county codes, which would fail a strict enrichment."""
    lookup_keys = enrichment.list_lookup_keys(
        read_readings(spark, data_dir), read_counties(spark, data_dir)
    )
    return enrichment.unmatched_keys(read_cohort(spark, data_dir), lookup_keys)


def mortality_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort mortality by state and month, joined to that calendar month's climate."""
    lookup = climate.aggregate_monthly_climate(read_readings(spark, data_dir))
    return outcomes.compute_monthly_mortality(read_cohort(spark, data_dir), lookup)


def mortality_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort mortality by decile of temperature, wind, humidity and density."""
    return exposure.mortality_by_decile(read_enriched_outcomes(spark, data_dir))


def exposure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate and density percentiles separately for the cohort's deaths and survivors."""
    return exposure.percentiles_by_outcome(
        read_enriched_outcomes(spark, data_dir), _PERCENTILES
    )
