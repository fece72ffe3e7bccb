"""Expose the study's datasets as temporary views for ad hoc SQL queries."""

from pyspark.sql import SparkSession

from caseload.operators import climate, cohort, counties
from caseload.operators.enrichment import Exposures
from caseload.plans.inputs import read_sources


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create temporary views for the register, cohort and lookup tables, and return their names."""
    sources = read_sources(spark, data_dir)
    cases = cohort.select_cohort(sources.register)
    views = {
        "case_reports": sources.register,
        "confirmed_cases": cohort.select_confirmed_cases(sources.register),
        "cohort": cases,
        "enriched_cohort": Exposures.prepare(sources.readings, sources.counties).enrich(
            cases
        ),
        "station_readings": sources.readings,
        "state_month_climate": climate.aggregate_monthly_climate(sources.readings),
        "county_lookup": counties.deduplicate_by_code(sources.counties),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
