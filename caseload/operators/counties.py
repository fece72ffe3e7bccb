"""Build the county lookup table and compute population statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.coding import nan_as_null
from caseload.functions.sql_text import alias_expressions
from caseload.operators.ordering import extremes
from caseload.schema import OUTCOME

_MEASURES = ("population", "sqmi", "pop_sqmi")


def _without_nan(counties: DataFrame) -> DataFrame:
    return counties.withColumns(
        {measure: F.expr(nan_as_null(measure)) for measure in _MEASURES}
    )


def deduplicate_by_code(counties: DataFrame) -> DataFrame:
    """Keep the row with the lowest `object_id` per FIPS code, and add the source row count."""
    value_columns = ", ".join(["county_name", "state", *_MEASURES])
    return (
        _without_nan(counties.filter("fips IS NOT NULL"))
        .groupBy("fips")
        .agg(
            *alias_expressions(
                {
                    "county": f"min_by(struct({value_columns}), object_id)",
                    "source_rows": "count(*)",
                }
            )
        )
        .selectExpr("fips", "county.*", "source_rows")
    )


def find_invalid_codes(counties: DataFrame) -> DataFrame:
    """Return the duplicate or null FIPS codes, which cannot be used as a join key."""
    return (
        counties.groupBy("fips")
        .agg(
            *alias_expressions(
                {"source_rows": "count(*)", "first_object_id": "min(object_id)"}
            )
        )
        .filter("fips IS NULL OR source_rows > 1")
    )


def filter_known_population(counties: DataFrame) -> DataFrame:
    """Return the counties with a known population; -99, 0, null and NaN all mean unknown."""
    return _without_nan(counties.filter("population > 0 AND NOT isnan(population)"))


def compute_overall_density(counties: DataFrame) -> DataFrame:
    """Compute total population, total area and population density over all populated counties."""
    totals = {
        "county_rows": "count(*)",
        "total_population": "coalesce(sum(population), 0D)",
        "total_sqmi": "coalesce(sum(sqmi), 0D)",
        "density": "try_divide(sum(population), sum(sqmi))",
    }
    return filter_known_population(counties).agg(*alias_expressions(totals))


def find_density_extremes(counties: DataFrame, top_n: int) -> DataFrame:
    """Return the most and least densely populated counties, including ties."""
    return extremes(filter_known_population(counties), "pop_sqmi", top_n).select(
        "side", "object_id", "extreme_rank", "fips", "county_name", "state", "pop_sqmi"
    )


def compute_burden(cases: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute case and death counts, and rates per 100,000 residents, for each populated county.

    Cases are aggregated before the join to avoid skew from large counties.
    """
    counts = cases.groupBy(F.expr("county_fips_code AS fips")).agg(
        *alias_expressions(
            {"cases": "count(*)", "deaths": f"count_if({OUTCOME} = 'Yes')"}
        )
    )
    return (
        filter_known_population(deduplicate_by_code(counties))
        .select("fips", "state", "population", "pop_sqmi")
        .join(counts, "fips", "left")
        .fillna(0, ["cases", "deaths"])
        .selectExpr(
            "*",
            "100000D * cases / population AS cases_per_100k",
            "100000D * deaths / population AS deaths_per_100k",
        )
    )
