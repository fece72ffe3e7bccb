"""Exact quantile summaries of climate and density over enriched cases.

An exposure's cardinality is bounded by the row count of its lookup table. Cases are pre-aggregated
by value, so window partitions are no larger than that lookup, regardless of the number of cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.functions.sql_text import format_literals, alias_expressions, over, stack
from caseload.schema import EXPOSURES, OUTCOME


def _count_by_exposure_value(enriched_df: DataFrame) -> DataFrame:
    return (
        enriched_df.filter(f"{OUTCOME} IS NOT NULL")
        .unpivot(OUTCOME, list(EXPOSURES), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*alias_expressions({"cases": "count(*)", "deaths": f"sum({OUTCOME})"}))
    )


def mortality_by_decile(enriched_df: DataFrame) -> DataFrame:
    """Compute mortality by exposure decile. Ties share a decile, so some deciles may be absent."""
    preceding_count = f"sum(cases) {over(['measure'], 'value')} - cases"
    decile_expr = f"int(10 * ({preceding_count}) DIV sum(cases) {over(['measure'])}) + 1 AS decile"
    agg_exprs = {
        "lowest": "min(value)",
        "highest": "max(value)",
        "cases": "sum(cases)",
        "deaths": "sum(deaths)",
        "mortality": "sum(deaths) / sum(cases)",
    }
    return (
        _count_by_exposure_value(enriched_df)
        .selectExpr("*", decile_expr)
        .groupBy("measure", "decile")
        .agg(*alias_expressions(agg_exprs))
    )


def percentiles_by_outcome(
    enriched_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute percentiles (1 to 100) of each exposure, separately for deaths and survivors.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentile.
    """
    group_columns = ["measure", OUTCOME]
    outcome_counts = [("'Yes'", "deaths"), ("'No'", "cases - deaths")]
    return (
        _count_by_exposure_value(enriched_df)
        .selectExpr("measure", "value", stack(outcome_counts, [OUTCOME, "ties"]))
        .selectExpr(
            "*",
            f"sum(ties) {over(group_columns, 'value')} AS so_far",
            f"sum(ties) {over(group_columns)} AS cases",
        )
        .selectExpr(
            "*", f"explode(array({format_literals(percentiles)})) AS percentile_no"
        )
        .filter(
            "percentile_no * cases BETWEEN 100 * (so_far - ties) + 1 AND 100 * so_far"
        )
        .selectExpr(*group_columns, "percentile_no", "cases", "value AS estimate")
    )
