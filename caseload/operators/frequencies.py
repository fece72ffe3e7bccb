"""Counts and shares of case demographics and reported flags, computed on raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.gaps import is_present
from caseload.functions.sql_text import (
    literal,
    format_literals,
    alias_expressions,
    over,
    stack,
)
from caseload.schema import OUTCOME


def count_flags(
    cases_df: DataFrame, group_columns: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Count `cases` and exact 'Yes'/'No' values (`<flag>_yes`, `<flag>_no`) per group.

    The counts are additive, so one scan can feed several reports. Supports streaming input.
    """
    count_exprs = {
        f"{flag}_{value.lower()}": f"count_if({flag} = '{value}')"
        for flag in flags
        for value in ("Yes", "No")
    }
    return cases_df.groupBy(*group_columns).agg(
        *alias_expressions({"cases": "count(*)", **count_exprs})
    )


def known_yes_rate(flag: str) -> str:
    """Return SQL for yes / (yes + no) over `count_flags` output; null if both counts are zero."""
    return f"try_divide({flag}_yes, {flag}_yes + {flag}_no)"


def share_where(condition: str) -> str:
    """Return a SQL aggregate for the share of cases in `count_flags` groups matching `condition`."""
    return f"sum(IF({condition}, cases, 0)) / sum(cases)"


def compute_summary_stats(counts_df: DataFrame) -> DataFrame:
    """Compute totals, demographics, hospitalisation and mortality from counts by race and sex."""
    agg_exprs = {
        "cases": "coalesce(sum(cases), 0)",
        "white_share": share_where("race_ethnicity_combined = 'White, Non-Hispanic'"),
        "male_share": share_where("sex = 'Male'"),
        "hospitalised_share": "sum(hosp_yn_yes) / sum(cases)",
        "deaths": f"coalesce(sum({OUTCOME}_yes), 0)",
        "survivors": f"coalesce(sum({OUTCOME}_no), 0)",
    }
    return counts_df.agg(*alias_expressions(agg_exprs)).selectExpr(
        "*", "try_divide(deaths, deaths + survivors) AS mortality"
    )


def crosstab(
    counts_df: DataFrame,
    index_column: str,
    pivot_column: str,
    pivot_values: Mapping[str, str],
    others: str,
) -> DataFrame:
    """Pivot counts grouped by two columns into a wide table. Cells without cases are null.

    `pivot_values` maps output columns to values of `pivot_column`; all other values are counted
    under `others`. Cases with a null in either column are excluded.
    """
    conditions = {
        name: f"{pivot_column} = {literal(value)}"
        for name, value in pivot_values.items()
    }
    conditions[others] = (
        f"{pivot_column} NOT IN ({format_literals(pivot_values.values())})"
    )
    count_exprs = {
        name: f"sum(IF({condition}, cases, NULL))"
        for name, condition in conditions.items()
    }
    return (
        counts_df.dropna(subset=[index_column, pivot_column])
        .groupBy(index_column)
        .agg(*alias_expressions(count_exprs))
    )


def flag_frequencies(counts_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Rank flags in `count_flags` output by the percentage of all cases with 'Yes', then by name."""
    stack_expr = stack(
        [(literal(flag), f"{flag}_yes") for flag in flags], ["flag", "yes_cases"]
    )
    total_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ["cases", *(f"{f}_yes" for f in flags)]
    }
    return (
        counts_df.agg(*alias_expressions(total_exprs))
        .selectExpr("cases", stack_expr)
        .selectExpr(
            "flag",
            "yes_cases",
            "try_divide(100D * yes_cases, cases) AS yes_percent",
            "row_number() OVER (ORDER BY yes_cases DESC, flag) AS frequency_rank",
        )
    )


def category_shares(cases_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the case count and share of each value in the given string columns."""
    return (
        cases_df.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.expr("count(*) AS cases"))
        .selectExpr("*", f"cases / sum(cases) {over(['column_name'])} AS share")
    )


def compare_selection(
    cases_df: DataFrame, columns: Sequence[str], keep_condition: str
) -> DataFrame:
    """Compare the distributions of non-missing string values between kept and dropped cases."""
    counts_df = (
        cases_df.selectExpr(f"{keep_condition} AS is_kept", *columns)
        .unpivot("is_kept", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            *alias_expressions(
                {
                    "kept_cases": "count_if(is_kept)",
                    "dropped_cases": "count_if(NOT is_kept)",
                }
            )
        )
    )
    share_exprs = (
        f"try_divide({subset}_cases, sum({subset}_cases) {over(['column_name'])}) AS {subset}_share"
        for subset in ("kept", "dropped")
    )
    return counts_df.filter(is_present(counts_df, "category")).selectExpr(
        "*", *share_exprs
    )
