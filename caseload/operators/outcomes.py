"""Case outcomes: admission and mortality rates, computed on raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.functions import coding
from caseload.functions.sql_text import literal, alias_expressions, stack
from caseload.operators.cohort import select_labelled_cases
from caseload.operators.frequencies import known_yes_rate, count_flags
from caseload.schema import CLIMATE_COLUMNS, OUTCOME

_ILLNESS_STAGE_FLAGS = {
    "hospitalised": "hosp_yn",
    "intensive_care": "icu_yn",
    "ventilated": "mechvent_yn",
    "deaths": OUTCOME,
}


def compute_outcome_rates(cases_df: DataFrame) -> DataFrame:
    """Return yes, no and unknown counts per illness stage, with the rate among known values."""
    flags = list(_ILLNESS_STAGE_FLAGS.values())
    stack_rows = [
        (
            literal(f),
            f"{f}_yes",
            f"{f}_no",
            f"cases - {f}_yes - {f}_no",
            known_yes_rate(f),
        )
        for f in flags
    ]
    return count_flags(cases_df, [], flags).selectExpr(
        stack(stack_rows, ["outcome", "yes_cases", "no_cases", "open_cases", "rate"])
    )


def aggregate_outcomes(
    cases_df: DataFrame,
    group_columns: Sequence[str],
    stages: Sequence[str] = tuple(_ILLNESS_STAGE_FLAGS),
) -> DataFrame:
    """Compute case and illness stage counts and mortality per group. Supports streaming input."""
    stage_exprs = (f"{_ILLNESS_STAGE_FLAGS[stage]}_yes AS {stage}" for stage in stages)
    flags = sorted({OUTCOME, *(_ILLNESS_STAGE_FLAGS[stage] for stage in stages)})
    return count_flags(cases_df, group_columns, flags).selectExpr(
        *group_columns, "cases", *stage_exprs, f"{known_yes_rate(OUTCOME)} AS mortality"
    )


def compute_monthly_mortality(cases_df: DataFrame, climate_df: DataFrame) -> DataFrame:
    """Aggregate outcomes by state and year-month, and join the `aggregate_monthly_climate` output.

    Aggregating first means the join processes one row per state and month instead of every case.
    """
    month_expr = coding.year_month("cdc_case_earliest_dt")
    dated_df = cases_df.selectExpr("*", f"{month_expr} AS case_month").filter(
        "case_month IS NOT NULL"
    )
    monthly_df = aggregate_outcomes(
        dated_df, ["res_state", "case_month"], ["hospitalised", "deaths"]
    )
    return (
        monthly_df.selectExpr(
            "*", "res_state AS state", "int(right(case_month, 2)) AS month_no"
        )
        .join(climate_df, ["state", "month_no"], "left")
        .select(*monthly_df.columns, *CLIMATE_COLUMNS.values())
    )


def compute_risk_ratios(
    cases_df: DataFrame, flags: Sequence[str], stratum: str
) -> DataFrame:
    """Compute the mortality risk ratio (exposed / unexposed) per stratum and flag."""
    stack_rows = [(literal(flag), f"{flag}_yes", f"{flag}_no") for flag in flags]
    count_exprs = {
        "exposed": "sum(yes_cases)",
        "exposed_deaths": f"sum(IF({OUTCOME} = 'Yes', yes_cases, 0))",
        "unexposed": "sum(no_cases)",
        "unexposed_deaths": f"sum(IF({OUTCOME} = 'Yes', no_cases, 0))",
    }
    risk_exprs = (
        "try_divide(exposed_deaths, exposed), try_divide(unexposed_deaths, unexposed)"
    )
    return (
        count_flags(select_labelled_cases(cases_df), [stratum, OUTCOME], flags)
        .selectExpr(
            stratum, OUTCOME, stack(stack_rows, ["flag", "yes_cases", "no_cases"])
        )
        .groupBy(stratum, "flag")
        .agg(*alias_expressions(count_exprs))
        .selectExpr("*", f"try_divide({risk_exprs}) AS risk_ratio")
    )
