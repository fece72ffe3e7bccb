"""Select and encode the study cohort.

All transformations except `compute_attrition` and `limit_cases_by_id` support streaming DataFrames.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import coding, gaps
from caseload.functions.sql_text import (
    literal,
    format_literals,
    alias_expressions,
    stack,
)
from caseload.runtime import add_codegen_barrier
from caseload.schema import (
    CONFIRMED_STATUS,
    FLAGS,
    OUTCOME,
    STUDY_COLUMNS,
    NON_STUDY_FIELDS,
    require_columns,
)

# Territories outside the study area.
EXCLUDED_STATES = ("VI",)

IS_CONFIRMED = f"current_status = {literal(CONFIRMED_STATUS)}"
HAS_OUTCOME = f"{OUTCOME} IN ('Yes', 'No')"


def is_none_of(column: str, values: Sequence[str]) -> str:
    """Build a NOT IN predicate that is true for nulls and accepts an empty list."""
    return (
        f"({column} IS NULL OR {column} NOT IN ({format_literals(values)}))"
        if values
        else "true"
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising on a missing column that Spark would silently ignore."""
    require_columns(df, columns, "the case table")
    return df.drop(*columns)


def select_confirmed_cases(cases: DataFrame) -> DataFrame:
    """The laboratory-confirmed cases, without the fields that the study does not use."""
    return drop_columns(cases.filter(IS_CONFIRMED), NON_STUDY_FIELDS)


def select_complete_cases(cases: DataFrame) -> DataFrame:
    """Return the confirmed cases with no missing value in any study column."""
    return select_confirmed_cases(cases).filter(gaps.is_complete(cases, STUDY_COLUMNS))


def filter_to_study_area(
    cases: DataFrame, excluded_states: Sequence[str] = EXCLUDED_STATES
) -> DataFrame:
    """Drop cases that reside in an excluded state, keeping those with a null state."""
    return cases.filter(is_none_of("res_state", excluded_states))


def select_cohort(
    cases: DataFrame, excluded_states: Sequence[str] = EXCLUDED_STATES
) -> DataFrame:
    """Return the confirmed, complete cases in the study area, with their values unencoded."""
    return filter_to_study_area(select_complete_cases(cases), excluded_states)


def drop_unresolved_outcomes(cases: DataFrame) -> DataFrame:
    """Drop cases whose outcome is 'Unknown' or 'Missing', keeping those with a null outcome."""
    return cases.filter(is_none_of(OUTCOME, list(gaps.MISSING_MARKERS.values())))


def select_labelled_cases(cases: DataFrame) -> DataFrame:
    """Return the cases whose outcome is exactly 'Yes' or 'No'."""
    return cases.filter(HAS_OUTCOME)


def with_month(cases: DataFrame) -> DataFrame:
    """Add `date_month`, the calendar month of the earliest case date if that date is valid."""
    return cases.withColumn(
        "date_month", F.expr(coding.month_number("cdc_case_earliest_dt"))
    )


def encode_cases(cases: DataFrame) -> DataFrame:
    """Encode the flags and sex as 0/1 and add the month. Unrecognised values become null."""
    encoded = {
        "sex": coding.encode_sex("sex"),
        **{flag: coding.encode_yes_no(flag) for flag in FLAGS},
    }
    columns = (
        f"{encoded[name]} AS {name}" if name in encoded else name
        for name in cases.columns
    )
    return with_month(add_codegen_barrier(cases).selectExpr(*columns))


def limit_cases_by_id(cases: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` cases with the lowest ids; each task emits at most `limit` rows."""
    return cases.orderBy("case_id").limit(limit)


def compute_attrition(
    cases: DataFrame, excluded_states: Sequence[str] = EXCLUDED_STATES
) -> DataFrame:
    """Count the cases and deaths remaining after each selection step, in a single scan."""
    steps = {
        "reported": "true",
        "confirmed": IS_CONFIRMED,
        "complete": f"NOT {gaps.has_gap(cases, STUDY_COLUMNS)}",
        "in_area": is_none_of("res_state", excluded_states),
        "labelled": HAS_OUTCOME,
    }
    names = list(steps)
    step_flags = cases.selectExpr(
        OUTCOME, *(f"{predicate} AS {name}" for name, predicate in steps.items())
    )
    counts = {}
    for name, condition in zip(
        names, accumulate(names, "{} AND {}".format), strict=True
    ):
        counts[f"{name}_cases"] = f"count_if({condition})"
        counts[f"{name}_deaths"] = f"count_if({condition} AND {OUTCOME} = 'Yes')"
    stack_rows = [
        (
            str(step_no),
            literal(name),
            f"{name}_cases",
            f"{previous}_cases",
            f"{name}_deaths",
        )
        for step_no, (name, previous) in enumerate(
            zip(names, [names[0], *names]), start=1
        )
    ]
    return (
        step_flags.agg(*alias_expressions(counts))
        .selectExpr(
            "reported_cases",
            stack(stack_rows, ["step_no", "step_name", "cases", "offered", "deaths"]),
        )
        .selectExpr(
            "step_no",
            "step_name",
            "cases",
            "offered - cases AS removed",
            "deaths",
            "try_divide(cases, reported_cases) AS share",
        )
    )
