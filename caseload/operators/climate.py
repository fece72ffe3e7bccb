"""Aggregate weather station data into state-level climate statistics.

These functions work on *readings*: one row per station, measure and month, where month 0 denotes
the whole year. Missing values are kept as null readings, so their state still appears in the data.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from caseload.functions import coding
from caseload.functions.sql_text import literal, alias_expressions, stack
from caseload.operators.cohort import is_none_of
from caseload.operators.ordering import extremes
from caseload.runtime import create_local_df
from caseload.schema import (
    CLIMATE_COLUMNS,
    PERIOD_COLUMNS,
    STATION_MEASURES,
    ANNUAL_PERIOD,
)

# Excluded from the state comparison because they lack a measure or are outside the continental US.
CLIMATE_EXCLUDED_STATES = ("DC", "NH", "PC", "PR", "HI")

_ANNUAL_MEASURES = (
    "humidity_afternoon",
    "humidity_morning",
    "temperature",
    "wind_speed",
)


def unpivot_station_readings(wide_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot wide station tables, keyed by table name, into readings."""

    def unpivot(table_name: str, df: DataFrame) -> DataFrame:
        stack_rows = [
            (literal(measure), str(month), coding.nan_as_null(column + suffix))
            for measure, (source, suffix) in STATION_MEASURES.items()
            if source == table_name
            for month, column in PERIOD_COLUMNS.items()
        ]
        return df.selectExpr(
            "station_id", "state", stack(stack_rows, ["measure", "month_no", "reading"])
        )

    return reduce(
        DataFrame.union, (unpivot(name, df) for name, df in wide_tables.items())
    )


def _rounded_mean(measure: str) -> str:
    """Build SQL for the decimal mean of a measure's readings, rounded half-even to two places.

    Summing doubles could round a tie such as 6.575 either way, depending on row order, so doubles
    are only a fallback for when a reading overflows the decimal type.
    """
    reading = f"IF(measure = {literal(measure)}, reading, NULL)"
    as_decimal = f"try_cast({reading} AS DECIMAL(26, 14))"
    return (
        f"IF(count({as_decimal}) = count({reading}), "
        f"double(bround(try_divide(sum({as_decimal}), count({as_decimal})), 2)), bround(avg({reading}), 2))"
    )


def aggregate_monthly_climate(readings: DataFrame) -> DataFrame:
    """Compute the mean of each measure per state and month, rounded half-even."""
    means = {
        column: _rounded_mean(measure) for measure, column in CLIMATE_COLUMNS.items()
    }
    monthly = readings.filter(f"state IS NOT NULL AND month_no != {ANNUAL_PERIOD}")
    return monthly.groupBy("state", "month_no").agg(*alias_expressions(means))


def aggregate_annual_climate(
    readings: DataFrame, excluded_states: Sequence[str] = CLIMATE_EXCLUDED_STATES
) -> DataFrame:
    """Compute the annual means for each state that has a humidity station.

    Equivalent to a left join of three per-state summaries, but done in a single aggregation.
    """
    means = {measure: _rounded_mean(measure) for measure in _ANNUAL_MEASURES}
    return (
        readings.filter(f"state IS NOT NULL AND month_no = {ANNUAL_PERIOD}")
        .filter(is_none_of("state", excluded_states))
        .groupBy("state")
        .agg(
            *alias_expressions(
                {**means, "has_humidity": "bool_or(startswith(measure, 'humidity'))"}
            )
        )
        .filter("has_humidity")
        .drop("has_humidity")
    )


def absent_states(readings: DataFrame, states: Sequence[str]) -> DataFrame:
    """Return `states` absent from `aggregate_annual_climate` without exclusions (likely typos)."""
    states_df = create_local_df(
        readings.sparkSession, [(state,) for state in states], {"state": "string"}
    )
    return states_df.join(
        aggregate_annual_climate(readings, excluded_states=()), "state", "left_anti"
    )


def find_climate_extremes(annual: DataFrame, top_n: int) -> DataFrame:
    """Find the hottest, coldest, windiest and calmest states in `aggregate_annual_climate` output."""
    means = annual.unpivot(
        "state", ["temperature", "wind_speed"], "measure", "annual_mean"
    )
    return extremes(means, "annual_mean", top_n, by=["measure"]).selectExpr(
        "measure",
        "side",
        "state",
        "extreme_rank",
        "annual_mean",
        f"IF(measure = 'temperature', {coding.fahrenheit_to_celsius('annual_mean')}, NULL) AS celsius",
    )
