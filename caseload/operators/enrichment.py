"""Enrich cases with climate data by state and month, and population density by county."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.sql_text import literal, alias_expressions, stack
from caseload.operators.climate import aggregate_monthly_climate
from caseload.operators.cohort import encode_cases
from caseload.operators.counties import deduplicate_by_code
from caseload.operators.lookup import MAX_BROADCAST_ROWS, Lookup
from caseload.runtime import run_concurrently
from caseload.schema import STATION_MEASURES, STATION_TABLES

_COUNTY_TABLE = "counties"
_MEASURE_TO_TABLE_SQL = "CASE measure {} END".format(
    " ".join(
        f"WHEN '{measure}' THEN '{table}'"
        for measure, (table, _) in STATION_MEASURES.items()
    )
)


@dataclass(frozen=True)
class Exposures:
    """Reusable climate and density lookups, each with one row per join key."""

    climate: Lookup
    density: Lookup

    @classmethod
    def prepare(
        cls,
        readings: DataFrame,
        counties: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> "Exposures":
        """Aggregate readings and counties to one row per key and measure each lookup's size."""
        climate = aggregate_monthly_climate(readings).withColumnsRenamed(
            {"state": "res_state", "month_no": "date_month"}
        )
        density = deduplicate_by_code(counties).selectExpr(
            "fips AS county_fips_code", "pop_sqmi AS pop_density"
        )
        return cls(
            *run_concurrently(
                readings.sparkSession,
                partial(
                    Lookup.measure,
                    climate,
                    ["res_state", "date_month"],
                    max_broadcast_rows,
                ),
                partial(
                    Lookup.measure, density, ["county_fips_code"], max_broadcast_rows
                ),
            )
        )

    def enrich(self, cases: DataFrame) -> DataFrame:
        """Encode batch or streaming cases and add the five exposure columns, null where unknown."""
        return self.density.attach(self.climate.attach(encode_cases(cases)))


def list_lookup_keys(readings: DataFrame, counties: DataFrame) -> DataFrame:
    """Return each distinct `lookup_key` per `lookup_table`, even if its values are all null."""
    state_keys = readings.selectExpr(
        f"{_MEASURE_TO_TABLE_SQL} AS lookup_table", "state AS lookup_key"
    )
    county_keys = counties.selectExpr(literal(_COUNTY_TABLE), "string(fips)")
    return state_keys.union(county_keys).filter("lookup_key IS NOT NULL").distinct()


def explode_join_keys(cases: DataFrame) -> DataFrame:
    """Explode each row into four, one per lookup table, with its join key for that table."""
    lookups = [(literal(table), "res_state") for table in STATION_TABLES]
    lookups.append((literal(_COUNTY_TABLE), "string(county_fips_code)"))
    return cases.selectExpr("*", stack(lookups, ["lookup_table", "lookup_key"]))


def unmatched_keys(cases: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the join keys missing from `list_lookup_keys`, with `cases` and `first_case_id`.

    Cases are aggregated by location before the join. `first_case_id` is null if they have no id.
    """
    key_columns = ["lookup_table", "lookup_key"]
    first_id = "min(case_id)" if "case_id" in cases.columns else "bigint(NULL)"
    location_counts = cases.groupBy("res_state", "county_fips_code").agg(
        *alias_expressions({"cases": "count(*)", "first_case_id": first_id})
    )
    return (
        explode_join_keys(location_counts)
        .groupBy(*key_columns)
        .agg(
            *alias_expressions(
                {"cases": "sum(cases)", "first_case_id": "min(first_case_id)"}
            )
        )
        .join(lookup_keys, key_columns, "left_anti")
    )


def known_key_lookup(readings: DataFrame, counties: DataFrame) -> Lookup:
    """Build a `Lookup` from `list_lookup_keys` for use in `find_unmatched_cases`."""
    lookup_keys = list_lookup_keys(readings, counties).withColumn(
        "is_known", F.lit(True)
    )
    return Lookup.measure(lookup_keys, ["lookup_table", "lookup_key"])


def find_unmatched_cases(cases: DataFrame, key_lookup: Lookup) -> DataFrame:
    """Return one row per case and lookup table in which that case has no match."""
    case_keys = explode_join_keys(cases).select("case_id", *key_lookup.keys)
    return key_lookup.attach(case_keys).filter("is_known IS NULL").drop("is_known")
