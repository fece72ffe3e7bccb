"""DuckDB reference queries for the `environment` jobs."""

from caseload.plans.shared_sql import (
    CASE_DAY,
    CLIMATE_CTE,
    COHORT_CTE,
    CONFIRMED_CTE,
    COUNTY_CTE,
    ENRICHED_CTE,
    IS_LABELLED,
    MEAN_READING,
    MORTALITY,
    READINGS_CTE,
    UNION_ALL,
    YES_COUNT,
    render_each,
)
from caseload.schema import EXPOSURES, STATION_TABLES

CLIMATE_LONG = f"WITH {READINGS_CTE} FROM readings"

STATE_MONTH_CLIMATE = f"WITH {READINGS_CTE}, {CLIMATE_CTE} FROM climate"

_ANNUAL_MEASURES = [
    "humidity_afternoon",
    "humidity_morning",
    "temperature",
    "wind_speed",
]
WEATHER_BY_STATE = f"""WITH {READINGS_CTE}
SELECT state, {render_each(MEAN_READING + " AS {0}", _ANNUAL_MEASURES)}
FROM readings
WHERE month_no = 0 AND state IN (SELECT state FROM station_humidity)
    AND state NOT IN ('DC', 'NH', 'PC', 'PR', 'HI')
GROUP BY state"""

STATE_CLIMATE_EXTREMES = f"""WITH weather AS ({WEATHER_BY_STATE}),
means AS (UNPIVOT weather ON temperature, wind_speed INTO NAME measure VALUE annual_mean),
ranked AS (
    SELECT *, 'highest' AS side,
        rank() OVER (PARTITION BY measure ORDER BY annual_mean DESC) AS place FROM means
    UNION ALL
    SELECT *, 'lowest', rank() OVER (PARTITION BY measure ORDER BY annual_mean) FROM means)
SELECT measure, side, state, place::INT AS extreme_rank, annual_mean,
    CASE measure WHEN 'temperature' THEN (annual_mean - 32) * 5 / 9 END AS celsius
FROM ranked WHERE place <= 2"""

_POPULATED_COUNTIES_CTE = (
    "populated AS (FROM counties WHERE population > 0 AND NOT isnan(population))"
)

NATIONAL_DENSITY = f"""WITH {_POPULATED_COUNTIES_CTE}
SELECT count(*) AS county_rows, coalesce(sum(population), 0) AS total_population,
    coalesce(sum(sqmi) FILTER (NOT isnan(sqmi)), 0) AS total_sqmi,
    total_population / nullif(total_sqmi, 0) AS density
FROM populated"""

COUNTY_DENSITY_EXTREMES = f"""WITH {_POPULATED_COUNTIES_CTE},
candidates AS (FROM populated WHERE NOT isnan(pop_sqmi)),
ranked AS (
    SELECT *, 'highest' AS side, rank() OVER (ORDER BY pop_sqmi DESC) AS place FROM candidates
    UNION ALL SELECT *, 'lowest', rank() OVER (ORDER BY pop_sqmi) FROM candidates)
SELECT side, object_id, place::INT AS extreme_rank, fips, county_name, state, pop_sqmi
FROM ranked WHERE place <= 3"""

COUNTY_BURDEN = f"""WITH {CONFIRMED_CTE}, {COUNTY_CTE}
SELECT fips, state, population, pop_sqmi, count(case_id) AS cases,
    {YES_COUNT.format("death_yn")} AS deaths, 100000 * cases / population AS cases_per_100k,
    100000 * deaths / population AS deaths_per_100k
FROM county LEFT JOIN confirmed ON county_fips_code = fips
WHERE population > 0 GROUP BY fips, state, population, pop_sqmi"""

_UNMATCHED_STATES = """SELECT '{0}' AS lookup_table, res_state AS lookup_key, count(*) AS cases,
    min(case_id) AS first_case_id FROM cohort ANTI JOIN {0} ON state = res_state GROUP BY ALL"""
UNMATCHED_LOOKUP_KEYS = f"""WITH {COHORT_CTE}
{render_each(_UNMATCHED_STATES, STATION_TABLES, UNION_ALL)}
UNION ALL SELECT 'counties', county_fips_code::VARCHAR, count(*), min(case_id)
FROM cohort ANTI JOIN counties ON fips = county_fips_code GROUP BY ALL"""

MORTALITY_BY_STATE_MONTH = f"""WITH {ENRICHED_CTE}
SELECT res_state, strftime({CASE_DAY}, '%Y-%m') AS case_month, count(*) AS cases,
    {YES_COUNT.format("hosp_yn")} AS hospitalised, {YES_COUNT.format("death_yn")} AS deaths,
    {MORTALITY} AS mortality, avg_temp, avg_wind, avg_humidity_a, avg_humidity_m
FROM looked_up WHERE date_month IS NOT NULL GROUP BY ALL"""

_EXPOSURE_VALUES_CTE = f"""{ENRICHED_CTE}, exposure AS (
    UNPIVOT (SELECT death_yn, {", ".join(EXPOSURES)} FROM looked_up WHERE {IS_LABELLED})
    ON {", ".join(EXPOSURES)} INTO NAME measure VALUE amount)"""

MORTALITY_BY_ENVIRONMENT = f"""WITH {_EXPOSURE_VALUES_CTE}
SELECT measure, decile, min(amount) AS lowest, max(amount) AS highest, count(*) AS cases,
    {YES_COUNT.format("death_yn")} AS deaths, {MORTALITY} AS mortality
FROM (SELECT *, (10 * (rank() OVER (PARTITION BY measure ORDER BY amount) - 1)
        // count(*) OVER (PARTITION BY measure) + 1)::INT AS decile FROM exposure)
GROUP BY ALL"""

_PERCENTILE = """SELECT measure, death_yn, {0} AS percentile_no, count(*) AS cases,
    list(amount ORDER BY amount)[({0} * count(*) + 99) // 100] AS estimate
    FROM exposure GROUP BY ALL"""
EXPOSURE_PERCENTILES = f"""WITH {_EXPOSURE_VALUES_CTE}
{render_each(_PERCENTILE, [1, 5, 25, 50, 75, 95, 99], UNION_ALL)}"""
