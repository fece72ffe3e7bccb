"""DuckDB CTEs and SQL expressions shared by the `*_sql` modules."""

from collections.abc import Iterable

from caseload.schema import (
    CASE_FIELDS,
    EXPOSURES,
    FLAGS,
    MONTHS,
    PREDICTOR_FLAGS,
    STUDY_COLUMNS,
)


def render_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format the template with each value and join the results with `separator`."""
    return separator.join(template.format(value) for value in values)


def _encode_column(column: str) -> str:
    if column in FLAGS:
        return f"CASE {column} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS {column}"
    if column == "sex":
        return "CASE sex WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS sex"
    return column


UNION_ALL = " UNION ALL "
CASE_FIELDS_SQL = ", ".join(CASE_FIELDS)
STUDY_COLUMNS_SQL = ", ".join(STUDY_COLUMNS)
ENCODED_STUDY_COLUMNS_SQL = ", ".join(map(_encode_column, STUDY_COLUMNS))

IS_MISSING = "({0} IS NULL OR {0}::VARCHAR IN ('Unknown', 'Missing'))"
MISSING_COUNT = f"({render_each(IS_MISSING + '::INT', STUDY_COLUMNS, ' + ')})"
IS_CONFIRMED = "current_status = 'Laboratory-confirmed case'"
IS_COMPLETE = f"{MISSING_COUNT} = 0"
IS_LABELLED = "death_yn IN ('Yes', 'No')"

CASE_DAY = """CASE WHEN regexp_full_match(cdc_case_earliest_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND cdc_case_earliest_dt >= '0001' THEN TRY_CAST(cdc_case_earliest_dt AS DATE) END"""
CASE_MONTH = f"month({CASE_DAY})::INT"

YES_COUNT = "count(*) FILTER ({0} = 'Yes')"
MORTALITY = (
    f"{YES_COUNT.format('death_yn')} / nullif(count(*) FILTER ({IS_LABELLED}), 0)"
)
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
CONFUSION_COUNTS = """count(*) FILTER ({0} AND death_yn = 1) AS tp,
    count(*) FILTER ({0} AND death_yn = 0) AS fp,
    count(*) FILTER (NOT {0} AND death_yn = 1) AS fn,
    count(*) FILTER (NOT {0} AND death_yn = 0) AS tn"""

CONFIRMED_CTE = f"confirmed AS (SELECT case_id, {STUDY_COLUMNS_SQL} FROM case_reports WHERE {IS_CONFIRMED})"
COHORT_CTE = f"{CONFIRMED_CTE}, cohort AS (FROM confirmed WHERE {IS_COMPLETE} AND res_state <> 'VI')"

NAN_TO_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END"

READINGS_CTE = "readings AS ({})".format(
    UNION_ALL.join(
        f"""SELECT station_id, state, '{measure}' AS measure, {month} AS month_no,
            {NAN_TO_NULL.format((f"m{month:02d}" if month else "ann") + suffix)} AS reading
        FROM {table}"""
        for measure, table, suffix in [
            ("temperature", "station_temperature", ""),
            ("wind_speed", "station_wind", ""),
            ("humidity_afternoon", "station_humidity", "_a"),
            ("humidity_morning", "station_humidity", "_m"),
        ]
        for month in [0, *MONTHS]
    )
)

MEAN_READING = """round_even((100 * sum(reading::DECIMAL(18, 6)) FILTER (measure = '{0}'))::DOUBLE
    / count(reading) FILTER (measure = '{0}'), 0) / 100"""

CLIMATE_CTE = f"""climate AS (
    SELECT state, month_no,
        {MEAN_READING.format("temperature")} AS avg_temp,
        {MEAN_READING.format("wind_speed")} AS avg_wind,
        {MEAN_READING.format("humidity_afternoon")} AS avg_humidity_a,
        {MEAN_READING.format("humidity_morning")} AS avg_humidity_m
    FROM readings WHERE state IS NOT NULL AND month_no > 0 GROUP BY ALL)"""

COUNTY_CTE = f"""county AS (
    SELECT fips, county_name, state, {render_each(NAN_TO_NULL + " AS {0}", ["population", "sqmi", "pop_sqmi"])},
        count(*) OVER (PARTITION BY fips) AS source_rows
    FROM counties WHERE fips IS NOT NULL
    QUALIFY object_id = min(object_id) OVER (PARTITION BY fips))"""

# Requires the `cohort` and `readings` CTEs. Study columns are left unencoded.
LOOKUP_JOIN_CTE = f"""{CLIMATE_CTE}, {COUNTY_CTE}, looked_up AS (
    SELECT dated.*, avg_temp, avg_wind, avg_humidity_a, avg_humidity_m, pop_sqmi AS pop_density
    FROM (SELECT *, {CASE_MONTH} AS date_month FROM cohort) AS dated
    LEFT JOIN climate ON climate.state = res_state AND month_no = date_month
    LEFT JOIN county ON fips = county_fips_code)"""

ENRICHED_CTE = f"{COHORT_CTE}, {READINGS_CTE}, {LOOKUP_JOIN_CTE}"
ENRICHED_COLUMNS = f"{ENCODED_STUDY_COLUMNS_SQL}, date_month, {', '.join(EXPOSURES)}"

NUMERIC_FEATURES = ("sex", *PREDICTOR_FLAGS, *EXPOSURES)

# Requires `looked_up` and a `names` CTE with a `feature` column. One row per case and feature.
FEATURE_VALUES_CTE = f"""feature_values AS (
    SELECT case_id, death_yn, feature, CASE feature
        {render_each("WHEN '{0}' THEN {0}", NUMERIC_FEATURES, " ")}
        WHEN 'age_group_' || age_group THEN 1
        WHEN 'race_ethnicity_combined_' || race_ethnicity_combined THEN 1
        ELSE 0 END::DOUBLE AS feature_value
    FROM (SELECT case_id, {ENRICHED_COLUMNS},
            unnest((SELECT list(feature) FROM names)) AS feature FROM looked_up))"""
