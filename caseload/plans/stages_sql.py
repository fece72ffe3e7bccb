"""DuckDB SQL equivalents of the jobs in `stages`."""

from caseload.plans.shared_sql import (
    CONFIRMED_CTE,
    ENRICHED_CTE,
    ENRICHED_COLUMNS,
    FEATURE_VALUES_CTE,
    IS_COMPLETE,
    IS_LABELLED,
    NUMERIC_FEATURES,
)

COMPLETE_CASE_STAGE = f"WITH {CONFIRMED_CTE} FROM confirmed WHERE {IS_COMPLETE}"

EXPORT_COMPLETE_CASES = COMPLETE_CASE_STAGE

ENRICHED_CASE_STAGE = (
    f"WITH {ENRICHED_CTE} SELECT case_id, {ENRICHED_COLUMNS} FROM looked_up"
)

EXPORT_ENRICHED_CASES = ENRICHED_CASE_STAGE

_NUMERIC_NAMES = ", ".join(
    f"({index}, '{name}')" for index, name in enumerate(NUMERIC_FEATURES)
)
_LABELLED_VALUES_CTE = f"""{ENRICHED_CTE},
names AS (
    SELECT feature, (row_number() OVER (ORDER BY place, feature))::INT AS feature_no
    FROM (FROM (VALUES {_NUMERIC_NAMES}) AS numeric_names (place, feature)
        UNION SELECT 100, 'race_ethnicity_combined_' || race_ethnicity_combined
            FROM cohort WHERE {IS_LABELLED}
        UNION SELECT 101, 'age_group_' || age_group FROM cohort WHERE {IS_LABELLED})),
{FEATURE_VALUES_CTE},
labelled AS (FROM feature_values WHERE death_yn IS NOT NULL)"""

FEATURE_MATRIX = f"""WITH {_LABELLED_VALUES_CTE}
SELECT case_id, death_yn, list(feature_value ORDER BY feature_no) AS features
FROM labelled JOIN names USING (feature) GROUP BY ALL"""

FEATURE_STATISTICS = f"""WITH {_LABELLED_VALUES_CTE}
SELECT feature, feature_no, count(case_id) - count(feature_value) AS null_cases,
    avg(feature_value) AS mean_value, stddev_samp(feature_value) AS std_value,
    min(feature_value) AS min_value, max(feature_value) AS max_value,
    nullif(corr(feature_value, death_yn), 'NaN') AS death_correlation
FROM names LEFT JOIN labelled USING (feature) GROUP BY ALL"""
