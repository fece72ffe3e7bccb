"""DuckDB reference queries for the `cohort` jobs."""

from caseload.plans.shared_sql import (
    CASE_MONTH,
    ENCODED_STUDY_COLUMNS_SQL,
    COHORT_CTE,
    CONFIRMED_CTE,
    IS_COMPLETE,
    IS_LABELLED,
    MORTALITY,
    UNION_ALL,
    YES_COUNT,
    render_each,
)
from caseload.schema import PREDICTOR_FLAGS, SYMPTOM_FLAGS

CODED_COHORT = f"""WITH {COHORT_CTE}
SELECT case_id, {ENCODED_STUDY_COLUMNS_SQL}, {CASE_MONTH} AS date_month FROM cohort"""

COHORT_PREVIEW = f"""WITH {COHORT_CTE}
SELECT *, {CASE_MONTH} AS date_month FROM cohort ORDER BY case_id LIMIT 5"""

_REMAINING_COUNTS = f"count(*), {YES_COUNT.format('death_yn')}"
COHORT_ATTRITION = f"""WITH {COHORT_CTE},
steps (step_no, step_name, cases, deaths) AS (
    SELECT 1, 'reported', {_REMAINING_COUNTS} FROM case_reports
    UNION ALL SELECT 2, 'confirmed', {_REMAINING_COUNTS} FROM confirmed
    UNION ALL SELECT 3, 'complete', {_REMAINING_COUNTS} FROM confirmed WHERE {IS_COMPLETE}
    UNION ALL SELECT 4, 'in_area', {_REMAINING_COUNTS} FROM cohort
    UNION ALL SELECT 5, 'labelled', {_REMAINING_COUNTS} FROM cohort WHERE {IS_LABELLED})
SELECT step_no, step_name, cases, lag(cases, 1, cases) OVER (ORDER BY step_no) - cases AS removed,
    deaths, cases / nullif(max(cases) OVER (), 0) AS share
FROM steps"""

COHORT_REPORT = f"""WITH {COHORT_CTE}
SELECT count(*) AS cases,
    avg((race_ethnicity_combined = 'White, Non-Hispanic')::INT) AS white_share,
    avg((sex = 'Male')::INT) AS male_share, avg((hosp_yn = 'Yes')::INT) AS hospitalised_share,
    {YES_COUNT.format("death_yn")} AS deaths, count(*) FILTER (death_yn = 'No') AS survivors,
    {MORTALITY} AS mortality
FROM cohort"""

RACE_SEX_CROSSTAB = f"""WITH {COHORT_CTE}
SELECT race_ethnicity_combined, (sum(1) FILTER (sex = 'Female'))::BIGINT AS female,
    (sum(1) FILTER (sex = 'Male'))::BIGINT AS male,
    (sum(1) FILTER (sex NOT IN ('Female', 'Male')))::BIGINT AS other_sex
FROM cohort GROUP BY ALL"""

_SHARES = """SELECT '{0}' AS column_name, {0} AS category, count(*) AS cases,
    count(*) / (SELECT count(*) FROM cohort) AS share FROM cohort GROUP BY {0}"""
GROUP_SHARES = f"""WITH {COHORT_CTE}
{render_each(_SHARES, ["race_ethnicity_combined", "sex", "age_group", "hosp_yn", "death_yn"], UNION_ALL)}"""

_FREQUENCY = f"""SELECT '{{0}}' AS flag, {YES_COUNT} AS yes_cases,
    100 * avg(({{0}} = 'Yes')::INT) AS yes_percent FROM cohort"""
SYMPTOM_FREQUENCY = f"""WITH {COHORT_CTE}
SELECT *, (row_number() OVER (ORDER BY yes_cases DESC, flag))::INT AS frequency_rank
FROM ({render_each(_FREQUENCY, [*SYMPTOM_FLAGS, "medcond_yn"], UNION_ALL)})"""

_RATE = f"""SELECT '{{0}}' AS outcome, {YES_COUNT} AS yes_cases,
    count(*) FILTER ({{0}} = 'No') AS no_cases, count(*) - yes_cases - no_cases AS open_cases,
    yes_cases / nullif(yes_cases + no_cases, 0) AS rate FROM confirmed"""
KNOWN_OUTCOME_RATES = f"""WITH {CONFIRMED_CTE}
{render_each(_RATE, ["hosp_yn", "icu_yn", "mechvent_yn", "death_yn"], UNION_ALL)}"""

MORTALITY_BY_RISK_GROUP = f"""WITH {COHORT_CTE}
SELECT age_group, sex, medcond_yn, count(*) AS cases, {YES_COUNT.format("hosp_yn")} AS hospitalised,
    {YES_COUNT.format("icu_yn")} AS intensive_care, {YES_COUNT.format("mechvent_yn")} AS ventilated,
    {YES_COUNT.format("death_yn")} AS deaths, {MORTALITY} AS mortality
FROM cohort GROUP BY ALL"""

_EXPOSURE_COUNTS = f"""SELECT age_group, '{{0}}' AS flag, {YES_COUNT} AS exposed,
    count(*) FILTER ({{0}} = 'Yes' AND death_yn = 'Yes') AS exposed_deaths,
    count(*) FILTER ({{0}} = 'No') AS unexposed,
    count(*) FILTER ({{0}} = 'No' AND death_yn = 'Yes') AS unexposed_deaths
    FROM cohort WHERE {IS_LABELLED} GROUP BY ALL"""
FLAG_RISK_RATIOS = f"""WITH {COHORT_CTE}
SELECT *, CASE WHEN exposed > 0 AND unexposed_deaths > 0
    THEN (exposed_deaths / exposed) / (unexposed_deaths / unexposed) END AS risk_ratio
FROM ({render_each(_EXPOSURE_COUNTS, PREDICTOR_FLAGS, UNION_ALL)})"""
