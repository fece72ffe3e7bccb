"""DuckDB reference queries for the final output of the streaming jobs in `cases`."""

from caseload.plans.stages_sql import ENRICHED_CASE_STAGE
from caseload.plans.stored_model_sql import SCORED_CTE

STREAM_ENRICHED_CASES = f"""
SELECT case_id, res_state, county_fips_code, death_yn, date_month, avg_temp, avg_wind,
    avg_humidity_a, avg_humidity_m, pop_density
FROM ({ENRICHED_CASE_STAGE})"""

STREAM_HIGH_RISK_CASES = f"""WITH {SCORED_CTE}
SELECT case_id, res_state, age_group, 1 / (1 + exp(-margin)) AS probability
FROM cohort JOIN margins USING (case_id) WHERE margin > 0"""
