"""Cohort selection and clinical outcome jobs that depend only on the case register.

The cohort consists of laboratory-confirmed cases with no missing values in any study column,
outside the excluded territories. Duplicate reports with different ids are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import cohort, frequencies, outcomes
from caseload.plans.inputs import read_cohort, read_confirmed, read_register
from caseload.schema import OUTCOME, PREDICTOR_FLAGS, SYMPTOM_FLAGS
from caseload.sources.workspace import Workspace

_RACE = "race_ethnicity_combined"
_SYMPTOM_AND_CONDITION_FLAGS = (*SYMPTOM_FLAGS, "medcond_yn")


def _pivot_race_by_sex(counts: DataFrame) -> DataFrame:
    pivot_columns = {"female": "Female", "male": "Male"}
    return frequencies.crosstab(counts, _RACE, "sex", pivot_columns, others="other_sex")


def coded_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_states: Sequence[str] = cohort.EXCLUDED_STATES,
) -> DataFrame:
    """Return the cohort with flags and sex encoded as 0/1 and a calendar month column added."""
    return cohort.encode_cases(
        cohort.select_cohort(read_register(spark, data_dir), excluded_states)
    )


def cohort_preview(spark: SparkSession, data_dir: str, *, cases: int = 5) -> DataFrame:
    """Return the first cohort cases by id, with a calendar month column added."""
    return cohort.with_month(
        cohort.limit_cases_by_id(read_cohort(spark, data_dir), cases)
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases and deaths remaining after each filter from register to model table."""
    return cohort.compute_attrition(read_register(spark, data_dir))


def cohort_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cohort summary, race-by-sex and symptom tables, and return the one-row summary."""
    workspace = Workspace(spark, out_dir)
    flags = ["hosp_yn", OUTCOME, *_SYMPTOM_AND_CONDITION_FLAGS]
    counts = frequencies.count_flags(
        read_cohort(spark, data_dir), [_RACE, "sex"], flags
    )
    stored_counts = workspace.write("tally", counts)
    tables = workspace.write_all(
        headline=frequencies.compute_summary_stats(stored_counts),
        race_by_sex=_pivot_race_by_sex(stored_counts),
        symptoms=frequencies.flag_frequencies(
            stored_counts, _SYMPTOM_AND_CONDITION_FLAGS
        ).orderBy("frequency_rank"),
    )
    return tables["headline"]


def race_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the cohort by race group and sex, with null for empty cells."""
    return _pivot_race_by_sex(
        frequencies.count_flags(read_cohort(spark, data_dir), [_RACE, "sex"])
    )


def group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's distribution by race, sex, age, hospitalisation and outcome."""
    category_columns = [_RACE, "sex", "age_group", "hosp_yn", OUTCOME]
    return frequencies.category_shares(read_cohort(spark, data_dir), category_columns)


def symptom_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symptoms and pre-existing conditions by the number of cohort cases reporting them."""
    counts = frequencies.count_flags(
        read_cohort(spark, data_dir), [], _SYMPTOM_AND_CONDITION_FLAGS
    )
    return frequencies.flag_frequencies(counts, _SYMPTOM_AND_CONDITION_FLAGS)


def known_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospitalisation, ICU, ventilation and death rates over all confirmed cases."""
    return outcomes.compute_outcome_rates(read_confirmed(spark, data_dir))


def mortality_by_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clinical outcomes by age group, sex and pre-existing conditions."""
    group_columns = ["age_group", "sex", "medcond_yn"]
    return outcomes.aggregate_outcomes(read_cohort(spark, data_dir), group_columns)


def flag_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical mortality risk ratio of each predictor flag, stratified by age group."""
    return outcomes.compute_risk_ratios(
        read_cohort(spark, data_dir), PREDICTOR_FLAGS, "age_group"
    )
