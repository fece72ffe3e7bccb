"""Data quality jobs that profile all confirmed cases before any cohort filtering."""

from pyspark.sql import DataFrame, SparkSession

from caseload.functions import coding, gaps
from caseload.operators import columns, frequencies, missing, sampling
from caseload.operators.cohort import drop_unresolved_outcomes
from caseload.plans.inputs import read_confirmed
from caseload.schema import FLAGS, STUDY_COLUMNS
from caseload.sources.workspace import Workspace

EXPLORATION_FRACTION = 0.01


def register_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study column's position, data type and non-null count."""
    return columns.profile_columns(read_confirmed(spark, data_dir), STUDY_COLUMNS)


def numeric_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect which study columns contain only numeric or missing values.

    A column with any other value stays a string. The cases are written to `converted_cases`, with
    the fully numeric columns converted.
    """
    cases = read_confirmed(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    numeric_profile = workspace.write(
        "numeric_columns", columns.detect_numeric_columns(cases, STUDY_COLUMNS)
    )
    converted = columns.convert_numeric(
        missing.nullify_missing(cases, STUDY_COLUMNS), numeric_profile
    )
    workspace.write("converted_cases", converted)
    return numeric_profile


def gaps_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 'Unknown' and 'Missing' with null and count each case's non-null study columns."""
    return missing.nullify_and_count(read_confirmed(spark, data_dir), STUDY_COLUMNS)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by column and kind, skipping cases with an 'Unknown' or 'Missing' outcome."""
    return missing.compute_missing_rates(
        drop_unresolved_outcomes(read_confirmed(spark, data_dir)), STUDY_COLUMNS
    )


def sampled_missing_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = EXPLORATION_FRACTION,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Estimate the `missing_profile` rates from a random sample of about `fraction` of the cases."""
    cases = drop_unresolved_outcomes(read_confirmed(spark, data_dir))
    sample = sampling.sample_approx_fraction(cases, "case_id", fraction, seed)
    return missing.compute_missing_rates(sample, STUDY_COLUMNS).selectExpr(
        "column_name",
        "total_rows AS sample_rows",
        *(f"{kind}_share" for kind in gaps.MISSING_KINDS),
    )


def exploration_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = EXPLORATION_FRACTION,
    cases: int | None = None,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Sample an exact fraction of confirmed cases, or `cases` rows if set, for manual exploration."""
    confirmed = read_confirmed(spark, data_dir)
    if cases is None:
        return sampling.sample_fraction(confirmed, "case_id", fraction, seed)
    return sampling.sample_count(confirmed, "case_id", cases, seed)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases retained at each minimum number of non-missing columns."""
    return missing.compute_retention_curve(
        read_confirmed(spark, data_dir), STUDY_COLUMNS
    )


def missing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise missingness correlations, treating all kinds of missing value alike."""
    return missing.compute_missing_correlations(
        read_confirmed(spark, data_dir), STUDY_COLUMNS
    )


def missing_kind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise missingness correlations, distinguishing null, 'Unknown' and 'Missing'."""
    return missing.compute_missing_kind_correlations(
        read_confirmed(spark, data_dir), STUDY_COLUMNS
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per missingness pattern to show which form fields cause the most exclusions."""
    return missing.rank_missing_patterns(read_confirmed(spark, data_dir), STUDY_COLUMNS)


def completeness_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completeness by state and month. Unknown states or months are grouped under null."""
    cases = read_confirmed(spark, data_dir)
    group_exprs = {
        "res_state": gaps.missing_as_null(cases, "res_state"),
        "case_month": coding.year_month("cdc_case_earliest_dt"),
    }
    return missing.summarise_completeness(cases, STUDY_COLUMNS, group_exprs)


def complete_case_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category distributions of complete and incomplete cases.

    Complete-case analysis is unbiased if values are missing completely at random, in which case
    the distributions match.
    """
    compared_columns = ["race_ethnicity_combined", "sex", "age_group", *FLAGS]
    cases = missing.with_complete_flag(read_confirmed(spark, data_dir), STUDY_COLUMNS)
    return frequencies.compare_selection(cases, compared_columns, "is_complete")
