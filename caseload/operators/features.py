"""Encode enriched cases as model features.

A feature name is either a numeric column or `<column>_<value>` for a one-hot indicator, so the
list of names is enough to encode new cases the same way as the training data. Values are stored
in a single `features` array because indicator names make poor column names.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import DataError, ModelError
from caseload.functions.sql_text import format_literals, alias_expressions, stack
from caseload.functions.statistics import correlation
from caseload.runtime import add_codegen_barrier, create_local_df
from caseload.schema import EXPOSURES, OUTCOME, PREDICTOR_FLAGS

NUMERIC_FEATURES = ("sex", *PREDICTOR_FLAGS, *EXPOSURES)
CATEGORIES = ("race_ethnicity_combined", "age_group")

# Copy of the raw value, used when sex is one-hot encoded instead of binary encoded.
RAW_SEX_COLUMN = "sex_as_written"

# Each level widens every feature array; higher cardinality suggests a free-text column.
MAX_LEVELS = 10_000


def with_raw_sex(cases_df: DataFrame) -> DataFrame:
    """Copy the raw `sex` column so that its value is still available after encoding."""
    return cases_df.selectExpr("*", f"sex AS {RAW_SEX_COLUMN}")


def _get_category_column(category: str) -> str:
    return RAW_SEX_COLUMN if category == "sex" else category


def learn_feature_names(
    cases_df: DataFrame, one_hot_sex: bool = False, max_levels: int = MAX_LEVELS
) -> list[str]:
    """Return the numeric feature names, followed by one per non-null level of each category.

    With `one_hot_sex`, sex is the last category instead of a numeric feature. Levels are
    collected to the driver, so more than `max_levels` in total raises `DataError`.
    """
    categories = [*CATEGORIES, "sex"] if one_hot_sex else list(CATEGORIES)
    stack_rows = [
        (str(index), _get_category_column(category))
        for index, category in enumerate(categories)
    ]
    levels_df = (
        cases_df.selectExpr(stack(stack_rows, ["place", "level"])).dropna().distinct()
    )
    levels = sorted(levels_df.limit(max_levels + 1).collect())
    if len(levels) > max_levels:
        category_names = " and ".join(categories)
        raise DataError(
            f"{category_names} have more than {max_levels} distinct values; see max_levels"
        )
    numeric_features = (name for name in NUMERIC_FEATURES if name not in categories)
    return [
        *numeric_features,
        *(f"{categories[index]}_{level}" for index, level in levels),
    ]


def get_source_column(feature: str) -> str:
    """Return the column of the enriched cases that a feature is derived from."""
    if feature in NUMERIC_FEATURES:
        return feature
    for category in (*CATEGORIES, "sex"):
        if feature.startswith(f"{category}_"):
            return category
    raise ModelError(f"unknown feature {feature!r}")


def _get_feature_category(feature: str) -> str | None:
    return None if feature in NUMERIC_FEATURES else get_source_column(feature)


def _build_feature_array(category: str | None, features: list[str]) -> str:
    """Build a SQL array of numeric features, or of one category's one-hot indicators.

    Indicators are sliced from a constant array containing a single 1, offset by the level index,
    so the generated code does not grow with their number. Null or unseen levels give all zeros.
    """
    if not category:
        return f"array({', '.join(f'double({feature})' for feature in features)})"
    num_levels = len(features)
    levels = format_literals(name.removeprefix(f"{category}_") for name in features)
    level_index = f"coalesce(int(array_position(array({levels}), {_get_category_column(category)})), 0)"
    padded_one_hot = f"array_repeat(0D, {num_levels - 1}) || array(1D) || array_repeat(0D, {num_levels})"
    return f"slice({padded_one_hot}, {num_levels + 1} - {level_index}, {num_levels})"


def encode(
    enriched_df: DataFrame, feature_names: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Select `keep_columns` and assemble the named features into a `features` array."""
    array_exprs = (
        _build_feature_array(category, list(group))
        for category, group in groupby(feature_names, _get_feature_category)
    )
    features_expr = f"CAST(concat({', '.join(array_exprs) or 'array()'}) AS ARRAY<DOUBLE>) AS features"
    return add_codegen_barrier(enriched_df).selectExpr(*keep_columns, features_expr)


def explode_features(encoded_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `features` into one row per case and feature, with `position` and `value`."""
    # Plain posexplode would make Spark build every array twice, first to check if it is empty.
    return encoded_df.selectExpr(
        *keep_columns, "posexplode_outer(features) AS (position, value)"
    )


def build_feature_index(spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
    """Build a lookup table of `feature` names and their 1-based `feature_no`."""
    rows = [
        (name, feature_no) for feature_no, name in enumerate(feature_names, start=1)
    ]
    return create_local_df(spark, rows, {"feature": "string", "feature_no": "int"})


def join_feature_names(
    summary_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Join feature names to a summary keyed by `position`. Unmatched features get nulls."""
    indexed_df = summary_df.selectExpr(
        "position + 1 AS feature_no", "* EXCEPT (position)"
    )
    feature_index_df = build_feature_index(summary_df.sparkSession, feature_names)
    return feature_index_df.join(indexed_df, "feature_no", "left")


def describe_features(encoded_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's summary statistics and unadjusted correlation with the 0/1 outcome."""
    agg_exprs = {
        "null_cases": "count_if(value IS NULL)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "death_correlation": correlation("value", OUTCOME),
    }
    summary_df = (
        explode_features(encoded_df, OUTCOME)
        .groupBy("position")
        .agg(*alias_expressions(agg_exprs))
    )
    return (
        join_feature_names(summary_df, feature_names)
        .fillna(0, ["null_cases"])
        .select("feature", "feature_no", *agg_exprs)
    )
