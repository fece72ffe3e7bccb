"""Score the cohort with a stored tree model and explain its predictions.

The model is loaded from the `model_nodes` table, or from the `model_dir` of a training run.

An attribution, *phi*, is a feature's exact Shapley value in log-odds. It is computed for every
cohort case and model feature, without sampling. Jobs that share an `out_dir` compute the
attributions once and reuse them until the data or the model changes.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseload.boosting import scoring, shapley
from caseload.boosting.forest import Forest
from caseload.functions.sql_text import literal, stack
from caseload.functions.statistics import logistic
from caseload.operators import attribution, roc
from caseload.operators.cohort import select_cohort
from caseload.operators.features import RAW_SEX_COLUMN, encode, with_raw_sex
from caseload.plans import inputs
from caseload.plans.inputs import DEFAULT_MODEL_SOURCE, ModelSource
from caseload.runtime import run_concurrently, repartition_small_scan
from caseload.schema import OUTCOME
from caseload.sources.folders import materialise
from caseload.sources.workspace import Workspace

COHORT_ATTRIBUTIONS = "cohort_attributions"
PREDICTS_DEATH = "margin > 0"


def _read_model_and_cases(
    spark: SparkSession, data_dir: str, model: ModelSource
) -> tuple[Forest, DataFrame]:
    """Load the model and the cohort, enriched with the same options as the training data."""
    cohort_options = model.choices(spark)

    def read_cohort() -> DataFrame:
        cases = select_cohort(
            inputs.read_register(spark, data_dir), cohort_options.excluded_states
        )
        return repartition_small_scan(cases, "case_id")

    forest, exposures, cases = run_concurrently(
        spark,
        partial(model.load, spark, data_dir),
        partial(inputs.read_exposures, spark, data_dir, cohort_options),
        read_cohort,
    )
    return forest, exposures.enrich(with_raw_sex(cases))


def score_enriched(cases: DataFrame, forest: Forest, keep: Sequence[str]) -> DataFrame:
    """Score a batch or stream of enriched cases, returning the `keep` columns and `margin`."""
    return scoring.score(encode(cases, forest.feature_names, keep), forest, keep)


def _get_cohort_attributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    model: ModelSource,
    keep: Sequence[str] = ("case_id", "features"),
    feature: str | None = None,
) -> tuple[Forest, DataFrame]:
    """Return the model and the cohort with `margin` and `phi`, with arrays in model feature order.

    With an `out_dir`, the result is persisted as a shared stage. Otherwise nothing is written, only
    the `keep` columns are passed through, and if `feature` is given, only the trees that split on
    it are explained.
    """
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    if feature:
        forest = forest.with_features([*forest.feature_names, feature])
    encoded = encode(cases, forest.feature_names, ["case_id"])
    if not out_dir:
        forest_to_explain = forest.splitting_on(feature) if feature else forest
        return forest, shapley.explain(encoded, forest_to_explain, keep)

    def write_attributions(workspace: Workspace) -> None:
        attributions = shapley.explain(encoded, forest, encoded.columns)
        workspace.write(
            COHORT_ATTRIBUTIONS, attributions, feature_names=forest.feature_names
        )

    model_workspace = inputs.open_source_workspace(
        spark, data_dir, out_dir
    ).depending_on(forest, asdict(model.choices(spark)))
    return forest, model_workspace.stage(COHORT_ATTRIBUTIONS, write_attributions)


def rank_interactions(
    attributions: DataFrame, forest: Forest, feature: str
) -> DataFrame:
    """Rank the model's other features by their effect on the attribution of `feature`."""
    thresholds = forest.thresholds(feature)
    return attribution.interaction_partners(
        attributions, forest.feature_names, feature, thresholds
    )


def get_top_interaction_feature(interactions: DataFrame) -> str | None:
    """Return the top feature from `rank_interactions`, or None if there is no interaction."""
    top_row = interactions.filter("is_chosen").first()
    return top_row and top_row.partner


def score_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Score every cohort case with the stored model and write the scores."""
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    scores = scoring.with_probability(score_enriched(cases, forest, ["case_id"]))
    predictions = scores.selectExpr("*", f"int({PREDICTS_DEATH}) AS predicted")
    return Workspace(spark, out_dir).write("scores", predictions)


def score_and_explain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Write every cohort case with its features, predicted risk and feature attributions.

    `features` and `phi` follow the model's feature order. An unseen categorical level is encoded
    as all zeros. `base_value` plus the sum of `phi` equals the log-odds of `probability`.
    """
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    encoded = encode(cases, forest.feature_names, ["case_id", OUTCOME])
    attributions = scoring.with_probability(
        shapley.explain(encoded, forest, encoded.columns)
    )
    scores = attributions.selectExpr(
        *encoded.columns,
        "probability",
        f"int({PREDICTS_DEATH}) AS predicted",
        f"{literal(shapley.base_value(forest))} AS base_value",
        "phi",
    )
    workspace = Workspace(spark, out_dir)
    return workspace.write(
        "explained_scores", scores, feature_names=forest.feature_names
    )


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Compute the stored model's loss and F1 after each tree, to show where they plateau."""
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    labelled = encode(
        cases.filter(f"{OUTCOME} IS NOT NULL"), forest.feature_names, [OUTCOME]
    )
    return scoring.loss_by_size(labelled, forest)


def subgroup_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Evaluate the stored model separately for each age, race and sex subgroup."""
    subgroup_columns = {
        "age_group": "age_group",
        "race_ethnicity_combined": "race_ethnicity_combined",
        "sex": RAW_SEX_COLUMN,
    }
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    labelled = cases.filter(f"{OUTCOME} IS NOT NULL")
    scores = score_enriched(labelled, forest, [OUTCOME, *subgroup_columns.values()])
    stored_scores = Workspace(spark, out_dir).write("subgroup_scores", scores)
    group_keys = ["column_name", "category"]
    unpivoted_scores = stored_scores.selectExpr(
        OUTCOME,
        "margin",
        stack(
            [(literal(name), column) for name, column in subgroup_columns.items()],
            group_keys,
        ),
    )
    return roc.scorecard(unpivoted_scores, group_keys, "margin", PREDICTS_DEATH).drop(
        "accuracy"
    )


def shapley_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Compute Shapley values, returning one row per case and feature.

    The attributions are validated for additivity and stored with one row per case, as arrays
    ordered by the `feature_names` in the table metadata.
    """
    forest, attributions = _get_cohort_attributions(
        spark, data_dir, Workspace(spark, out_dir).root, model
    )
    return attribution.long_form(attributions, forest.feature_names)


def shapley_base_value(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Compare the Shapley base value (the model's expected margin) with the cohort's mean margin."""
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    base_value_sql = literal(shapley.base_value(forest))
    return score_enriched(cases, forest, []).selectExpr(
        f"{len(forest.trees)} AS trees",
        f"{base_value_sql} AS base_value",
        f"{logistic(base_value_sql)} AS base_probability",
        "count(*) AS cases",
        "avg(margin) AS mean_margin",
        f"avg(margin) - ({base_value_sql}) AS mean_total_phi",
    )


def shapley_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Rank the model's features by their mean absolute attribution."""
    forest, attributions = _get_cohort_attributions(spark, data_dir, out_dir, model, [])
    return attribution.importance(attributions, forest.feature_names)


def shapley_by_variable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Rank the original variables, summing attributions over the one-hot age and race features."""
    forest, attributions = _get_cohort_attributions(spark, data_dir, out_dir, model, [])
    return attribution.variable_importance(attributions, forest.feature_names)


def shapley_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Report whether higher values of each feature raise or lower the predicted risk."""
    forest, attributions = _get_cohort_attributions(
        spark, data_dir, out_dir, model, ["features"]
    )
    return attribution.direction(attributions, forest.feature_names)


def shapley_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
) -> DataFrame:
    """Summarise the attributions at low, high and null values of each feature.

    This is an aggregated alternative to a beeswarm plot that scales to any number of cases.
    """
    forest, attributions = _get_cohort_attributions(
        spark, data_dir, Workspace(spark, out_dir).root, model
    )
    names = forest.feature_names
    return attribution.spread_by_band(
        attributions, names, attribution.feature_means(attributions, len(names))
    )


def shapley_dependence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
    feature: str = "avg_temp",
) -> DataFrame:
    """Return one feature's value and attribution for each case."""
    forest, attributions = _get_cohort_attributions(
        spark, data_dir, out_dir, model, feature=feature
    )
    return attribution.dependence(attributions, forest.feature_names, feature)


def shapley_dependence_partner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
    feature: str = "avg_temp",
) -> DataFrame:
    """Rank the features that interact with `feature`; the top one colours its dependence plot."""
    forest, attributions = _get_cohort_attributions(
        spark, data_dir, out_dir, model, ["features"], feature
    )
    return rank_interactions(attributions, forest, feature)


def shapley_dependence_chart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
    feature: str = "avg_temp",
) -> DataFrame:
    """Aggregate one feature's dependence data so it is small enough to plot.

    Cases are grouped by the values of the feature and its top interaction feature, giving one
    point per group with its attribution range. If there is no interaction, the feature itself is
    used as the interaction feature.
    """
    forest, attributions = _get_cohort_attributions(
        spark, data_dir, out_dir, model, ["features"], feature
    )
    materialised = attributions if out_dir else materialise(attributions)
    interaction_feature = (
        get_top_interaction_feature(rank_interactions(materialised, forest, feature))
        or feature
    )
    return attribution.dependence_spread(
        materialised, forest.feature_names, feature, interaction_feature
    )


def shapley_top_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSource = DEFAULT_MODEL_SOURCE,
    reasons: int = 3,
) -> DataFrame:
    """Return the top contributing features for each predicted death, explaining only those cases."""
    forest, cases = _read_model_and_cases(spark, data_dir, model)
    keep = ["case_id", "features"]
    scores = scoring.score(
        encode(cases, forest.feature_names, ["case_id"]), forest, keep
    )
    predicted_deaths = scores.filter(PREDICTS_DEATH)
    attributions = scoring.with_probability(
        shapley.explain(predicted_deaths, forest, keep)
    )
    return attribution.top_reasons(
        attributions, forest.feature_names, reasons, ["probability"]
    )
