"""Evaluate binary classification predictions at a decision threshold.

The input has a 0/1 outcome and a `probability` of death, and is evaluated per `group_columns`.
Every metric starts with a partial aggregation, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.functions import statistics
from caseload.functions.sql_text import alias_expressions, over, stack
from caseload.schema import OUTCOME

PREDICTS_DEATH = "probability > 0.5D"
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 outcome and a probability in [0, 1], which also excludes NaN."""
    return predictions_df.filter(
        f"{OUTCOME} IN (0, 1) AND probability >= 0 AND probability <= 1"
    )


def confusion_counts(
    predictions_df: DataFrame,
    group_columns: Sequence[str],
    predicts_death: str = PREDICTS_DEATH,
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group (death is positive). Supports streaming input."""
    count_exprs = {
        "tp": f"count_if({predicts_death} AND {OUTCOME} = 1)",
        "fp": f"count_if({predicts_death} AND {OUTCOME} = 0)",
        "fn": f"count_if(NOT {predicts_death} AND {OUTCOME} = 1)",
        "tn": f"count_if(NOT {predicts_death} AND {OUTCOME} = 0)",
    }
    return predictions_df.groupBy(*group_columns).agg(*alias_expressions(count_exprs))


def with_accuracy_and_f1(counts_df: DataFrame) -> DataFrame:
    """Add `accuracy` and the `f1` of the death class to confusion counts."""
    return counts_df.selectExpr(
        "*", f"{statistics.ACCURACY} AS accuracy", f"{statistics.F1} AS f1"
    )


def compute_classification_metrics(
    counts_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute accuracy, precision, recall, specificity and F1 from confusion counts."""
    return counts_df.selectExpr(
        *group_columns,
        f"{statistics.CASES} AS cases",
        "tp + fn AS deaths",
        f"{statistics.ACCURACY} AS accuracy",
        f"{statistics.PRECISION} AS death_precision",
        f"{statistics.RECALL} AS death_recall",
        f"{statistics.SPECIFICITY} AS specificity",
        f"{statistics.F1} AS f1",
    )


def confusion_table(counts_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four labelled rows per group, including zero counts."""
    stack_rows = [
        ("'death'", "'death'", "tp"),
        ("'death'", "'recovery'", "fn"),
        ("'recovery'", "'death'", "fp"),
        ("'recovery'", "'recovery'", "tn"),
    ]
    return counts_df.selectExpr(
        *group_columns, stack(stack_rows, ["actual", "predicted", "cases"])
    )


def sweep_thresholds(
    predictions_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold from 1% to 99%.

    `is_best` marks the lowest threshold with the best F1. Predictions are first bucketed by the
    highest threshold they exceed, so only about a hundred rows per group are exploded by threshold.
    """
    rounded_percent = "int(rint(probability * 100))"
    bucket_expr = f"{rounded_percent} - int(probability <= {rounded_percent} / 100) AS highest_cut"
    count_exprs = {
        "tp": "sum(IF(highest_cut >= cut_percent, deaths, 0))",
        "fp": "sum(IF(highest_cut >= cut_percent, cases - deaths, 0))",
        "fn": "sum(IF(highest_cut < cut_percent, deaths, 0))",
    }
    return (
        predictions_df.selectExpr(*group_columns, OUTCOME, bucket_expr)
        .groupBy(*group_columns, "highest_cut")
        .agg(*alias_expressions({"cases": "count(*)", "deaths": f"sum({OUTCOME})"}))
        .selectExpr("*", "explode(sequence(1, 99)) AS cut_percent")
        .groupBy(*group_columns, "cut_percent")
        .agg(*alias_expressions(count_exprs))
        .selectExpr(
            "*",
            f"{statistics.PRECISION} AS death_precision",
            f"{statistics.RECALL} AS death_recall",
            f"{statistics.F1} AS f1",
        )
        .selectExpr(
            "*",
            f"row_number() {over(group_columns, 'f1 DESC, cut_percent')} = 1 AS is_best",
        )
    )


def compute_calibration(
    predictions_df: DataFrame, group_columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed death rates in equal-width probability bins."""
    agg_exprs = {
        "cases": "count(*)",
        "deaths": f"sum({OUTCOME})",
        "mean_probability": "avg(probability)",
        "observed_rate": f"sum({OUTCOME}) / count(*)",
    }
    bin_expr = f"least(int(floor(probability * {num_bins})), {num_bins - 1}) AS band"
    return (
        predictions_df.selectExpr("*", bin_expr)
        .groupBy(*group_columns, "band")
        .agg(*alias_expressions(agg_exprs))
    )


def mark_best_trial(trials_df: DataFrame, order_by: str) -> DataFrame:
    """Add `improved` and `is_best` to a table with one `f1` per search trial.

    A trial improves if its F1 exceeds 0 and all previous scores; the last one to do so is best.
    """
    preceding_window = (
        f"OVER (ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return trials_df.selectExpr(
        "*", f"f1 > coalesce(max(f1) {preceding_window}, 0) AS improved"
    ).selectExpr("*", "improved AND f1 = max(f1) OVER () AS is_best")


def evaluate_trials(trials_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Evaluate every planned trial on its logged predictions, if any, and mark the best one."""
    trial_counts_df = (
        trials_df.join(
            confusion_counts(predictions_df, ["trial_id"]), "trial_id", "left"
        )
        .fillna(0, list(CONFUSION_CELLS))
        .selectExpr("*", f"{statistics.CASES} AS cases")
    )
    return mark_best_trial(
        with_accuracy_and_f1(trial_counts_df).drop(*CONFUSION_CELLS), "trial_id"
    )
