"""DuckDB reference queries for the `holdout` jobs that do not use random sampling."""

from caseload.plans.shared_sql import CONFUSION_COUNTS, F1

VALID_PREDICTIONS_CTE = """usable AS (
    FROM holdout_log
    WHERE death_yn IN (0, 1) AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""
DEFAULT_CONFUSION_COUNTS = CONFUSION_COUNTS.format("probability > 0.5")

# Rank-sum (Mann-Whitney) formula for ROC AUC; requires the score's `midrank` within its group.
MIDRANK = """rank() OVER (PARTITION BY {0} ORDER BY {1})
    + (count(*) OVER (PARTITION BY {0}, {1}) - 1) / 2 AS midrank"""
AUC = """(sum(midrank * death_yn) - sum(death_yn) * (sum(death_yn) + 1) / 2)
    / nullif(sum(death_yn) * sum(1 - death_yn), 0)"""

_CONFUSION_COUNTS_CTE = f"{VALID_PREDICTIONS_CTE}, counts AS (SELECT trial_id, holdout, {DEFAULT_CONFUSION_COUNTS} FROM usable GROUP BY ALL)"
_PRECISION_AND_RECALL = """coalesce(tp / nullif(tp + fp, 0), 0) AS death_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS death_recall"""

CLASSIFICATION_METRICS = f"""WITH {_CONFUSION_COUNTS_CTE}
SELECT trial_id, holdout, tp + fp + fn + tn AS cases, tp + fn AS deaths,
    (tp + tn) / cases AS accuracy, {_PRECISION_AND_RECALL},
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity, {F1} AS f1
FROM counts"""

CONFUSION_MATRIX = f"""WITH {_CONFUSION_COUNTS_CTE}
SELECT trial_id, holdout, unnest(['death', 'death', 'recovery', 'recovery']) AS actual,
    unnest(['death', 'recovery', 'death', 'recovery']) AS predicted,
    unnest([tp, fn, fp, tn]) AS cases
FROM counts"""

ROC_CURVE = f"""WITH {VALID_PREDICTIONS_CTE},
points AS (
    SELECT DISTINCT trial_id, holdout, dense_rank() OVER down AS point_no,
        probability AS threshold, count(*) FILTER (death_yn = 1) OVER down AS tp,
        count(*) FILTER (death_yn = 0) OVER down AS fp
    FROM usable WINDOW down AS (PARTITION BY trial_id, holdout ORDER BY probability DESC)
    UNION SELECT trial_id, holdout, 0, NULL, 0, 0 FROM usable)
SELECT *, tp / nullif(max(tp) OVER own, 0) AS tpr, fp / nullif(max(fp) OVER own, 0) AS fpr
FROM points WINDOW own AS (PARTITION BY trial_id, holdout)"""

ROC_AUC = f"""WITH {VALID_PREDICTIONS_CTE}
SELECT trial_id, holdout, count(*) FILTER (death_yn = 1) AS deaths,
    count(*) FILTER (death_yn = 0) AS survivors, {AUC} AS auc
FROM (SELECT *, {MIDRANK.format("trial_id, holdout", "probability")} FROM usable) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""WITH {VALID_PREDICTIONS_CTE},
counts AS (
    SELECT trial_id, cut_percent, {CONFUSION_COUNTS.format("probability > cut_percent / 100")}
    FROM (SELECT *, unnest(range(1, 100))::INT AS cut_percent FROM usable)
    WHERE holdout = 'validation' GROUP BY trial_id, cut_percent)
SELECT * EXCLUDE (tn), {_PRECISION_AND_RECALL}, {F1} AS f1,
    row_number() OVER (PARTITION BY trial_id ORDER BY {F1} DESC, cut_percent) = 1 AS is_best
FROM counts"""

SCORE_CALIBRATION = f"""WITH {VALID_PREDICTIONS_CTE}
SELECT trial_id, holdout, least(floor(probability * 10), 9)::INT AS band, count(*) AS cases,
    count(*) FILTER (death_yn = 1) AS deaths, avg(probability) AS mean_probability,
    avg(death_yn) AS observed_rate
FROM usable GROUP BY ALL"""

SELECT_BEST_TRIAL = f"""WITH {_CONFUSION_COUNTS_CTE},
rated AS (
    SELECT tuning_trials.*, coalesce(tp + fp + fn + tn, 0) AS cases,
        (tp + tn) / cases AS accuracy, {F1} AS f1
    FROM tuning_trials LEFT JOIN (FROM counts WHERE holdout = 'validation') USING (trial_id))
SELECT *, f1 > 0 AND NOT EXISTS (
        FROM rated AS other WHERE other.trial_id < rated.trial_id AND other.f1 >= rated.f1
    ) AS improved,
    f1 > 0 AND row_number() OVER (ORDER BY f1 DESC, trial_id) = 1 AS is_best
FROM rated"""
