"""Exact DuckDB SQL equivalents of the jobs in `stored_model`.

Shapley values are computed directly from their definition, as a weighted sum over subsets of the
features on a leaf's path. Bitmasks represent the subsets and track which features' split
conditions a case satisfies.
"""

from caseload.plans.holdout_sql import AUC, MIDRANK
from caseload.plans.shared_sql import (
    CONFUSION_COUNTS,
    ENRICHED_CTE,
    F1,
    FEATURE_VALUES_CTE,
    IS_LABELLED,
)

SCORED_CTE = f"""RECURSIVE {ENRICHED_CTE},
names AS (SELECT DISTINCT feature FROM model_nodes WHERE NOT is_leaf),
{FEATURE_VALUES_CTE},
edges AS (
    SELECT parent.tree_no, parent.node_no AS parent_no, child.node_no AS child_no, parent.feature,
        parent.threshold, parent.missing_left, child.node_no = parent.left_no AS is_left,
        child.cover / sum(child.cover) OVER (PARTITION BY parent.node_id) AS cover_share
    FROM model_nodes AS parent JOIN model_nodes AS child
        ON child.tree_no = parent.tree_no AND child.node_no IN (parent.left_no, parent.right_no)),
ancestry AS (
    SELECT node_id AS leaf_id, tree_no, node_no AS child_no FROM model_nodes WHERE is_leaf
    UNION ALL
    SELECT leaf_id, tree_no, parent_no FROM ancestry JOIN edges USING (tree_no, child_no)),
steps AS (
    SELECT *, 1 << (dense_rank() OVER (PARTITION BY leaf_id ORDER BY feature) - 1) AS player
    FROM ancestry JOIN edges USING (tree_no, child_no)),
failures AS (
    SELECT case_id, leaf_id, bit_or(CASE
        WHEN coalesce(feature_value < threshold, missing_left) = is_left THEN 0 ELSE player
        END) AS failed
    FROM steps JOIN feature_values USING (feature) GROUP BY ALL),
reached AS (
    SELECT case_id, tree_no, leaf_value
    FROM failures JOIN model_nodes ON node_id = leaf_id WHERE failed = 0
    UNION ALL
    SELECT case_id, tree_no, leaf_value FROM cohort JOIN model_nodes ON is_leaf AND node_no = 0),
margins AS (SELECT case_id, sum(leaf_value ORDER BY tree_no) AS margin FROM reached GROUP BY ALL),
outcomes AS (SELECT case_id, (death_yn = 'Yes')::INT AS death_yn FROM cohort WHERE {IS_LABELLED})"""

_ATTRIBUTIONS_CTE = f"""{SCORED_CTE},
players AS (
    SELECT leaf_id, feature, player, product(cover_share) AS cover_share,
        (count(*) OVER (PARTITION BY leaf_id))::INT AS n
    FROM steps GROUP BY leaf_id, feature, player),
coalitions AS (SELECT *, unnest(range(1 << n)) AS coalition FROM players),
open_worth AS (
    SELECT leaf_id, coalition, any_value(leaf_value)
        * product(CASE WHEN coalition & player = 0 THEN cover_share ELSE 1 END) AS worth
    FROM coalitions JOIN model_nodes ON node_id = leaf_id GROUP BY ALL),
leaf_phi AS (
    SELECT leaf_id, failed, feature,
        sum(factorial(bit_count(coalition)) * factorial(n - bit_count(coalition) - 1) / factorial(n)
            * worth * ((failed & player = 0)::INT / cover_share - 1)) AS phi
    FROM coalitions JOIN open_worth USING (leaf_id, coalition)
    JOIN (SELECT DISTINCT leaf_id, failed FROM failures) USING (leaf_id)
    WHERE coalition & player = 0 AND coalition & failed = 0 GROUP BY ALL),
explained AS (
    SELECT case_id, feature, feature_value, phi
    FROM (SELECT case_id, feature, sum(phi::DECIMAL(18, 15))::DOUBLE AS phi
        FROM failures JOIN leaf_phi USING (leaf_id, failed) GROUP BY ALL)
    JOIN feature_values USING (case_id, feature))"""

SCORE_CASES = f"""WITH {SCORED_CTE}
SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS predicted FROM margins"""

BOOSTING_LOSS_CURVE = f"""WITH {SCORED_CTE},
sizes AS (
    SELECT tree_no, (row_number() OVER (ORDER BY tree_no))::INT AS trees
    FROM model_nodes WHERE node_no = 0),
growing AS (
    SELECT tree_no, death_yn, sum(leaf_value) OVER (PARTITION BY case_id ORDER BY tree_no) AS margin
    FROM reached JOIN outcomes USING (case_id))
SELECT trees, avg(-ln(abs(1 - death_yn - 1 / (1 + exp(-margin))))) AS log_loss,
    {CONFUSION_COUNTS.format("margin > 0")}, {F1} AS f1
FROM sizes LEFT JOIN growing USING (tree_no) GROUP BY trees"""

SUBGROUP_METRICS = f"""WITH {SCORED_CTE},
members AS (
    UNPIVOT (SELECT case_id, age_group, race_ethnicity_combined, sex FROM cohort)
    ON age_group, race_ethnicity_combined, sex INTO NAME column_name VALUE category)
SELECT column_name, category, {CONFUSION_COUNTS.format("margin > 0")}, {F1} AS f1, {AUC} AS auc
FROM (SELECT *, {MIDRANK.format("column_name, category", "margin")}
    FROM members JOIN outcomes USING (case_id) JOIN margins USING (case_id))
GROUP BY column_name, category"""

SHAPLEY_VALUES = f"WITH {_ATTRIBUTIONS_CTE} FROM explained"

SHAPLEY_BASE_VALUE = f"""WITH {SCORED_CTE},
expected AS (
    SELECT any_value(leaf_value) * coalesce(product(cover_share), 1) AS amount
    FROM model_nodes LEFT JOIN steps ON leaf_id = node_id WHERE is_leaf GROUP BY node_id),
figures AS (
    SELECT (SELECT count(DISTINCT tree_no) FROM model_nodes)::INT AS trees,
        (SELECT sum(amount) FROM expected) AS base_value, count(*) AS cases,
        avg(margin) AS mean_margin
    FROM margins)
SELECT trees, base_value, 1 / (1 + exp(-base_value)) AS base_probability, cases, mean_margin,
    mean_margin - base_value AS mean_total_phi
FROM figures"""

SHAPLEY_IMPORTANCE = f"""WITH {_ATTRIBUTIONS_CTE}
SELECT feature, avg(abs(phi)) AS mean_abs_phi,
    (row_number() OVER (ORDER BY mean_abs_phi DESC, feature))::INT AS importance_rank
FROM explained GROUP BY feature"""

SHAPLEY_BY_VARIABLE = f"""WITH {_ATTRIBUTIONS_CTE},
folded AS (
    SELECT case_id, regexp_replace(feature, '^(age_group|race_ethnicity_combined)_.*', '\\1')
        AS variable_name, count(*)::INT AS feature_count, sum(phi) AS phi
    FROM explained GROUP BY ALL)
SELECT variable_name, feature_count, avg(abs(phi)) AS mean_abs_phi,
    (row_number() OVER (ORDER BY mean_abs_phi DESC, variable_name))::INT AS importance_rank
FROM folded GROUP BY variable_name, feature_count"""

SHAPLEY_DIRECTION = f"""WITH {_ATTRIBUTIONS_CTE}
SELECT feature, count(feature_value) AS cases,
    nullif(corr(feature_value, phi), 'NaN') AS value_correlation,
    CASE sign(value_correlation) WHEN 1 THEN 'raises' WHEN -1 THEN 'lowers' ELSE 'none' END
        AS direction
FROM names LEFT JOIN explained USING (feature) GROUP BY feature"""

SHAPLEY_DEPENDENCE = f"""WITH {_ATTRIBUTIONS_CTE}
SELECT case_id, avg_temp, coalesce(phi, 0) AS phi
FROM looked_up LEFT JOIN (FROM explained WHERE feature = 'avg_temp') USING (case_id)"""

SHAPLEY_TOP_REASONS = f"""WITH {_ATTRIBUTIONS_CTE}
SELECT case_id, (row_number() OVER (PARTITION BY case_id ORDER BY phi DESC, feature))::INT
    AS reason_no, feature, feature_value, phi, 1 / (1 + exp(-margin)) AS probability
FROM explained JOIN margins USING (case_id) WHERE margin > 0 AND phi > 0 QUALIFY reason_no <= 3"""
