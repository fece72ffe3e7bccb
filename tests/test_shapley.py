import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from caseload.boosting import shapley
from caseload.boosting.forest import Forest, Node
from caseload.boosting.node_table import from_node_table
from caseload.errors import ModelError
from caseload.plans import stored_model
from caseload.runtime import create_local_df
from tests import awkward, brute_force
from tests.tables import make_df, values

FEATURE_NAMES = ("avg_temp", "sex", "hosp_yn", "icu_yn", "pop_density", "cough_yn")


def random_tree(rng: random.Random, max_depth: int) -> tuple[Node, ...]:
    """Build an unbalanced tree that repeats features along paths and never uses the last feature."""
    depths, nodes = [0], []
    for depth in depths:
        cover = rng.uniform(1, 50)
        if depth == max_depth or (depth > 1 and rng.random() < 0.15):
            nodes.append(Node(cover, rng.uniform(-1, 1)))
        else:
            feature_index = rng.randrange(len(FEATURE_NAMES) - 1)
            split = feature_index, rng.choice([1.0, 1.5]), rng.random() < 0.5
            nodes.append(Node(cover, 0.0, *split, len(depths), len(depths) + 1))
            depths += [depth + 1] * 2
    return tuple(nodes)


def with_features(spark, feature_vectors):
    return create_local_df(
        spark,
        enumerate(feature_vectors),
        {"case_id": "bigint", "features": "array<double>"},
    )


@pytest.fixture(scope="module")
def forest() -> Forest:
    rng = random.Random(2)
    return Forest(
        FEATURE_NAMES, tuple(random_tree(rng, depth) for depth in (0, 1, 3, 4, 9))
    )


@pytest.fixture(scope="module")
def cases() -> list[list[float | None]]:
    rng = random.Random(9)
    return [rng.choices([None, 0.0, 1.0, 2.0], k=len(FEATURE_NAMES)) for _ in range(25)]


def test_attributions_match_brute_force_shapley_values(spark, forest, cases):
    explanations = shapley.explain(
        with_features(spark, cases), forest, ["case_id"]
    ).collect()
    assert len(explanations) == len(cases)
    for case_id, margin, phi in explanations:
        assert margin == pytest.approx(
            brute_force.predict_margin(forest, cases[case_id])
        )
        assert phi == pytest.approx(
            brute_force.shapley_values(forest, cases[case_id]), abs=1e-12
        )
        assert phi[-1] == 0
    assert shapley.base_value(forest) == pytest.approx(
        brute_force.expected_forest_output(forest, cases[0], ())
    )


def test_additivity_violation_fails_job(spark, forest, cases, monkeypatch):
    monkeypatch.setattr(shapley, "base_value", lambda _: 99.0)
    with pytest.raises(PythonException, match="do not add up"):
        shapley.explain(with_features(spark, cases), forest, []).collect()


@pytest.mark.parametrize(
    ("place", "damage", "message"),
    [
        (0, {"left_no": 77}, "absent"),
        (1, {"left_no": 0}, "two parents"),
        (1, {"is_leaf": True}, "cannot be reached"),
        (2, {"node_no": 4}, "two different nodes"),
        (2, {"cover": 0.0}, "no positive cover"),
        (2, {"leaf_value": math.nan}, "null or NaN"),
        (0, {"feature": "death_yn"}, "unknown feature"),
    ],
)
def test_rejects_corrupt_model(spark, place, damage, message):
    nodes = awkward.model_nodes()
    nodes[place] |= damage
    with pytest.raises(ModelError, match=message):
        from_node_table(make_df(spark, "model_nodes", nodes))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_summary_statistics_match_attributions_per_band(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shap_pdf = stored_model.shapley_values(spark, data_dir).toPandas()
    is_high = shap_pdf.feature_value > shap_pdf.groupby(
        "feature"
    ).feature_value.transform("mean")
    shap_pdf["band"] = np.select(
        [shap_pdf.feature_value.isna(), is_high], ["none", "high"], "low"
    )
    phi_by_band = {
        key: np.sort(group.phi) for key, group in shap_pdf.groupby(["feature", "band"])
    }

    summary = stored_model.shapley_summary(spark, data_dir).collect()
    assert sorted((row.feature, row.value_band) for row in summary) == sorted(
        phi_by_band
    )
    for row in summary:
        phi = phi_by_band[row.feature, row.value_band]
        actual = row.cases, row.min_phi, row.mean_phi, row.max_phi
        assert actual == pytest.approx((len(phi), phi[0], phi.mean(), phi[-1]))
        for quantile, estimate in (
            (0.05, row.p05_phi),
            (0.5, row.p50_phi),
            (0.95, row.p95_phi),
        ):
            assert (phi < estimate).mean() <= quantile + 0.002
            assert (phi <= estimate).mean() >= quantile - 0.002


def test_selects_hospitalization_as_interaction_feature_for_temperature(
    spark, awkward_dir
):
    partners_df = stored_model.shapley_dependence_partner(spark, awkward_dir)
    assert values(partners_df.where("is_chosen"), "partner") == ["hosp_yn"]


def test_dependence_chart_aggregates_cases_with_same_feature_values(spark, awkward_dir):
    attributions = stored_model.shapley_values(spark, awkward_dir).collect()
    hospitalized_by_case = {
        row.case_id: row.feature_value
        for row in attributions
        if row.feature == "hosp_yn"
    }
    phi_by_point = defaultdict(list)
    for row in attributions:
        if row.feature == "avg_temp":
            phi_by_point[row.feature_value, hospitalized_by_case[row.case_id]].append(
                row.phi
            )

    chart_rows = stored_model.shapley_dependence_chart(spark, awkward_dir).collect()
    assert len(chart_rows) == len(phi_by_point)
    for row in chart_rows:
        phi = phi_by_point[row.feature_value, row.partner_value]
        actual = row.cases, row.min_phi, row.mean_phi, row.max_phi
        assert actual == pytest.approx((len(phi), min(phi), np.mean(phi), max(phi)))


def test_unused_feature_has_zero_attribution(spark, awkward_dir):
    dependence_df = stored_model.shapley_dependence(
        spark, awkward_dir, feature="avg_wind"
    )
    assert set(values(dependence_df, "phi")) == {0}
