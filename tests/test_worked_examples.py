"""Tests that compare job output on a small synthetic dataset with hand-calculated results."""

import math

import pytest

from caseload.plans import cohort, environment, quality, stored_model
from tests.tables import (
    make_case,
    make_county,
    make_prediction,
    make_station,
    values,
    write_data_dir,
)


def make_stump(
    tree_no: int, feature: str, threshold: float, left: float, right: float
) -> list[dict]:
    """Build the nodes of a single-split tree with 75% of the training weight in the left leaf."""
    split = {"feature": feature, "threshold": threshold, "left_no": 1, "right_no": 2}
    leaf = {"feature": "Leaf", "threshold": 0.0, "left_no": -1, "right_no": -1}
    nodes = [(split, 0.0, 4.0), (leaf, left, 3.0), (leaf, right, 1.0)]
    return [
        {
            "node_id": 3 * tree_no + node_no,
            "tree_no": tree_no,
            "node_no": node_no,
            "is_leaf": node_no > 0,
            "missing_left": True,
            "leaf_value": value,
            "cover": cover,
            **fields,
        }
        for node_no, (fields, value, cover) in enumerate(nodes)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a dataset with eight confirmed cases (the first five complete) and one probable case."""
    annual_temps = {"AA": 32.0, "BB": 50.0, "CC": 50.0, "DD": 68.0, "HI": 99.0}
    scores = [
        (1, 0.9),
        (0, 0.62),
        (1, 0.6),
        (0, 0.2),
        (1, 1.0),
        (None, 0.5),
        (0, math.nan),
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("worked"),
        case_reports=[
            make_case(1, hosp_yn="Yes", death_yn="Yes", county_fips_code=2, sex="Male"),
            make_case(2, hosp_yn="Yes"),
            make_case(3, death_yn="Yes"),
            make_case(4),
            make_case(5, county_fips_code=2, sex="Male"),
            make_case(6, sex="Unknown"),
            make_case(7, sex="Unknown"),
            make_case(8, hosp_yn=None, death_yn="Missing"),
            make_case(9, current_status="Probable Case", death_yn="Yes"),
        ],
        counties=[
            make_county(1, 48001, 5.0, population=2000.0),
            make_county(2, 2, 80.0),
            make_county(3, 3, 5.0),
            make_county(4, 4, 20.0),
            make_county(5, 5, -99.0, population=-99.0),
        ],
        station_temperature=[
            make_station("station_temperature", 1, *pair)
            for pair in annual_temps.items()
        ],
        station_humidity=[
            make_station("station_humidity", 1, state, 70.0) for state in annual_temps
        ],
        holdout_log=[
            make_prediction(n, *pair, holdout="validation")
            for n, pair in enumerate(scores)
        ],
        model_nodes=make_stump(0, "hosp_yn", 0.5, -2.0, 2.0)
        + make_stump(1, "pop_density", 50.0, -1.0, 1.0),
    )


def test_retention_curve(spark, data_dir):
    curve = values(
        quality.retention_curve(spark, data_dir), "min_filled", "cases", "share"
    )
    assert curve == [
        *((min_filled, 8, 1.0) for min_filled in range(26)),
        (26, 7, 7 / 8),
        (27, 5, 5 / 8),
    ]


def test_missing_patterns(spark, data_dir):
    patterns_df = quality.missing_patterns(spark, data_dir)
    assert values(
        patterns_df, "frequency_rank", "gap_pattern", "gap_count", "cases", "share"
    ) == [
        (1, "." * 27, 0, 5, 5 / 8),
        (2, "..U" + "." * 24, 1, 2, 2 / 8),
        (3, "...N" + "." * 22 + "M", 2, 1, 1 / 8),
    ]


def test_complete_case_bias(spark, data_dir):
    by_sex_df = quality.complete_case_bias(spark, data_dir).filter(
        "column_name = 'sex'"
    )
    assert values(by_sex_df, *by_sex_df.columns[1:]) == [
        ("Female", 3, 1, 0.6, 1),
        ("Male", 2, 0, 0.4, 0),
    ]


def test_exploration_sample_has_requested_size(spark, data_dir):
    assert quality.exploration_sample(spark, data_dir, cases=3).count() == 3


def test_flag_risk_ratios(spark, data_dir):
    ratios_df = cohort.flag_risk_ratios(spark, data_dir).filter(
        "flag IN ('hosp_yn', 'icu_yn')"
    )
    assert values(ratios_df, *ratios_df.columns[1:]) == [
        ("hosp_yn", 2, 1, 3, 1, pytest.approx(1.5)),
        ("icu_yn", 0, 0, 5, 2, None),
    ]


def test_mortality_by_environment(spark, data_dir):
    deciles_df = environment.mortality_by_environment(spark, data_dir)
    assert values(deciles_df, *deciles_df.columns) == [
        ("pop_density", 1, 5.0, 5.0, 3, 1, 1 / 3),
        ("pop_density", 7, 80.0, 80.0, 2, 1, 1 / 2),
    ]


def test_county_burden(spark, data_dir):
    burden_df = environment.county_burden(spark, data_dir)
    assert values(
        burden_df, "fips", "cases", "deaths", "cases_per_100k", "deaths_per_100k"
    ) == [
        (2, 2, 1, 200, 100),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
        (48001, 6, 1, 300, 50),
    ]


def test_state_climate_extremes(spark, data_dir):
    extremes_df = environment.state_climate_extremes(spark, data_dir)
    assert values(extremes_df, "side", "extreme_rank", "state", "celsius") == [
        ("highest", 1, "DD", 20),
        ("highest", 2, "BB", 10),
        ("highest", 2, "CC", 10),
        ("lowest", 1, "AA", 0),
        ("lowest", 2, "BB", 10),
        ("lowest", 2, "CC", 10),
    ]


def test_county_density_extremes(spark, data_dir):
    extremes_df = environment.county_density_extremes(spark, data_dir)
    assert values(extremes_df, "side", "extreme_rank", "object_id") == [
        ("highest", 1, 2),
        ("highest", 2, 4),
        ("highest", 3, 1),
        ("highest", 3, 3),
        ("lowest", 1, 1),
        ("lowest", 1, 3),
        ("lowest", 3, 4),
    ]


def test_subgroup_metrics(spark, data_dir):
    """The five complete cases have margins 3, 1, -3, -3 and -1; cases 1 and 3 are deaths."""
    metrics_df = stored_model.subgroup_metrics(spark, data_dir)
    assert values(
        metrics_df.filter("column_name IN ('age_group', 'sex')"),
        *metrics_df.columns[1:]
    ) == [
        ("40 - 49 Years", 1, 1, 1, 2, 0.5, 3.5 / 6),
        ("Female", 0, 1, 1, 1, 0.0, 0.25),
        ("Male", 1, 0, 0, 1, 1.0, 1.0),
    ]


def test_shapley_top_reasons(spark, data_dir):
    """The stumps have expected values -1 and -0.5, so their right leaves contribute 3 and 1.5."""
    reasons_df = stored_model.shapley_top_reasons(spark, data_dir)
    assert values(reasons_df, *reasons_df.columns[:5]) == [
        (1, 1, "hosp_yn", 1, pytest.approx(3)),
        (1, 2, "pop_density", 80, pytest.approx(1.5)),
        (2, 1, "hosp_yn", 1, pytest.approx(3)),
    ]
