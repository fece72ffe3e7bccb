"""Tests for the data preparation stages, their validation and their side outputs."""

import random
from fractions import Fraction

import numpy as np
import pytest

from caseload.errors import DataError, SchemaError
from caseload.operators import climate, features
from caseload.operators.enrichment import Exposures
from caseload.plans import cohort, environment, ingest, inputs, quality, stages
from caseload.plans.views import register_views
from caseload.runtime import create_local_df
from caseload.sources.workspace import Workspace
from tests.compare import assert_dataframes_equal
from tests.tables import (
    make_case,
    make_county,
    make_df,
    make_revision,
    make_station,
    values,
    write_data_dir,
)


def test_missing_column_fails_complete_case_stage(spark, tmp_path):
    reports_df = make_df(spark, "case_reports", [make_case(1)]).drop("icu_yn")
    reports_df.write.parquet(str(tmp_path / "case_reports.parquet"))
    with pytest.raises(SchemaError, match="icu_yn"):
        stages.complete_case_stage(spark, tmp_path)


@pytest.mark.parametrize(
    ("excluded", "left"), [([], ["TX", "VI"]), (["TX", "GU"], ["VI"])]
)
def test_excluded_states_are_configurable(spark, tmp_path, excluded, left):
    data_dir = write_data_dir(
        tmp_path, case_reports=[make_case(1), make_case(2, res_state="VI")]
    )
    coded_df = cohort.coded_cohort(spark, data_dir, excluded_states=excluded)
    assert values(coded_df, "res_state") == left


def test_cohort_report_writes_chart_tables(spark, awkward_dir, tmp_path):
    cohort.cohort_report(spark, awkward_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert_dataframes_equal(
        workspace.read("race_by_sex"), cohort.race_sex_crosstab(spark, awkward_dir)
    )
    assert [row.frequency_rank for row in workspace.read("symptoms").collect()] == [
        *range(1, 14)
    ]


def test_only_fully_numeric_columns_are_converted(spark, tmp_path):
    cases = [
        make_case(1, sex=" 1", age_group="40"),
        make_case(2, sex="Unknown", age_group="80+"),
    ]
    quality.numeric_columns(
        spark, write_data_dir(tmp_path, case_reports=cases), tmp_path
    )
    converted_df = Workspace(spark, tmp_path).read("converted_cases")
    assert values(converted_df, "sex", "age_group") == [(None, "80+"), (1.0, "40")]


def test_climate_means_round_half_to_even(spark, tmp_path):
    readings = {"AA": [0.0, 0.25], "BB": [0.5, 0.25], "CC": [0.0, -0.25]}
    stations = [
        make_station("station_wind", 1, s, v)
        for s, speeds in readings.items()
        for v in speeds
    ]
    data_dir = write_data_dir(tmp_path, station_wind=stations)
    january_df = environment.state_month_climate(spark, data_dir).filter("month_no = 1")
    assert values(january_df, "state", "avg_wind") == [
        ("AA", 0.12),
        ("BB", 0.38),
        ("CC", -0.12),
    ]


@pytest.mark.parametrize(("step", "partitions"), [(1, 1), (-1, 1), (1, 8), (-1, 8)])
def test_climate_means_round_decimal_ties_exactly_in_any_row_order(
    spark, step, partitions
):
    rng = random.Random(1)
    tenths = [[65, 80, 52, 66], [107, 107, 107, 108]]
    tenths += [[rng.randrange(-300, 999) for _ in range(4)] for _ in range(400)]
    rows = [
        (state, value / 10) for state, group in enumerate(tenths) for value in group
    ][::step]
    rows += [(-1, 1e300), (-1, 0.0)]
    readings_df = create_local_df(spark, rows, {"state": "int", "reading": "double"})
    wind_df = readings_df.selectExpr("*", "'wind_speed' AS measure", "1 AS month_no")
    means_df = climate.aggregate_monthly_climate(wind_df.coalesce(partitions))
    expected = [float(round(Fraction(sum(group), 40), 2)) for group in tenths]
    assert expected[:2] == [6.58, 10.72]
    assert values(means_df, "state", "avg_wind") == [(-1, 5e299), *enumerate(expected)]


def test_unmatched_excluded_state_fails_in_strict_mode(spark, awkward_dir, tmp_path):
    with pytest.raises(DataError, match="excluded states without a station"):
        environment.weather_by_state(spark, awkward_dir, tmp_path, strict=True)
    assert values(Workspace(spark, tmp_path).read("absent_states"), "state") == [
        "DC",
        "HI",
        "PR",
    ]


def test_duplicate_county_code_fails_in_strict_mode(spark, awkward_dir, tmp_path):
    with pytest.raises(DataError, match="48001 has 2 rows"):
        ingest.load_county_dimension(spark, awkward_dir, tmp_path, strict=True)
    problems_df = Workspace(spark, tmp_path).read("county_code_problems")
    assert values(problems_df, "fips", "source_rows") == [(None, 2), (48001, 2)]


def test_unmatched_join_key_fails_enrichment_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(DataError, match="keys without a lookup row"):
        stages.enriched_case_stage(spark, awkward_dir, tmp_path, strict=True)
    workspace = Workspace(spark, tmp_path)
    assert not workspace.table(stages.ENRICHED_CASES).exists()
    expected_df = environment.unmatched_lookup_keys(spark, awkward_dir)
    assert_dataframes_equal(workspace.read("unmatched_keys"), expected_df)


def test_enrichment_that_drops_rows_is_not_published(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Exposures, "enrich", lambda _, df: df.filter("res_state = 'TX'")
    )
    with pytest.raises(DataError, match="enrichment turned"):
        stages.enriched_case_stage(spark, awkward_dir, tmp_path)
    assert not Workspace(spark, tmp_path).table(stages.ENRICHED_CASES).exists()


def test_enrichment_matches_with_and_without_broadcast(spark, awkward_dir):
    _, readings_df, counties_df = inputs.read_sources(spark, awkward_dir)
    small, large = (
        Exposures.prepare(readings_df, counties_df, limit) for limit in (1000, 2)
    )
    assert (
        small.climate.is_small
        and not large.climate.is_small
        and not large.density.is_small
    )
    cases_df = inputs.read_cohort(spark, awkward_dir).repartition(5, "case_id")
    assert_dataframes_equal(large.enrich(cases_df), small.enrich(cases_df))


def test_stored_feature_names_encode_new_cases(spark, awkward_dir, tmp_path):
    stages.feature_matrix(spark, awkward_dir, tmp_path)
    names_df = Workspace(spark, tmp_path).read("feature_names")
    names = [name for _, name in values(names_df, "feature_no", "feature")]
    new_case_df = make_df(
        spark, "case_reports", [make_case(1, hosp_yn="Yes", age_group="never seen")]
    )
    enriched_df = inputs.read_exposures(spark, awkward_dir).enrich(new_case_df)
    encoded = zip(
        names, features.encode(enriched_df, names, []).first().features, strict=True
    )
    assert {name: value for name, value in encoded if value} == {
        "hosp_yn": 1,
        "avg_temp": 60.12,
        "avg_wind": 9.12,
        "avg_humidity_a": 70.12,
        "avg_humidity_m": 70.12,
        "pop_density": 50.5,
        "race_ethnicity_combined_White, Non-Hispanic": 1,
    }


def test_high_cardinality_column_is_encoded_up_to_max_levels(spark, tmp_path):
    cases = [make_case(case_id, age_group=f"{case_id:04d}") for case_id in range(1500)]
    data_dir = write_data_dir(tmp_path, case_reports=cases)
    table = stages.feature_matrix(spark, data_dir).orderBy("case_id").toArrow()
    assert np.array_equal(
        [row[27:] for row in table["features"].to_pylist()], np.eye(1500)
    )
    with pytest.raises(DataError, match="more than 1000 distinct values"):
        stages.feature_matrix(
            spark, data_dir, choices=inputs.CohortOptions(max_levels=1000)
        )


def test_cohort_options_can_be_combined(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        case_reports=[
            make_case(1, sex="Other"),
            make_case(2, res_state="VI"),
            make_case(3, res_state="GU"),
        ],
        case_revisions=[make_revision(1, 4, 5, county_fips_code=2)],
        counties=[
            make_county(1, 48001, -99.0, population=-99.0),
            make_county(2, 2, 7.0),
        ],
    )
    options = inputs.CohortOptions(
        ["GU"], known_density=True, sex_levels=True, revised=True
    )
    stages.feature_matrix(spark, data_dir, tmp_path / "out", choices=options)
    features_df, names, _ = stages.read_model_table(Workspace(spark, tmp_path / "out"))
    indices = [names.index(name) for name in ("sex_Female", "sex_Other", "pop_density")]
    assert "sex" not in names
    assert {
        row.case_id: [row.features[index] for index in indices]
        for row in features_df.collect()
    } == {
        1: [0, 1, None],
        2: [1, 0, None],
        4: [1, 0, 7],
    }


def test_cohort_view_can_be_queried_in_sql(spark, awkward_dir):
    assert "enriched_cohort" in register_views(spark, awkward_dir)
    report = cohort.cohort_report(spark, awkward_dir).first()
    counts = spark.sql("SELECT count(*), sum(death_yn) FROM enriched_cohort").first()
    assert tuple(counts) == (report.cases, report.deaths)
