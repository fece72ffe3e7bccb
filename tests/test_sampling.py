import math

import pytest

from caseload.errors import DataError
from caseload.operators import sampling
from caseload.plans import inputs, quality, stages
from tests.tables import values


def get_ids_in_sampling_order(df, purpose: str) -> list[int]:
    hashed_df = df.selectExpr(
        f"{sampling.sampling_hash('id', sampling.DEFAULT_SEED, purpose)} AS lot", "id"
    )
    return [row_id for _, row_id in values(hashed_df, "lot", "id")]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5003])
def test_split_matches_global_sort_by_hash(spark, size):
    df = spark.range(-3, size - 3, 1, 3)
    test_size = math.ceil(size / 5)
    validation_size = math.ceil((size - test_size) / 4)
    split_names = (
        ["test"] * test_size
        + ["validation"] * validation_size
        + ["train"] * (size - test_size - validation_size)
    )
    expected = sorted(
        zip(get_ids_in_sampling_order(df, "split"), split_names, strict=True)
    )
    assert (
        values(sampling.with_split(df.repartition(5), "id"), "id", "split_name")
        == expected
    )


@pytest.mark.parametrize(
    ("size", "drawn"), [(49, 0), (50, 0), (150, 2), (250, 2), (3000, 30)]
)
def test_sample_fraction_rounds_size_half_to_even(spark, size, drawn):
    df = spark.range(size)
    sample_df = sampling.sample_fraction(df, "id", 0.01)
    assert values(sample_df, "id") == sorted(
        get_ids_in_sampling_order(df, "sample")[:drawn]
    )


def test_samples_are_uniform_and_depend_on_seed(spark):
    df = spark.range(20_000)
    first_ids, second_ids = (
        values(sampling.sample_count(df, "id", 2000, seed), "id") for seed in (1, 2)
    )
    assert len(first_ids) == len(second_ids) == 2000
    assert 140 < len(set(first_ids) & set(second_ids)) < 260
    assert (
        max(abs(row_id / 20_000 - rank / 2000) for rank, row_id in enumerate(first_ids))
        < 0.04
    )


def test_rejects_out_of_range_sample_count_or_fraction(spark):
    with pytest.raises(DataError):
        sampling.sample_count(spark.range(3), "id", 4)
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample_fraction(spark.range(3), "id", 1.5)


def test_balancing_selects_survivors_with_lowest_hashes(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id < 5 THEN 'short' WHEN id < 9 THEN 'even' WHEN id < 20 THEN 'no deaths' "
        "ELSE 'large' END AS trial",
        "int(id IN (0, 1, 2, 5, 6) OR (id >= 20 AND id % 10 = 0)) AS death_yn",
    )
    death_ids = values(df.filter("trial = 'large' AND death_yn = 1"), "id")
    survivor_ids = get_ids_in_sampling_order(
        df.filter("trial = 'large' AND death_yn = 0"), "balance"
    )
    marked_df = sampling.mark_balanced(df.repartition(7), "id", ["trial"])
    assert marked_df.count() == 3000
    assert values(marked_df.filter("in_balanced"), "id") == sorted(
        [5, 6, 7, 8, *death_ids, *survivor_ids[: len(death_ids)]]
    )


@pytest.mark.parametrize(("deaths", "marked"), [(0, 0), (3, 6), (5, 10), (6, 0)])
def test_balancing_without_groups(spark, deaths, marked):
    df = spark.range(10).selectExpr("id", f"int(id < {deaths}) AS death_yn")
    balanced_df = sampling.mark_balanced(df, "id").filter("in_balanced")
    assert values(balanced_df, "death_yn") == sorted([0, 1] * (marked // 2))


def test_splits_have_similar_mortality(spark, study_dir):
    splits = {
        row.split_name: row for row in stages.split_balance(spark, study_dir).collect()
    }
    sizes = {name: split.deaths + split.survivors for name, split in splits.items()}
    case_count = (
        inputs.read_cohort(spark, study_dir).filter("death_yn IN ('Yes', 'No')").count()
    )
    assert sum(sizes.values()) == case_count and sizes["test"] == math.ceil(
        case_count / 5
    )
    for split in splits.values():
        assert split.mortality == pytest.approx(splits["train"].mortality, abs=0.015)


def test_exploration_sample_is_subset_of_confirmed_cases(spark, awkward_dir):
    confirmed = inputs.read_confirmed(spark, awkward_dir).collect()
    sample = quality.exploration_sample(spark, awkward_dir, fraction=0.25).collect()
    assert len(set(sample)) == len(sample) == round(len(confirmed) / 4)
    assert set(sample) <= set(confirmed)


def test_sampled_profile_approximates_full_profile(spark, study_dir):
    full_profile = {
        row.column_name: row
        for row in quality.missing_profile(spark, study_dir).collect()
    }
    estimates = quality.sampled_missing_profile(spark, study_dir).collect()
    assert {row.column_name for row in estimates} == set(full_profile)
    for row in estimates:
        exact = full_profile[row.column_name]
        sample_size = row.sample_rows
        assert sample_size == pytest.approx(
            exact.total_rows / 100, abs=5 * math.sqrt(sample_size)
        )
        for kind in ("null", "unknown", "missing"):
            rate = exact[f"{kind}_cells"] / exact.total_rows
            tolerance = (
                5 * math.sqrt(rate * (1 - rate) / sample_size) + 4 / sample_size
                if rate
                else 0
            )
            assert row[f"{kind}_share"] == pytest.approx(rate, abs=tolerance)
