"""Deterministic, exact-size random samples and splits without a global sort.

Each row gets a 64-bit hash of its integer key and the seed. For a fixed seed the hash is a
bijection, so distinct keys never collide, and it is unaffected by row order, partitioning or task
retries. A sample of size k consists of the rows with the k smallest hashes, so once the k-th
smallest hash (the cutoff) is known, sampling is a simple filter.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from caseload.errors import DataError
from caseload.functions.sql_text import literal, alias_expressions, over, stack
from caseload.operators.lookup import Lookup
from caseload.runtime import get_parallelism
from caseload.schema import OUTCOME

DEFAULT_SEED = 31

_SLICES_PER_TASK = 16

_IS_SURVIVOR = f"({OUTCOME} = 0)"
_DEATH_COUNT_QUOTA = {"deaths": "group_rows - eligible_rows"}


def sampling_hash(key: str, seed: int, namespace: str) -> str:
    """Return SQL for a row's sampling hash. Namespaces are independent under the same seed."""
    return f"xxhash64({literal(namespace)}, {seed}L, bigint({key}))"


class _SamplingCutoffs(NamedTuple):
    last_lots: DataFrame
    shortfalls: DataFrame


class BalanceResult(NamedTuple):
    """Rows flagged with `in_balanced`, and class counts for groups with too few survivors."""

    marked: DataFrame
    short_groups: DataFrame


def _compute_cutoffs(
    df: DataFrame,
    hash_expr: str,
    quotas: Mapping[str, str],
    group_columns: Sequence[str] = (),
    eligible: str = "true",
) -> _SamplingCutoffs:
    """Find the cutoff hash (`last_lot`) among eligible rows for each group and `quota_name`.

    A quota is a SQL expression over `group_rows` and `eligible_rows`. A zero quota yields no row,
    and one that cannot be met is reported in `shortfalls`. The first pass counts hashes in
    equal-width buckets. The second ranks only the bucket containing the cutoff, a small fraction
    of one task's share of the data.
    """
    bucket_bits = (_SLICES_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    hashed_df = df.selectExpr(
        *group_columns,
        f"{eligible} AS is_eligible",
        f"{hash_expr} AS last_lot",
        f"shiftright({hash_expr}, {64 - bucket_bits}) AS lot_slice",
    )
    quota_rows = [(literal(name), f"bigint({quota})") for name, quota in quotas.items()]
    cutoff_buckets_df = (
        hashed_df.groupBy(*group_columns, "lot_slice")
        .agg(
            *alias_expressions(
                {"slice_rows": "count(*)", "slice_lots": "count_if(is_eligible)"}
            )
        )
        .selectExpr(
            "*",
            f"sum(slice_lots) {over(group_columns, 'lot_slice')} - slice_lots AS earlier_lots",
            f"sum(slice_lots) {over(group_columns)} AS eligible_rows",
            f"sum(slice_rows) {over(group_columns)} AS group_rows",
            f"lot_slice = min(lot_slice) {over(group_columns)} AS is_first",
        )
        .selectExpr("*", stack(quota_rows, ["quota_name", "quota"]))
        .selectExpr("*", "quota - earlier_lots AS last_place")
        .filter(
            "last_place BETWEEN 1 AND slice_lots OR (is_first AND quota > eligible_rows)"
        )
        .select(
            *group_columns,
            "lot_slice",
            "quota_name",
            "last_place",
            "quota",
            "eligible_rows",
        )
    )
    bucket_lookup = Lookup.measure(cutoff_buckets_df, [*group_columns, "lot_slice"])
    cutoffs_df = (
        bucket_lookup.attach(hashed_df.filter("is_eligible"), "inner")
        .selectExpr(
            "*",
            f"row_number() {over([*group_columns, 'quota_name'], 'last_lot')} AS place",
        )
        .filter("place = last_place")
        .select(*group_columns, "quota_name", "last_lot")
    )
    return _SamplingCutoffs(
        cutoffs_df, bucket_lookup.rows.filter("quota > eligible_rows")
    )


def _build_sample_predicates(
    df: DataFrame, hash_expr: str, quotas: Mapping[str, str], eligible: str = "true"
) -> dict[str, str]:
    """Return a SQL sampling predicate for each quota that is positive and can be met."""
    cutoffs = _compute_cutoffs(
        df, hash_expr, quotas, eligible=eligible
    ).last_lots.collect()
    return {name: f"{hash_expr} <= {cutoff}L" for name, cutoff in cutoffs}


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `fraction` of the rows without replacement, rounding the size half-even."""
    _validate_fraction(fraction)
    size_expr = f"bround(group_rows * {Decimal(str(fraction)):f}BD, 0)"
    predicates = _build_sample_predicates(
        df, sampling_hash(key, seed, "sample"), {"sample": size_expr}
    )
    return df.filter(predicates.get("sample", "false"))


def sample_count(
    df: DataFrame, key: str, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `count` rows without replacement; raise `DataError` if there are too few."""
    predicates = _build_sample_predicates(
        df, sampling_hash(key, seed, "sample"), {"sample": str(count)}
    )
    if count and not predicates:
        raise DataError(f"cannot draw {count} rows without replacement")
    return df.filter(predicates.get("sample", "false"))


def sample_approx_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a Bernoulli sample. The size is approximate, but no counting pass is needed."""
    _validate_fraction(fraction)
    uniform_expr = (
        f"shiftrightunsigned({sampling_hash(key, seed, 'sample')}, 11) / {2**53}D"
    )
    return df.filter(f"{uniform_expr} < {literal(float(fraction))}")


def with_split(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `split_name` for a random, unstratified 3:1:1 train/validation/test split.

    'test' gets a fifth of the rows and 'validation' a quarter of the rest, both rounded up.
    """
    test_size = "((group_rows + 4) DIV 5)"
    quotas = {
        "test": test_size,
        "held_out": f"{test_size} + (group_rows - {test_size} + 3) DIV 4",
    }
    predicates = _build_sample_predicates(df, sampling_hash(key, seed, "split"), quotas)
    return df.selectExpr(
        "*",
        f"CASE WHEN {predicates.get('test', 'false')} THEN 'test' "
        f"WHEN {predicates.get('held_out', 'false')} THEN 'validation' ELSE 'train' END AS split_name",
    )


def with_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a random 1-based `fold_no`. Fold sizes differ by at most one row."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")
    quotas = {
        str(n): f"(group_rows * {n} + {num_folds - 1}) DIV {num_folds}"
        for n in range(1, num_folds)
    }
    predicates = _build_sample_predicates(df, sampling_hash(key, seed, "folds"), quotas)
    when_clauses = " ".join(
        f"WHEN {predicates.get(fold_no, 'false')} THEN {fold_no}" for fold_no in quotas
    )
    return df.selectExpr("*", f"CASE {when_clauses} ELSE {num_folds} END AS fold_no")


def count_classes(df: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Count `deaths` and `survivors` per group from a 0/1 outcome."""
    count_exprs = {
        "deaths": f"count_if({OUTCOME} = 1)",
        "survivors": f"count_if({OUTCOME} = 0)",
    }
    return df.groupBy(*group_columns).agg(*alias_expressions(count_exprs))


def balance_groups(
    df: DataFrame, key: str, group_columns: Sequence[str], seed: int = DEFAULT_SEED
) -> BalanceResult:
    """Flag a class-balanced sample per group, as in `mark_balanced`.

    Also returns the groups that cannot be balanced, without an extra pass over the data.
    """
    hash_expr = sampling_hash(key, seed, "balance")
    cutoffs_df, shortfalls_df = _compute_cutoffs(
        df, hash_expr, _DEATH_COUNT_QUOTA, group_columns, _IS_SURVIVOR
    )
    is_sampled = (
        f"last_lot IS NOT NULL AND (NOT {_IS_SURVIVOR} OR {hash_expr} <= last_lot)"
    )
    joined_df = Lookup.measure(cutoffs_df, group_columns).attach(df)
    return BalanceResult(
        joined_df.selectExpr(*df.columns, f"{is_sampled} AS in_balanced"),
        shortfalls_df.selectExpr(
            *group_columns, "quota AS deaths", "eligible_rows AS survivors"
        ),
    )


def mark_balanced(
    df: DataFrame, key: str, group_columns: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `in_balanced`: true for all deaths in a group and an equal-sized sample of survivors.

    The outcome must be 0 or 1 and the group columns non-null. No rows are flagged in a group
    with fewer survivors than deaths.
    """
    if group_columns:
        return balance_groups(df, key, group_columns, seed).marked
    predicates = _build_sample_predicates(
        df, sampling_hash(key, seed, "balance"), _DEATH_COUNT_QUOTA, _IS_SURVIVOR
    )
    is_sampled = (
        f"NOT {_IS_SURVIVOR} OR {predicates['deaths']}" if predicates else "false"
    )
    return df.selectExpr("*", f"{is_sampled} AS in_balanced")
