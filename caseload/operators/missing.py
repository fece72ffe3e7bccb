"""Profile missing values: their rates, patterns and correlations.

Each metric takes one scan, regardless of the number of columns.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import gaps
from caseload.functions.sql_text import (
    literal,
    format_literals,
    alias_expressions,
    over,
    stack,
)
from caseload.functions.statistics import indicator_correlation
from caseload.operators.lookup import salted_join
from caseload.runtime import create_local_df

_PATTERN_LETTERS = {"null": "N", "unknown": "U", "missing": "M"}
_PRESENT_LETTER = "."
_DIGITS_PER_NUMBER = 31


def nullify_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace every kind of missing value in `columns` with null."""
    return df.withColumns(
        {column: F.expr(gaps.missing_as_null(df, column)) for column in columns}
    )


def nullify_and_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nullify missing values and count the rest as `filled_cells`, sharing one check per value."""
    conditions = {column: gaps.is_present(df, column) for column in columns}
    column_exprs = {
        column: f"IF({condition}, {column}, NULL)"
        for column, condition in conditions.items()
    }
    column_exprs["filled_cells"] = " + ".join(
        f"int({condition})" for condition in conditions.values()
    )
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def with_complete_flag(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `is_complete`, true where none of `columns` has a missing value."""
    return df.selectExpr("*", f"NOT {gaps.has_gap(df, columns)} AS is_complete")


def count_missing_values(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count rows and missing values of each kind per group and column. Supports streaming input."""
    count_exprs = {
        f"{column}_{kind}": f"count_if({gaps.has_missing_kind(df, column, kind)})"
        for column in columns
        for kind in gaps.MISSING_KINDS
    }
    stack_rows = [
        (
            literal(column),
            "total_rows",
            *(f"{column}_{kind}" for kind in gaps.MISSING_KINDS),
        )
        for column in columns
    ]
    output_columns = [
        "column_name",
        "total_rows",
        *(f"{kind}_cells" for kind in gaps.MISSING_KINDS),
    ]
    wide_df = df.groupBy(*group_columns).agg(
        *alias_expressions({"total_rows": "count(*)", **count_exprs})
    )
    return wide_df.selectExpr(*group_columns, stack(stack_rows, output_columns))


def compute_missing_rates(
    df: DataFrame, columns: Sequence[str], decimals: int = 3
) -> DataFrame:
    """Return `count_missing_values` with each kind's share of all rows, rounded half-even."""
    share_exprs = (
        f"bround(try_divide({kind}_cells, total_rows), {decimals}) AS {kind}_share"
        for kind in gaps.MISSING_KINDS
    )
    return count_missing_values(df, columns).selectExpr("*", *share_exprs)


def compute_retention_curve(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with at least `min_filled` non-missing values, for every such threshold."""
    thresholds_df = df.sparkSession.range(0, len(columns) + 1, 1, 1).selectExpr(
        "int(id)", "0L"
    )
    cumulative_count = f"sum(exactly) {over((), 'min_filled DESC')}"
    return (
        df.selectExpr(
            f"{gaps.filled_cells(df, columns)} AS min_filled", "1L AS exactly"
        )
        .union(thresholds_df)
        .groupBy("min_filled")
        .agg(F.expr("sum(exactly) AS exactly"))
        .selectExpr(
            "min_filled",
            f"{cumulative_count} AS cases",
            f"try_divide({cumulative_count}, sum(exactly) OVER ()) AS share",
        )
    )


def summarise_completeness(
    df: DataFrame, columns: Sequence[str], group_exprs: dict[str, str]
) -> DataFrame:
    """Summarise complete rows and the mean number of missing values per group.

    `group_exprs` maps output column names to grouping expressions.
    """
    missing_count = f"{len(columns)} - {gaps.filled_cells(df, columns)}"
    agg_exprs = {
        "cases": "count(*)",
        "complete_cases": "count_if(gap_count = 0)",
        "complete_share": "count_if(gap_count = 0) / count(*)",
        "mean_gaps": "sum(gap_count) / count(*)",
    }
    return (
        df.select(alias_expressions({**group_exprs, "gap_count": missing_count}))
        .groupBy(*group_exprs)
        .agg(*alias_expressions(agg_exprs))
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by `gap_pattern`, which has N, U or M for each missing value and '.' otherwise.

    Patterns are packed into integers with one base-4 digit per column, and decoded to strings
    only after aggregation.
    """

    def build_digit_expr(column: str, place_value: int) -> str:
        when_clauses = " ".join(
            f"WHEN {gaps.has_missing_kind(df, column, kind)} THEN {code * place_value}L"
            for code, kind in enumerate(_PATTERN_LETTERS, start=1)
        )
        return f"CASE {when_clauses} ELSE 0L END"

    letters = _PRESENT_LETTER + "".join(_PATTERN_LETTERS.values())
    encode_exprs, decode_exprs = {}, []
    for start in range(0, len(columns), _DIGITS_PER_NUMBER):
        name, chunk = f"digits_{start}", columns[start : start + _DIGITS_PER_NUMBER]
        encode_exprs[name] = " | ".join(
            build_digit_expr(column, 4**n) for n, column in enumerate(reversed(chunk))
        )
        decode_exprs.append(
            f"translate(lpad(conv({name}, 10, 4), {len(chunk)}, '0'), '0123', '{letters}')"
        )
    return (
        df.groupBy(alias_expressions(encode_exprs))
        .agg(F.expr("count(*) AS cases"))
        .selectExpr(f"concat({', '.join(decode_exprs)}) AS gap_pattern", "cases")
    )


def rank_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each missingness pattern with its share and frequency rank; ties share a rank.

    There can be as many patterns as rows, so only their distinct frequencies are ranked: at most
    sqrt(2n) for n rows. Most patterns occur once, which skews the join key, so the join is salted.
    """
    patterns_df = count_missing_patterns(df, columns)
    frequencies_df = (
        patterns_df.groupBy("cases")
        .agg(F.expr("count(*) AS ties"))
        .selectExpr(
            "cases",
            "cases / sum(cases * ties) OVER () AS share",
            f"sum(ties) {over((), 'cases DESC')} - ties + 1 AS frequency_rank",
        )
    )
    return salted_join(patterns_df, frequencies_df, ["cases"], "inner").selectExpr(
        "gap_pattern",
        f"length(replace(gap_pattern, '{_PRESENT_LETTER}')) AS gap_count",
        "cases",
        "share",
        "frequency_rank",
    )


def compute_missing_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate missingness of any kind for each pair of columns."""
    any_kind = {"any": "".join(_PATTERN_LETTERS.values())}
    return _correlate_missing_indicators(df, columns, any_kind).selectExpr(
        "column_a",
        "column_b",
        "cells_a AS gaps_a",
        "cells_b AS gaps_b",
        "cells_both AS gaps_both",
        "correlation",
    )


def compute_missing_kind_correlations(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Correlate missingness for each pair of columns and each pair of missing value kinds."""
    return _correlate_missing_indicators(df, columns, _PATTERN_LETTERS)


def _correlate_missing_indicators(
    df: DataFrame, columns: Sequence[str], kinds: dict[str, str]
) -> DataFrame:
    """Correlate the (column, kind) indicators, where a kind is a set of pattern letters.

    Thousands of separate aggregates would be slow to compile and run. Instead, rows are aggregated
    by pattern, each task computes the count-weighted Gram matrix of its indicators, and Spark sums
    these small matrices.
    """
    indicators = [(column, kind) for column in sorted(columns) for kind in kinds]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(indicators)), 2)
        if indicators[a][0] != indicators[b][0]
    ]
    indices_a, indices_b = np.array(pairs, dtype=np.int32).reshape(-1, 2).T
    indicator_lookup = np.array(
        [[chr(code) in letters for letters in kinds.values()] for code in range(128)],
        dtype=float,
    )
    count_columns = ["all_rows", "cells_a", "cells_b", "cells_both"]

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((len(indicators), len(indicators)), np.int64)
        total_rows = 0
        for batch in batches:
            char_codes = np.frombuffer(
                "".join(batch["gap_pattern"].to_pylist()).encode(), np.uint8
            )
            indicator_matrix = indicator_lookup[char_codes].reshape(
                len(batch), len(indicators)
            )
            weights = batch["cases"].to_numpy()
            gram_matrix += ((indicator_matrix.T * weights) @ indicator_matrix).astype(
                np.int64
            )
            total_rows += int(weights.sum())
        marginals = gram_matrix.diagonal()
        joint_counts = gram_matrix[indices_a, indices_b]
        sums = [
            np.full(len(indices_a), total_rows),
            marginals[indices_a],
            marginals[indices_b],
            joint_counts,
        ]
        yield pa.record_batch(
            [indices_a, indices_b, *sums], names=["a", "b", *count_columns]
        )

    # A zero-count pattern ensures that a task runs and emits all pairs even on empty input.
    placeholder_df = create_local_df(
        df.sparkSession,
        [(_PRESENT_LETTER * len(columns), 0)],
        {"gap_pattern": "string", "cases": "bigint"},
    )
    column_names, kind_names = (
        f"array({format_literals(names)})" for names in zip(*indicators)
    )
    return (
        count_missing_patterns(df, sorted(columns))
        .union(placeholder_df)
        .mapInArrow(
            count_cooccurrences,
            "a int, b int, " + ", ".join(f"{name} bigint" for name in count_columns),
        )
        .groupBy("a", "b")
        .agg(*alias_expressions({name: f"sum({name})" for name in count_columns}))
        .selectExpr(
            f"{column_names}[a] AS column_a",
            f"{kind_names}[a] AS kind_a",
            f"{column_names}[b] AS column_b",
            f"{kind_names}[b] AS kind_b",
            *count_columns[1:],
            f"{indicator_correlation(*count_columns)} AS correlation",
        )
    )
