import math
from datetime import date
from itertools import product

import pytest

from caseload.functions import coding, gaps, statistics
from caseload.functions.sql_text import literal
from caseload.runtime import create_local_df


def evaluate_expression(spark, expression: str, inputs, dtype: str = "string") -> dict:
    df = create_local_df(spark, [(value,) for value in inputs], {"cell": dtype})
    return dict(df.selectExpr("cell", expression).collect())


def test_encoding_requires_exact_match(spark):
    expected_yes_no = {
        "Yes": 1,
        "No": 0,
        "yes": None,
        " Yes": None,
        "1": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, coding.encode_yes_no("cell"), expected_yes_no)
        == expected_yes_no
    )
    expected_sex = {"Male": 1, "Female": 0, "Other": None, "male": None, None: None}
    assert (
        evaluate_expression(spark, coding.encode_sex("cell"), expected_sex)
        == expected_sex
    )


def test_parses_only_valid_complete_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2020-04-31",
        "2020-01-00",
        "2020-7-4",
        "2020",
        " 2020-07-04",
        None,
    ]
    expected = {
        "2020-02-29": date(2020, 2, 29),
        "2020-07-04T10": None,
        **dict.fromkeys(invalid_dates),
    }
    assert (
        evaluate_expression(spark, coding.parse_iso_date("cell"), expected) == expected
    )


def test_weeks_start_on_monday_across_year_boundary(spark):
    expected = {
        "2021-01-03": date(2020, 12, 28),
        "2021-01-04": date(2021, 1, 4),
        "never": None,
    }
    assert evaluate_expression(spark, coding.week_start("cell"), expected) == expected


def test_detects_decimal_numbers(spark):
    expected = {
        **dict.fromkeys(["1", " 20200704 ", "-2.5e3", "+.5", "5."], True),
        **dict.fromkeys(
            ["2020-07-04", "1,5", "NaN", "", ".", "1e", "1.2.3", "٣", "1\n"], False
        ),
    }
    assert (
        evaluate_expression(spark, coding.is_decimal_number("cell"), expected)
        == expected
    )


def test_missing_value_markers_require_exact_match(spark):
    expected = {
        None: None,
        "Unknown": None,
        "Missing": None,
        "unknown": "unknown",
        "": "",
    }
    df = create_local_df(spark, [], {"cell": "string"})
    assert (
        evaluate_expression(spark, gaps.missing_as_null(df, "cell"), expected)
        == expected
    )


def test_row_completeness_checks_are_consistent(spark):
    strings = [None, "Unknown", "Missing", "a"]
    schema = {"x": "string", "y": "string", "n": "int"}
    df = create_local_df(spark, product(strings, strings, [None, 0]), schema)
    check_exprs = (
        check(df, [*schema])
        for check in (gaps.is_complete, gaps.has_gap, gaps.filled_cells)
    )
    for x, y, n, *actual in df.selectExpr("*", *check_exprs).collect():
        non_missing_count = (x == "a") + (y == "a") + (n == 0)
        assert actual == [
            non_missing_count == 3,
            non_missing_count < 3,
            non_missing_count,
        ]


def test_converts_fahrenheit_to_celsius(spark):
    expected = {32.0: 0.0, 212.0: 100.0, -40.0: -40.0}
    assert (
        evaluate_expression(
            spark, coding.fahrenheit_to_celsius("cell"), expected, "double"
        )
        == expected
    )


def test_sql_literals_round_trip(spark):
    inputs = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "\\u0041",
        "a\nb",
        "%_",
        1e-300,
        -0.1,
        7,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs


def test_correlation_skips_incomplete_pairs_and_is_null_for_constant_column(spark):
    df = create_local_df(
        spark,
        [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (3.0, 0.0, 0.1), (None, 50.0, 9.0)],
        dict.fromkeys("xyz", "double"),
    )
    result_df = df.selectExpr(
        statistics.correlation("x", "y"), statistics.correlation("x", "z")
    )
    assert tuple(result_df.first()) == (pytest.approx(-1), None)


def test_indicator_correlation_does_not_overflow_on_large_counts(spark):
    counts = [f"{count * 10**12}L" for count in (10, 4, 5, 3)]
    actual = (
        spark.range(1).selectExpr(statistics.indicator_correlation(*counts)).first()[0]
    )
    assert actual == pytest.approx((30 - 20) / math.sqrt(4 * 6 * 5 * 5))
