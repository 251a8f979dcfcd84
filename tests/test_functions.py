"""Tests for the shared column expressions, using NumPy and the standard library as references."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from recoup.functions import labels, numeric, parsing, statistics, times
from recoup.functions.draws import uniform
from tests.support import create_df_from_records

X = "x"


def evaluate_expression(spark, data_type, values, expression):
    df = create_df_from_records(spark, {X: data_type}, [{X: value} for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounding_matches_numpy_exactly(spark, places):
    values = [
        0.125,
        1.015,
        2.675,
        0.545,
        -0.5,
        1.5,
        math.inf,
        *(np.arange(5_000) * 0.85 * 0.95 / 7).round(5),
    ]
    assert evaluate_expression(
        spark, "double", values, numeric.round_half_even(X, places)
    ) == list(np.round(values, places))


def test_clamp_preserves_nulls(spark):
    assert evaluate_expression(
        spark, "double", [-1.0, 0.3, math.inf, None], numeric.clamp(X)
    ) == [0.0, 0.3, 1.0, None]


def test_non_finite_values_become_null(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "double", values, numeric.finite_or_null(X)) == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf]
    assert (
        list(spark.range(1).selectExpr(*map(numeric.double_sql, values)).first())
        == values
    )


def test_doubles_are_parsed_strictly(spark):
    cases = {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0, "+3": 3.0}
    cases |= dict.fromkeys(
        ["1,5", "0x1p3", "1d", "Infinity", "nan", "1e999", "1\n", "١", " ", None]
    )
    assert evaluate_expression(
        spark, "string", cases, parsing.parse_double(col(X))
    ) == list(cases.values())


def test_parse_bigint_accepts_integral_decimals(spark):
    cases = {
        "7": 7,
        " +7.00 ": 7,
        "7e2": 700,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    cases |= {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys([str(2**63), "1.5", "1e-30", "1e30", "seven"])
    assert evaluate_expression(
        spark, "string", cases, parsing.parse_bigint(col(X))
    ) == list(cases.values())


def test_narrowing_cast_returns_null_on_overflow(spark):
    values = [-(2**31) - 1, -(2**31), 2**31 - 1, 2**31]
    assert evaluate_expression(
        spark, "bigint", values, parsing.narrowed(col(X), "int")
    ) == [None, *values[1:3], None]


def test_chi_square_p_value_matches_erfc(spark):
    values = [0.0, 1e-12, 8.999, 9.0, 700.0, *np.linspace(0.01, 60, 300)]
    expected = [math.erfc(math.sqrt(value / 2)) for value in values]
    assert evaluate_expression(
        spark, "double", values, statistics.chi_square_p_value(X)
    ) == pytest.approx(expected, rel=1e-10, abs=0)


def test_normal_cdf_matches_known_values(spark):
    actual = evaluate_expression(
        spark, "double", [-1.96, 0.0, 1.0], statistics.normal_cdf(X)
    )
    assert actual == pytest.approx([0.0249979, 0.5, 0.8413447], abs=1e-7)


def test_time_functions_ignore_daylight_saving(spark):
    dst_gap_timestamps = [datetime(2025, 3, 9, 2, 30)]
    start = times.timestamp_ntz_literal(datetime(2025, 3, 8, 2, 31))
    cases = [
        (times.truncate_to_hour(X), datetime(2025, 3, 9, 2)),
        (times.truncate_to_week(X), date(2025, 3, 3)),
        (times.truncate_to_month(X), date(2025, 3, 1)),
        (col(X) + times.interval(timedelta(hours=72)), datetime(2025, 3, 12, 2, 30)),
        (times.full_periods_between(start, X, timedelta(hours=1)), 23),
    ]
    for expression, expected in cases:
        assert evaluate_expression(
            spark, "timestamp_ntz", dst_gap_timestamps, expression
        ) == [expected]


def test_normalize_channel_handles_case_whitespace_and_unknown_values(spark):
    actual = evaluate_expression(
        spark,
        "string",
        [" sms ", "Call", "LETTER", "", None],
        labels.normalize_channel(X),
    )
    assert actual == ["SMS", "CALL", "OTHER", "OTHER", "OTHER"]


def test_contact_window_end_is_exclusive(spark):
    timestamps = [
        datetime(2025, 1, 1, *hour_minute)
        for hour_minute in [(8, 59), (9, 0), (10, 59), (11, 0)]
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, labels.contact_window(X)
    ) == [None, *["Morning (9-11 AM)"] * 2, None]


def test_random_draws_are_uniform_and_uncorrelated(spark):
    draws = [
        uniform("arm", 42, "id"),
        uniform("arm", 43, "id"),
        uniform("response", 42, "id"),
    ]
    columns = np.array(
        [
            column.to_numpy()
            for column in spark.range(50_000).select("id", *draws).toArrow().columns
        ]
    )
    assert np.abs(np.corrcoef(columns) - np.eye(4)).max() < 0.02
    assert np.histogram(columns[1], bins=10, range=(0, 1))[0] == pytest.approx(
        [5_000] * 10, rel=0.06
    )
