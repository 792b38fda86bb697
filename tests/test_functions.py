"""Tests for shared column expressions against Python's arithmetic, date and CSV handling."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, transform

from hemline.functions.choices import typed_literal, first_match, is_not_in
from hemline.functions.dates import leading_date, pricing_week, utc_day, utc_midnight
from hemline.functions.iteration import iterate_until_converged
from hemline.functions.numeric import (
    at_most,
    divide,
    divide_or_null,
    round_cents,
    round_half_even,
    round_whole,
)
from hemline.functions.text import split_csv_line, unquote
from tests.support import at, frame, collect_rows

INF = math.inf
X, Y = "x", "y"

hypothesis_settings = settings(max_examples=15, deadline=None, database=None)


def evaluate_column_function(spark, function, data_type, *column_values):
    """Apply ``function`` to one or two columns, given as lists of values, and return the results."""
    column_names = [X, Y][: len(column_values)]
    rows = [dict(zip(column_names, values)) for values in zip(*column_values)]
    input_df = frame(
        spark, ", ".join(f"{name} {data_type}" for name in column_names), rows
    )
    result_df = input_df.select(function(*map(col, column_names)).alias("result"))
    return [row["result"] for row in collect_rows(result_df)]


def test_divide_by_zero_returns_signed_infinity(spark):
    dividends = [6.0, 1.0, 1.0, -1.0, 0.0, INF, None, 1.0, 1.0]
    divisors = [3.0, 0.0, -0.0, 0.0, 0.0, INF, 0.0, None, INF]
    expected = [2.0, INF, -INF, -INF, None, None, None, None, 0.0]
    assert (
        evaluate_column_function(spark, divide, "double", dividends, divisors)
        == expected
    )


def test_divide_or_null_returns_null_for_undefined_quotients(spark):
    assert evaluate_column_function(
        spark, divide_or_null, "double", [1.0, INF], [0.0, INF]
    ) == [None, None]


@hypothesis_settings
@given(
    st.lists(
        st.floats(-1e17, 1e17) | st.integers(-99, 99).map(lambda n: n / 2), min_size=40
    )
)
@example([0.49999999999999994, -0.5, 2.5, 4503599627370495.5, 4503599627370497.0])
def test_rounding_equals_exact_decimal_rounding(spark, values):
    expected = [
        float(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert evaluate_column_function(spark, round_whole, "double", values) == expected
    expected_cents = [
        float(Decimal(value * 100).to_integral_value(ROUND_HALF_UP)) / 100
        for value in values
    ]
    assert (
        evaluate_column_function(spark, lambda _: round_cents(X), "double", values)
        == expected_cents
    )


def test_rounding_scales_first_and_preserves_infinities(spark):
    values = [0.285, 0.125, -0.125, INF, -INF, None]
    cents = evaluate_column_function(spark, lambda _: round_cents(X), "double", values)
    assert cents == [0.28, 0.13, -0.13, INF, -INF, None]
    thousandths = evaluate_column_function(
        spark, lambda x: round_half_even(x, 3), "double", [0.5015, 0.0625]
    )
    assert thousandths == [0.501, 0.062]


def test_at_most_ignores_null_limit(spark):
    values = [5.0, 5.0, None, 5.0]
    limits = [3.0, 7.0, 3.0, None]
    assert evaluate_column_function(spark, at_most, "double", values, limits) == [
        3.0,
        5.0,
        None,
        5.0,
    ]


def test_leading_date_parses_only_valid_date_prefixes(spark):
    valid = ["2024-02-29", "2024-02-29T23:59:59.000Z", "2024-02-291"]
    invalid = [
        "2025-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-2",
        "29/02/2024",
        "0000-01-01",
        "",
    ]
    expected = [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)
    assert (
        evaluate_column_function(spark, leading_date, "string", valid + invalid)
        == expected
    )


def test_day_and_week_boundaries_are_at_utc_midnight(spark):
    timestamps = [
        at("2026-02-02 23:59:59.999999"),
        at("2026-02-03"),
        at("1969-12-31 23:59:59.5"),
    ]
    days = [date(2026, 2, 2), date(2026, 2, 3), date(1969, 12, 31)]
    weeks = [date(2026, 1, 27), date(2026, 2, 3), date(1969, 12, 30)]
    assert evaluate_column_function(spark, utc_day, "timestamp", timestamps) == days
    assert (
        evaluate_column_function(spark, pricing_week, "timestamp", timestamps) == weeks
    )
    is_earlier = evaluate_column_function(
        spark, lambda x: x < utc_midnight(date(2026, 2, 3)), "timestamp", timestamps
    )
    assert is_earlier == [True, False, True]


@hypothesis_settings
@given(st.lists(st.lists(st.text('ab ,"é\\'), min_size=2, max_size=6), min_size=20))
@example([['a "long" note, ' * 20_000, ""]])
def test_csv_fields_round_trip(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    lines = [to_csv_line(fields) for fields in records]
    parsed = evaluate_column_function(
        spark, lambda x: transform(split_csv_line(x), unquote), "string", lines
    )
    assert parsed == [[field or None for field in fields] for fields in records]


@pytest.mark.parametrize(
    ("listed", "expected"), [(["a"], [False, True, True]), ([], [True] * 3)]
)
def test_is_not_in_returns_true_for_null(spark, listed, expected):
    assert (
        evaluate_column_function(
            spark, lambda _: is_not_in(X, listed), "string", ["a", "b", None]
        )
        == expected
    )


def test_first_match_uses_first_true_condition(spark):
    def classify_size(x):
        return first_match([(x > 9, "large"), (x > 1, "medium")], default="other")

    assert evaluate_column_function(spark, classify_size, "int", [10, 2, 0, None]) == [
        "large",
        "medium",
        "other",
        "other",
    ]


def test_map_literal_returns_null_for_missing_keys(spark):
    key = 'it\'s "é"'
    map_literal = typed_literal({key: 0.1}, "map<string, double>")
    assert evaluate_column_function(
        spark, lambda x: map_literal[x], "string", [key, "b", None]
    ) == [0.1, None, None]


def test_iterate_until_converged_counts_changes_and_stops_at_max_runs(spark):
    def count_down(x):
        return iterate_until_converged(
            x, lambda value: greatest(value - 1, lit(0.0)), max_runs=3
        )

    results = evaluate_column_function(spark, count_down, "double", [0.0, 2.0, 3.0])
    actual = [tuple(result.values()) for result in results]
    assert actual == [(0.0, 0, True), (0.0, 2, True), (0.0, 3, False)]
