"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal
from tillwise.functions import dates, labels, numbers
from tillwise.sources.workspace import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        df = create_small_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_to_decimal_rounds_half_away_from_zero_and_maps_non_finite_to_null(evaluate):
    actual = evaluate(
        numbers.to_decimal("x"), "x double", [1.005, -2.675, math.nan, -math.inf, None]
    )
    assert actual == [Decimal("1.01"), Decimal("-2.68"), None, None, None]


@pytest.mark.parametrize(
    "half_even, mode", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_percent_is_exact(evaluate, half_even, mode):
    pairs = [
        (part, whole) for part in range(-9, 10) for whole in (800, -800, 3, 20_000)
    ]
    pairs.append((10**15 - 1, 8 * 10**17))
    expected = [
        float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), mode))
        for part, whole in pairs
    ]
    expression = numbers.rounded_percent("part", "whole", 2, half_even)
    assert evaluate(
        expression, "part bigint, whole bigint", [*pairs, (1, 0), (None, 1)]
    ) == [*expected, None, None]


def test_row_argmax_returns_first_column_on_tie(evaluate):
    expression = numbers.row_argmax({"first": "a", "second": "b", "third": "c"})
    rows = [(1, 5, 5), (0, 0, 0), (1, 2, 3)]
    assert evaluate(expression, "a int, b int, c int", rows) == [
        "second",
        "first",
        "third",
    ]


def test_sample_stddev_is_null_for_single_value_and_exactly_zero_for_constant_values(
    spark,
):
    df = spark.range(0, 22, numPartitions=7).select(
        (col("id") == 0).alias("alone"), lit(0.1).alias("x")
    )
    assert dict(df.groupBy("alone").agg(numbers.sample_stddev("x")).collect()) == {
        True: None,
        False: 0.0,
    }


def test_elapsed_time_is_floored_and_ignores_dst(spark):
    start = datetime(2022, 3, 13, 2, 30)
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-48, -2, 0, 2, 24)
        for micros in (-1, 0, 1)
    ]
    df = create_small_dataframe(
        spark,
        [(start, start + delta) for delta in deltas],
        "a timestamp_ntz, b timestamp_ntz",
    )
    actual = df.select(
        dates.elapsed_days("a", "b"),
        dates.elapsed_seconds("a", "b"),
        dates.elapsed_seconds_decimal("a", "b"),
    )
    expected = [
        (
            delta.days,
            delta // timedelta(seconds=1),
            Decimal(f"{delta.total_seconds():.6f}"),
        )
        for delta in deltas
    ]
    assert_rows_equal(actual, expected)


def test_parse_day_first_returns_null_for_invalid_dates(evaluate):
    invalid_dates = [
        "29-02-2013",
        "2013-11-05",
        "1-2-2013",
        "01-02-2013 ",
        "01-02-2013\n",
        "01-13-2013",
        "01-01-0000",
        "",
    ]
    actual = evaluate(
        dates.parse_day_first("text"), "text string", ["29-02-2012", *invalid_dates]
    )
    assert actual == [date(2012, 2, 29), *[None] * len(invalid_dates)]


def test_month_index_counts_calendar_months_from_one(evaluate):
    pairs = [
        (date(2020, 1, 31), date(2020, 1, 1)),
        (date(2020, 12, 31), date(2021, 1, 1)),
    ]
    assert evaluate(dates.month_index("a", "b"), "a date, b date", pairs) == [1, 2]


def test_recode_preserves_unmapped_values_and_group_label_uses_default(evaluate):
    groups = {"vowel": ("a", "e")}
    values = ["a", "A", None]
    assert evaluate(labels.recode("x", groups), "x string", values) == [
        "vowel",
        "A",
        None,
    ]
    assert evaluate(labels.group_label("x", groups, "other"), "x string", values) == [
        "vowel",
        "other",
        "other",
    ]


def test_ascii_lower_preserves_non_ascii_characters(evaluate):
    assert evaluate(labels.ascii_lower("x"), "x string", ["ROC\u212a É"]) == [
        "roc\u212a É"
    ]
