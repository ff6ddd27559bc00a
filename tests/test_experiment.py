"""Tests for the significance result of the advertising A/B test."""

import math
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql_definition,
    export_csv,
    write_tables,
)
from tillwise.plans.experiment import jobs


def test_ab_test_on_csv_input_matches_yates_chi_squared(spark, odd_folder, tmp_path):
    input_folder = export_csv(spark, odd_folder, tmp_path / "input", ["ad_responses"])
    output_folder = f"{tmp_path}/output"
    rates = run_sql_definition(odd_folder, "experiment_conversion_rates").sort_values(
        "experiment"
    )
    (a, b), (c, d) = rates[["successes", "failures"]].values.tolist()
    n = a + b + c + d
    statistic = (
        n
        * max(0, abs(a * d - b * c) - n / 2) ** 2
        / ((a + b) * (c + d) * (a + c) * (b + d))
    )
    p_value = math.erfc(math.sqrt(statistic / 2))

    assert_rows_equal(
        jobs.ab_test(spark, input_folder, output_folder),
        [(a + b, a, c + d, c, statistic, 1, p_value, p_value <= 0.05)],
    )
    for name in ("experiment_checks", "experiment_conversion_rates"):
        assert_matches_sql(
            spark.read.parquet(f"{output_folder}/{name}"), odd_folder, name
        )


@pytest.mark.parametrize(
    "arms, expected",
    [
        (
            ["control"] * 10 + ["exposed"] * 10,
            (10, 10, 10, 0, 16.2, 1, math.erfc(math.sqrt(8.1)), True),
        ),
        (["control"] * 20, (20, 10, 0, 0, None, 1, None, False)),
    ],
)
def test_ab_test_with_significant_difference_or_missing_arm(
    spark, tmp_path, arms, expected
):
    impression = {"seen_date": date(2021, 3, 1), "seen_hour": 0}
    rows = [
        {
            "auction_id": str(i),
            "experiment": arm,
            "said_yes": int(i < 10),
            "said_no": int(i >= 10),
            **impression,
        }
        for i, arm in enumerate(arms)
    ]
    assert_rows_equal(
        jobs.ab_test(spark, write_tables(tmp_path, {"ad_responses": rows * 2})),
        [expected],
    )
