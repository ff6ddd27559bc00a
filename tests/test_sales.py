"""Tests for sales job options and report publishing."""

from datetime import datetime

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, write_tables
from tillwise.plans.sales import jobs


@pytest.fixture
def store(spark, tmp_path) -> str:
    """Write tables for two same-name customers who each order in December, the next January and after a gap year."""
    order_dates = [datetime(2007, 12, 31), datetime(2008, 1, 1), datetime(2010, 8, 2)]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": key % 2,
            "o_orderdate": order_dates[key // 2],
            "o_totalprice": 1.0,
        }
        for key in range(6)
    ]
    tables = {
        "customer": [{"c_custkey": key, "c_name": "Sam"} for key in (0, 1)],
        "orders": orders,
        "lineitem": [
            {"l_orderkey": key, "l_partkey": 1, "l_quantity": key + 1.0}
            for key in range(6)
        ],
        "part": [{"p_partkey": 1, "p_type": "Rock"}],
    }
    return write_tables(tmp_path, tables)


def test_december_and_january_are_consecutive_only_with_cross_year(spark, store):
    assert_rows_equal(jobs.consecutive_month_buyers(spark, store), [(0,)])
    assert_rows_equal(
        jobs.consecutive_month_buyers(spark, store, cross_year=True), [(2,)]
    )


def test_tied_customers_with_same_name_are_not_merged(spark, store):
    assert_rows_equal(
        jobs.most_frequent_buyers(spark, store), [(0, "Sam", 3), (1, "Sam", 3)]
    )


def test_growth_uses_previous_available_year_and_flags_gaps(spark, store):
    expected = [
        (2007, 3.0, None, None, False),
        (2008, 7.0, 3.0, 133.33, True),
        (2010, 11.0, 7.0, 57.14, False),
    ]
    assert_rows_equal(jobs.category_growth(spark, store, category="ROCK"), expected)


def test_shifted_window_is_one_month_shorter_unless_it_ends_on_first_of_month(
    spark, store
):
    expected = [("truncated", "2008-01", 2.0, 2.0), ("truncated", "2010-08", 2.0, 4.0)]
    expected.append(("shifted", "2010-08", 2.0, 2.0))
    assert_rows_equal(jobs.trailing_months_revenue(spark, store, months=31), expected)


def test_publishes_all_reports_and_overwrites_on_rerun(
    spark, generated_folder, odd_folder, tmp_path
):
    jobs.publish_sales_reports(spark, generated_folder, str(tmp_path))
    row_counts = dict(
        jobs.publish_sales_reports(spark, odd_folder, str(tmp_path)).collect()
    )
    assert len(row_counts) == 14
    for name, count in row_counts.items():
        assert (
            assert_matches_sql(
                spark.read.parquet(f"{tmp_path}/{name}"), odd_folder, name
            )
            == count
        )
