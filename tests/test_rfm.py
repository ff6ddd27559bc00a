"""Tests for the RFM segment mapping, approximate scores and item-level frequency."""

from itertools import product

import numpy as np

from tests.support import assert_rows_equal, run_sql_definition, to_pandas
from tillwise.operators.quantiles import approx_edges
from tillwise.plans.rfm import jobs, scoring


def test_every_code_has_exactly_one_segment():
    codes = " ".join(scoring.SEGMENT_CODES.values()).split()
    assert sorted(codes) == ["".join(digits) for digits in product("12345", repeat=3)]


def test_approx_scores_are_within_rank_error_bounds(spark, odd_folder):
    actual = (
        to_pandas(jobs.compute_approx_rfm_scores(spark, odd_folder))
        .set_index("customer_id")
        .sort_index()
    )
    exact = (
        run_sql_definition(odd_folder, "rfm_scores")
        .set_index("customer_id")
        .sort_index()
    )
    ranks = np.arange(1, 5) * (len(exact) - 1) // 5
    for measure, quintile in zip(
        scoring.MEASURES, (6 - actual.r_score, actual.f_score, actual.m_score)
    ):
        assert actual[measure].equals(exact[measure])
        low, high = (
            1 + np.searchsorted(np.sort(exact[measure])[ranks + offset], exact[measure])
            for offset in (1, -1)
        )
        assert quintile.between(low, high).all()


def test_approx_edges_are_within_tolerance_on_large_input(spark):
    edges = approx_edges(spark.range(0, 500_000, numPartitions=5), ["id"], bins=5)["id"]
    assert np.abs(np.array(edges) - [100_000, 200_000, 300_000, 400_000]).max() <= 100


def test_frequency_can_count_item_rows(spark, odd_folder):
    items = run_sql_definition(odd_folder, "booking_items_explode").query(
        "payment_status == 'Success'"
    )
    expected = [
        (int(customer_id), count)
        for customer_id, count in items.groupby("customer_id").size().items()
    ]
    assert_rows_equal(
        jobs.rfm_scores(spark, odd_folder, count_items=True).select(
            "customer_id", "frequency"
        ),
        expected,
    )
