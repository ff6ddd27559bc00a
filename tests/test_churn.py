"""Tests for the churn models and the point-in-time correctness of the churn tables."""

import json
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql_definition,
    read_pandas,
    to_sorted_rows,
    run_sql,
    to_pandas,
    write_tables,
)
from tillwise.concurrency import map_concurrently
from tillwise.ml.classifiers import BoostedTrees
from tillwise.ml.search import SearchSpace
from tillwise.operators.joins import hot_key_splits
from tillwise.plans.churn import features, jobs, snapshots
from tillwise.plans.churn.features import KEYS
from tillwise.plans.churn.training import FEATURES
from tillwise.plans.shop import catalog
from tillwise.sources.tables import read_table
from tillwise.sql_definitions import build_sql_query

SMALL_BOOSTING = BoostedTrees(trees=4, depth=2)
SMALL_SEARCH_SPACE = SearchSpace(BoostedTrees, {"trees": (1, 3), "depth": (1, 2)})


@pytest.fixture(scope="module")
def sets(generated_folder) -> dict[str, pd.DataFrame]:
    return dict(
        list(
            run_sql_definition(generated_folder, "churn_training_set").groupby("split")
        )
    )


@pytest.fixture(scope="module")
def training_set(spark, generated_folder):
    return spark.createDataFrame(
        run_sql(generated_folder, build_sql_query("churn_training_set"))
    )


def _reference_logistic_probabilities(
    train_df: pd.DataFrame, scoring_df: pd.DataFrame
) -> np.ndarray:
    return brute_force.logistic_probabilities(
        train_df[list(FEATURES)], train_df.churn, scoring_df[list(FEATURES)]
    )


def test_churn_labels_at_month_boundaries(spark, tmp_path):
    bookings = [
        (customer_id, datetime(2022, 1, 31, 23), "Success") for customer_id in (1, 2)
    ]
    bookings += [
        (1, datetime(2022, 2, 1), "Success"),
        (2, datetime(2022, 2, 28), "Failed"),
    ]
    rows = [
        dict(zip(("customer_id", "created_at", "payment_status"), booking))
        for booking in bookings
    ]
    labels = jobs.churn_labels(
        spark, write_tables(tmp_path, {"shop_transactions": rows})
    )
    assert_rows_equal(
        labels,
        [
            (date(2022, 1, 1), 1, 0),
            (date(2022, 1, 1), 2, 1),
            (date(2022, 2, 1), 1, None),
        ],
    )


def test_future_bookings_and_events_do_not_leak_into_features(spark, odd_folder):
    tables = [
        read_table(spark, odd_folder, name)
        for name in ("shop_transactions", "click_stream", "shop_customers")
    ]
    history = snapshots.ShopHistory(*tables, catalog.read_products(spark, odd_folder))
    point_in_time_df = snapshots.monthly_snapshots(
        history.between(date(2000, 1, 1), date(2022, 3, 1))
    )
    full_history_query = f"""
        SELECT * EXCLUDE (churn) FROM ({build_sql_query("churn_snapshots")}) WHERE snapshot_month < '2022-03-01'"""
    assert_rows_equal(
        point_in_time_df.drop("churn"),
        to_sorted_rows(run_sql(odd_folder, full_history_query)),
    )


def test_sessions_spanning_hours_with_duplicates_ties_reused_ids_and_nulls(
    spark, tmp_path, many_partitions
):
    before = datetime(2022, 1, 31, 22, 59, 59)
    after = datetime(2022, 1, 31, 23, 0, 1, 500_000)
    # Synthetic events, some of them intentionally malformed.
    events = [
        *[("e2", "long", "CLICK", before, "WEB")] * 3,
        *[("e1", "long", "SCROLL", before, "MOBILE")] * 2,
        ("e2", "long", "SEARCH", before, "WEB"),
        ("e0", "long", "click", after, "APP"),
        ("e2", "long", "CLICK", after, "WEB"),
        ("e3", "long", "CLICK", datetime(2022, 2, 1), "WEB"),
        ("e4", "long", "CLICK", None, "WEB"),
        *[(None, "bare", "CLICK", before, None)] * 2,
        ("e5", "bare", None, after, "WEB"),
        ("e6", None, "CLICK", before, "WEB"),
    ]
    fields = ("event_id", "session_id", "event_name", "event_time", "traffic_source")
    bookings = [
        {
            "booking_id": f"b{customer_id}",
            "customer_id": customer_id,
            "session_id": session_id,
            "created_at": after,
        }
        for customer_id, session_id in enumerate(["long", "bare", None])
    ]
    tables = {
        "click_stream": [dict(zip(fields, event)) for event in events],
        "shop_transactions": bookings,
    }
    actual = jobs.churn_session_features(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        actual.select(
            "customer_id",
            "tot_time_spent",
            "fav_traffic_source",
            "tot_click",
            "tot_scroll",
            "tot_search",
        ),
        [(0, 2.5, "MOBILE", 2, 1, 1), (1, 2.5, None, 1, 0, 0), (2, 0.0, None, 0, 0, 0)],
    )


def test_splitting_hot_session_and_product_keys_preserves_features(
    spark, odd_folder, many_partitions, monkeypatch
):
    monkeypatch.setattr(
        features, "hot_key_splits", partial(hot_key_splits, rows_per_split=20)
    )
    assert_matches_sql(
        jobs.churn_snapshots(spark, odd_folder), odd_folder, "churn_snapshots"
    )


def test_window_with_monthly_parts_matches_monthly_snapshots(spark, odd_folder):
    actual = jobs.churn_window_snapshot(
        spark, odd_folder, start=date(2021, 12, 1), parts=2, months_per_part=1
    )
    behaviour_columns = "* EXCLUDE (snapshot_month, customer_id, home_region, gender, device_type, age, account_length, churn)"
    self_join_query = f"""
        WITH monthly AS ({build_sql_query("churn_snapshots")})
        SELECT b.customer_id, b.home_region, b.gender, b.device_type, b.age, b.account_length,
            a.{behaviour_columns}, b.{behaviour_columns}, b.churn
        FROM monthly AS a JOIN monthly AS b ON a.customer_id = b.customer_id
        WHERE a.snapshot_month = '2021-12-01' AND b.snapshot_month = '2022-01-01'"""
    expected = to_sorted_rows(run_sql(odd_folder, self_join_query))
    assert expected and len(actual.columns) == 1 + 5 + 2 * 31 + 1
    assert_rows_equal(actual, expected)


def test_window_with_quarterly_parts_sums_monthly_orders(spark, odd_folder):
    monthly = run_sql_definition(odd_folder, "churn_snapshots")
    quarter = pd.to_datetime(monthly.snapshot_month).dt.to_period("Q").astype(str)
    orders = (
        monthly.pivot_table("tot_order", "customer_id", quarter, "sum")[
            ["2022Q1", "2022Q2"]
        ]
        .dropna()
        .astype(int)
    )
    actual = jobs.churn_window_snapshot(spark, odd_folder).select(
        "customer_id", "tot_order_p1", "tot_order_p2", "churn"
    )
    # The bookings in odd_folder stop before the end of July, so every churn label is null.
    assert_rows_equal(actual, [(*row, None) for row in orders.itertuples()])


def test_split_date_ranges_are_relative_to_scoring_month(spark, generated_folder):
    df = to_pandas(
        jobs.churn_training_set(spark, generated_folder, month=date(2022, 1, 15))
    )
    month_ranges = (
        df.groupby("split")
        .snapshot_month.agg(["min", "max"])
        .map(lambda month: f"{month:%Y-%m}")
    )
    assert month_ranges.T.to_dict("list") == {
        "backtest": ["2021-01", "2021-03"],
        "test": ["2021-04", "2021-07"],
        "train": ["2021-05", "2021-12"],
        "predict": ["2022-01", "2022-01"],
    }


def test_folds_are_stratified_by_label(spark, odd_folder):
    folds = to_pandas(jobs.churn_stratified_folds(spark, odd_folder))
    train_df = run_sql_definition(odd_folder, "churn_training_set").query(
        "split == 'train'"
    )
    fold_sizes = folds.groupby(["churn", "fold"]).size().unstack()
    assert len(folds.merge(train_df)) == len(folds) == len(train_df)
    assert (
        fold_sizes.shape == (2, 5)
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )


@pytest.mark.parametrize("folder_name", ["generated_folder", "odd_folder"])
def test_logistic_model_matches_reference_solution(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    actual = to_pandas(jobs.churn_logistic_model(spark, folder)).merge(
        run_sql_definition(folder, "churn_training_set")
    )
    assert (
        set(actual.split) == {"train", "test"}
        and (actual.predicted == (actual.probability > 0.5)).all()
    )
    assert actual.probability.values == pytest.approx(
        _reference_logistic_probabilities(actual.query("split == 'train'"), actual),
        abs=2e-3,
    )


def test_features_are_selected_by_information_value_and_encoded_from_train_split(
    spark, generated_folder, tmp_path
):
    actual = to_pandas(
        jobs.churn_feature_selection(spark, generated_folder, str(tmp_path), count=34)
    )
    iv_scores = run_sql_definition(generated_folder, "churn_information_value")
    selected = list(
        iv_scores.sort_values(
            ["information_value", "feature"], ascending=[False, True]
        ).feature[:34]
    )
    ranking = read_pandas(tmp_path, "churn_feature_choice").sort_values("value_rank")
    assert (
        set(actual.features) == {",".join(selected)}
        and list(ranking.feature[ranking.chosen]) == selected
    )

    joined = actual.merge(
        run_sql_definition(generated_folder, "split_snapshots"),
        on=[*KEYS, "split", "churn"],
    )
    is_train = joined.split == "train"
    x = joined[selected].copy()
    for column in x.select_dtypes(object):
        x[column] = pd.Categorical(
            x[column], sorted(x[column][is_train].dropna().unique())
        ).codes.clip(0)
    expected = brute_force.logistic_probabilities(
        x.fillna(0)[is_train], joined.churn[is_train], x.fillna(0)
    )
    assert (
        len(joined) == len(actual)
        and (joined.probability - expected).abs().groupby(joined.split).mean().max()
        < 0.01
    )


@pytest.mark.parametrize("names", [["recency", "churn"], ["shoe_size"], []])
def test_only_snapshot_features_are_accepted(spark, odd_folder, names):
    with pytest.raises(ValueError, match="snapshot feature"):
        jobs.churn_naive_bayes(spark, odd_folder, features=names)


def test_saved_model_reproduces_scores_and_reports_without_refitting(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "SCORING_MODEL", SMALL_BOOSTING)
    report_jobs = [
        jobs.churn_saved_model_scoring,
        jobs.churn_backtest,
        jobs.churn_model_report,
        jobs.churn_model_roc,
    ]
    report_jobs.append(jobs.churn_risk_by_segment)
    predictions = to_pandas(jobs.churn_predict(spark, odd_folder, str(tmp_path)))
    refit_results = map_concurrently(
        spark, lambda job: job(spark, odd_folder).toArrow(), report_jobs
    )

    monkeypatch.delattr(BoostedTrees, "fit")
    saved_model_results = map_concurrently(
        spark,
        lambda job: job(spark, odd_folder, model_folder=str(tmp_path)).toArrow(),
        report_jobs,
    )
    for actual, expected in zip(saved_model_results, refit_results):
        assert_rows_equal(actual, to_sorted_rows(expected))
    scores = saved_model_results[0].to_pandas()
    assert len(scores) == len(run_sql_definition(odd_folder, "churn_snapshots"))
    assert predictions.merge(scores).probability.values == pytest.approx(
        predictions.churn_proba_1.values, abs=1e-12
    )


def test_predictions_meet_auc_threshold_are_saved_and_match_risk_report(
    spark, generated_folder, sets, tmp_path
):
    predictions = dict(
        list(
            to_pandas(
                jobs.churn_predict(spark, generated_folder, str(tmp_path))
            ).groupby("split")
        )
    )
    test_df = predictions["test"]
    predict_df = predictions["predict"]
    baseline_auc = brute_force.auc(
        sets["test"].churn,
        _reference_logistic_probabilities(sets["train"], sets["test"]),
    )
    assert (
        brute_force.auc(test_df.actual_churn, test_df.churn_proba_1)
        > baseline_auc - 0.05
    )

    saved_df = pd.concat(
        map(pd.read_csv, (tmp_path / "churn_predictions").glob("*.csv"))
    )
    histograms = read_pandas(tmp_path, "churn_probability_histograms").pivot_table(
        "customers", "dimension", "bin_no", "sum"
    )
    assert sorted(saved_df.customer_id) == sorted(sets["predict"].customer_id)
    assert (
        histograms.values.tolist()
        == [np.histogram(predict_df.churn_proba_1, 20, (0, 1))[0].tolist()] * 3
    )

    rfm = run_sql_definition(generated_folder, "rfm_segments").merge(
        run_sql_definition(generated_folder, "rfm_scores")
    )
    expected = []
    for segment, group in predict_df.merge(rfm).groupby("segment"):
        risk_metrics = (
            group.predicted_churn.sum(),
            group.churn_proba_1.mean(),
            group.monetary @ group.churn_proba_1,
        )
        expected.append((segment, len(group), group.monetary.sum(), *risk_metrics))
    assert_rows_equal(jobs.churn_risk_by_segment(spark, generated_folder), expected)
