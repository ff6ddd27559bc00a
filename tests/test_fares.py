"""Tests for fare sampling, approximate quantiles, dataset splits and price models."""

import json
import math
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_rows_equal,
    export_csv,
    read_pandas,
    to_sorted_rows,
    to_pandas,
)
from tillwise.ml.neural import NeuralNetwork
from tillwise.ml.regressors import RandomForest, RegressionTree
from tillwise.ml.search import SearchSpace
from tillwise.plans.fares import jobs, pricing, reports
from tillwise.plans.fares.jobs import FARES
from tillwise.plans.fares.pricing import PriceData, PriceModel
from tillwise.sources.tables import read_table


def _rmse(predictions: pd.DataFrame, split: str) -> float:
    split_df = predictions[predictions.split == split]
    return math.sqrt(((split_df.predicted_price - split_df.price) ** 2).mean())


@pytest.fixture(scope="module")
def linear_rmse(spark, generated_folder) -> float:
    return _rmse(
        to_pandas(jobs.fare_linear_model(spark, generated_folder)), "validation"
    )


def test_samples_are_full_size_distinct_and_independent_of_row_order(spark, odd_folder):
    fares = read_pandas(odd_folder, FARES)
    sample = jobs.fare_price_sample(spark, odd_folder)
    groups = to_pandas(sample).groupby(["dimension", "value"])
    assert len(groups) == fares[list(reports.SLOTS_AND_CITIES)].nunique().sum()
    for (dimension, value), group in groups:
        prices = fares[fares[dimension] == value].set_index("fare_id").price
        assert (
            sorted(group.sample_no) == list(range(1, min(100, len(prices)) + 1))
            and group.fare_id.is_unique
        )
        assert list(prices[group.fare_id]) == list(group.price)
        group_stats = set(zip(group.group_fares, group.min_price, group.max_price))
        assert group_stats == {(len(prices), prices.min(), prices.max())}
        assert abs(group.price.mean() - prices.mean()) <= prices.std(ddof=0) / 2
    shuffled = read_table(spark, odd_folder, FARES).repartition(5)
    assert_rows_equal(
        reports.price_sample(shuffled, 100, pricing.SEED), to_sorted_rows(sample)
    )


def test_approx_quartiles_are_observed_prices_within_one_rank(spark, odd_folder):
    route_keys = ["source_city", "destination_city", "seat_class"]
    actual = to_pandas(jobs.approx_route_price_quartiles(spark, odd_folder)).set_index(
        route_keys
    )
    for key, prices in read_pandas(odd_folder, FARES).groupby(route_keys).price:
        row, n = actual.loc[key], len(prices)
        assert (row.fares, row.min_price, row.max_price) == (
            n,
            prices.min(),
            prices.max(),
        )
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (
                np.abs(np.flatnonzero(np.sort(prices) == row[name]) + 1 - p * n).min()
                <= 1
            )


def test_split_proportions_hold_for_each_seat_class_and_city(spark, generated_folder):
    fares = read_pandas(generated_folder, FARES).merge(
        to_pandas(jobs.fare_split(spark, generated_folder))
    )
    for _, group in [
        (None, fares),
        *fares.groupby("seat_class"),
        *fares.groupby("source_city"),
    ]:
        proportions = group.split.value_counts(normalize=True).to_dict()
        assert proportions == pytest.approx(
            pricing.SHARES, abs=2.5 / math.sqrt(len(group))
        )
    custom_split = to_pandas(
        jobs.fare_split(
            spark, generated_folder, seed=1, train=0.6, validation=0.4, test=0.0
        )
    )
    assert set(custom_split.split) == {"train", "validation"} and len(
        custom_split.merge(fares)
    ) < 0.6 * len(fares)


def test_linear_model_matches_least_squares_on_features_selected_from_train_split(
    spark, odd_folder, tmp_path
):
    actual = to_pandas(jobs.fare_linear_model(spark, odd_folder, str(tmp_path))).merge(
        read_pandas(odd_folder, FARES)
    )
    is_train = actual.split == "train"
    x = actual[["duration", "days_left"]].copy()
    for column in pricing.ORDINAL_COLUMNS:
        x[column] = pd.Categorical(
            actual[column], sorted(set(actual[column][is_train]))
        ).codes
    for column in pricing.ONE_HOT_COLUMNS:
        for level in sorted(set(actual[column][is_train]))[:-1]:
            x[f"{column}_{level}"] = (actual[column] == level) * 1.0
    non_constant = x[is_train].loc[:, x[is_train].nunique() > 1]
    selected = (
        non_constant.corrwith(actual.price[is_train])
        .abs()
        .nlargest(int(0.75 * x.shape[1]))
        .index
    )
    design_matrix = x[selected].assign(intercept=1.0)
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], actual.price[is_train])[0]
    )
    assert actual.predicted_price.values == pytest.approx(
        expected.values, abs=1e-6 * actual.price.mean()
    )

    rmse_by_split = (
        read_pandas(tmp_path, "linear_metrics").set_index("split").rmse.to_dict()
    )
    assert rmse_by_split == pytest.approx(
        {split: _rmse(actual, split) for split in ("train", "validation")}
    )


def test_price_model_requires_training_data(spark, empty_folder):
    with pytest.raises(ValueError, match="no train fares"):
        jobs.fare_linear_model(spark, empty_folder)


def test_held_out_prices_do_not_leak_into_predictions(spark, odd_folder):
    fares = pricing.with_split(read_table(spark, odd_folder, FARES))
    perturbed = fares.withColumn(
        "price", when(col("split") == "train", col("price")).otherwise(col("fare_id"))
    )

    def fit_predict(df):
        data = PriceData.prepare(df)
        search_space = SearchSpace(RegressionTree, {"max_depth": (2, 4)})
        return PriceModel.tune(search_space, data).predictions(data).drop("price")

    assert_rows_equal(
        fit_predict(perturbed.repartition(3)), to_sorted_rows(fit_predict(fares))
    )


def test_tree_search_refits_best_candidate_and_beats_linear_baseline(
    spark, generated_folder, linear_rmse, tmp_path
):
    actual = to_pandas(jobs.fare_tree_search(spark, generated_folder, str(tmp_path)))
    trial_scores = read_pandas(tmp_path, "tree_trials").set_index("settings").mean_score
    (best_params,) = (
        actual[["max_depth", "min_leaf"]].drop_duplicates().to_dict("records")
    )
    assert len(trial_scores) == 8 and trial_scores[
        json.dumps(best_params)
    ] == pytest.approx(trial_scores.min())
    assert _rmse(actual, "validation") <= 0.8 * linear_rmse


def test_forest_search_evaluates_twelve_candidates_and_reports_fold_scores(
    spark, generated_folder, tmp_path
):
    actual = to_pandas(
        jobs.fare_forest_search(spark, generated_folder, str(tmp_path), forest_depth=3)
    )
    trials = read_pandas(tmp_path, "forest_trials")
    trial_scores = pd.DataFrame(map(json.loads, trials.settings)).assign(
        rmse=trials.mean_score
    )
    trial_scores = trial_scores.set_index(
        ["max_depth", "trees", "min_leaf", "split_features"]
    ).rmse[3]
    (best_params,) = set(zip(actual.trees, actual.min_leaf, actual.split_features))
    assert sorted(trial_scores.index) == list(product((100, 125), (1, 5, 9), (1, 10)))
    assert trial_scores[best_params] == pytest.approx(trial_scores.min())
    assert actual.predicted_price.between(
        *actual.query("split == 'train'").price.agg(["min", "max"])
    ).all()

    scores = to_pandas(jobs.fare_search_scores(spark, generated_folder, forest_depth=3))
    assert len(scores) == 40 and set(scores.fit_rows + scores.held_out_rows) == {
        (actual.split == "train").sum()
    }
    assert (
        list(scores.query("chosen and model == 'forest'").candidate)
        == ["/".join(map(str, best_params))] * 2
    )
    mean_scores = scores.groupby("candidate")[["fit_rmse", "held_out_rmse"]].mean()
    assert mean_scores.held_out_rmse["125/5/10"] == pytest.approx(
        trial_scores[125, 5, 10]
    )
    assert (
        mean_scores.fit_rmse["15/1"]
        < mean_scores.fit_rmse["15/13"]
        < mean_scores.held_out_rmse["15/1"]
    )


def test_tree_and_forest_overfitting_increases_with_depth(spark, generated_folder):
    actual = to_pandas(
        jobs.fare_untuned_trees(spark, generated_folder, forest_trees=10)
    )
    rmse = actual.pivot(index=["model", "depth"], columns="split", values="rmse")
    for model in ("tree", "forest"):
        rmse_gaps = (rmse.validation - rmse.train)[model]
        assert (
            list(rmse_gaps.index) == [4, 8, 14]
            and rmse_gaps[4] < rmse_gaps[8] < rmse_gaps[14]
        )
    assert rmse.train["tree", 14] < rmse.train["forest", 14]
    assert rmse.validation["tree", 14] > rmse.validation["forest", 14]


def test_neural_network_reduces_training_loss_and_beats_linear_baseline(
    spark, generated_folder, linear_rmse, tmp_path
):
    actual = to_pandas(jobs.fare_neural_model(spark, generated_folder, str(tmp_path)))
    losses = read_pandas(tmp_path, "neural_losses").set_index("pass_no").sort_index()
    assert (
        list(losses.index) == list(range(1, 17))
        and losses.train_mse[16] < losses.train_mse[1]
    )
    assert list(losses.loc[16]) == pytest.approx(
        [_rmse(actual, split) ** 2 for split in ("train", "validation")]
    )
    assert (
        np.isfinite(actual.predicted_price).all()
        and _rmse(actual, "validation") <= 0.8 * linear_rmse
    )
    assert_rows_equal(
        jobs.fare_learning_curve(spark, generated_folder), losses.itertuples()
    )


def test_only_best_validation_model_is_evaluated_on_test_split(
    spark, generated_folder, linear_rmse, tmp_path, monkeypatch
):
    small_search_spaces = {
        **pricing.search_spaces(),
        "tree": SearchSpace(RegressionTree, {"max_depth": (1,)}),
        "forest": SearchSpace(
            partial(RandomForest, 8, trees=10), {"split_features": (1, 10)}
        ),
        "neural": SearchSpace(NeuralNetwork, {"passes": (1,)}),
    }
    monkeypatch.setattr(
        pricing, "search_spaces", lambda forest_depth: small_search_spaces
    )
    input_folder = export_csv(spark, generated_folder, tmp_path / "input", [FARES])
    output_folder = tmp_path / "output"

    metrics = to_pandas(
        jobs.fare_price_model(spark, input_folder, str(output_folder))
    ).set_index("model")
    assert (
        list(metrics.index[metrics.chosen])
        == list(metrics.dropna().index)
        == [metrics.validation_rmse.idxmin()]
    )
    assert metrics.validation_rmse["linear"] == pytest.approx(linear_rmse)
    assert metrics.validation_rmse["forest"] <= 0.8 * linear_rmse
    assert (
        read_pandas(output_folder, "set_sizes").fares.sum()
        == read_pandas(output_folder, "source_counts").row_count[0]
    )
    assert read_pandas(output_folder, "feature_scores").selected.sum() == 15
