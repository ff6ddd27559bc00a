"""Test features, models, metrics and hyperparameter search against brute-force references and synthetic signals."""

import math
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests import brute_force
from tests.support import assert_rows_equal, to_sorted_rows, session_settings, to_pandas
from tillwise.ml import (
    clustering,
    features,
    metrics,
    neural,
    search,
    silhouette,
    splits,
)
from tillwise.ml.classifiers import BoostedTrees, GaussianBayes, Logistic
from tillwise.ml.examples import TASKS_SETTING, as_examples, shuffle_and_checkpoint
from tillwise.ml.regressors import LeastSquares, RandomForest, RegressionTree
from tillwise.ml.store import load_model, save_model
from tillwise.sources.output import Output
from tillwise.sources.workspace import create_small_dataframe

FEATURE_COLUMNS = ("x", "y")


def _create_examples_df(spark, x: np.ndarray, y: np.ndarray):
    df = create_small_dataframe(
        spark,
        zip(range(len(y)), x.tolist(), map(float, y)),
        "id int, x array<double>, y double",
    )
    return as_examples(
        df, {str(index): col("x")[index] for index in range(x.shape[1])}, "y"
    )


def _collect_predictions(model, examples_df, column: str) -> np.ndarray:
    return (
        to_pandas(model(examples_df).select("id", column))
        .sort_values("id")[column]
        .to_numpy()
    )


def test_encoders_treat_unseen_and_null_values_alike(spark):
    train_df = create_small_dataframe(
        spark, [("b",), ("B",), (None,), ("b",)], "name string"
    )
    levels = features.category_levels(train_df, ["name"])["name"]
    encoded = {
        "code": features.ordinal_encode("name", levels),
        **features.one_hot_encode("name", levels),
    }
    test_df = create_small_dataframe(
        spark, [("B",), ("b",), ("c",), (None,)], "name string"
    )
    expected = [
        ("B", [0.0, 1.0, 0.0]),
        ("b", [1.0, 0.0, 1.0]),
        ("c", [-1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0, 0.0]),
    ]
    assert_rows_equal(test_df.select("name", features.as_array(encoded)), expected)


def test_category_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many"):
        features.category_levels(spark.range(features.MAX_LEVELS + 1), ["id"])


def test_feature_scores_of_perfect_tied_and_constant_features(spark):
    x = col("id")
    candidates = {
        "constant": lit(0.1),
        "parity_b": x % 2,
        "parity_a": (x + 1) % 2 * 0.3,
        "perfect": x * -0.7,
    }
    scores = features.score_features(
        spark.range(0, 4, numPartitions=3), candidates, "id", keep_share=0.75
    )
    assert [(score.feature, score.selected) for score in scores] == [
        ("perfect", True),
        ("parity_a", True),
        ("parity_b", True),
        ("constant", False),
    ]
    assert [score.f_score for score in scores] == [
        math.inf,
        pytest.approx(0.5),
        pytest.approx(0.5),
        None,
    ]


def test_stratified_folds_are_balanced_and_independent_of_partitioning(
    spark, many_partitions
):
    df = spark.range(1_003).withColumn("label", (col("id") % 17 == 0).cast("int"))
    folds_df = splits.with_stratified_fold(df, "label", ["id"], folds=5, seed=1)
    fold_sizes = to_pandas(folds_df).groupby(["label", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [0, 1, 2, 3, 4]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )
    assert_rows_equal(
        splits.with_stratified_fold(
            df.repartition(3), "label", ["id"], folds=5, seed=1
        ),
        to_sorted_rows(folds_df),
    )


def test_split_fractions_must_sum_to_one():
    with pytest.raises(ValueError, match="sum to 1"):
        splits.random_split(["id"], {"train": 0.5, "test": 0.2}, seed=0)


def test_roc_known_answers(spark, many_partitions):
    rows = [("plain", 0, 0.1), ("plain", 0, 0.4), ("plain", 1, 0.35), ("plain", 1, 0.8)]
    rows += [("tied", 0, 0.5), ("tied", 1, 0.5), ("one class", 1, 0.5)]
    scored_df = create_small_dataframe(
        spark, rows, "grp string, label int, score double"
    )
    roc_df = metrics.roc_curve(scored_df, "label", "score", by=["grp"])
    plain_points = [(0.8, 0.5, 0.0), (0.4, 0.5, 0.5), (0.35, 1.0, 0.5), (0.1, 1.0, 1.0)]
    edge_case_rows = [("tied", 0.5, 1.0, 1.0, 0.5), ("one class", 0.5, 1.0, None, None)]
    assert_rows_equal(
        roc_df, [("plain", *point, 0.75) for point in plain_points] + edge_case_rows
    )


def test_regression_metrics_known_answers(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1.0, 2.0), (1, 5.0, 2.0), (2, 3.0, 1.0)],
        "grp int, label double, guess double",
    )
    actual_df = df.groupBy("grp").agg(
        *metrics.regression_metrics("label", "guess").values()
    )
    assert_rows_equal(
        actual_df, [(1, 2.0, 5.0, math.sqrt(5), -0.25), (2, 2.0, 4.0, 2.0, None)]
    )


@pytest.fixture(scope="module")
def two_classes():
    """Return imbalanced binary data with very different feature scales; the third feature is noise, the last constant."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4)) * [0.1, 1_000, 1, 0]
    return x, (x[:, 0] * 20 + x[:, 1] / 1_000 - 2 + rng.logistic(size=600) > 0).astype(
        int
    )


@pytest.mark.parametrize(
    "learner, penalty",
    [
        (Logistic(), 1.0),
        (Logistic("none"), 0.0),
        (Logistic("l2", 0.01, balanced=True), 100.0),
    ],
)
def test_logistic_regression_matches_reference_solution(
    spark, two_classes, learner, penalty
):
    x, y = two_classes
    examples_df = _create_examples_df(spark, x, y).coalesce(2)
    sample_weights = len(y) / 2 / np.bincount(y)[y] if learner.balanced else 1.0
    expected = brute_force.logistic_probabilities(x, y, x, penalty, sample_weights)
    assert _collect_predictions(
        learner.fit(examples_df), examples_df, "probability"
    ) == pytest.approx(expected, abs=1e-3)


def test_logistic_constructor_rejects_unknown_penalty():
    with pytest.raises(ValueError, match="penalty must be one of"):
        Logistic("ridge")


def test_strong_l1_penalty_removes_small_scale_features(spark, two_classes):
    x, y = two_classes
    examples_df = _create_examples_df(spark, x, y).coalesce(2)
    log_odds = _collect_predictions(
        Logistic("l1", 0.001).fit(examples_df), examples_df, "log_odds"
    )
    assert np.corrcoef(log_odds, x[:, 1])[0, 1] == pytest.approx(1, abs=1e-12)


def test_elastic_net_satisfies_optimality_conditions(spark, two_classes):
    x = two_classes[0][:, :3] * [10, 0.001, 0.1]
    y = two_classes[1]
    model = Logistic("elasticnet", 0.05).fit(
        _create_examples_df(spark, x, y).coalesce(2)
    )
    weights = np.array(model.coefficients)
    errors = 1 / (1 + np.exp(-model.intercept - x @ weights)) - y
    gradient = 0.05 * errors @ x + weights / 2
    # Half of the penalty is L1: it cancels the gradient for nonzero weights and bounds it for zero weights.
    assert list(weights != 0) == [True, True, False] and abs(gradient[2]) <= 0.5
    assert [*gradient[:2], errors.mean()] == pytest.approx(
        [*-np.sign(weights[:2]) / 2, 0], abs=0.01
    )


@pytest.mark.parametrize(
    "learner, rows",
    [
        (Logistic(), 600),
        (GaussianBayes(), 600),
        (BoostedTrees(3), 600),
        (Logistic(), 1),
    ],
)
def test_classifier_save_and_load_preserves_predictions(
    spark, two_classes, tmp_path, learner, rows
):
    examples_df = _create_examples_df(
        spark, *(array[:rows] for array in two_classes)
    ).coalesce(1)
    model = learner.fit(examples_df)
    output = Output(spark, str(tmp_path))
    for version in (1, 2):
        save_model(output, "model", {"version": version}, model)
    metadata, loaded_model = load_model(output, "model")
    assert metadata == {"version": 2}
    assert list(_collect_predictions(loaded_model, examples_df, "probability")) == list(
        _collect_predictions(model, examples_df, "probability")
    )


def test_load_model_rejects_incomplete_save(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    save_model(output, "model", {})
    # Simulate an interrupted overwrite by running only the first step of a save.
    output.write("model", spark.range(1))
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_model(output, "model")


def test_boosting_learns_signal_regardless_of_partitioning(spark, two_classes):
    x, y = two_classes
    train_df = _create_examples_df(spark, x[:400], y[:400])
    test_df = _create_examples_df(spark, x[400:], y[400:])
    learner = BoostedTrees(8)
    models = [
        learner.fit(shuffle_and_checkpoint(df, ["id"]))
        for df in (train_df, train_df.repartition(7))
    ]
    probabilities, repartitioned_probabilities = (
        _collect_predictions(model, test_df, "probability") for model in models
    )
    assert brute_force.auc(y[400:], probabilities) > 0.8
    assert list(probabilities) == list(repartitioned_probabilities)
    strong, weak, noise, constant = models[0].trees.featureImportances.toArray()
    assert strong > weak > noise > constant == 0


def test_classifiers_handle_single_class(spark):
    examples_df = _create_examples_df(spark, np.eye(2), np.ones(2))
    for learner in (Logistic(), BoostedTrees()):
        assert_rows_equal(
            learner.fit(examples_df)(examples_df).select("probability", "predicted"),
            [(1.0, 1)] * 2,
        )
    assert_rows_equal(
        GaussianBayes().fit(examples_df)(examples_df).select("log_odds", "predicted"),
        [(None, None)] * 2,
    )


def test_naive_bayes_log_odds_are_finite_for_outliers_and_null_for_constant_features(
    spark,
):
    labels = np.array([0, 0, 0, 1, 1, 1])
    model = GaussianBayes().fit(
        _create_examples_df(spark, labels[:, None] * 1.0, labels)
    )
    low, high = _collect_predictions(
        model,
        _create_examples_df(spark, np.array([[-1e6], [1e6]]), labels[:2]),
        "log_odds",
    )
    assert -math.inf < low < 0 < high < math.inf
    constant_df = _create_examples_df(spark, np.full((6, 2), 0.1), labels)
    assert np.isnan(
        _collect_predictions(GaussianBayes().fit(constant_df), constant_df, "log_odds")
    ).all()


def test_least_squares_handles_collinear_and_constant_features(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 200))
    x = np.column_stack([a, b * 100, a, np.ones(200)])
    y = 3 * a - b + noise + 50
    examples_df = _create_examples_df(spark, x, y)
    expected = x @ np.linalg.lstsq(x, y)[0]
    assert _collect_predictions(
        LeastSquares().fit(examples_df), examples_df, "prediction"
    ) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "learner",
    [
        RegressionTree(8, 3),
        RandomForest(8, trees=8),
        neural.NeuralNetwork(hidden=(32, 32), passes=6),
    ],
)
def test_nonlinear_regressors_learn_feature_interaction(spark, learner):
    x = np.random.default_rng(0).uniform(-1, 1, size=(3_500, 3)) * [1, 500, 0]
    y = 1_000 + np.abs(x[:, 0]) * np.abs(x[:, 1])
    model = learner.fit(
        shuffle_and_checkpoint(_create_examples_df(spark, x[:3_000], y[:3_000]), ["id"])
    )
    errors = (
        _collect_predictions(
            model, _create_examples_df(spark, x[3_000:], y[3_000:]), "prediction"
        )
        - y[3_000:]
    )
    assert np.sqrt(np.mean(errors**2)) < 0.4 * y.std()


def test_network_trains_on_full_partitions_regardless_of_arrow_batch_size(spark):
    x = np.random.default_rng(0).uniform(-1, 1, size=(48_000, 2))
    y = np.abs(x[:, 0]) * x[:, 1]
    learner = neural.NeuralNetwork(hidden=(16, 16), passes=3)
    models = []
    with session_settings(spark, {TASKS_SETTING: "2"}):
        train_df = shuffle_and_checkpoint(_create_examples_df(spark, x, y), ["id"])
        sample_df = _create_examples_df(spark, x[:200], y[:200])
    for arrow_batch_size in ("257", "10000"):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch_size}
        ):
            models.append(learner.fit(train_df))
    small_batch_preds, large_batch_preds = (
        _collect_predictions(model, sample_df, "prediction") for model in models
    )
    assert train_df.rdd.getNumPartitions() == 2 and models[0].steps == pytest.approx(
        3 * 24_000 / 32, rel=0.01
    )
    assert (
        list(small_batch_preds) == list(large_batch_preds)
        and np.std(small_batch_preds - y[:200]) < 0.2 * y.std()
    )


def test_network_gradient_matches_finite_differences():
    network = neural._Network((3, 4, 4, 1), rate=0.01, batch_size=8)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.starting_weights(0)))
    batch = rng.normal(size=(8, 4))
    steps = np.eye(len(weights)) * 1e-6
    perturbed_losses = [
        [network.gradient(weights + sign * step, batch)[1] for sign in (1, -1)]
        for step in steps
    ]
    expected = [
        (loss_plus - loss_minus) / 2e-6 / len(batch)
        for loss_plus, loss_minus in perturbed_losses
    ]
    assert network.gradient(weights, batch)[0] == pytest.approx(expected, abs=1e-5)


@dataclass(frozen=True)
class _MeanOffsetRegressor:
    offset: float

    def fit(self, examples_df):
        mean = examples_df.agg(avg("label")).first()[0]
        return lambda df: df.withColumn("prediction", lit(mean + self.offset))


def test_cross_validation_scores_out_of_fold_predictions(spark):
    examples_df = create_small_dataframe(
        spark, [(0, 1.0), (1, 2.0), (2, 6.0)], "fold int, label double"
    )
    candidates = search.SearchSpace(
        _MeanOffsetRegressor, {"offset": (10.0, 0.0)}
    ).grid()
    trials = search.cross_validate(candidates, examples_df, 4, search.rmse)
    best = search.best_trial(trials, higher_is_better=False)
    assert (best.settings, best.fold_scores, best.mean) == (
        '{"offset": 0.0}',
        [3.0, 1.5, 4.5, None],
        3.0,
    )
    assert best.deviation == pytest.approx(math.sqrt(1.5))
    assert best.fit_scores == pytest.approx([2.0, 2.5, 0.5, math.sqrt(14 / 3)])


def test_random_search_samples_are_unique_reproducible_and_capped_at_grid_size():
    space = search.SearchSpace(_MeanOffsetRegressor, {"offset": range(6)})
    assert space.draw(3, seed=1) == space.draw(5, seed=1)[:3]
    assert sorted(candidate.offset for candidate in space.draw(99, seed=1)) == list(
        range(6)
    )


def test_stratified_sampling_alternates_low_and_high_values():
    space = search.SearchSpace(
        _MeanOffsetRegressor, {"offset": range(7)}, stratified="offset"
    )
    assert all(
        [candidate.offset >= 3 for candidate in space.draw(2, seed)] == [False, True]
        for seed in range(50)
    )
    assert len(space.draw(99, seed=0)) == 7


def test_kmeans_warns_when_max_iterations_reached(spark, monkeypatch, caplog):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    clustering.kmeans(
        spark.range(9).selectExpr("double(id) AS x", "1D AS y"),
        FEATURE_COLUMNS,
        {1: 1},
        seed=0,
    )
    assert "has not converged" in caplog.text


def test_kmeans_separates_points_in_same_grid_cell_and_skips_infeasible_k(spark):
    points_df = create_small_dataframe(
        spark,
        [(0.0, 0.0)] * 50 + [(1e-6, 0.0), (5.0, 5.0), (9.0, 1.0)],
        "x double, y double",
    )
    models_by_k = clustering.kmeans(
        points_df, FEATURE_COLUMNS, {1: 1, 4: 1, 5: 1}, seed=0
    )
    assert list(models_by_k) == [1, 4] and models_by_k[4].sum_of_squares == 0
    assignments_df = (
        clustering.assign(points_df, FEATURE_COLUMNS, {4: models_by_k[4].centres})
        .select("x", "cluster")
        .distinct()
    )
    assert_rows_equal(assignments_df, [(0.0, 0), (1e-6, 1), (5.0, 2), (9.0, 3)])


def test_silhouette_error_bounds_hold_with_extreme_outliers(spark, many_partitions):
    rng = np.random.default_rng(0)
    first_cluster, second_cluster = (
        rng.normal(centre, 1, (200, 2)) for centre in (0, 3)
    )
    points = np.vstack([first_cluster, [-90, 90], second_cluster, [90, -90], [40, 40]])
    cluster_labels = np.repeat([0, 1, 2], [201, 201, 1])
    rows = [
        (3, int(cluster), *point) for cluster, point in zip(cluster_labels, points)
    ] + [(1, 0, 0.0, 0.0)] * 2
    assignments_df = create_small_dataframe(
        spark, rows, "k int, cluster int, x double, y double"
    )
    estimates = {
        (row.k, row.cluster): row
        for row in silhouette.cluster_silhouettes(
            assignments_df, FEATURE_COLUMNS
        ).collect()
    }

    exact_scores = brute_force.silhouette_scores(points, cluster_labels)
    assert estimates[1, 0].silhouette is None
    for cluster in range(3):
        estimate = estimates[3, cluster]
        assert (
            abs(estimate.silhouette - exact_scores[cluster_labels == cluster].mean())
            <= estimate.error
            <= 0.01
        )
