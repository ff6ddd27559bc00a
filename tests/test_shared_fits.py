"""Tests that models trained in shared passes over the data match separate fits and use fewer Spark jobs."""

from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, udf, when

from tests import brute_force
from tests.support import assert_rows_equal, to_pandas
from tillwise.ml import (
    bagging,
    boosting,
    classifiers,
    metrics,
    neural,
    score_runs,
    search,
    trees,
)
from tillwise.ml.classifiers import BoostedTrees, GaussianBayes, TreeOdds
from tillwise.ml.examples import as_examples, shuffle_and_checkpoint, sorted_by_features
from tillwise.ml.regressors import ForestMean, RandomForest, RegressionTree
from tillwise.ml.store import load_model, save_model
from tillwise.plans.fares import pricing
from tillwise.sources.output import Output
from tillwise.sources.workspace import create_small_dataframe


@pytest.fixture(scope="module")
def examples(spark):
    """Build three partitions of continuous, discrete and constant features, with a numeric label and two folds."""
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.normal(size=(1_500, 2)), rng.integers(0, [2, 3, 5, 1], (1_500, 4))]
    )
    y = (
        x[:, 0] * x[:, 2]
        + np.abs(x[:, 1])
        - x[:, 3]
        + x[:, 4] / 4
        + rng.normal(size=len(x))
    )
    df = create_small_dataframe(
        spark,
        zip(range(len(y)), x.tolist(), y.tolist()),
        "id int, x array<double>, y double",
    )
    df = as_examples(df, {str(i): col("x")[i] for i in range(x.shape[1])}, "y")
    return shuffle_and_checkpoint(df.withColumn("fold", col("id") % 2), ["id"], tasks=3)


def _collect_predictions(predictor, examples, column: str = "prediction") -> np.ndarray:
    return (
        to_pandas(predictor(examples).select("id", column))
        .sort_values("id")[column]
        .to_numpy()
    )


@contextmanager
def _record_calls(owner, name: str):
    """Spy on a function, recording each call's positional arguments before delegating to the original."""
    calls, original = [], getattr(owner, name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            owner,
            name,
            lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
        )
        yield calls


@pytest.mark.parametrize("collected_bins", [0, 10**9])
def test_tree_aggregated_across_partitions_matches_mllib(
    examples, monkeypatch, collected_bins
):
    monkeypatch.setattr(trees, "_COLLECTED_BINS", collected_bins)
    bins = trees.Bins.learn(examples)
    grower = trees.TreeGrower(
        bins.sizes, tree_no=0, max_depth=4, min_leaf=30, split_features=6
    )
    fitted = trees.grow(
        bins.blocks(examples),
        3,
        {0: grower},
        lambda block, keys: [(0, block[0], None, block[1])],
    )
    expected = (
        DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=30)
        .fit(examples)
        .transform
    )
    actual = ForestMean(trees.Ensemble(bins, [fitted[0]], [1.0]))
    assert _collect_predictions(actual, examples) == pytest.approx(
        _collect_predictions(expected, examples), abs=1e-10
    )


@pytest.mark.parametrize("subtract", [False, True])
@pytest.mark.parametrize("split_features", [1, 3, 6])
def test_each_node_selects_best_split_among_candidate_features(
    split_features, subtract
):
    rng = np.random.default_rng(0)
    sizes = np.array([9, 2, 32, 3, 2, 7])
    codes = rng.integers(0, sizes, (900, 6)).T.astype(np.uint8)
    counts = rng.integers(1, 4, 900)
    labels = codes.sum(axis=0) + rng.normal(size=900)
    grower, tree = trees.TreeGrower(
        sizes, 1, 4, 25, split_features, subtract
    ), trees.Tree.root(6)

    def compute_sse(*masks: np.ndarray) -> float:
        samples = [labels[mask].repeat(counts[mask]) for mask in masks]
        return sum(
            len(values) * values.var() if len(values) >= 25 else np.inf
            for values in samples
        )

    while tree.open_nodes:
        blocks = (slice(0), slice(400), slice(400, None))
        histograms = [
            grower.histogram(
                tree, codes[:, rows], counts[rows], (counts * labels)[rows]
            )
            for rows in blocks
        ]
        next_tree = grower.deepened(tree, histograms)
        for node, candidate_features in enumerate(
            grower._tried(tree), start=tree.numNodes - tree.open_nodes
        ):
            in_node = tree.leaves_of(codes) == node
            splits = [
                codes[feature] > cutoff
                for feature in candidate_features
                for cutoff in range(sizes[feature])
            ]
            min_sse = min(
                compute_sse(in_node),
                *[compute_sse(in_node & split, in_node & ~split) for split in splits],
            )
            assert (counts * (next_tree.predict(codes) - labels) ** 2)[
                in_node
            ].sum() == pytest.approx(min_sse)
        tree = next_tree
    assert tree.depth == 4


def test_bootstrap_samples_rows_in_same_bin_independently():
    bins = trees.Bins([np.array([0.5])])
    seeds = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    block = np.zeros((1, 400), np.uint8), np.ones(400), seeds, np.zeros(400, np.int32)
    samples = bagging._bootstrap_samples(
        bins, {None: bins}, block, [(None, tree_no) for tree_no in range(1_000)]
    )
    sizes = [counts.item() for _, _, counts, _ in samples]
    assert np.mean(sizes) == pytest.approx(400, rel=0.01) and np.var(
        sizes
    ) == pytest.approx(400, rel=0.2)


def test_forest_search_trains_each_distinct_tree_once_in_shared_passes(examples):
    candidates = [
        RandomForest(3, n_trees, split_features=n_features)
        for n_trees in (4, 6)
        for n_features in (1, 4)
    ]
    with _record_calls(bagging, "grow") as grow_calls:
        trials = search.cross_validate(candidates, examples, 2, search.rmse)
    assert [len(growers) for _, _, growers, _ in grow_calls] == [6 * 2 * 2]

    corrupted_df = examples.withColumn(
        "label", when(col("fold") == 0, col("label")).otherwise(1e9)
    )
    ((standalone_model,),) = RandomForest.fit_together(
        [candidates[2]], corrupted_df, [1]
    )
    errors = dict(search.rmse(standalone_model(examples), ["fold"]).collect())
    assert [errors[0], errors[1]] == pytest.approx(
        [trials[2].fit_scores[1], trials[2].fold_scores[1]]
    )


@pytest.fixture(scope="module")
def price_data(examples) -> pricing.PriceData:
    fares = pricing.with_split(
        examples.withColumns({"fare_id": col("id"), "price": col("y")})
    )
    return pricing.PriceData(fares, fares.where(col("split") == "train"), [])


def test_price_model_comparison_trains_forests_once_for_search_and_once_for_refit(
    price_data,
):
    spaces = pricing.search_spaces(forest_depth=1)
    with _record_calls(bagging, "grow") as grow_calls:
        (forest,) = pricing.compare_models(
            price_data, {"forest": spaces["forest"]}
        ).collect()
    n_search_trees, n_refit_trees = (len(growers) for _, _, growers, _ in grow_calls)
    assert n_search_trees == 125 * 6 * 2 and n_refit_trees in (100, 125)
    assert forest.chosen and forest.test_r2 > 0


def test_forest_scoring_sorts_examples_without_changing_rmse(price_data):
    space = search.SearchSpace(RandomForest, {"max_depth": (2,), "trees": (3,)})
    with _record_calls(search, "sorted_by_features") as sort_calls:
        scores = to_pandas(
            pricing.search_scores(price_data, {"forest": space})
        ).sort_values("fold")
    (unsorted,) = search.cross_validate(space.grid(), price_data.train, 2, search.rmse)
    assert len(sort_calls) == 1
    assert [*scores.fit_rmse, *scores.held_out_rmse] == pytest.approx(
        unsorted.fit_scores + unsorted.fold_scores
    )


def test_tree_search_matches_separate_fits_without_running_them(examples, monkeypatch):
    monkeypatch.setattr(trees, "_COLLECTED_BINS", 100_000)
    # Integer sums are exact, so even the frequent split ties in small nodes must be broken identically.
    df = examples.withColumn("label", F.round(col("y") * 1_000))
    candidates = search.SearchSpace(
        RegressionTree, {"max_depth": (14, 15), "min_leaf": (1, 5)}
    ).grid()
    with _record_calls(DecisionTreeRegressor, "fit") as fit_calls:
        trials = search.cross_validate(candidates, df, 2, search.rmse)
    assert not fit_calls
    for trial in trials:
        errors = dict(
            search.rmse(trial.learner.fit(df.where("fold = 0"))(df), ["fold"]).collect()
        )
        assert [trial.fit_scores[1], trial.fold_scores[1]] == pytest.approx(
            [errors[0], errors[1]], rel=1e-12
        )


@pytest.mark.parametrize(
    "feature, label", [(1.0, None), (1.0, np.inf), (np.nan, 1.0), (-np.inf, 1.0)]
)
def test_shared_tree_fit_rejects_non_finite_values(spark, feature, label):
    df = create_small_dataframe(
        spark, [(0.0, 0.0), (feature, label)], "x double, y double"
    )
    with pytest.raises(Exception, match="finite labels and features"):
        RegressionTree.fit_together(
            [RegressionTree(1)], as_examples(df, {"x": col("x")}, "y"), [None]
        )


@pytest.mark.parametrize("collected_bins", [0, 10**9])
def test_splitting_nodes_in_batches_matches_splitting_whole_level(
    examples, monkeypatch, collected_bins
):
    learner = RandomForest(5, trees=2, min_leaf=20, split_features=4)
    expected_forest = learner.fit(examples).forest
    monkeypatch.setattr(trees, "_COLLECTED_BINS", collected_bins)
    monkeypatch.setattr(trees, "_SLICE_NODES", 3)
    for actual, expected in zip(
        learner.fit(examples).forest.trees, expected_forest.trees, strict=True
    ):
        assert actual.questions == expected.questions and actual.value == pytest.approx(
            expected.value
        )


def test_trees_with_different_min_leaf_share_histograms_until_splits_diverge(
    spark, examples, monkeypatch
):
    histogram_count = spark.sparkContext.accumulator(0)
    original_sampler = bagging._bootstrap_samples

    def count_and_sample(shared_bins, bins_by_fold, block, keys):
        histogram_count.add(len(keys))
        return original_sampler(shared_bins, bins_by_fold, block, keys)

    learners = [RandomForest(4, trees=2, min_leaf=min_leaf) for min_leaf in (1, 2, 150)]
    expected = [
        _collect_predictions(learner.fit(examples), examples) for learner in learners
    ]
    monkeypatch.setattr(bagging, "_bootstrap_samples", count_and_sample)
    actual = [
        _collect_predictions(model, examples)
        for (model,) in RandomForest.fit_together(learners, examples, [None])
    ]
    n_blocks, n_levels, trees_per_forest = 3, 4, 2
    assert histogram_count.value < 2 * n_blocks * n_levels * trees_per_forest
    assert np.array(actual) == pytest.approx(np.array(expected)) and actual[
        0
    ] != pytest.approx(actual[2])


def test_search_scores_all_forests_in_one_query(examples):
    candidates = [
        RandomForest(depth, n_trees) for depth in (2, 3) for n_trees in (2, 3)
    ]
    with _record_calls(search, "rmse") as rmse_calls:
        trials = search.cross_validate(candidates, examples, 2, search.rmse)
    assert len(rmse_calls) == 1
    for trial, (model,) in zip(
        trials, RandomForest.fit_together(candidates, examples, [0]), strict=True
    ):
        errors = dict(search.rmse(model(examples), ["fold"]).collect())
        assert [trial.fold_scores[0], trial.fit_scores[0]] == pytest.approx(
            [errors[0], errors[1]]
        )


def test_sampled_bin_edges_are_deterministic(spark):
    large_df = as_examples(spark.range(30_000, numPartitions=2), {"x": col("id")}, "id")
    assert list(trees.Bins.learn(large_df).edges[0]) == list(
        trees.Bins.learn(large_df).edges[0]
    )


def test_extra_network_epochs_do_not_reread_input(spark, examples):
    def count_rows_read(epochs: int) -> int:
        rows_read = spark.sparkContext.accumulator(0)
        counting_udf = udf(lambda label: rows_read.add(1) or label, "double")
        neural.NeuralNetwork(hidden=(4,), passes=epochs).fit(
            examples.withColumn("label", counting_udf("label"))
        )
        return rows_read.value

    assert count_rows_read(1) == count_rows_read(3) > 0


def test_sorting_spreads_identical_features_across_partitions(spark):
    df = as_examples(spark.range(3_000, numPartitions=3), {"constant": lit(1)}, "id")
    sizes = to_pandas(
        sorted_by_features(df).select(spark_partition_id().alias("task"))
    ).task.value_counts()
    assert sizes.sum() == 3_000 and sizes.max() < 1_500


@pytest.fixture(scope="module")
def classes(examples):
    return examples.withColumn("label", (col("y") > 0.5).cast("double"))


def test_shared_boosting_fit_matches_saved_and_reloaded_mllib_model(
    spark, classes, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    _, (_, actual) = BoostedTrees.fit_together(
        [BoostedTrees(2, 1), BoostedTrees(4, 3, 0.3)], classes, [None, 1]
    )
    mllib = GBTClassifier(
        maxIter=4, maxDepth=3, stepSize=0.3, minInstancesPerNode=20
    ).fit(classes.where("fold = 0"))
    assert actual.trees.featureImportances.toArray() == pytest.approx(
        mllib.featureImportances.toArray()
    )

    output = Output(spark, str(tmp_path))
    save_model(output, "model", {}, TreeOdds(mllib))
    _, expected = load_model(output, "model")
    assert _collect_predictions(actual, classes, "log_odds") == pytest.approx(
        _collect_predictions(expected, classes, "log_odds"), abs=1e-10
    )


def test_boosting_is_independent_of_partition_count(classes):
    single, multi = (
        BoostedTrees(3, 2, feature_share=0.5).fit(df)
        for df in (classes.coalesce(1), classes)
    )
    assert _collect_predictions(single, classes, "log_odds") == pytest.approx(
        _collect_predictions(multi, classes, "log_odds"), abs=1e-10
    )


def test_smoothing_candidates_share_one_aggregation_per_fold(classes):
    candidates = [GaussianBayes(1e-9), GaussianBayes(1.0)]
    with _record_calls(classifiers.Moments, "aggregate") as aggregate_calls:
        trials = search.cross_validate(candidates, classes, 2, search.auc)
    assert len(aggregate_calls) == 2
    model = candidates[1].fit(classes.where("fold = 0"))
    held_out = to_pandas(model(classes.where("fold = 1")).select("label", "log_odds"))
    assert trials[1].fold_scores[1] == pytest.approx(
        brute_force.auc(held_out.label, held_out.log_odds), abs=1e-12
    )


def test_roc_auc_is_exact_across_sorted_runs_and_slices(spark, monkeypatch):
    monkeypatch.setattr(score_runs, "_SCORES_PER_MARK", 3)
    monkeypatch.setattr(score_runs, "_MARKS_PER_SLICE", 4)
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2_000)
    scores = (labels + rng.normal(size=2_000)).round(1).clip(0.5)
    rows = [(None, *pair) for pair in zip(labels.tolist(), scores.tolist())] + [
        (None, None, 1.0),
        (None, 1, None),
    ]
    rows += [
        ("extremes", 1, np.nan),
        ("extremes", 0, np.inf),
        ("extremes", 1, -0.0),
        ("extremes", 0, 0.0),
    ]
    rows += [("one class", 1, 0.5), ("no scores", 1, None)]
    scored_df = create_small_dataframe(
        spark, rows, "grp string, label int, score double"
    ).repartition(2)
    expected = [
        (None, brute_force.auc(labels, scores)),
        ("extremes", 0.625),
        ("one class", None),
    ]
    assert_rows_equal(
        metrics.roc_auc(scored_df, "label", "score", by=["grp"]), expected
    )
    assert_rows_equal(
        metrics.roc_auc(scored_df.where("grp = 'no scores'"), "label", "score"),
        [(None,)],
    )


def test_shallow_forests_are_derived_by_truncating_deepest_forest(price_data):
    with _record_calls(bagging, "grow") as grow_calls:
        errors = to_pandas(pricing.errors_by_depth(price_data, (4, 2), forest_trees=5))
    assert [
        [grower.max_depth for grower in growers.values()]
        for _, _, growers, _ in grow_calls
    ] == [[4] * 5]
    standalone_model = RandomForest(2, trees=5).fit(price_data.train)
    expected = dict(
        search.rmse(
            standalone_model(price_data.fares.where("split != 'test'")), ["split"]
        ).collect()
    )
    actual = (
        errors.query("model == 'forest' and depth == 2")
        .set_index("split")
        .rmse.to_dict()
    )
    assert len(errors) == 8 and actual == pytest.approx(expected)
