"""Ticket price regression. Encoding, feature selection and tuning use only the training set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tillwise.concurrency import map_concurrently, run_concurrently
from tillwise.ml import search
from tillwise.ml.examples import Learner, Predictor, as_examples, shuffle_and_checkpoint
from tillwise.ml.features import (
    FeatureScore,
    category_levels,
    one_hot_encode,
    ordinal_encode,
    score_features,
)
from tillwise.ml.metrics import regression_metrics
from tillwise.ml.neural import NeuralNetwork, TrainedNetwork
from tillwise.ml.regressors import LeastSquares, RandomForest, RegressionTree
from tillwise.ml.search import SearchSpace, Trial
from tillwise.ml.splits import random_fold, random_split
from tillwise.sources.workspace import create_small_dataframe

SHARES = {"train": 0.6, "validation": 0.2, "test": 0.2}
SEED = 0
FOLDS = 2

NUMERIC_COLUMNS = ("duration", "days_left")
ORDINAL_COLUMNS = ("departure_time", "stops", "arrival_time", "seat_class")
ONE_HOT_COLUMNS = ("airline", "source_city", "destination_city")
SELECTED_SHARE = 0.75

# Hyperparameter grids for the decision tree and the random forest.
TREE_GRID = {"max_depth": (14, 15), "min_leaf": (1, 5, 9, 13)}
FOREST_GRID = {"trees": (100, 125), "min_leaf": (1, 5, 9), "split_features": (1, 10)}

# Forest depth is not tuned because each level doubles the model size. Use `errors_by_depth` to choose a value.
FOREST_DEPTH = 8


def search_spaces(forest_depth: int = FOREST_DEPTH) -> dict[str, SearchSpace]:
    """Return the hyperparameter search space for each model type."""
    return {
        "linear": SearchSpace(LeastSquares, {}),
        "tree": SearchSpace(RegressionTree, TREE_GRID),
        "forest": SearchSpace(partial(RandomForest, forest_depth), FOREST_GRID),
        "neural": SearchSpace(NeuralNetwork, {}),
    }


def with_split(
    fares: DataFrame, seed: int = SEED, fractions: Mapping[str, float] = SHARES
) -> DataFrame:
    """Add a `split` column, assigned deterministically from `fare_id`."""
    return fares.withColumn("split", random_split(["fare_id"], fractions, seed))


def encoded_features(fares: DataFrame) -> dict[str, Column]:
    """Encode fare attributes as numeric features. One-hot encodings drop the redundant last level."""
    levels = category_levels(fares, ORDINAL_COLUMNS + ONE_HOT_COLUMNS)
    features = {column: col(column) for column in NUMERIC_COLUMNS}
    features |= {
        column: ordinal_encode(column, levels[column]) for column in ORDINAL_COLUMNS
    }
    for column in ONE_HOT_COLUMNS:
        features |= one_hot_encode(column, levels[column][:-1])
    return features


@dataclass(frozen=True)
class PriceData:
    """All fares as labelled examples, the checkpointed training set, and the feature selection scores."""

    fares: DataFrame
    train: DataFrame
    scores: list[FeatureScore]

    @classmethod
    def prepare(cls, fares: DataFrame) -> "PriceData":
        """Split the fares, then encode and select features based on the training set."""
        fares = with_split(fares)
        is_train = col("split") == "train"
        if fares.filter(is_train).isEmpty():
            raise ValueError("there are no train fares to learn prices from")
        features = encoded_features(fares.filter(is_train))
        scores = score_features(
            fares.filter(is_train), features, "price", SELECTED_SHARE
        )
        selected = {
            score.feature: features[score.feature] for score in scores if score.selected
        }
        examples = as_examples(fares, selected, "price").select(
            "fare_id", "split", "price", "features", "label"
        )
        train = examples.filter(is_train).withColumn(
            "fold", random_fold(["fare_id"], FOLDS, SEED)
        )
        return cls(
            examples,
            shuffle_and_checkpoint(train.drop("split", "price"), ["fare_id"]),
            scores,
        )

    def trials(self, candidates: Sequence[Learner]) -> list[Trial]:
        """Cross-validate the candidates on the training set, scoring by RMSE."""
        has_forests = any(
            isinstance(candidate, RandomForest) for candidate in candidates
        )
        return search.cross_validate(
            candidates, self.train, FOLDS, search.rmse, score_sorted=has_forests
        )


@dataclass(frozen=True)
class PriceModel:
    """The best grid search candidate, fitted on the full training set, with the cross-validation trials."""

    learner: Learner
    predictor: Predictor
    trials: list[Trial]

    @classmethod
    def tune(cls, search_space: SearchSpace, data: PriceData) -> "PriceModel":
        """Cross-validate the candidates by RMSE if there is more than one, then refit the best."""
        candidates = search_space.grid()
        trials = data.trials(candidates) if len(candidates) > 1 else []
        learner = (
            search.best_trial(trials, higher_is_better=False).learner
            if trials
            else candidates[0]
        )
        return cls(learner, learner.fit(data.train), trials)

    def predictions(self, data: PriceData) -> DataFrame:
        """Return every fare with its split, price and `predicted_price`."""
        predicted_price = col("prediction").alias("predicted_price")
        return self.predictor(data.fares).select(
            "fare_id", "split", "price", predicted_price
        )


def split_metrics(predictions: DataFrame, *splits: str) -> DataFrame:
    """Compute regression metrics for each of the given splits."""
    metrics = regression_metrics("price", "predicted_price")
    split_predictions = predictions.filter(col("split").isin(*splits))
    return split_predictions.groupBy("split").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def errors_by_depth(
    data: PriceData, depths: Sequence[int], forest_trees: int
) -> DataFrame:
    """Compute train and validation metrics by `depth` for a tree and a forest, both with minimum leaf size 1."""
    spark = data.fares.sparkSession
    metric_names = list(regression_metrics("price", "predicted_price"))

    def evaluate(model_type: str, model: PriceModel) -> list[tuple]:
        metrics = split_metrics(model.predictions(data), "train", "validation")
        return [
            (model_type, model.learner.max_depth, *row) for row in metrics.collect()
        ]

    def evaluate_forests() -> list[list[tuple]]:
        forests = [RandomForest(depth, forest_trees) for depth in depths]
        predictors = RandomForest.fit_together(forests, data.train, [None])
        models = [
            PriceModel(forest, predictor, [])
            for forest, (predictor,) in zip(forests, predictors)
        ]
        return map_concurrently(spark, partial(evaluate, "forest"), models)

    def evaluate_trees() -> list[list[tuple]]:
        trees = map(RegressionTree, depths)
        return map_concurrently(
            spark,
            lambda tree: evaluate("tree", PriceModel(tree, tree.fit(data.train), [])),
            trees,
        )

    results = chain(*run_concurrently(spark, evaluate_forests, evaluate_trees))
    schema = ", ".join(
        [
            "model string, depth int, split string",
            *[f"{name} double" for name in metric_names],
        ]
    )
    return create_small_dataframe(spark, chain.from_iterable(results), schema)


def search_scores(data: PriceData, models: Mapping[str, SearchSpace]) -> DataFrame:
    """Return each candidate's training and held-out RMSE for every cross-validation fold."""
    spark = data.train.sparkSession
    fold_sizes = dict(data.train.groupBy("fold").count().collect())

    def score_model(model_name: str) -> list[tuple]:
        trials = data.trials(models[model_name].grid())
        best_trial = search.best_trial(trials, higher_is_better=False)
        rows = []
        for trial, fold in product(trials, range(FOLDS)):
            candidate = "/".join(
                str(getattr(trial.learner, param))
                for param in models[model_name].options
            )
            row_counts = (
                sum(fold_sizes.values()) - fold_sizes.get(fold, 0),
                fold_sizes.get(fold, 0),
            )
            rmse_scores = (trial.fit_scores[fold], trial.fold_scores[fold])
            rows.append(
                (
                    model_name,
                    candidate,
                    fold,
                    *row_counts,
                    *rmse_scores,
                    trial is best_trial,
                )
            )
        return rows

    schema = """
        model string, candidate string, fold int, fit_rows bigint, held_out_rows bigint, fit_rmse double,
        held_out_rmse double, chosen boolean"""
    return create_small_dataframe(
        spark, chain.from_iterable(map_concurrently(spark, score_model, models)), schema
    )


def learning_curve(network: TrainedNetwork, data: PriceData) -> DataFrame:
    """Compute MSE on the full training and validation sets after each training pass, in a single scan."""
    splits = ("train", "validation")
    squared_error = F.pow(col("prediction") - col("price"), 2)
    mse_exprs = [
        avg(when(col("split") == split, squared_error)).alias(f"{split}_mse")
        for split in splits
    ]
    return (
        network.after_each_pass(data.fares.filter(col("split").isin(*splits)))
        .groupBy("pass_no")
        .agg(*mse_exprs)
    )


def compare_models(data: PriceData, models: Mapping[str, SearchSpace]) -> DataFrame:
    """Return train and validation metrics per tuned model, and test metrics only for the best by validation RMSE."""
    spark = data.fares.sparkSession
    metric_names = list(regression_metrics("price", "predicted_price"))

    def evaluate(model: PriceModel, *splits: str) -> dict[str, float]:
        rows = split_metrics(model.predictions(data), *splits).collect()
        return {
            f"{row.split}_{name}": row[name] for row in rows for name in metric_names
        }

    def tune_and_evaluate(
        search_space: SearchSpace,
    ) -> tuple[PriceModel, dict[str, float]]:
        model = PriceModel.tune(search_space, data)
        return model, evaluate(model, "train", "validation")

    results = dict(
        zip(models, map_concurrently(spark, tune_and_evaluate, models.values()))
    )
    metrics_by_model = {name: metrics for name, (_, metrics) in results.items()}
    best_model_name = min(
        sorted(models),
        key=lambda name: metrics_by_model[name].get("validation_rmse", 0.0),
    )
    metrics_by_model[best_model_name] |= evaluate(results[best_model_name][0], "test")

    columns = [f"{split}_{name}" for split in SHARES for name in metric_names]
    rows = [
        (name, name == best_model_name, *map(metrics_by_model[name].get, columns))
        for name in models
    ]
    return create_small_dataframe(
        spark,
        rows,
        "model string, chosen boolean, " + ", ".join(f"{c} double" for c in columns),
    )
