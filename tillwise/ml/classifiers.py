"""Binary classifiers for 0/1 labels.

Each predictor adds the columns `probability` (of class 1), `predicted` and `log_odds`. The log odds can still rank
rows when the probability saturates at 0 or 1.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, expr, lit, when

from tillwise.ml.boosting import boost
from tillwise.ml.examples import Moments, Predictor, fit_per_fold
from tillwise.ml.trees import Bins, Ensemble

log = logging.getLogger(__name__)

# Elastic net mixing parameter for each penalty: 0 is pure L2 and 1 is pure L1.
_L1_RATIOS = {"l2": 0.0, "elasticnet": 0.5, "l1": 1.0, "none": 0.0}


def _with_predictions(examples: DataFrame, log_odds: Column) -> DataFrame:
    return examples.withColumn("log_odds", log_odds).withColumns(
        {
            "probability": 1 / (1 + exp(-col("log_odds"))),
            "predicted": (col("log_odds") > 0).cast("int"),
        }
    )


def _with_predictions_from_terms(examples: DataFrame, log_odds: Column) -> DataFrame:
    """Apply `_with_predictions` to a log odds expression built with `_sum_feature_terms`."""
    return _with_predictions(
        examples.withColumn("_values", vector_to_array(col("features"))), log_odds
    ).drop("_values")


def _sum_feature_terms(template: str, *constants: Sequence[float]) -> Column:
    """Sum a SQL `template` over all features, filling its placeholders with each feature's value and constants.

    The sum is unrolled because Spark generates code for plain arithmetic but interprets higher-order array functions.
    """
    literals = zip(
        *[[f"double('{float(value)!r}')" for value in values] for values in constants]
    )
    return expr(
        " + ".join(
            [
                "0D",
                *[
                    template.format(f"_values[{i}]", *args)
                    for i, args in enumerate(literals)
                ],
            ]
        )
    )


@dataclass(frozen=True)
class ConstantOdds:
    """A fallback predictor with constant log odds, used when the training data is degenerate."""

    log_odds: float | None

    def __call__(self, examples: DataFrame) -> DataFrame:
        return _with_predictions(examples, lit(self.log_odds).cast("double"))


@dataclass(frozen=True)
class LinearOdds:
    """A fitted logistic regression model."""

    intercept: float
    coefficients: list[float]

    def __call__(self, examples: DataFrame) -> DataFrame:
        return _with_predictions_from_terms(
            examples, self.intercept + _sum_feature_terms("{} * {}", self.coefficients)
        )


@dataclass(frozen=True)
class BoostedOdds:
    """A fitted gradient-boosted tree model whose tree outputs sum to half the log odds."""

    trees: Ensemble

    def __call__(self, examples: DataFrame) -> DataFrame:
        return _with_predictions(examples, self.trees.total() * 2.0)


@dataclass(frozen=True)
class TreeOdds:
    """A gradient-boosted tree model saved in MLlib's format."""

    trees: GBTClassificationModel

    def __call__(self, examples: DataFrame) -> DataFrame:
        model = (
            self.trees.setRawPredictionCol("margins")
            .setProbabilityCol("")
            .setPredictionCol("")
        )
        # MLlib's raw prediction is half the log odds.
        return _with_predictions(
            model.transform(examples), vector_to_array(col("margins"))[1] * 2.0
        ).drop("margins")


@dataclass(frozen=True)
class GaussianOdds:
    """A fitted Gaussian naive Bayes model with the row count, feature means and variances of classes 0 and 1."""

    rows: list[int]
    means: list[list[float]]
    variances: list[list[float]]

    def _log_joint(self, label: int) -> Column:
        constant = (
            math.log(self.rows[label]) - float(np.log(self.variances[label]).sum()) / 2
        )
        return (
            constant
            - _sum_feature_terms(
                "pow({} - {}, 2) / {}", self.means[label], self.variances[label]
            )
            / 2
        )

    def __call__(self, examples: DataFrame) -> DataFrame:
        return _with_predictions_from_terms(
            examples, self._log_joint(1) - self._log_joint(0)
        )


def _class_counts(examples: DataFrame) -> tuple[int, int]:
    return tuple(
        examples.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
    )


def _class_moments(examples: DataFrame) -> dict[int, Moments]:
    summaries = (
        examples.groupBy("label").agg(Moments.aggregate(col("features"))).collect()
    )
    return {int(label): Moments.from_row(summary) for label, summary in summaries}


def _constant_predictor(negatives: int, positives: int) -> Predictor:
    log.warning(
        "cannot learn from %d negative and %d positive examples; predicting a constant",
        negatives,
        positives,
    )
    return ConstantOdds(math.inf if positives else -math.inf if negatives else 0.0)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimizes `inverse_strength` times the total log loss plus the penalty.

    Coefficients are regularized on the original feature scale, and the intercept is not regularized. With
    `balanced`, both classes have the same total weight.
    """

    penalty: Literal["l1", "l2", "elasticnet", "none"] = "l2"
    inverse_strength: float = 1.0
    balanced: bool = False

    def __post_init__(self) -> None:
        if self.penalty not in _L1_RATIOS:
            raise ValueError(
                f"penalty must be one of {', '.join(_L1_RATIOS)}, not {self.penalty!r}"
            )

    def fit(self, examples: DataFrame) -> Predictor:
        """Fit the model on all examples."""
        negatives, positives = _class_counts(examples)
        if not (negatives and positives):
            return _constant_predictor(negatives, positives)
        num_rows = negatives + positives
        class_size = when(col("label") == 1, positives).otherwise(negatives)
        estimator = LogisticRegression(
            regParam=(
                0.0
                if self.penalty == "none"
                else 1 / (self.inverse_strength * num_rows)
            ),
            elasticNetParam=_L1_RATIOS[self.penalty],
            standardization=False,
            weightCol="weight",
            maxIter=300,
        )
        weighted_df = examples.withColumn(
            "weight", num_rows / 2 / class_size if self.balanced else lit(1.0)
        )
        model = estimator.fit(weighted_df)
        return LinearOdds(model.intercept, model.coefficients.toArray().tolist())


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss, per-tree row subsampling and per-split feature subsampling."""

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf: int = 20

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf) < 1 or self.depth < 0:
            raise ValueError(
                f"trees and min_leaf must be positive, and depth not negative: {self}"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                f"the rate and the shares must be above 0 and at most 1: {self}"
            )

    def fit(self, examples: DataFrame) -> Predictor:
        """Fit the model on all examples."""
        return self.fit_together([self], examples, [None])[0][0]

    @staticmethod
    def fit_together(
        estimators: Sequence["BoostedTrees"],
        examples: DataFrame,
        holdout_folds: Sequence[int | None],
    ) -> list[list[Predictor]]:
        """Fit each estimator once per holdout fold, sharing one pass per tree level across all fits."""
        class_counts = fit_per_fold(examples, holdout_folds, _class_counts)
        binnings = fit_per_fold(
            examples,
            [fold for fold in holdout_folds if all(class_counts[fold])],
            Bins.learn,
        )
        ensembles = (
            boost(estimators, examples, binnings)
            if binnings
            else [{}] * len(estimators)
        )
        return [
            [
                (
                    BoostedOdds(by_fold[fold])
                    if fold in by_fold
                    else _constant_predictor(*class_counts[fold])
                )
                for fold in holdout_folds
            ]
            for by_fold in ensembles
        ]


@dataclass(frozen=True)
class GaussianBayes:
    """Gaussian naive Bayes that adds `smoothing` times the largest feature variance to every variance.

    MLlib's implementation does not expose this parameter. Outputs are null if a class is missing or all features
    are constant.
    """

    smoothing: float = 1e-9

    def fit(self, examples: DataFrame) -> Predictor:
        """Fit the model with a single aggregation over the examples."""
        return self.fit_together([self], examples, [None])[0][0]

    @staticmethod
    def fit_together(
        estimators: Sequence["GaussianBayes"],
        examples: DataFrame,
        holdout_folds: Sequence[int | None],
    ) -> list[list[Predictor]]:
        """Fit each estimator once per holdout fold, reusing one aggregation per fold for all smoothing values."""
        fold_moments = fit_per_fold(examples, holdout_folds, _class_moments).values()
        return [
            [
                (
                    estimator._odds(moments[0], moments[1])
                    if len(moments) == 2
                    else ConstantOdds(None)
                )
                for moments in fold_moments
            ]
            for estimator in estimators
        ]

    def _odds(self, negative: Moments, positive: Moments) -> Predictor:
        prior = positive.rows / (negative.rows + positive.rows)
        between_class_var = prior * (1 - prior) * (positive.mean - negative.mean) ** 2
        epsilon = self.smoothing * np.max(
            between_class_var
            + prior * positive.variance
            + (1 - prior) * negative.variance
        )
        if epsilon == 0:
            return ConstantOdds(None)
        return GaussianOdds(
            [negative.rows, positive.rows],
            [negative.mean.tolist(), positive.mean.tolist()],
            [
                (negative.variance + epsilon).tolist(),
                (positive.variance + epsilon).tolist(),
            ],
        )
