"""Squared-error regressors. Each predictor adds a `prediction` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer

from tillwise.ml.bagging import fit_forests
from tillwise.ml.examples import Predictor, fit_per_fold
from tillwise.ml.single_trees import fit_trees
from tillwise.ml.trees import Bins, Ensemble

_TREE_BINS = 64


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept."""

    def fit(self, examples: DataFrame) -> Predictor:
        """Solve the normal equations in one pass. The iteration limits apply only to collinear features."""
        return (
            LinearRegression(solver="normal", maxIter=1_000, tol=1e-14)
            .fit(examples)
            .transform
        )


@dataclass(frozen=True)
class RegressionTree:
    """A decision tree with at least `min_leaf` examples per leaf. `max_depth` bounds its size at any data volume."""

    max_depth: int
    min_leaf: int = 1

    def __post_init__(self) -> None:
        if self.min_leaf < 1 or self.max_depth < 0:
            raise ValueError(
                f"min_leaf must be positive, and max_depth not negative: {self}"
            )

    def fit(self, examples: DataFrame) -> Predictor:
        """Fit the tree on all given examples."""
        estimator = DecisionTreeRegressor(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            maxBins=_TREE_BINS,
            seed=0,
        )
        return estimator.fit(examples).transform

    @staticmethod
    def fit_together(
        learners: Sequence["RegressionTree"],
        examples: DataFrame,
        held_out: Sequence[int | None],
    ) -> list[list[Predictor]]:
        """Fit each tree once per held-out fold, with the same split rules as `fit` but one shared scan per level.

        Above 10,000 examples, both methods compute bin edges from a sample, but their samples differ.
        """
        bins_by_fold = fit_per_fold(
            examples, held_out, partial(Bins.learn, most=_TREE_BINS)
        )
        return [
            list(map(ForestMean, fold_models))
            for fold_models in fit_trees(learners, examples, bins_by_fold)
        ]


@dataclass(frozen=True)
class ForestMean:
    """A predictor that averages the outputs of fitted trees, for a random forest or a single tree."""

    forest: Ensemble

    def __call__(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "prediction", self.forest.total() / len(self.forest.trees)
        )

    @staticmethod
    def predict_together(
        predictors: Sequence["ForestMean"], examples: DataFrame
    ) -> DataFrame:
        """Return one row per example and `predictor_no`, with that forest's `prediction`, in a single scan."""
        forests = [predictor.forest for predictor in predictors]
        totals = posexplode_outer(Ensemble.totals(forests)).alias(
            "predictor_no", "prediction"
        )
        num_trees = lit([len(forest.trees) for forest in forests])[col("predictor_no")]
        return examples.select("*", totals).withColumn(
            "prediction", col("prediction") / num_trees
        )


@dataclass(frozen=True)
class RandomForest:
    """An average of trees fitted on bootstrap samples, considering `split_features` features (or all) per split.

    Every training or prediction task holds the whole forest in memory, and its size doubles with each level of depth.
    """

    max_depth: int
    trees: int = 100
    min_leaf: int = 1
    split_features: int | None = None

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.min_leaf) < 1
            or min(self.max_depth, self.split_features or 0) < 0
        ):
            raise ValueError(
                f"trees and min_leaf must be positive, and no setting negative: {self}"
            )

    def fit(self, examples: DataFrame) -> Predictor:
        """Fit the forest on all given examples."""
        return self.fit_together([self], examples, [None])[0][0]

    @staticmethod
    def fit_together(
        learners: Sequence["RandomForest"],
        examples: DataFrame,
        held_out: Sequence[int | None],
    ) -> list[list[Predictor]]:
        """Fit each forest once per held-out fold, with one shared scan per tree level."""
        forests = fit_forests(
            learners, examples, fit_per_fold(examples, held_out, Bins.learn)
        )
        return [list(map(ForestMean, fold_models)) for fold_models in forests]
