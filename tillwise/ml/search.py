"""Cross-validated hyperparameter tuning using grid search or random search.

Unlike MLlib's `CrossValidator`, this evaluates all folds concurrently and records both the validation and the
training score for every fold.
"""

import json
import random
import statistics
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.concurrency import map_concurrently
from tillwise.ml import metrics
from tillwise.ml.examples import (
    JointLearner,
    JointPredictor,
    Learner,
    Predictor,
    sorted_by_features,
    fit_per_fold,
)
from tillwise.operators.reshaping import union_tables
from tillwise.sources.workspace import create_small_dataframe

# A candidate's fitted models stay in memory until a single query has scored all of its folds.
_MAX_CONCURRENT_CANDIDATES = 4

# Scores predictions grouped by the given columns. The score is null if the metric is undefined for a group.
Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


def accuracy(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the fraction of correctly classified examples per group."""
    return metrics.binary_metrics(predictions, "label", "predicted", by).select(
        *by, "accuracy"
    )


def auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the area under the ROC curve per group."""
    return metrics.roc_auc(predictions, "label", "log_odds", by)


def rmse(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the root mean squared error per group."""
    return predictions.groupBy(*by).agg(
        metrics.regression_metrics("label", "prediction")["rmse"]
    )


@dataclass(frozen=True)
class SearchSpace:
    """A learner type and the candidate values for each of its hyperparameters.

    Random search samples the `stratified` hyperparameter alternately from the lower and upper half of its values,
    so that even a short search covers both.
    """

    learner: Callable[..., Learner]
    options: Mapping[str, Sequence]
    stratified: str | None = None

    def _candidate(self, values: Sequence) -> Learner:
        return self.learner(**dict(zip(self.options, values)))

    def _choices(self, param: str, draw_idx: int) -> Sequence:
        values = self.options[param]
        middle = len(values) // 2
        return (
            (values[: middle or 1], values[middle:])[draw_idx % 2]
            if param == self.stratified
            else values
        )

    def grid(self) -> list[Learner]:
        """Return a candidate for every hyperparameter combination."""
        return [self._candidate(values) for values in product(*self.options.values())]

    def draw(self, count: int, seed: int) -> list[Learner]:
        """Sample up to `count` distinct candidates. For a given seed, a larger `count` extends a smaller sample."""
        rng = random.Random(seed)
        grid_size = 1
        sampled = {}
        for values in self.options.values():
            grid_size *= len(set(values))
        draw_idx = 0
        while len(sampled) < min(count, grid_size):
            values = tuple(
                rng.choice(self._choices(param, draw_idx)) for param in self.options
            )
            sampled[values], draw_idx = self._candidate(values), draw_idx + 1
        return list(sampled.values())


@dataclass(frozen=True)
class Trial:
    """A candidate with its per-fold validation scores (`fold_scores`) and training scores (`fit_scores`).

    Folds without a score are excluded from the statistics. `predictor`, if set, was fitted on all folds.
    """

    learner: Learner
    fold_scores: list[float | None]
    fit_scores: list[float | None]
    predictor: Predictor | None = field(default=None, compare=False, repr=False)

    def _statistic(self, aggregate: Callable[[list[float]], float]) -> float | None:
        scores = [score for score in self.fold_scores if score is not None]
        return aggregate(scores) if scores else None

    @property
    def mean(self) -> float | None:
        """The mean validation score across folds."""
        return self._statistic(statistics.fmean)

    @property
    def deviation(self) -> float | None:
        """The population standard deviation of the validation scores."""
        return self._statistic(statistics.pstdev)

    @property
    def settings(self) -> str:
        """The candidate's hyperparameters as JSON."""
        return json.dumps(asdict(self.learner))


def cross_validate(
    candidates: Sequence[Learner],
    examples: DataFrame,
    folds: int,
    metric: Metric,
    score_sorted: bool = False,
    refit: bool = False,
) -> list[Trial]:
    """Run k-fold cross-validation for each candidate, using the `fold` column of the examples.

    With `score_sorted`, examples are sorted by their features before scoring, which is much faster for forests.
    With `refit`, jointly trained candidates are also fitted on the full dataset in the same passes.
    """
    spark = examples.sparkSession
    scoring_df = sorted_by_features(examples) if score_sorted else examples
    held_out_folds = [*range(folds), None] if refit else range(folds)

    def fit_jointly(
        learner_type: type[JointLearner],
    ) -> dict[int, dict[int | None, Predictor]]:
        learners = {
            idx: learner
            for idx, learner in enumerate(candidates)
            if type(learner) is learner_type
        }
        fits = learner_type.fit_together(
            list(learners.values()), examples, held_out_folds
        )
        return {
            idx: dict(zip(held_out_folds, predictors))
            for idx, predictors in zip(learners, fits)
        }

    joint_types = {
        type(learner) for learner in candidates if isinstance(learner, JointLearner)
    }
    joint_fits = ChainMap(*map_concurrently(spark, fit_jointly, joint_types))

    def predict_fold(
        fits: Sequence[Mapping[int | None, Predictor]], fold: int
    ) -> DataFrame:
        df = scoring_df.withColumn("held_out", col("fold") == fold)
        predictors = [fit[fold] for fit in fits]
        if len(predictors) > 1:
            return predictors[0].predict_together(predictors, df)
        return predictors[0](df).withColumn("predictor_no", lit(0))

    def evaluate_candidates(indices: Sequence[int]) -> dict[int, Trial]:
        fits = [
            joint_fits.get(idx)
            or fit_per_fold(examples, range(folds), candidates[idx].fit)
            for idx in indices
        ]
        predictions = union_tables(
            {fold: predict_fold(fits, fold) for fold in range(folds)}, "left_out"
        )
        scores_df = metric(predictions, ["predictor_no", "left_out", "held_out"])
        scores = {tuple(group): score for *group, score in scores_df.collect()}
        trials = {}
        for i, (idx, fit) in enumerate(zip(indices, fits)):
            split_scores = [
                [scores.get((i, fold, held_out)) for fold in range(folds)]
                for held_out in (True, False)
            ]
            trials[idx] = Trial(candidates[idx], *split_scores, fit.get(None))
        return trials

    scan_groups = {}
    for idx, learner in enumerate(candidates):
        shares_scan = idx in joint_fits and isinstance(
            joint_fits[idx][0], JointPredictor
        )
        scan_groups.setdefault(type(learner) if shares_scan else idx, []).append(idx)
    results = ChainMap(
        *map_concurrently(
            spark,
            evaluate_candidates,
            scan_groups.values(),
            at_once=_MAX_CONCURRENT_CANDIDATES,
        )
    )
    return [results[idx] for idx in range(len(candidates))]


def best_trial(trials: Sequence[Trial], higher_is_better: bool) -> Trial:
    """Return the trial with the best mean score. Ties within rounding error resolve to the earliest trial."""
    scored_trials = [trial for trial in trials if trial.mean is not None]
    select_best = max if higher_is_better else min
    return select_best(
        scored_trials, key=lambda trial: float(f"{trial.mean:.12g}"), default=trials[0]
    )


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, training and validation scores, and mean validation score."""
    rows = [
        (trial.settings, trial.fit_scores, trial.fold_scores, trial.mean)
        for trial in trials
    ]
    schema = "settings string, fit_scores array<double>, fold_scores array<double>, mean_score double"
    return create_small_dataframe(spark, rows, schema)
