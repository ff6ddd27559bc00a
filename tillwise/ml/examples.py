"""Training examples in MLlib's format: a `features` vector and a double `label`."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol, TypeVar, runtime_checkable

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tillwise.concurrency import map_concurrently
from tillwise.ml.features import Features, as_array
from tillwise.sources.workspace import materialize

# A fitted model: adds its output columns to examples.
Predictor = Callable[[DataFrame], DataFrame]

Learned = TypeVar("Learned")

TASKS_SETTING = "spark.tillwise.trainingTasks"

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000


class Learner(Protocol):
    """A model type and its hyperparameters. Learners are frozen dataclasses, so hyperparameters can be listed."""

    def fit(self, examples: DataFrame) -> Predictor:
        """Fit a model on all given examples."""


@runtime_checkable
class JointLearner(Learner, Protocol):
    """A learner that can share scans of the training data across hyperparameter candidates and folds."""

    @staticmethod
    def fit_together(
        learners: Sequence, examples: DataFrame, held_out: Sequence[int | None]
    ) -> list[list[Predictor]]:
        """Fit each learner once per held-out fold. A fold of None trains on all examples."""


@runtime_checkable
class JointPredictor(Protocol):
    """A fitted model that can share one scan with others fitted jointly with the same held-out fold."""

    @staticmethod
    def predict_together(predictors: Sequence, examples: DataFrame) -> DataFrame:
        """Return one row per example and zero-based `predictor_no`, with that predictor's output."""


def fit_per_fold(
    examples: DataFrame,
    held_out: Sequence[int | None],
    fit_fn: Callable[[DataFrame], Learned],
) -> dict[int | None, Learned]:
    """Apply `fit_fn` to the training set of each held-out fold. A fold of None uses all examples."""
    train_dfs = [
        examples if fold is None else examples.filter(col("fold") != fold)
        for fold in held_out
    ]
    return dict(
        zip(held_out, map_concurrently(examples.sparkSession, fit_fn, train_dfs))
    )


def as_examples(df: DataFrame, features: Features, label: str) -> DataFrame:
    """Add the `features` and `label` columns."""
    return df.withColumns(
        {
            "features": array_to_vector(as_array(features)),
            "label": col(label).cast("double"),
        }
    )


def _default_tasks(examples: DataFrame) -> int:
    """Default to one task per core, within the rows-per-task limits, since a fit makes hundreds of short passes."""
    spark = examples.sparkSession
    if configured := spark.conf.get(TASKS_SETTING, None):
        return int(configured)
    row_count = examples.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count / _MIN_ROWS_PER_TASK
    )
    return math.ceil(max(1, parallelism, row_count / _MAX_ROWS_PER_TASK))


def shuffle_and_checkpoint(
    examples: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Shuffle and checkpoint examples. The order depends only on the keys and `tasks`, so fits are reproducible.

    If neither `tasks` nor the `TASKS_SETTING` config is set, the partition count is derived from row and core counts.
    """
    tasks = tasks or _default_tasks(examples)
    return materialize(
        examples.repartition(tasks, *keys).sortWithinPartitions(xxhash64(*keys), *keys)
    )


def sorted_by_features(examples: DataFrame) -> DataFrame:
    """Range-partition and sort examples by features, then checkpoint. Duplicates can span partitions to avoid skew."""
    sort_keys = {
        "_values": vector_to_array(col("features")),
        "_place": monotonically_increasing_id(),
    }
    partitioned = examples.withColumns(sort_keys).repartitionByRange(
        max(1, examples.rdd.getNumPartitions()), *sort_keys
    )
    return materialize(partitioned.sortWithinPartitions(*sort_keys).drop(*sort_keys))


class Moments(NamedTuple):
    """The row count and the element-wise mean and population variance of a vector column."""

    rows: int
    mean: np.ndarray
    variance: np.ndarray

    @staticmethod
    def aggregate(vector: Column) -> Column:
        """Build the aggregate expression whose result `from_row` parses."""
        return Summarizer.metrics("count", "mean", "variance").summary(vector)

    @classmethod
    def from_row(cls, summary: Row) -> "Moments":
        """Parse a collected `aggregate` result."""
        count = summary["count"]
        return cls(
            count,
            summary["mean"].toArray(),
            summary["variance"].toArray() * (count - 1) / count,
        )
