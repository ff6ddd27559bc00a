"""Feature encoding, scaling, selection and projection.

A feature set maps names to numeric column expressions. Each step fits a few constants in one aggregation
and returns new expressions, so a fitted pipeline is a single projection that can be applied to any rows.
Feature names are never used as column names, so category values may contain any character.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillwise.functions.numbers import row_sum
from tillwise.operators.reshaping import unpivot_columns

Features = Mapping[str, Column]

# Columns with higher cardinality than this are identifiers or free text, not categories.
MAX_LEVELS = 10_000

_ROUNDING_ERROR = 1e-12


def category_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the distinct non-null values of each string column, sorted by code point."""
    if not columns:
        return {}
    level_rows = (
        unpivot_columns(df, columns, "column", "string")
        .dropna()
        .distinct()
        .limit(MAX_LEVELS + 1)
        .collect()
    )
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"{', '.join(columns)} have over {MAX_LEVELS} distinct values, too many to encode"
        )
    levels = defaultdict(list)
    for column, value in sorted(level_rows):
        levels[column].append(value)
    return {column: levels[column] for column in columns}


def ordinal_encode(column: str, levels: Sequence[str]) -> Column:
    """Encode each value as its zero-based index in `levels`, or -1 if it is null or unseen."""
    return (
        zeroifnull(array_position(lit(list(levels)).cast("array<string>"), col(column)))
        - 1
    )


def one_hot_encode(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """Return a 0/1 indicator feature `<column>_<level>` for each given level. Omit a level to drop it."""
    return {
        f"{column}_{level}": col(column).eqNullSafe(level).cast("int")
        for level in levels
    }


def as_array(features: Features) -> Column:
    """Assemble the features into an array of doubles."""
    return array(*features.values()).cast("array<double>")


def feature_ranges(df: DataFrame, features: Features) -> dict[str, list[float | None]]:
    """Return the minimum and maximum of each feature."""
    ranges = [
        array(F.min(feature), F.max(feature)).cast("array<double>")
        for feature in features.values()
    ]
    return dict(zip(features, df.agg(array(*ranges).alias("ranges")).first()[0]))


def min_max_scale(
    features: Features, ranges: Mapping[str, Sequence[float | None]]
) -> dict[str, Column]:
    """Rescale each feature from its range to [0, 1]. Constant features become 0."""
    return {
        name: lit(0.0) if low == high else (features[name] - low) / (high - low)
        for name, (low, high) in ranges.items()
    }


class Axis(NamedTuple):
    """A direction in feature space, with the offset of its origin along that direction."""

    weights: list[float]
    origin: float

    def coordinate(self, features: Features) -> Column:
        """Project the features onto the axis."""
        return (
            row_sum(
                [
                    feature * weight
                    for feature, weight in zip(features.values(), self.weights)
                ]
            )
            - self.origin
        )


def principal_axes(
    df: DataFrame, features: Features, k: int, anchor: str
) -> list[Axis]:
    """Return the first `k` principal axes of `df`, centred on the feature means.

    The sign of a principal axis is arbitrary. Each is oriented so that `anchor` has a positive weight. If that
    weight is zero, the first feature by name with a non-zero weight is used instead.
    """
    vectors = df.select(as_array(features).alias("values"))
    means = array(*[avg(col("values")[index]) for index in range(len(features))])
    count, centre = vectors.agg(F.count("*"), means).first()
    if count < 2:
        return [Axis([0.0] * len(features), 0.0)] * k

    model = PCA(k=k, inputCol="vector").fit(
        vectors.select(array_to_vector("values").alias("vector"))
    )
    axes = []
    for axis in model.pc.toArray().T:
        weights = dict(zip(features, axis))
        ref_weight = next(
            weights[name]
            for name in [anchor, *sorted(weights)]
            if abs(weights[name]) > _ROUNDING_ERROR
        )
        axis = axis * np.sign(ref_weight)
        axes.append(Axis(axis.tolist(), float(axis @ centre)))
    return axes


class FeatureScore(NamedTuple):
    """The univariate feature selection result for one feature."""

    feature: str
    f_score: float | None
    score_rank: int
    selected: bool


FEATURE_SCORE_SCHEMA = (
    "feature string, f_score double, score_rank int, selected boolean"
)


def score_features(
    df: DataFrame, features: Features, label: str, keep_share: float
) -> list[FeatureScore]:
    """Rank features by their univariate regression F statistic and select the top `keep_share` fraction.

    The score is None if the feature or label is constant, or there are fewer than three rows. Such features rank last.
    """
    y = col(label).cast("double")

    def f_score(x: Column) -> Column:
        is_defined = (F.count("*") > 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r_squared = try_divide(F.pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y))
        statistic = when(
            1 - r_squared > _ROUNDING_ERROR,
            r_squared / (1 - r_squared) * (F.count("*") - 2),
        )
        return when(is_defined, statistic.otherwise(math.inf))

    columns = {
        f"x{index}": feature.cast("double")
        for index, feature in enumerate(features.values())
    }
    features_df = df.select(
        label, *[feature.alias(name) for name, feature in columns.items()]
    )
    scores = dict(
        zip(
            features,
            features_df.agg(
                *[f_score(col(name)).alias(name) for name in columns]
            ).first(),
        )
    )

    def sort_key(name: str) -> tuple:
        # Round to ten significant digits so that scores differing only by rounding error tie, then break ties by name.
        score = scores.get(name)
        return (math.inf if score is None else -float(f"{score:.10g}")), name

    return [
        FeatureScore(name, scores.get(name), rank, rank <= keep_share * len(features))
        for rank, name in enumerate(sorted(features, key=sort_key), start=1)
    ]
