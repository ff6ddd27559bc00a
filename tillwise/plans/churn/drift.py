"""Monthly feature drift relative to the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    ln,
    try_divide,
    when,
)

from tillwise.functions.numbers import row_sum
from tillwise.operators.quantiles import (
    cumulative_counts,
    equal_frequency_edges,
    quantile_bin,
)
from tillwise.operators.reshaping import pivot_count_columns, unpivot_columns
from tillwise.plans.churn.features import PERIOD
from tillwise.plans.churn.training import filter_splits

BINS = 10
DIGITS = 6

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def feature_drift(training_set: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the monthly mean, training mean and population stability index (PSI) for each month and feature.

    PSI is binned on the train split's deciles, needs no labels, and is null if that split is empty.
    As a rule of thumb, a PSI under 0.1 is stable and one over 0.25 calls for retraining.
    """
    unpivoted = unpivot_columns(
        training_set, features, "feature", "double", keep=[PERIOD, "split"]
    )
    unpivoted = unpivoted.withColumn("value", F.round("value", DIGITS))
    train_counts = cumulative_counts(
        filter_splits(unpivoted, "train"), "value", ["feature"]
    )
    edges = broadcast(
        train_counts.groupBy("feature").agg(equal_frequency_edges(BINS).alias("edges"))
    )
    decile = quantile_bin("value", [col("edges")[i] for i in range(BINS - 1)])
    bins = range(1, BINS + 1)
    monthly_stats = (
        unpivoted.join(edges, "feature", "left")
        .withColumn("bin", decile)
        .groupBy(PERIOD, "feature", "split")
        .agg(
            count("*").alias("customers"),
            F.sum("value").alias("total"),
            *pivot_count_columns("bin", bins, "bin_"),
        )
    )

    def train_average(column: str) -> Column:
        """Divide the train split's sum of `column` by its row count. The window holds only one row per month."""
        sum_exprs = [
            F.sum(when(col("split") == "train", col(name)))
            for name in (column, "customers")
        ]
        return try_divide(
            *[total.over(Window.partitionBy("feature")) for total in sum_exprs]
        )

    def psi_term(column: str) -> Column:
        actual = greatest(col(column) / col("customers"), lit(MIN_BIN_SHARE))
        expected = greatest(train_average(column), lit(MIN_BIN_SHARE))
        return (actual - expected) * ln(actual / expected)

    psi = row_sum([psi_term(f"bin_{bin_no}") for bin_no in bins])
    return monthly_stats.select(
        PERIOD,
        "feature",
        "split",
        "customers",
        (col("total") / col("customers")).alias("month_mean"),
        train_average("total").alias("train_mean"),
        when(train_average("total").isNotNull(), psi).alias("stability_index"),
    )
