"""Association between categorical features and an outcome: chi-square test and weight of evidence."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    try_divide,
    when,
)

from tillwise.functions.numbers import row_sum
from tillwise.operators.joins import join_group_stats
from tillwise.operators.reshaping import NamedColumns, unpivot_columns
from tillwise.sources.workspace import create_small_dataframe

YATES_CORRECTION = 0.5
MIN_P_VALUE = 1e-300


def contingency_table(
    df: DataFrame, group_col: str, outcomes: Mapping[str, Column], count_name: str
) -> DataFrame:
    """Return the total count, observed outcome counts and `expected_<outcome>` counts for each group.

    `outcomes` must be mutually exclusive conditions. Expected counts assume independence.
    Groups that match no outcome are dropped.
    """
    observed = df.groupBy(group_col).agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    observed = observed.select(
        group_col, row_sum(list(outcomes)).alias(count_name), *outcomes
    )
    totals = observed.agg(
        *[F.sum(name).alias(f"_all_{name}") for name in (count_name, *outcomes)]
    )
    group_size = col(count_name).cast("double")
    grand_total = col(f"_all_{count_name}")
    expected = [
        (group_size * col(f"_all_{name}") / grand_total).alias(f"expected_{name}")
        for name in outcomes
    ]
    return join_group_stats(observed.filter(group_size > 0), totals).select(
        *observed.columns, *expected
    )


@dataclass(frozen=True)
class ChiSquare:
    """Result of a chi-square test of independence."""

    statistic: float
    degrees_of_freedom: int

    @property
    def p_value(self) -> float:
        """Upper-tail probability, computed with the closed form for integer degrees of freedom."""
        half_statistic = self.statistic / 2
        if half_statistic == 0:
            return 1.0
        num_terms, is_odd = divmod(self.degrees_of_freedom, 2)
        tail_prob = math.erfc(math.sqrt(half_statistic)) if is_odd else 0.0
        for term in range(num_terms):
            power = term + is_odd / 2
            tail_prob += math.exp(
                power * math.log(half_statistic)
                - half_statistic
                - math.lgamma(power + 1)
            )
        return min(tail_prob, 1.0) if tail_prob >= MIN_P_VALUE else 0.0


def chi_square_test(
    table: DataFrame, outcomes: Sequence[str], yates: bool = True
) -> ChiSquare | None:
    """Run Pearson's chi-square test on a `contingency_table`.

    Returns None if there are fewer than two groups or an outcome never occurs. With one degree of freedom,
    Yates's continuity correction is applied unless `yates` is False.
    """

    def statistic_expr(correction: float) -> Column:
        terms = []
        for name in outcomes:
            deviation = greatest(
                F.abs(col(name) - col(f"expected_{name}")) - correction, lit(0.0)
            )
            terms.append(try_divide(deviation * deviation, f"expected_{name}"))
        return F.sum(row_sum(terms))

    num_groups, raw, corrected = table.agg(
        count("*"), statistic_expr(0.0), statistic_expr(YATES_CORRECTION)
    ).first()
    dof = (num_groups - 1) * (len(outcomes) - 1)
    if dof < 1 or raw is None:
        return None
    return ChiSquare(corrected if yates and dof == 1 else raw, dof)


def weight_of_evidence(df: DataFrame, features: NamedColumns, target: str) -> DataFrame:
    """Compute the weight of evidence for each `feature` and `value`, with target 0 as good and 1 as bad.

    `woe` is the log ratio of the value's share of good rows to its share of bad rows, and `iv` is its
    contribution to the feature's information value. Both are 0 if the value has no good rows or no bad rows.
    """
    unpivoted = unpivot_columns(df, features, "feature", "string", keep=[target])
    counts = unpivoted.groupBy("feature", "value").agg(
        count("*").alias("all_rows"),
        count_if(col(target) == 0).alias("good"),
        count_if(col(target) == 1).alias("bad"),
    )
    sum_exprs = [
        F.sum(name).alias(f"_all_{name}") for name in ("all_rows", "good", "bad")
    ]
    shares = join_group_stats(
        counts, counts.groupBy("feature").agg(*sum_exprs), ["feature"]
    ).select(
        *counts.columns,
        try_divide("all_rows", "_all_all_rows").alias("share"),
        try_divide("bad", "all_rows").alias("bad_rate"),
        try_divide("good", "_all_good").alias("good_dist"),
        try_divide("bad", "_all_bad").alias("bad_dist"),
    )
    good_dist = col("good_dist")
    bad_dist = col("bad_dist")
    has_both_classes = (good_dist > 0) & (bad_dist > 0)
    return shares.withColumns(
        {
            "woe": when(has_both_classes, ln(good_dist / bad_dist)).otherwise(0.0),
            "iv": when(
                has_both_classes, ln(good_dist / bad_dist) * (good_dist - bad_dist)
            ).otherwise(0.0),
        }
    )


def information_value(
    df: DataFrame, features: Sequence[str], target: str, digits: int = 6
) -> DataFrame:
    """Compute the `information_value` of each feature.

    Each distinct value, including null, is its own bin. Floating-point features are rounded first.
    """
    dtypes = dict(df.dtypes)
    bins = {
        name: F.round(name, digits) if dtypes[name] in ("float", "double") else name
        for name in features
    }
    defaults = create_small_dataframe(
        df.sparkSession, [(name, 0.0) for name in features], "feature string, iv double"
    )
    contributions = (
        weight_of_evidence(df, bins, target)
        .select("feature", "iv")
        .unionByName(defaults)
    )
    return contributions.groupBy("feature").agg(
        F.round(F.sum("iv"), digits).alias("information_value")
    )
