"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` collect all distinct values of a group in one task. This module instead counts
values, computes distributed cumulative counts in value order, and derives quantiles with ordinary aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    percentile_approx,
    when,
)

from tillwise.functions import ColumnOrName, as_column
from tillwise.functions.numbers import row_sum
from tillwise.operators.reshaping import unpivot_columns
from tillwise.operators.running import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def cumulative_counts(
    df: DataFrame, value_col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null value `x`, with `rows`, `rows_so_far` and `rows_total`."""
    values = df.select(*by, as_column(value_col).alias("x")).filter(
        col("x").isNotNull()
    )
    counts = values.groupBy(*by, "x").agg(count("*").alias("rows"))
    return running_totals(counts, ["rows"], ["x"], by)


def value_at(position: Column) -> Column:
    """Return an aggregate over `cumulative_counts` for the value at a zero-based position in ascending order."""
    return F.min(when(col("rows_so_far") > position, col("x")))


def quantile(p: float) -> Column:
    """Return an aggregate over `cumulative_counts` for quantile `p`, linearly interpolated at position p(n - 1)."""
    position = (col("rows_total") - 1) * p
    lower, upper = (
        value_at(round_fn(position)).cast("double") for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position % 1)


def quartiles() -> list[Column]:
    """Return aggregates over `cumulative_counts` for `q1`, `median` and `q3`."""
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def median(df: DataFrame, column: str) -> float | None:
    """Compute the exact median of a column."""
    return cumulative_counts(df, column).agg(quantile(0.5)).first()[0]


def equal_frequency_edges(bins: int) -> Column:
    """Return an aggregate over `cumulative_counts` for the array of inner equal-frequency bin edges.

    The edges are the values at positions k(n - 1) // bins, for k from 1 to bins - 1.
    """
    return array(
        *[value_at(expr(f"{k} * (rows_total - 1) div {bins}")) for k in range(1, bins)]
    )


def exact_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[int]]:
    """Compute the exact inner edges of equal-frequency bins for each of the given integer columns."""
    values = cumulative_counts(
        unpivot_columns(df, columns, "column", "bigint"), "value", by=["column"]
    )
    edges = dict(values.groupBy("column").agg(equal_frequency_edges(bins)).collect())
    return {column: edges.get(column, [0] * (bins - 1)) for column in columns}


def approx_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[int]]:
    """Approximate `exact_edges` in one pass using fixed-size sketches, without shuffling the values."""
    probabilities = [k / bins for k in range(1, bins)]
    edges = df.agg(
        *[
            percentile_approx(column, probabilities, SKETCH_ACCURACY)
            for column in columns
        ]
    ).first()
    return {
        column: column_edges or [0] * len(probabilities)
        for column, column_edges in zip(columns, edges)
    }


def quantile_bin(value_col: ColumnOrName, edges: Sequence[float | Column]) -> Column:
    """Return the bin number, defined as 1 plus the number of edges below the value.

    Equal values share a bin, and duplicate edges produce empty bins.
    """
    return row_sum(
        [lit(1), *[(as_column(value_col) > edge).cast("int") for edge in edges]]
    )
