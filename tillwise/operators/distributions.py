"""Summary tables for histograms, box plots, density curves and error bars, computed without sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.numbers import sample_stddev
from tillwise.operators.joins import join_group_stats, broadcast_if_small
from tillwise.operators.quantiles import cumulative_counts, quantile, quartiles

WHISKER_IQR_MULTIPLIER = 1.5
Z_95 = 1.96

# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def _auto_bin_count(value_range: Column) -> Column:
    """Return an aggregate over `cumulative_counts` for the larger of the Sturges and Freedman-Diaconis bin counts.

    The Freedman-Diaconis count is capped at 2 * sqrt(n), since one extreme outlier could make it arbitrarily large.
    """
    n = F.sum("rows")
    fd_bins = zeroifnull(
        try_divide(value_range * cbrt(n), (quantile(0.75) - quantile(0.25)) * 2)
    )
    return ceil(greatest(log2(n) + 1, least(fd_bins, sqrt(n) * 2)))


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int | None,
    count_name: str,
    by: Sequence[str] = (),
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute an equal-width histogram per group, with `bin_no`, `lower_edge`, `upper_edge` and the count.

    Bins span `bounds` if given, otherwise each group's range, padded by 0.5 on each side for a constant group.
    Empty bins are included, and only the last bin includes its upper edge. If `bins` is None, the bin count
    is derived from each group's size and spread.
    """
    x = col("x")
    values = df.select(*by, col(value_col).cast("double").alias("x")).filter(
        x.isNotNull()
    )
    if bounds:
        values = values.filter(x.between(*bounds))
        start, end = (lit(float(bound)) for bound in bounds)
    else:
        padding = when(F.min(x) == F.max(x), 0.5).otherwise(0.0)
        start = F.min(x) - padding
        end = F.max(x) + padding
    source, bins_expr = (
        (values, lit(bins))
        if bins
        else (cumulative_counts(values, x, by), _auto_bin_count(end - start))
    )
    spec_exprs = [
        start.alias("low"),
        (end - start).alias("width"),
        bins_expr.cast("int").alias("bins"),
    ]
    bin_specs = broadcast_if_small(source.groupBy(*by).agg(*spec_exprs))

    low, width, num_bins, bin_no = map(col, ("low", "width", "bins", "bin_no"))
    bin_index = least(floor((x - low) * num_bins / width).cast("int"), num_bins - 1)
    assigned = join_group_stats(values, bin_specs, by).withColumn("bin_no", bin_index)
    all_bins = bin_specs.withColumn("bin_no", explode(sequence(lit(0), num_bins - 1)))
    edges = {
        "lower_edge": low + width * bin_no / num_bins,
        "upper_edge": low + width * (bin_no + 1) / num_bins,
    }
    binned = assigned.unionByName(all_bins, allowMissingColumns=True).withColumns(edges)
    return binned.groupBy(*by, "bin_no", *edges).agg(count(x).alias(count_name))


def box_stats(
    df: DataFrame, value_col: str, count_name: str, by: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per group: count, exact quartiles, whiskers and number of `outliers`.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box.
    """
    values = cumulative_counts(df, value_col, by)
    group_stats = values.groupBy(*by).agg(F.sum("rows").alias(count_name), *quartiles())
    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    x = col("x").cast("double")
    is_inlier = x.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        join_group_stats(values, broadcast_if_small(group_stats), by)
        .groupBy(*group_stats.columns)
        .agg(
            F.min(when(is_inlier, x)).alias("lower_whisker"),
            F.max(when(is_inlier, x)).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("outliers"),
        )
    )


def mean_interval(value_col: str, name: str = "mean") -> list[Column]:
    """Return aggregates for the mean and its 95% confidence interval, `mean_low` and `mean_high`.

    Uses the normal approximation, which a bootstrap interval converges to as groups grow.
    The bounds are null for a single row.
    """
    mean = avg(value_col)
    margin = sample_stddev(value_col) * Z_95 / sqrt(count(value_col))
    return [
        mean.alias(name),
        (mean - margin).alias("mean_low"),
        (mean + margin).alias("mean_high"),
    ]


def density_curves(
    df: DataFrame, value_col: str, by: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute each group's exact Gaussian kernel `density` on an evenly spaced grid of `x` across its range.

    The bandwidth follows Scott's rule. Each distinct value is evaluated only at grid points within the kernel
    cutoff, which narrows as the group grows. Groups with fewer than two distinct values are omitted.
    """
    bandwidth = stddev_samp(value_col) * F.pow(count(value_col), -0.2)
    kde_params = df.groupBy(*by).agg(
        count(value_col).alias("n"),
        F.min(value_col).cast("double").alias("low"),
        (F.max(value_col).cast("double") - F.min(value_col)).alias("width"),
        bandwidth.alias("bandwidth"),
    )
    kde_params = broadcast_if_small(kde_params.filter(col("width") > 0))
    values = (
        df.groupBy(*by, col(value_col).alias("x"))
        .agg(count("*").alias("rows"))
        .dropna(subset="x")
    )

    low = col("low")
    width = col("width")
    bandwidth = col("bandwidth")
    last = points - 1
    centre = (col("x") - low) / width * last
    radius = bandwidth * _KERNEL_CUTOFF / width * last
    support = sequence(
        greatest(floor(centre - radius), lit(0)),
        least(ceil(centre + radius), lit(last)),
    )
    grid_x = low + width * col("point_no") / last
    distance = (grid_x - col("x")) / bandwidth
    kernel = exp(distance * distance * -0.5) / (bandwidth * math.sqrt(2 * math.pi))

    def explode_grid(
        source: DataFrame, grid_indices: Column, density: Column
    ) -> DataFrame:
        exploded = source.withColumn(
            "point_no", explode(grid_indices.cast("array<int>"))
        )
        return exploded.select(
            *by, "point_no", grid_x.alias("x"), density.alias("density")
        )

    contributions = explode_grid(
        join_group_stats(values, kde_params, by),
        support,
        kernel * col("rows") / col("n"),
    )
    full_grid = explode_grid(kde_params, sequence(lit(0), lit(last)), lit(0.0))
    return (
        contributions.union(full_grid)
        .groupBy(*by, "point_no", "x")
        .agg(F.sum("density").alias("density"))
    )
