"""Grid binning of low-dimensional points. The number of cells is bounded regardless of the number of points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    try_divide,
    var_pop,
)

from tillwise.functions.numbers import row_sum
from tillwise.operators.joins import join_group_stats


def grid_cells(
    points: DataFrame, columns: Sequence[str], max_cells: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-empty cell's count (`points`), centroid (`centre`) and mean squared distance to it (`spread`).

    Each `by` group gets a grid of at most `max_cells` over its own range. The per-group ranges are broadcast,
    so `by` must have low cardinality, such as a cluster ID.
    """
    num_bins = max(1, int(max_cells ** (1 / len(columns))))
    ranges = points.groupBy(*by).agg(
        *[F.min(column).alias(f"_{column}_low") for column in columns],
        *[
            (F.max(column) - F.min(column)).alias(f"_{column}_width")
            for column in columns
        ],
    )
    scaled_coords = [
        try_divide(col(column) - col(f"_{column}_low"), f"_{column}_width")
        for column in columns
    ]
    bin_indices = [
        least(floor(coord * num_bins), lit(num_bins - 1)) for coord in scaled_coords
    ]
    return (
        join_group_stats(points, broadcast(ranges) if by else ranges, by)
        .groupBy(*by, *bin_indices)
        .agg(
            count("*").alias("points"),
            array(*map(avg, columns)).alias("centre"),
            row_sum([var_pop(column) for column in columns]).alias("spread"),
        )
        .select(*by, "points", "centre", "spread")
    )
