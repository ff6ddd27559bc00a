"""Running totals and row numbers for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillwise.functions import ColumnOrName
from tillwise.operators.joins import join_group_stats
from tillwise.sources.workspace import materialize


def running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total, `<column>_so_far`, and a group total, `<column>_total`, for each column.

    `order_by` must have no ties within a `by` group. Rows are split into range partitions of similar size.
    Each partition computes local sums and adds the same group's offsets from other partitions.
    """
    # Range bounds are sampled, so checkpoint to keep partition assignments stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )

    # Safe to broadcast: only groups that cross a partition boundary have offsets, so at most two rows per partition.
    offsets = broadcast(_slice_offsets(partitioned, columns, by))
    partition_window = Window.partitionBy(*by, "_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_exprs = []
    for column in columns:
        sum_exprs += [
            (
                zeroifnull(f"_{column}_earlier") + F.sum(column).over(running_window)
            ).alias(f"{column}_so_far"),
            coalesce(f"_{column}_overall", F.sum(column).over(partition_window)).alias(
                f"{column}_total"
            ),
        ]
    return join_group_stats(partitioned, offsets, [*by, "_slice"], "left").select(
        *df.columns, *sum_exprs
    )


def _slice_offsets(
    partitioned: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(*by, "_slice").agg(
        *[F.sum(column).alias(column) for column in columns]
    )
    offsets = partition_totals.select(
        *by,
        "_slice",
        count("*").over(group_window).alias("_slices"),
        *[
            F.sum(column).over(preceding_window).alias(f"_{column}_earlier")
            for column in columns
        ],
        *[
            F.sum(column).over(group_window).alias(f"_{column}_overall")
            for column in columns
        ],
    )
    return offsets.filter(col("_slices") > 1).drop("_slices")


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = running_totals(df.withColumn("_row", lit(1)), ["_row"], order_by, by)
    return numbered.select(*df.columns, col("_row_so_far").alias(name))
