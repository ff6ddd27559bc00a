"""Per-group deduplication, modes and frequencies, using partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from tillwise.functions import ColumnOrName
from tillwise.functions.numbers import percent
from tillwise.operators.joins import join_group_stats
from tillwise.operators.reshaping import NamedColumns, unpivot_columns


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in ascending `order_by` order. Tied rows must be exact duplicates.

    Each column has its own aggregate, so unused columns are pruned before the shuffle.
    """
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        min_by(column, sort_key).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def group_modes(
    df: DataFrame,
    keys: Sequence[str],
    modes: Mapping[str, str],
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the mode of several columns for each key, ignoring nulls and breaking ties by lowest value.

    `modes` maps output names to columns. `distinct` does the same for distinct counts, which are computed
    in the same pass. Values are counted first, so no task has to buffer all values of a key.
    """
    distinct = distinct or {}
    columns = list(dict.fromkeys([*modes.values(), *distinct.values()]))
    counts = df.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).count()

    def mode_expr(column: str):
        candidate = when(col(column).isNotNull(), struct(-col("count"), column))
        return F.min(candidate)[column]

    return counts.groupBy(*keys).agg(
        *[mode_expr(column).alias(name) for name, column in modes.items()],
        *[count(column).alias(name) for name, column in distinct.items()],
    )


def with_group_total(
    counts: DataFrame, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of a column over each `by` group, or over all rows."""
    return join_group_stats(
        counts, counts.groupBy(*by).agg(F.sum(column).alias(name)), by
    )


def with_percent(
    counts: DataFrame, column: str, by: Sequence[str] = (), name: str = "percent"
) -> DataFrame:
    """Add each row's percentage of its group's total."""
    with_totals = with_group_total(counts, column, "_total", by)
    return with_totals.withColumn(name, percent(column, "_total")).drop("_total")


def value_counts(
    df: DataFrame, dimensions: NamedColumns, count_name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build frequency tables for several columns in one pass, with `dimension`, `value`, the count and `percent`.

    Nulls are excluded from both the output and the totals.
    """
    unpivoted = unpivot_columns(df, dimensions, "dimension", "string", keep=by).filter(
        col("value").isNotNull()
    )
    counts = unpivoted.groupBy(*by, "dimension", "value").agg(
        count("*").alias(count_name)
    )
    return with_percent(counts, count_name, by=[*by, "dimension"])
