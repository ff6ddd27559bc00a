"""Top-k selection, per-group sampling and ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from tillwise.functions import ColumnOrName
from tillwise.functions.numbers import hash_fraction
from tillwise.operators.joins import join_group_stats, broadcast_if_small


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `name`. `order_by` must have no ties.

    Each task keeps only its local top `k` rows per group before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn(name, row_number).filter(col(name) <= k)


def sample_per_group(
    df: DataFrame, size: int, key: str, name: str, by: Sequence[str], seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of up to `size` rows per group. `key` must uniquely identify a row."""
    return top_k(df, size, [hash_fraction([*by, key], seed), key], name, by)


def keep_max_per_group(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows where `column` equals the group maximum, including all ties."""
    group_max = df.groupBy(*by).agg(F.max(column).alias("_largest"))
    return (
        join_group_stats(df, group_max, by)
        .filter(col(column) == col("_largest"))
        .drop("_largest")
    )


def rank_by_count(
    counts: DataFrame, column: str, name: str, by: Sequence[str]
) -> DataFrame:
    """Add each row's rank within its group by descending count. Ties share a rank and leave gaps, as in SQL `RANK`.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(desc(column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("_ties").over(preceding_window)) + 1).cast("int")
    ranks = (
        counts.groupBy(*by, column)
        .agg(count("*").alias("_ties"))
        .select(*by, column, rank.alias(name))
    )
    return join_group_stats(counts, broadcast_if_small(ranks), [*by, column])
