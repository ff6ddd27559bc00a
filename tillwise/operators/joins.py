"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
)

from tillwise.functions import ColumnOrName, as_column
from tillwise.sources.workspace import materialize

MAX_BROADCAST_ROWS = 100_000

# A key is salted once it has about this many rows. Salting only the most frequent keys is enough, because
# each remaining key then holds under 0.1% of the rows; those keys are joined without splitting.
ROWS_PER_SPLIT = 10_000
MAX_SPLIT_KEYS = 1_000
MAX_SALT_BUCKETS = 10_000
_SAMPLED_ROWS_PER_SPLIT = 50


def join_group_stats(
    rows: DataFrame, stats: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join `stats`, which has one row per `by` group, to `rows` using null-safe key equality.

    No broadcast is forced: adaptive query execution (AQE) broadcasts `stats` if it is small at runtime,
    and otherwise splits skewed partitions of `rows`. Without `by`, the single row of `stats` is added
    through a scalar subquery.
    """
    if not by:
        stats_subquery = stats.select(struct(*stats.columns)).scalar()
        return rows.withColumn("_figures", stats_subquery).select(
            *rows.columns, "_figures.*"
        )
    key_aliases = {key: f"_{key}_twin" for key in by}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(stats.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    This avoids shuffling the other side of the join, which AQE would do before learning the size.
    """
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def join_features(
    spine: DataFrame, feature_tables: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left-join feature tables, each with one row per entity, to the entity spine."""
    return reduce(
        lambda joined, table: joined.join(table, list(on), "left"),
        feature_tables,
        spine,
    )


def hot_key_splits(
    rows: DataFrame, key: ColumnOrName, rows_per_split: int = ROWS_PER_SPLIT
) -> dict:
    """Map each key that is too frequent for one task to its number of salt buckets.

    Frequencies are estimated from a small sample. They affect only partitioning, never the join result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SPLIT / rows_per_split)
    counts = (
        rows.sample(fraction, seed=0)
        .select(as_column(key).alias("key"))
        .dropna()
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > fraction * rows_per_split)
        .orderBy(desc("count"))
        .limit(MAX_SPLIT_KEYS)
    )
    return {
        value: min(math.ceil(n / fraction / rows_per_split), MAX_SALT_BUCKETS)
        for value, n in hot_keys.collect()
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    splits: Mapping,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join, salting hot values of the first join key to spread them across tasks.

    Use this when `lookup` was just aggregated by the join key, since AQE cannot split skewed partitions there.
    `splits` comes from `hot_key_splits`. Only lookup rows for hot keys are replicated, once per salt bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if not splits:
        return facts.join(lookup, list(on), how)
    key = col(on[0])
    buckets_by_key = map_from_arrays(lit(list(splits)), lit(list(splits.values())))
    num_buckets = when(key.isin(*splits), element_at(buckets_by_key, key)).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
