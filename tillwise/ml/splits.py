"""Assign rows to dataset splits and folds by hashing their keys, independent of row order and file layout."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit

from tillwise.functions.labels import first_match
from tillwise.functions.numbers import hash_fraction
from tillwise.operators.running import with_row_number


def random_split(
    keys: Sequence[str], fractions: Mapping[str, float], seed: int
) -> Column:
    """Return each row's split name. Split proportions approximate `fractions` in any large group of rows."""
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"shares must not be negative and must sum to 1: {dict(fractions)}"
        )
    key_hash = hash_fraction(keys, seed)
    bounds = dict(zip(fractions, accumulate(fractions.values())))
    return first_match(
        {name: key_hash < bound for name, bound in bounds.items()},
        default=list(fractions)[-1],
    )


def random_fold(keys: Sequence[str], folds: int, seed: int) -> Column:
    """Return each row's zero-based fold index, independent of `random_split` even with the same seed."""
    return floor(hash_fraction([lit("fold"), *keys], seed) * folds).cast("int")


def with_stratified_fold(
    df: DataFrame, label_col: str, keys: Sequence[str], folds: int, seed: int
) -> DataFrame:
    """Assign `fold` round-robin in hash order within each class, so class counts differ by at most one across folds."""
    numbered_df = with_row_number(
        df, "_turn", [hash_fraction(keys, seed), *keys], by=[label_col]
    )
    return numbered_df.withColumn("fold", (col("_turn") % folds).cast("int")).drop(
        "_turn"
    )
