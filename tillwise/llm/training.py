"""Helpers for selecting labelled training data for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 40


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set by `doc_id`, excluded from all training. Null ids are not held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def doc_random_value() -> Column:
    """Return a deterministic pseudorandom value in [0, 1) for each `doc_id`."""
    return pmod(xxhash64(col("doc_id").cast("long")), _HASH_BUCKETS) / _HASH_BUCKETS


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) row per document whose `label_col` is 0 or 1. Conflicting labels resolve to 1."""
    typed_df = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    valid_df = typed_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
