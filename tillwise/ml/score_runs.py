"""Exact pairwise AUC: compares all positive scores with all negative scores without shuffling one row per score.

Each task sorts its scores into runs. A group's runs are split into slices at shared range boundaries, and Spark
shuffles the pieces of each slice together. The boundaries only affect load balancing; the counts are always exact.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillwise.operators.joins import join_group_stats, broadcast_if_small
from tillwise.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN_ROWS = 250_000

# Sampling intervals: each run samples every Nth distinct score (`_marks`); every Mth sample in a group starts a slice.
_SCORES_PER_MARK, _MARKS_PER_SLICE = 1_000, 1_000

# A serialized run: distinct scores in ascending order, and the positive and negative row counts for each.
_RUN_SCHEMA = "_scores binary, _counts binary"


def _sum_counts_by_score(
    scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return distinct_scores, np.column_stack(
        [np.bincount(inverse, class_counts) for class_counts in counts.T]
    )


def _deserialize_run(
    scores: pa.Scalar, counts: pa.Scalar
) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(scores.as_py())
    count_bytes = counts.as_py()
    return values, np.frombuffer(
        count_bytes, f"u{len(count_bytes) // len(values) // 2}"
    ).reshape(-1, 2)


def _row(keys: pa.RecordBatch | pa.Table, **values) -> pa.RecordBatch:
    columns = {
        **dict(zip(keys.schema.names, keys.columns)),
        **{name: [value] for name, value in values.items()},
    }
    return pa.table(columns).combine_chunks().to_batches()[0]


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_runs(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        keys = table.schema.names[:-2]
        groups = table.group_by(keys, use_threads=False).aggregate(
            [("_score", "list"), ("_class", "list")]
        )
        for i, (scores, classes) in enumerate(
            zip(groups["_score_list"], groups["_class_list"])
        ):
            scores, counts = _sum_counts_by_score(
                scores.values.to_numpy(), (classes.values.to_numpy() == [[1], [0]]).T
            )
            counts = counts.astype(np.min_scalar_type(int(counts.max())))
            samples = scores[::_SCORES_PER_MARK].tolist()
            group_key = groups.select(keys).slice(i, 1)
            yield _row(
                group_key,
                _scores=scores.tobytes(),
                _counts=counts.tobytes(),
                _marks=samples,
            )

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch.filter(batch["_score"].is_valid()))
        row_count += len(buffer[-1])
        if row_count >= _RUN_ROWS:
            yield from flush_runs(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield from flush_runs(buffer)


def _split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        scores, counts = _deserialize_run(run["_scores"][0], run["_counts"][0])
        offsets = np.searchsorted(scores, run["_bounds"][0].as_py())
        group_key = run.select(run.schema.names[:-3])
        for slice_id, (start, end) in enumerate(pairwise([0, *offsets, len(scores)])):
            if start < end:
                span = slice(start, end)
                yield _row(
                    group_key,
                    _slice=slice_id,
                    _scores=scores[span].tobytes(),
                    _counts=counts[span].tobytes(),
                )


def _merged(pieces: pa.Table) -> pa.Table:
    _, counts = _sum_counts_by_score(
        *map(
            np.concatenate,
            zip(*map(_deserialize_run, pieces["_scores"], pieces["_counts"])),
        )
    )
    n_pos, n_neg = counts.T
    keys = pieces.select(pieces.schema.names[:-2]).slice(0, 1)
    u_stat = (n_pos * (n_neg.cumsum() - n_neg / 2)).sum()
    return pa.Table.from_batches(
        [_row(keys, _ones=n_pos.sum(), _zeros=n_neg.sum(), _wins=u_stat)]
    )


def pairwise_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str], name: str
) -> DataFrame:
    """Compute each group's AUC as the fraction of positive-negative pairs in which the positive scores higher.

    Ties count as half, and rows with a null score are ignored. The result is null if there are no pairs.
    """
    # Arrow needs at least one grouping key.
    keys = list(by) or ["_all"]
    class_col = (
        when(col(label) == 1, 1)
        .when(col(label) == 0, 0)
        .otherwise(-1)
        .cast("byte")
        .alias("_class")
    )
    scored_df = df.withColumn("_all", lit(0)).select(
        *keys, col(score).cast("double").alias("_score"), class_col
    )

    def build_schema(ddl: str) -> StructType:
        return StructType(
            scored_df.schema.fields[: len(keys)] + StructType.fromDDL(ddl).fields
        ).toNullable()

    runs = scored_df.mapInArrow(
        _build_sorted_runs, build_schema(f"{_RUN_SCHEMA}, _marks array<double>")
    ).persist()
    try:
        samples = sort_array(flatten(collect_list("_marks")))
        bounds = runs.groupBy(*keys).agg(
            F.filter(samples, lambda _, i: i % _MARKS_PER_SLICE == 0).alias("_bounds")
        )
        joined = join_group_stats(runs.drop("_marks"), broadcast_if_small(bounds), keys)
        pieces = joined.mapInArrow(
            _split_runs, build_schema(f"_slice bigint, {_RUN_SCHEMA}")
        ).groupBy(*keys, "_slice")
        totals_schema = build_schema(
            "_slice bigint, _ones double, _zeros double, _wins double"
        )
        slices = materialize(pieces.applyInArrow(_merged, totals_schema))
    finally:
        runs.unpersist()
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = slices.withColumn(
        "_wins", col("_wins") + col("_ones") * zeroifnull(F.sum("_zeros").over(window))
    )
    return slices.groupBy(*by).agg(
        try_divide(F.sum("_wins"), F.sum("_ones") * F.sum("_zeros")).alias(name)
    )
