"""Train regression trees with different depths and minimum leaf sizes in shared passes over the data."""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import attrgetter

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)

from tillwise.ml.trees import (
    Bins,
    Block,
    Ensemble,
    TreeGrower,
    Sample,
    distinct_cells,
    grow,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _validate_examples(examples: DataFrame) -> DataFrame:
    """Add a lazily evaluated check that raises on null or non-finite labels and features, as MLlib does."""
    values = array_append(
        vector_to_array(col("features")), coalesce("label", lit(math.nan))
    )
    is_finite = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    validation_error = raise_error("a tree needs finite labels and features")
    return examples.withColumn(
        "label", when(is_finite, col("label")).otherwise(validation_error)
    )


def _cell_sums(
    common: Bins, binnings: Mapping[int | None, Bins], block: Block
) -> dict[int | None, tuple]:
    """Aggregate each fold's training rows into cells with their row count, label sum and sum of squared labels."""
    codes, labels, _, folds = block
    sums = {}
    for held_out_fold, bins in binnings.items():
        train_idx = np.flatnonzero(folds != held_out_fold)
        cells, row_to_cell = distinct_cells(
            bins.from_finer(common, codes.take(train_idx, axis=1))
        )
        sums[held_out_fold] = cells, *[
            np.bincount(row_to_cell, labels[train_idx] ** power) for power in range(3)
        ]
    return sums


def _iter_samples(sums: Mapping[int | None, tuple], keys: list) -> Iterator[Sample]:
    for held_out_fold, min_leaf in keys:
        yield (held_out_fold, min_leaf), *sums[held_out_fold]


def fit_trees(
    trees: Sequence, examples: DataFrame, binnings: Mapping[int | None, Bins]
) -> list[list[Ensemble]]:
    """Fit each `RegressionTree` once per held-out fold in `binnings`.

    A shallower tree is a truncation of a deeper one with the same minimum leaf size, so only the deepest are grown.
    """
    growers = {
        (fold, tree.min_leaf): TreeGrower(
            bins.sizes, 0, tree.max_depth, tree.min_leaf, len(bins.sizes), family=idx
        )
        for idx, (fold, bins) in enumerate(binnings.items())
        for tree in sorted(trees, key=attrgetter("max_depth"))
    }
    common = Bins.common(list(binnings.values()))
    blocks = common.blocks(_validate_examples(examples), similar_together=True)
    sums = blocks.map(partial(_cell_sums, common, binnings)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        fitted = grow(sums, sums.count(), growers, _iter_samples)
    finally:
        sums.unpersist()
    return [
        [
            Ensemble(bins, [fitted[fold, tree.min_leaf].top(tree.max_depth)], [1.0])
            for fold, bins in binnings.items()
        ]
        for tree in trees
    ]
