"""Random forest training that grows all trees in shared passes over the data."""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tillwise.ml.trees import (
    Bins,
    Block,
    Ensemble,
    TreeGrower,
    Sample,
    distinct_cells,
    grow,
    row_draws,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bootstrap_samples(
    common: Bins, binnings: Mapping[int | None, Bins], block: Block, keys: list
) -> Iterator[Sample]:
    """Yield a Poisson bootstrap sample for each tree, aggregated by cell (a distinct combination of feature bins)."""
    all_codes, all_labels, all_seeds, folds = block
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(float)
    for holdout_fold, fold_keys in groupby(keys, itemgetter(0)):
        train_idx = np.flatnonzero(folds != holdout_fold)
        cells, cell_idx = distinct_cells(
            binnings[holdout_fold].from_finer(common, all_codes.take(train_idx, axis=1))
        )
        labels = all_labels[train_idx]
        seeds = all_seeds[train_idx]
        for tree_no, tree_keys in groupby(fold_keys, itemgetter(1)):
            weights = poisson_lookup.take(row_draws(seeds, tree_no))
            counts = np.bincount(cell_idx, weights)
            sums = np.bincount(cell_idx, weights * labels)
            sampled_idx = np.flatnonzero(counts > 0)
            sample = (
                cells.take(sampled_idx, axis=1),
                counts.take(sampled_idx),
                sums.take(sampled_idx),
            )
            for key in tree_keys:
                yield key, *sample


def fit_forests(
    forests: Sequence, examples: DataFrame, binnings: Mapping[int | None, Bins]
) -> list[list[Ensemble]]:
    """Fit each `RandomForest` once per holdout fold in `binnings`.

    A tree's randomness depends only on its index, so smaller or shallower forests reuse the trees of larger ones.
    """

    def build_growers(forest, holdout_fold: int | None) -> dict[tuple, TreeGrower]:
        bin_counts = binnings[holdout_fold].sizes
        split_features = min(forest.split_features or len(bin_counts), len(bin_counts))
        make_grower = partial(
            TreeGrower,
            bin_counts,
            max_depth=forest.max_depth,
            min_leaf=forest.min_leaf,
            split_features=split_features,
        )
        families = [
            (holdout_fold, tree_no, split_features) for tree_no in range(forest.trees)
        ]
        return {
            (*family, forest.min_leaf): make_grower(tree_no, family=family)
            for tree_no, family in enumerate(families)
        }

    growers = {}
    forests_by_depth = sorted(forests, key=attrgetter("max_depth"))
    for holdout_fold in binnings:
        fold_growers = {
            key: grower
            for forest in forests_by_depth
            for key, grower in build_growers(forest, holdout_fold).items()
        }
        growers |= {
            key: fold_growers[key] for key in sorted(fold_growers, key=itemgetter(1))
        }
    common = Bins.common(list(binnings.values()))
    blocks = common.blocks(examples, similar_together=True).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        fitted_trees = grow(
            blocks,
            blocks.count(),
            growers,
            partial(_bootstrap_samples, common, binnings),
        )
    finally:
        blocks.unpersist()

    def build_ensemble(forest, holdout_fold: int | None) -> Ensemble:
        # On very small datasets a tree's bootstrap sample may be empty. Such trees are excluded from voting.
        trees = [
            fitted_trees[key].top(forest.max_depth)
            for key in build_growers(forest, holdout_fold)
        ]
        trees = [tree for tree in trees if not np.isnan(tree.value[0])] or trees
        return Ensemble(binnings[holdout_fold], trees, [1.0] * len(trees))

    return [
        [build_ensemble(forest, holdout_fold) for holdout_fold in binnings]
        for forest in forests
    ]
