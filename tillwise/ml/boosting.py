"""Gradient boosting with log loss, following MLlib's algorithm, that trains many models in shared passes.

A row's margin is half its log odds. The first tree is fit to the labels encoded as -1 or 1 and has weight 1; each
later tree is fit to the negative gradient of the loss at the current margins.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tillwise.ml.trees import (
    Bins,
    Block,
    Ensemble,
    TreeGrower,
    Sample,
    Tree,
    grow,
    row_draws,
)
from tillwise.sources.workspace import get_shared_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds the lineage, so a lost block of margins is recomputed from at most this many trees.
_TREES_PER_CHECKPOINT = 25

# A block's training rows: (holdout fold, bin codes, labels as -1 or 1, seeds, margins keyed by fit index).
_BlockState = tuple[
    int | None, np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]
]


@dataclass(frozen=True)
class _FitConfig:
    """The `BoostedTrees` hyperparameters for a fit with one fold held out."""

    left_out: int | None
    sizes: np.ndarray
    trees: int
    depth: int
    rate: float
    row_share: float
    feature_share: float
    min_leaf: int

    def growth(self, tree_no: int) -> TreeGrower:
        split_features = math.ceil(self.feature_share * len(self.sizes))
        return TreeGrower(
            self.sizes,
            tree_no,
            self.depth,
            self.min_leaf,
            split_features,
            subtract=True,
        )

    def weight(self, tree_no: int) -> float:
        return self.rate if tree_no else 1.0


def _training_rows_by_fold(
    common: Bins, binnings: Mapping[int | None, Bins], block: Block
) -> Iterator[_BlockState]:
    codes, labels, seeds, folds = block
    for holdout_fold, bins in binnings.items():
        train_idx = np.flatnonzero(folds != holdout_fold)
        signed_labels = (2 * labels[train_idx] - 1).astype(np.int8)
        yield holdout_fold, bins.from_finer(
            common, codes.take(train_idx, axis=1)
        ), signed_labels, seeds[train_idx], {}


def _pseudo_residuals(signed_labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Compute `4 * signed_labels / (1 + exp(2 * signed_labels * margins))`.

    Uses in-place operations because it runs on every row in every pass.
    """
    values = 2 * signed_labels * margins
    np.exp(values, out=values)
    values += 1
    return np.divide(4 * signed_labels, values, out=values)


def _iter_samples(
    fits: Sequence[_FitConfig], tree_no: int, rows: _BlockState, keys: list[int]
) -> Iterator[Sample]:
    holdout_fold, codes, signed_labels, seeds, margins = rows
    for key in keys:
        if fits[key].left_out != holdout_fold:
            continue
        targets = (
            _pseudo_residuals(signed_labels, margins[key])
            if tree_no
            else signed_labels.astype(float)
        )
        if fits[key].row_share < 1:
            sampled_idx = np.flatnonzero(
                row_draws(seeds, tree_no) < fits[key].row_share * 2**16
            )
            yield key, codes.take(sampled_idx, axis=1), None, targets.take(sampled_idx)
        else:
            yield key, codes, None, targets


def _update_margins(
    fits: Sequence[_FitConfig],
    tree_no: int,
    trees: Mapping[int, Tree],
    rows: _BlockState,
) -> _BlockState:
    holdout_fold, codes, signed_labels, seeds, margins = rows
    fold_keys = [key for key in trees if fits[key].left_out == holdout_fold]
    new_margins = {
        key: margins.get(key, 0.0)
        + fits[key].weight(tree_no) * trees[key].predict(codes)
        for key in fold_keys
    }
    return holdout_fold, codes, signed_labels, seeds, new_margins


def _boost_distributed(
    fits: Sequence[_FitConfig], rows: RDD, num_blocks: int
) -> list[list[Tree]]:
    """Train all models with one shared pass per tree level, keeping the margins with their blocks on the executors."""
    fitted_trees, cached_rdds = [[] for _ in fits], []
    try:
        for tree_no in range(max(fit.trees for fit in fits)):
            cached_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
            if tree_no and tree_no % _TREES_PER_CHECKPOINT == 0:
                rows.checkpoint()
            growers = {
                key: fit.growth(tree_no)
                for key, fit in enumerate(fits)
                if tree_no < fit.trees
            }
            trees = grow(
                rows, num_blocks, growers, partial(_iter_samples, fits, tree_no)
            )
            if tree_no:
                cached_rdds.pop(0).unpersist()
            for key, tree in trees.items():
                fitted_trees[key].append(tree)
            rows = rows.map(partial(_update_margins, fits, tree_no, trees))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return fitted_trees


def _boost_single_block(
    fits: Sequence[_FitConfig], task: tuple[int, _BlockState]
) -> Iterator[tuple[int, list[dict]]]:
    """Train one model within a task, avoiding a Spark job per step, since a single block has no histograms to merge."""
    key, rows = task
    if fits[key].left_out != rows[0]:
        return
    tree_dicts = []
    for tree_no in range(fits[key].trees):
        grower = fits[key].growth(tree_no)
        tree = Tree.root(len(fits[key].sizes))
        _, *sample = next(_iter_samples(fits, tree_no, rows, [key]))
        while tree.open_nodes:
            tree = grower.deepened(tree, [grower.histogram(tree, *sample)])
        rows = _update_margins(fits, tree_no, {key: tree}, rows)
        tree_dicts.append(vars(tree))
    yield key, tree_dicts


def boost(
    boosters: Sequence, examples: DataFrame, binnings: Mapping[int | None, Bins]
) -> list[dict]:
    """Fit each `BoostedTrees` once per holdout fold in `binnings`. Each resulting `Ensemble` predicts margins."""
    get_shared_folder(examples.sparkSession)
    fits = [
        _FitConfig(fold, bins.sizes, **asdict(booster))
        for booster in boosters
        for fold, bins in binnings.items()
    ]
    common = Bins.common(list(binnings.values()))
    blocks = common.blocks(examples).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        num_blocks = blocks.count()
        rows = blocks.flatMap(partial(_training_rows_by_fold, common, binnings))
        if num_blocks > 1:
            fitted_trees = _boost_distributed(fits, rows, num_blocks)
        else:
            tasks = blocks.context.parallelize(range(len(fits)), len(fits)).cartesian(
                rows
            )
            results = dict(tasks.flatMap(partial(_boost_single_block, fits)).collect())
            fitted_trees = [
                [Tree(**fields) for fields in results[key]] for key in range(len(fits))
            ]
    finally:
        blocks.unpersist()
    ensembles = [{} for _ in boosters]
    for key, (fit, trees) in enumerate(zip(fits, fitted_trees)):
        weights = [fit.weight(tree_no) for tree_no in range(fit.trees)]
        ensembles[key // len(binnings)][fit.left_out] = Ensemble(
            binnings[fit.left_out], trees, weights
        )
    return ensembles
