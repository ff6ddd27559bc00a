"""Histogram-based training of multiple squared-error trees in shared passes over the data.

Features are binned once, using MLlib's algorithm. In each pass, tasks build partial histograms by tree, open node and
bin; Spark merges them per node, and each open node takes its best split (Panda et al., 2009). MLlib runs these
passes for one model at a time, whereas here they are shared by all candidates and folds of a search.
"""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are estimated from a sample of about `_EDGE_ROWS` rows. Training still uses all rows.
_BINS, _EDGE_ROWS = 32, 10_000

# These limits keep a task's arrays small enough to fit in the CPU cache.
_BLOCK_ROWS, _JOINT_BINS = 100_000, 1_024

# If a pass can fill at most this many bins across all tasks, collecting the histograms is cheaper than a shuffle.
_COLLECTED_BINS = 1_500_000

# Histograms for a wide level are merged in slices of this many nodes, so that no single task receives them all.
_SLICE_NODES = 512

# A batch of examples: bin codes (features x examples), labels, random seeds and folds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# One tree's training data in a block: the tree key, the bin codes, and the row count (None means 1) and label sum
# for each column of codes, optionally followed by the sums of squared labels.
Sample = tuple[Hashable | np.ndarray | None, ...]


@dataclass(frozen=True)
class Bins:
    """Ascending bin `edges` for each feature. A value equal to an edge falls in the lower bin."""

    edges: list[np.ndarray]

    @classmethod
    def learn(cls, examples: DataFrame, most: int = _BINS) -> "Bins":
        """Fit up to `most` quantile bins per feature, or one bin per value for low-cardinality features."""
        fraction = min(1.0, _EDGE_ROWS / max(1, examples.count()))
        # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
        sampled = (
            examples.sample(fraction=fraction, seed=0)
            .select(vector_to_array(col("features")))
            .collect()
        )
        if not sampled:
            raise ValueError("there are no examples to grow trees from")
        return cls(
            [_edges(values, most) for values in np.array([row[0] for row in sampled]).T]
        )

    @classmethod
    def common(cls, binnings: Sequence["Bins"]) -> "Bins":
        """Merge the binnings by taking the union of their edges for each feature."""
        return cls(
            [
                np.unique(np.concatenate(edges))
                for edges in zip(*[bins.edges for bins in binnings])
            ]
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def of(self, features: pa.Array) -> np.ndarray:
        """Convert feature vectors to bin codes with shape (features, examples)."""
        values = features.flatten().to_numpy().reshape(len(features), len(self.edges)).T
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, values)], self._type
        )

    def from_finer(self, finer: "Bins", codes: np.ndarray) -> np.ndarray:
        """Map `codes` from a finer binning to this one. The edges of `finer` must be a superset of these edges."""
        lookups = [
            np.searchsorted(coarse, np.append(fine, np.inf))
            for coarse, fine in zip(self.edges, finer.edges)
        ]
        return np.array(
            [
                lookup.astype(self._type).take(fine_codes)
                for lookup, fine_codes in zip(lookups, codes)
            ]
        )

    @property
    def _type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.edges)))

    def blocks(self, examples: DataFrame, similar_together: bool = False) -> RDD:
        """Bin the examples into an RDD of `Block`s, optionally sorted by bin codes. Seeds depend on row position."""
        feature_order = np.argsort(self.sizes, kind="stable")
        dtype = self._type

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = pa.py_buffer(
                    self.of(batch.column(0))[feature_order].T.tobytes()
                )
                cells = pa.Array.from_buffers(
                    pa.binary(len(feature_order) * dtype.itemsize),
                    len(batch),
                    [None, codes],
                )
                yield pa.record_batch(
                    [cells.cast(pa.binary()), *batch.columns[1:]], batch.schema.names
                )

        def deserialize_block(row: Sequence[bytes]) -> Block:
            cells, *rest = map(
                np.frombuffer, row, (dtype, np.float64, np.uint64, np.int32)
            )
            return (
                np.ascontiguousarray(
                    cells.reshape(-1, len(feature_order)).T[np.argsort(feature_order)]
                ),
                *rest,
            )

        df = examples.select(
            vector_to_array(col("features")).alias("cell"),
            col("label").cast("double"),
            xxhash64(monotonically_increasing_id()).alias("seed"),
            (col("fold") if "fold" in examples.columns else lit(0))
            .cast("int")
            .alias("fold"),
        ).mapInArrow(bin_batches, "cell binary, label double, seed bigint, fold int")
        if similar_together:
            df = df.repartitionByRange(examples.rdd.getNumPartitions(), "cell", "seed")
            df = df.sortWithinPartitions("cell", "seed")
        return df.mapInArrow(
            _serialize_blocks, "cell binary, label binary, seed binary, fold binary"
        ).rdd.map(deserialize_block)


def _edges(values: np.ndarray, most: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= most:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target = len(values) / most
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += len(values) / most
    return np.array(edges)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine Arrow batches into blocks and serialize each block as a single row of binary columns."""

    def serialize_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        cells, *numeric_columns = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        columns = [b"".join(cells), *[column.tobytes() for column in numeric_columns]]
        return pa.record_batch([[column] for column in columns], buffer[0].schema.names)

    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BLOCK_ROWS:
            yield serialize_block(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield serialize_block(buffer)


def distinct_cells(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bin vectors (cells) and each row's cell index. No split can separate rows in one cell."""
    order = np.lexsort(codes)
    sorted_codes = codes.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    row_to_cell = np.empty_like(order)
    is_first[1:] = (sorted_codes[:, 1:] != sorted_codes[:, :-1]).any(axis=0)
    row_to_cell[order] = is_first.cumsum() - 1
    return sorted_codes.compress(is_first, axis=1), row_to_cell


def row_draws(seeds: np.ndarray, tree_no: int) -> np.ndarray:
    """Return a pseudorandom integer in [0, 2**16) per row, determined only by the row's seed and `tree_no`."""
    multiplier = np.random.SeedSequence(tree_no).generate_state(
        1, np.uint64
    ) | np.uint64(1)
    return (seeds * multiplier >> np.uint64(48)).view(np.int64)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored in level order. Rows go to a node's `child`, or to `child + 1` if their bin exceeds `cut`.

    A leaf is its own child. The last `open_nodes` may still split. `gains` is the error reduction by level and feature.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    depth: int = 0
    open_nodes: int = 1
    # With `TreeGrower.subtract`, for each pair of open siblings: the parent histogram and the sibling with fewer rows.
    parent_sums: np.ndarray | None = None
    smaller: np.ndarray | None = None

    @classmethod
    def root(cls, features: int) -> "Tree":
        """Create an untrained tree with a single root node."""
        return cls(*_make_leaves(0, np.zeros(1)), np.zeros((0, features)))

    @property
    def numNodes(self) -> int:
        """The number of nodes. Named to match the MLlib API."""
        return len(self.child)

    @property
    def questions(self) -> bytes:
        """A signature of the split structure. Trees with equal signatures route every row to the same node."""
        return self.feature.tobytes() + self.cut.tobytes() + self.child.tobytes()

    def top(self, depth: int) -> "Tree":
        """Return the tree truncated to `depth`."""
        if depth >= self.depth:
            return self
        start, end = 0, 1
        for _ in range(depth):
            start, end = end, 1 + 2 * np.count_nonzero(
                self.child[:end] != np.arange(end)
            )
        upper_levels = (
            array[:start] for array in (self.feature, self.cut, self.child, self.value)
        )
        nodes = map(
            np.concatenate,
            zip(upper_levels, _make_leaves(start, self.value[start:end])),
        )
        return Tree(*nodes, self.gains[:depth], depth, open_nodes=0)

    def leaves_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each binned example."""
        num_rows = codes.shape[1]
        if 1 < self.numNodes <= min(255, num_rows // 100):
            return self._leaves_below(0, codes).astype(np.intp)
        flat_codes = codes.ravel()
        row_idx = np.arange(num_rows)
        offsets = self.feature.astype(np.intp) * num_rows
        child = self.child.astype(np.intp)
        nodes = (codes[self.feature[0]] > self.cut[0]) + child[:1]
        for _ in range(1, self.depth):
            flat_idx = offsets.take(nodes)
            flat_idx += row_idx
            goes_right = flat_codes.take(flat_idx) > self.cut.take(nodes)
            nodes = child.take(nodes)
            nodes += goes_right
        return nodes

    def _leaves_below(self, node: int, codes: np.ndarray) -> np.ndarray:
        """Find leaves by evaluating every split on all rows in uint8. Faster than per-row traversal for small trees."""
        child = int(self.child[node])
        if child == node:
            return np.array([node], np.uint8)
        left = self._leaves_below(child, codes)
        right = self._leaves_below(child + 1, codes)
        return left + (codes[self.feature[node]] > int(self.cut[node])).view(
            np.uint8
        ) * (right - left)

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf value for each binned example."""
        return self.value.take(self.leaves_of(codes))


def _make_leaves(first: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
    count = len(values)
    node_ids = np.arange(first, first + count, dtype=np.int32)
    return np.zeros(count, np.int32), np.full(count, 255, np.uint8), node_ids, values


@dataclass(frozen=True)
class TreeGrower:
    """Grows one tree level by level. `sizes` is the bin count per feature; `tree_no` seeds feature subsampling.

    With `subtract`, tasks build only the smaller child's histogram; its sibling's is the parent's minus that one.
    Trees in a `family` use the same rows and feature subsets, so they share histograms until their splits diverge.
    """

    sizes: np.ndarray
    tree_no: int
    max_depth: int
    min_leaf: int
    split_features: int
    subtract: bool = False
    family: Hashable = None

    def _tried(self, tree: Tree) -> np.ndarray:
        """Sample the candidate split features for each open node."""
        draws = np.random.default_rng([self.tree_no, tree.depth, 1]).random(
            (tree.open_nodes, len(self.sizes))
        )
        return draws.argsort(axis=1)[:, : self.split_features]

    def _bins_of(self, candidates: np.ndarray) -> np.ndarray:
        """Return a per-node mask of the bins that belong to its candidate features."""
        feature_mask = np.zeros((len(candidates), len(self.sizes)), bool)
        np.put_along_axis(feature_mask, candidates, True, axis=1)
        return feature_mask.repeat(self.sizes, axis=1)

    def histogram(
        self,
        tree: Tree,
        codes: np.ndarray,
        counts: np.ndarray | None,
        *sums: np.ndarray,
    ) -> tuple:
        """Build a sparse (open node, bin) histogram: sorted flat indices with their row counts and label sums."""
        leaves = tree.leaves_of(codes)
        first_open = tree.numNodes - tree.open_nodes
        num_bins = int(self.sizes.sum())
        if tree.smaller is not None:
            is_smaller_child = np.zeros(tree.numNodes, bool)
            is_smaller_child[first_open + tree.smaller] = True
            rows = np.flatnonzero(is_smaller_child.take(leaves))
            leaves, codes, sums = (
                leaves.take(rows),
                codes.take(rows, axis=1),
                [stat.take(rows) for stat in sums],
            )
            counts = None if counts is None else counts.take(rows)
        nodes = np.flatnonzero(np.bincount(leaves)[first_open:])
        # Each open node with rows in this block gets a slot. Rows in finished leaves go to slot 0, which is discarded.
        node_to_slot = np.zeros(tree.numNodes, np.int32)
        node_to_slot[first_open + nodes] = np.arange(1, len(nodes) + 1)
        slots = node_to_slot.take(leaves)
        num_required_features = len(codes) if self.subtract else self.split_features
        if num_required_features * 4 < len(codes):
            hist = self._sums_of_tried(
                self._tried(tree)[nodes], slots, codes, (counts, *sums)
            )[:, 1:]
        else:
            hist = self._sums_of_all(len(nodes) + 1, slots, codes, (counts, *sums))[
                :, 1:
            ]
            if num_required_features < len(codes):
                hist[0] *= self._bins_of(self._tried(tree)[nodes])
        node_idx, bins = np.nonzero(hist[0] > 0)
        flat_idx = (nodes[node_idx] * num_bins + bins).astype(
            np.min_scalar_type(tree.open_nodes * num_bins)
        )
        return (
            flat_idx,
            hist[0][node_idx, bins].astype(np.int32),
            *[stat[node_idx, bins] for stat in hist[1:]],
        )

    def _sums_of_tried(
        self,
        candidates: np.ndarray,
        slots: np.ndarray,
        codes: np.ndarray,
        weights: tuple,
    ) -> np.ndarray:
        """Sum each weight array by slot and bin, for each node's candidate features only."""
        offsets = self.sizes.cumsum() - self.sizes
        num_rows = len(slots)
        hist = np.zeros((len(weights), len(candidates) + 1, self.sizes.sum()))
        for features in np.insert(candidates, 0, 0, axis=0).T:
            row_codes = codes.ravel().take(
                (features * num_rows).take(slots) + np.arange(num_rows)
            )
            flat_idx = (
                np.arange(len(features)) * hist.shape[2] + offsets[features]
            ).take(slots) + row_codes
            for totals, weight in zip(hist, weights):
                totals += np.bincount(flat_idx, weight, totals.size).reshape(
                    totals.shape
                )
        return hist

    def _sums_of_all(
        self, num_slots: int, slots: np.ndarray, codes: np.ndarray, weights: tuple
    ) -> np.ndarray:
        """Sum each weight array by slot and bin, grouping features while their joint bins are far fewer than rows."""
        sizes = self.sizes.tolist()
        marginals = []
        start = 0
        max_joint_bins = min(_JOINT_BINS, len(slots) // (4 * num_slots))
        while start < len(sizes):
            flat_idx, joint_bins, end = (
                codes[start].astype(np.int32),
                sizes[start],
                start + 1,
            )
            while end < len(sizes) and joint_bins * sizes[end] <= max_joint_bins:
                flat_idx *= sizes[end]
                flat_idx += codes[end]
                joint_bins, end = joint_bins * sizes[end], end + 1
            flat_idx *= num_slots
            flat_idx = np.add(flat_idx, slots, dtype=np.intp)
            joint_hist = np.array(
                [
                    np.bincount(flat_idx, weight, joint_bins * num_slots)
                    for weight in weights
                ],
                float,
            )
            for size in sizes[start : end - 1]:
                joint_hist = joint_hist.reshape(len(weights), size, -1, num_slots)
                marginals.append(joint_hist.sum(axis=2))
                joint_hist = joint_hist.sum(axis=1)
            marginals.append(joint_hist.reshape(len(weights), -1, num_slots))
            start = end
        return np.concatenate(marginals, axis=1).transpose(0, 2, 1)

    def slices(self, tree: Tree) -> list[range]:
        """Partition the open nodes into ranges whose splits are evaluated together."""
        step = tree.open_nodes if self.subtract else _SLICE_NODES
        return [
            range(start, min(start + step, tree.open_nodes))
            for start in range(0, tree.open_nodes, step)
        ]

    def best_splits(
        self, tree: Tree, histograms: Iterable[tuple], node_range: range
    ) -> tuple:
        """Find the best error-reducing split, if any, for each open node in a slice, in the format `split` expects."""
        flat_idx, *weights = map(np.concatenate, zip(*histograms))
        ends, num_bins, nodes = (
            self.sizes.cumsum(),
            self.sizes.sum(),
            np.arange(len(node_range)),
        )
        flat_idx = flat_idx.astype(np.intp) - node_range.start * num_bins
        hist = np.array(
            [
                np.bincount(flat_idx, weight, len(nodes) * num_bins)
                for weight in weights
            ],
            float,
        )
        hist = hist.reshape(len(weights), -1, num_bins)
        if tree.smaller is not None:
            sibling_hist = tree.parent_sums - hist[:, tree.smaller]
            hist[:, tree.smaller ^ 1] = sibling_hist * (sibling_hist[0] > 0)
        left = hist * self._bins_of(self._tried(tree)) if self.subtract else hist
        for start, end in pairwise([0, *ends.tolist()]):
            left[:, :, start:end] = left[:, :, start:end].cumsum(axis=2)
        parent = left[:, :, ends - 1].repeat(self.sizes, axis=2)
        right = parent - left
        left_mean, right_mean = (
            side[1] / np.maximum(side[0], 1) for side in (left, right)
        )
        if len(weights) > 2:
            # Using the sums of squares reproduces MLlib's rounding of gains, so ties between splits break the same way.
            gains = _variance_reduction(parent, left, right)
            tolerance = 0
        else:
            gains = (
                left[0]
                * right[0]
                / np.maximum(parent[0], 1)
                * (left_mean - right_mean) ** 2
            )
            tolerance = 1e-12
        gains[np.minimum(left[0], right[0]) < self.min_leaf] = 0
        # Skip splits whose means differ only by rounding error, and treat gains within the tolerance as tied.
        gains[np.abs(left_mean - right_mean) <= 1e-12 * np.abs(left_mean)] = 0
        best_bins = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - tolerance)
        ).argmax(axis=1)
        nodes = nodes[(gains[nodes, best_bins] > 0) & (tree.depth < self.max_depth)]
        best_bins = best_bins[nodes]

        num_rows, label_sum = parent[:2, 0, parent[0, 0].argmax()]
        counts = np.column_stack(
            [left[0, nodes, best_bins], right[0, nodes, best_bins]]
        )
        means = np.column_stack(
            [left_mean[nodes, best_bins], right_mean[nodes, best_bins]]
        )
        sums = hist[:, nodes] if self.subtract else None
        return (
            label_sum / num_rows if num_rows else np.nan,
            sums,
            nodes + node_range.start,
            best_bins,
            counts,
            means,
        )

    def split(self, tree: Tree, splits: Sequence[tuple]) -> Tree:
        """Return a new tree with the `best_splits` results applied. `splits` must cover all slices, in order."""
        (first_mean, *_), (sums, *_), *by_node = zip(*splits)
        (nodes, bins, counts, means), ends = (
            map(np.concatenate, by_node),
            self.sizes.cumsum(),
        )
        children = _make_leaves(tree.numNodes, means.ravel())
        node_arrays = (tree.feature, tree.cut, tree.child, tree.value)
        feature, cut, child, value = map(np.concatenate, zip(node_arrays, children))
        parents = nodes + tree.numNodes - tree.open_nodes
        chosen = np.searchsorted(ends, bins, side="right")
        feature[parents], cut[parents], child[parents] = (
            chosen,
            bins - (ends - self.sizes)[chosen],
            children[2][::2],
        )
        if tree.depth == 0:
            value[0] = first_mean
        split_gains = (
            counts.prod(axis=1) / counts.sum(axis=1) * (means[:, 0] - means[:, 1]) ** 2
        )
        gains = np.vstack([tree.gains, np.bincount(chosen, split_gains, len(ends))])
        depth = tree.depth + bool(len(nodes))
        new_tree = Tree(
            feature,
            cut,
            child,
            value,
            gains,
            depth,
            2 * len(nodes) if depth < self.max_depth else 0,
        )
        if not (self.subtract and new_tree.open_nodes):
            return new_tree
        return replace(
            new_tree,
            parent_sums=sums,
            smaller=2 * np.arange(len(nodes)) + (counts[:, 1] < counts[:, 0]),
        )

    def deepened(self, tree: Tree, histograms: Iterable[tuple]) -> Tree:
        """Grow the tree by one level, applying each open node's best split if it reduces the error."""
        return self.split(
            tree, [self.best_splits(tree, histograms, range(tree.open_nodes))]
        )


def _variance_reduction(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each split's variance reduction from the parent and child row counts, label sums and sums of squares."""

    def variance(
        counts: np.ndarray, sums: np.ndarray, sums_of_squares: np.ndarray
    ) -> np.ndarray:
        counts = np.maximum(counts, 1)
        return (sums_of_squares - sums * sums / counts) / counts

    counts = np.maximum(parent[0], 1)
    return (
        variance(*parent)
        - left[0] / counts * variance(*left)
        - right[0] / counts * variance(*right)
    )


def _group_equivalent_trees(growths: Mapping, trees: Mapping) -> dict[Hashable, list]:
    """Group the keys of trees that can share histograms, indexed by the first key in each group."""
    groups = {}
    for key, tree in trees.items():
        family = growths[key].family
        groups.setdefault(
            (key,) if family is None else (family, tree.questions), []
        ).append(key)
    return {keys[0]: keys for keys in groups.values()}


def _compute_histograms(
    samples: Callable, growths: Mapping, trees: Mapping, task_no: int, blocks: Iterator
) -> Iterator[tuple]:
    for block_idx, block in enumerate(blocks):
        for key, *sample in samples(block, list(trees)):
            histogram, num_bins = (
                growths[key].histogram(trees[key], *sample),
                growths[key].sizes.sum(),
            )
            ends = np.searchsorted(
                histogram[0],
                [nodes.stop * num_bins for nodes in growths[key].slices(trees[key])],
            )
            for slice_idx, (start, end) in enumerate(pairwise([0, *ends])):
                yield (key, slice_idx), (
                    (task_no, block_idx),
                    [array[start:end] for array in histogram],
                )


def _find_best_splits(
    growths: Mapping, trees: Mapping, twins: Mapping, group: tuple
) -> list[tuple]:
    """Find a slice's best splits for each equivalent tree. Merge in block order to keep rounding deterministic."""
    (key, slice_idx), parts = group
    hists = [part for _, part in sorted(parts, key=itemgetter(0))]
    nodes = growths[key].slices(trees[key])[slice_idx]
    return [
        ((member, slice_idx), growths[member].best_splits(trees[key], hists, nodes))
        for member in twins[key]
    ]


def grow(
    blocks: RDD,
    num_blocks: int,
    growths: Mapping[Hashable, TreeGrower],
    samples: Callable[[tuple, list], Iterator[Sample]],
) -> dict[Hashable, Tree]:
    """Train a tree for each key, in one pass per level. `samples(block, keys)` yields the keys' training data."""
    fitted = {key: Tree.root(len(grower.sizes)) for key, grower in growths.items()}
    while active := {key: tree for key, tree in fitted.items() if tree.open_nodes}:
        equivalent_keys = _group_equivalent_trees(growths, active)
        trees = {key: active[key] for key in equivalent_keys}
        stripped_trees = {
            key: replace(tree, parent_sums=None) for key, tree in trees.items()
        }
        histograms = blocks.mapPartitionsWithIndex(
            partial(_compute_histograms, samples, growths, stripped_trees)
        )
        find_splits = partial(_find_best_splits, growths, trees, equivalent_keys)
        slices = {
            key: range(len(growths[key].slices(tree))) for key, tree in active.items()
        }
        groups = {(key, slice_idx): [] for key in trees for slice_idx in slices[key]}
        num_bins = num_blocks * sum(
            tree.open_nodes * int(growths[key].sizes.sum())
            for key, tree in active.items()
        )
        if num_bins > _COLLECTED_BINS:
            num_partitions = min(
                len(groups), max(blocks.context.defaultParallelism, num_blocks // 2)
            )
            splits = dict(
                histograms.groupByKey(num_partitions).flatMap(find_splits).collect()
            )
        else:
            for group, part in histograms.collect():
                groups[group].append(part)
            splits = dict(
                pair for group in groups.items() for pair in find_splits(group)
            )
        for key, tree in active.items():
            fitted[key] = growths[key].split(
                tree, [splits[key, slice_idx] for slice_idx in slices[key]]
            )
    return fitted


@dataclass(frozen=True)
class Ensemble:
    """A weighted sum of trees."""

    bins: Bins
    trees: list[Tree]
    weights: list[float]

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain. Named to match the MLlib API."""
        gains = np.vstack([tree.gains for tree in self.trees]).sum(axis=0)
        return DenseVector(gains / (gains.sum() or 1))

    def total(self) -> Column:
        """Return the weighted sum of tree predictions for `features`, deduplicating bin vectors within each batch."""

        @arrow_udf("double")
        def total(features: pa.Array) -> pa.Array:
            cells, row_to_cell = distinct_cells(self.bins.of(features))
            totals = sum(
                weight * tree.predict(cells)
                for weight, tree in zip(self.weights, self.trees)
            )
            return pa.array(totals.take(row_to_cell))

        return total(vector_to_array(col("features")))

    @staticmethod
    def totals(ensembles: Sequence["Ensemble"]) -> Column:
        """Return an array of each ensemble's `total`. All must use the same bins; shared trees are evaluated once."""
        bins = ensembles[0].bins
        num_ensembles = len(ensembles)
        unique_trees = {}

        def iter_weighted_trees(ensemble: Ensemble) -> Iterator[tuple[float, Tree]]:
            for weight, tree in zip(ensemble.weights, ensemble.trees):
                yield weight, unique_trees.setdefault(
                    (tree.questions, tree.value.tobytes()), tree
                )

        stages = list(
            zip_longest(*map(iter_weighted_trees, ensembles), fillvalue=(0.0, None))
        )

        @arrow_udf("array<double>")
        def totals(features: pa.Array) -> pa.Array:
            cells, row_to_cell = distinct_cells(bins.of(features))
            sums = np.zeros((num_ensembles, cells.shape[1]))
            for stage in stages:
                trees = {id(tree): tree for _, tree in stage if tree}
                predictions = {key: tree.predict(cells) for key, tree in trees.items()}
                for total, (weight, tree) in zip(sums, stage):
                    if tree:
                        total += weight * predictions[id(tree)]
            flat_sums = sums.T[row_to_cell].ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_sums) + 1, num_ensembles, np.int32), flat_sums
            )

        return totals(vector_to_array(col("features")))

    def as_lists(self) -> dict:
        """Convert the ensemble to a JSON-serializable dict."""
        trees = [
            {name: np.asarray(field).tolist() for name, field in vars(tree).items()}
            for tree in self.trees
        ]
        return {
            "edges": [edges.tolist() for edges in self.bins.edges],
            "trees": trees,
            "weights": self.weights,
        }

    @classmethod
    def from_lists(
        cls, edges: list, trees: list[dict], weights: list[float]
    ) -> "Ensemble":
        """Reconstruct an ensemble from the output of `as_lists`."""
        fields = [
            {
                name: np.array(x) if isinstance(x, list) else x
                for name, x in tree.items()
            }
            for tree in trees
        ]
        return cls(
            Bins(list(map(np.array, edges))), [Tree(**tree) for tree in fields], weights
        )
