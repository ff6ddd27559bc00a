"""Approximate the mean Euclidean silhouette with a guaranteed error bound, without computing pairwise distances.

MLlib's evaluator only offers squared distances. Here each cluster is summarised by grid cells. By Jensen's
inequality, the mean distance from a point to a cell's members lies between its distance d to the cell's
centre and sqrt(d^2 + spread). This gives lower and upper bounds on every point's silhouette, and the grid is
refined until the error is within tolerance.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.ml.grid import grid_cells
from tillwise.sources.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid resolutions to try, in cells per cluster. The last one caps how much data is collected and broadcast.
CELLS_PER_CLUSTER = (10**2, 20**2, 50**2, 200**2)

# Number of distances computed per batch, small enough to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 15_000


class _Cluster:
    """A cluster summarised as weighted grid cells. Coordinates are mean-centred for numerical precision."""

    def __init__(self, points: np.ndarray, centres: np.ndarray, spreads: np.ndarray):
        self.size = points.sum()
        self.shares = points / self.size
        self.mean = self.shares @ centres
        offsets = centres - self.mean
        sq_norms = np.square(offsets).sum(axis=1)
        self.spread = self.shares @ (sq_norms + spreads)
        # Factors to compute |x - c|^2 = x.(-2c) + |x|^2 + |c|^2 as one matrix product, without and with the spreads.
        self.factors = [
            np.vstack([-2 * offsets.T, np.ones(len(points)), sq_norms + spread])
            for spread in (0, spreads)
        ]

    def rough_distances(self, coordinates: np.ndarray) -> np.ndarray:
        """Return cheaper but looser bounds than `mean_distances` by treating the cluster as a single cell."""
        sq_dists = np.square(coordinates - self.mean).sum(axis=1)
        return np.sqrt([sq_dists, sq_dists + self.spread])

    def mean_distances(self, coordinates: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds, as two rows, on each point's mean distance to the cluster's members."""
        x = coordinates - self.mean
        terms = np.column_stack([x, np.square(x).sum(axis=1), np.ones(len(x))])
        bounds = np.empty((2, len(x)))
        step = max(1, _DISTANCE_BATCH_SIZE // len(self.shares))
        for means, factors in zip(bounds, self.factors):
            for start in range(0, len(x), step):
                sq_dists = terms[start : start + step] @ factors
                means[start : start + step] = (
                    np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists) @ self.shares
                )
        return bounds


def _nearest_cluster_bounds(
    coordinates: np.ndarray, other_clusters: list[_Cluster]
) -> np.ndarray:
    """Bound each point's mean distance to the nearest other cluster, refining only clusters that could be nearest."""
    bounds = np.array([other.rough_distances(coordinates) for other in other_clusters])
    is_candidate = bounds[:, 0] <= bounds[:, 1].min(axis=0)
    for idx in np.flatnonzero(is_candidate.any(axis=1)):
        bounds[idx][:, is_candidate[idx]] = other_clusters[idx].mean_distances(
            coordinates[is_candidate[idx]]
        )
    return bounds.min(axis=0)


def _silhouette_bounds(
    coordinates: np.ndarray, cluster: _Cluster, other_clusters: list[_Cluster]
) -> np.ndarray:
    """Return lower and upper bounds on the sum of silhouettes for the given members of `cluster`."""
    if not other_clusters:
        return np.full(2, np.nan)
    if cluster.size == 1:
        return np.zeros(2)
    intra_dist = (
        cluster.mean_distances(coordinates)[::-1] * cluster.size / (cluster.size - 1)
    )
    inter_dist = _nearest_cluster_bounds(coordinates, other_clusters)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros_like(max_dist),
        where=max_dist > 0,
    ).sum(axis=1)


def _compute_batch_bounds(
    summary: Broadcast, columns: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    clusters = {key: _Cluster(*arrays) for key, arrays in summary.value.items()}
    for batch in batches:
        sums = []
        for (k, cluster), members in batch.groupby(["k", "cluster"]):
            other_clusters = [
                other
                for key, other in clusters.items()
                if key[0] == k and key[1] != cluster
            ]
            lower, upper = _silhouette_bounds(
                members[columns].to_numpy(), clusters[k, cluster], other_clusters
            )
            sums.append((k, cluster, len(members), lower, upper))
        yield pd.DataFrame(sums, columns=["k", "cluster", "points", "least", "most"])


def _estimate_silhouettes(
    points: DataFrame, columns: Sequence[str], max_cells: int
) -> DataFrame:
    cells = (
        grid_cells(points, columns, max_cells, by=["k", "cluster"])
        .toArrow()
        .to_pandas()
    )
    summary = {
        key: (
            group["points"].to_numpy(float),
            np.stack(group["centre"]),
            group["spread"].to_numpy(),
        )
        for key, group in cells.groupby(["k", "cluster"])
    }
    compute_bounds = partial(
        _compute_batch_bounds,
        points.sparkSession.sparkContext.broadcast(summary),
        list(columns),
    )
    sums = points.mapInPandas(
        compute_bounds, "k int, cluster int, points bigint, least double, most double"
    )
    lower = F.sum("least") / F.sum("points")
    upper = F.sum("most") / F.sum("points")
    return sums.groupBy("k", "cluster").agg(
        F.sum("points").alias("points"),
        ((lower + upper) / 2).alias("silhouette"),
        ((upper - lower) / 2).alias("error"),
    )


def cluster_silhouettes(
    assignments: DataFrame, columns: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Return the number of `points`, the mean `silhouette` and its `error` bound for each `k` and `cluster`.

    Singleton clusters score 0. The silhouette is null when there is only one cluster.
    """
    points = assignments.select("k", "cluster", *columns)
    for max_cells in CELLS_PER_CLUSTER:
        estimates = materialize(_estimate_silhouettes(points, columns, max_cells))
        if estimates.where(col("error") > tolerance).isEmpty():
            return estimates
    raise ValueError(
        f"{CELLS_PER_CLUSTER[-1]} cells per cluster do not fix the silhouette to within {tolerance}"
    )


def overall_silhouettes(cluster_scores: DataFrame) -> DataFrame:
    """Aggregate the output of `cluster_silhouettes` into one row per `k`, weighted by cluster size."""
    weighted_mean = F.sum(col("silhouette") * col("points")) / F.sum("points")
    return cluster_scores.groupBy("k").agg(
        F.sum("points").alias("points"), weighted_mean.alias("silhouette")
    )
