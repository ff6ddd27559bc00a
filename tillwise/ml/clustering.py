"""K-means with restarts, for multiple values of k at once.

A good clustering needs several restarts of dozens of iterations each. MLlib runs these on the weighted cells of a
fine grid. Only the best result for each k is then refined to convergence on the full dataset, with all values of k
sharing each scan, so the cost of restarts does not grow with the number of points.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    from_json,
    get,
    inline,
    lit,
    var_pop,
)

from tillwise.concurrency import map_concurrently
from tillwise.functions.numbers import row_sum
from tillwise.ml.examples import shuffle_and_checkpoint
from tillwise.ml.grid import grid_cells
from tillwise.sources.workspace import materialize

log = logging.getLogger(__name__)

Centres = list[list[float]]

GRID_CELLS = 128 * 128
MAX_PASSES = 100


@dataclass(frozen=True)
class Clustering:
    """Cluster centres sorted by cluster mean, and the within-cluster sum of squares (WCSS) around those means."""

    centres: Centres
    sum_of_squares: float


def assign(
    points: DataFrame, columns: Sequence[str], centres: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per point and `k`, with the nearest centre's index (`cluster`) and `squared_distance`."""
    # Passing the centres as one literal keeps them out of the generated code, so it compiles once for all iterations.
    centres_json = json.dumps(
        [{"k": k, "centres": k_centres} for k, k_centres in centres.items()]
    )
    centre_sets = from_json(
        lit(centres_json), "array<struct<k int, centres array<array<double>>>>"
    )

    def squared_distance(centre: Column) -> Column:
        return row_sum(
            [
                F.pow(col(column) - centre[axis], 2)
                for axis, column in enumerate(columns)
            ]
        )

    max_clusters = max([1, *map(len, centres.values())])
    distances = array(
        *[squared_distance(get("centres", cluster)) for cluster in range(max_clusters)]
    )
    min_distance = array_min("distances")
    return (
        points.select("*", inline(centre_sets))
        .withColumn("distances", distances)
        .withColumn(
            "cluster", (array_position("distances", min_distance) - 1).cast("int")
        )
        .select(*points.columns, "k", "cluster", min_distance.alias("squared_distance"))
    )


def _best_initial_centres(
    points: DataFrame, columns: Sequence[str], restarts: Mapping[int, int], seed: int
) -> dict[int, Centres]:
    # Cast to single precision to drop rounding error in the cell means, which would otherwise change their order.
    position = col("centre").cast("array<float>").alias("position")
    grid_df = materialize(
        grid_cells(points, columns, GRID_CELLS).select(position, "points")
    )
    cells = shuffle_and_checkpoint(grid_df, ["position"]).select(
        array_to_vector("position").alias("features"), "points"
    )

    def fit_restart(task: tuple[int, int]) -> tuple[float, int, Centres]:
        k, restart = task
        model = KMeans(
            k=k, weightCol="points", seed=seed + restart, maxIter=MAX_PASSES
        ).fit(cells)
        return (
            model.summary.trainingCost,
            k,
            [centre.tolist() for centre in model.clusterCenters()],
        )

    tasks = [
        (k, restart)
        for k, count in restarts.items()
        if k > 1
        for restart in range(count)
    ]
    results_by_cost_desc = sorted(
        map_concurrently(points.sparkSession, fit_restart, tasks), reverse=True
    )
    best_centres = {k: centres for _, k, centres in results_by_cost_desc}
    return {k: best_centres.get(k, [[0.0] * len(columns)]) for k in restarts}


def _cluster_stats(
    points: DataFrame, columns: Sequence[str], centres: Mapping[int, Centres]
) -> list[Row]:
    grouped = assign(points.select(*columns), columns, centres).groupBy("k", "cluster")
    return grouped.agg(
        array(*map(avg, columns)).alias("mean"),
        array(*[F.max(column) - F.min(column) for column in columns]).alias("extent"),
        (row_sum([var_pop(column) for column in columns]) * F.count("*")).alias(
            "around_mean"
        ),
        F.sum("squared_distance").alias("around_centre"),
    ).collect()


def _bisect_cluster(cluster: Row) -> Centres:
    """Return two centres that split a cluster at its mean along its widest dimension."""
    offset = np.zeros(len(cluster.extent))
    offset[np.argmax(cluster.extent)] = max(cluster.extent) / 1000
    return [(cluster.mean - offset).tolist(), (cluster.mean + offset).tolist()]


def _run_lloyd_iterations(
    points: DataFrame,
    columns: Sequence[str],
    centres: Mapping[int, Centres],
    tolerance: float,
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm on all points, bisecting the highest-WCSS cluster while there are fewer than k."""
    active_centres, results = dict(centres), {}
    for _ in range(MAX_PASSES):
        if not active_centres:
            break
        stats = _cluster_stats(points, columns, active_centres)
        for k, current_centres in list(active_centres.items()):
            clusters = sorted(
                (row for row in stats if row.k == k), key=lambda row: row.mean
            )
            active_centres[k] = [row.mean for row in clusters]
            splittable = [row for row in clusters if max(row.extent) > 0]
            if len(clusters) == k:
                new_cost, old_cost = (
                    sum(row[field] for row in clusters)
                    for field in ("around_mean", "around_centre")
                )
                results[k] = Clustering(
                    [current_centres[row.cluster] for row in clusters], new_cost
                )
                if old_cost - new_cost <= tolerance * old_cost or not splittable:
                    del active_centres[k]
            elif splittable:
                to_split = max(splittable, key=lambda row: row.around_mean)
                active_centres[k] = [
                    row.mean for row in clusters if row is not to_split
                ] + _bisect_cluster(to_split)
            else:
                del active_centres[k]
    if active_centres:
        log.warning(
            "k-means has not converged after %d passes for k = %s",
            MAX_PASSES,
            sorted(active_centres),
        )
    return results


def kmeans(
    points: DataFrame,
    columns: Sequence[str],
    restarts: Mapping[int, int],
    seed: int,
    tolerance: float = 1e-4,
) -> dict[int, Clustering]:
    """Return the best clustering into k non-empty clusters for each k. `restarts` maps k to its number of runs.

    Iteration stops once updating the centres would reduce the WCSS by less than the relative `tolerance`.
    Each k is also warm-started from the next smaller k's result with its highest-WCSS cluster bisected, so the WCSS
    never increases with k. Any k greater than the number of distinct points is omitted.
    """
    if points.isEmpty():
        return {}
    best = dict(
        sorted(
            _run_lloyd_iterations(
                points,
                columns,
                _best_initial_centres(points, columns, restarts, seed),
                tolerance,
            ).items()
        )
    )
    improved = set(best)
    while improved:
        warm_starts = {
            k: best[prev_k].centres
            for prev_k, k in pairwise(best)
            if prev_k in improved
        }
        candidates = _run_lloyd_iterations(points, columns, warm_starts, tolerance)
        improved = {
            k
            for k in candidates
            if candidates[k].sum_of_squares < (1 - tolerance) * best[k].sum_of_squares
        }
        best |= {k: candidates[k] for k in improved}
    for prev_k, k in pairwise(list(best)):
        if best[k].sum_of_squares > best[prev_k].sum_of_squares:
            best |= _run_lloyd_iterations(
                points, columns, {k: best[prev_k].centres}, tolerance
            )
    return best
