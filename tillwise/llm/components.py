"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwise.sources.workspace import materialize

EDGES_PER_TASK = 250_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels after adding an edge between each `left[i]` and `right[i]`.

    In both the input and the result, a node's label is the smallest index in its component.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((roots := labels[labels]) != labels).any():
            labels = roots
    return labels


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for each integer node in `edges` (node, other) that is connected to another node.

    The component ID is its smallest node ID. While more than `edges_per_task` edges remain, each node is contracted
    into the node with the lowest hash among itself and its neighbours, removing a constant fraction of the nodes per
    round. High-degree nodes are only used in aggregations and joins, so skew does not overload any task.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while edges.count() > edges_per_task:
        contractions.append(
            targets := _select_merge_targets(edges, seed=len(contractions))
        )
        for join_key, other_key in (("node", "other"), ("other", "node")):
            edges = edges.join(targets.toDF(join_key, "target"), join_key).select(
                col("target").alias(join_key), other_key
            )
        edges = _deduplicate_edges(edges)

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node bigint, component bigint"
        )
    )
    if not contractions:
        return components
    for targets in reversed(contractions):
        joined = targets.join(components.toDF("target", "component"), "target", "left")
        components = materialize(
            joined.select("node", coalesce("component", "target").alias("component"))
        )
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("name"))
    )
    return materialize(
        components.join(min_nodes, "component").select(
            "node", col("name").alias("component")
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(normalized.filter(col("node") < col("other")).distinct())


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *[struct(xxhash64(c, lit(seed)), col(c).alias("id")) for c in ("node", "other")]
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, endpoints = np.unique(
            np.hstack(edges).astype(np.int64), return_inverse=True
        )
        labels = merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
