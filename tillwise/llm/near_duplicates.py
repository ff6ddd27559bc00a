"""Cluster near-duplicate documents using banded DartMinHash signatures, with exact verification of every edge.

1. Texts with identical shingles collapse into one node, so any number of copies costs one signature downstream.
2. Nodes that share a band form an LSH bucket, and overlapping buckets form a candidate group.
3. Only candidate texts are shuffled. They are split into bounded-size blocks and compared exactly within each block.
4. If a group spans several blocks, the process repeats on the representatives of the clusters found so far until
   they fit in one block. This merges a very large group of near duplicates in linear time.
5. Buckets that still span several clusters are compared by block pair, so no candidate is left unchecked.
   Members of the same large cluster are never compared with each other again.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    greatest,
    least,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import (
    combine_hashes,
    list_array,
    mix64,
    counts_to_parent_indices,
    find_runs,
    struct_array,
)
from tillwise.llm.batches import apply_text_udf, sanitize_text
from tillwise.llm.components import connected_components
from tillwise.llm.dart_minhash import band_keys, compute_signatures
from tillwise.llm.shingles import find_cluster_representatives, weighted_shingles
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.workspace import materialize

BLOCK_SHINGLES = 500_000

# Fixed overhead added to each text's shingle count, which bounds the number of texts per block.
_SHINGLES_PER_TEXT = 128
_FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")
_SKETCH_SCHEMA = "struct<fingerprint_high: bigint, fingerprint_low: bigint, load: bigint, bands: array<bigint>>"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability (1 - 0.8^6)^32 = 0.00006.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's 128-bit weighted-shingle fingerprint, contribution to block load, and band keys."""
        n_texts = len(texts)
        doc_idx, hashes, weights = weighted_shingles(texts, self.shingle_words)
        keys = band_keys(
            compute_signatures(
                doc_idx, hashes, weights, n_texts, self.bands * self.band_rows
            ),
            self.band_rows,
        )
        doc_starts, _ = find_runs(doc_idx)
        weighted_hashes = combine_hashes(hashes, weights)
        return struct_array(
            fingerprint_high=np.add.reduceat(weighted_hashes, doc_starts).view(
                np.int64
            ),
            fingerprint_low=np.add.reduceat(mix64(weighted_hashes), doc_starts).view(
                np.int64
            ),
            load=np.add.reduceat(weights, doc_starts) + _SHINGLES_PER_TEXT,
            bands=list_array(
                keys.ravel(),
                counts_to_parent_indices(np.full(n_texts, self.bands)),
                n_texts,
            ),
        )

    def link(self, block: pa.Table) -> pa.Table:
        """Cluster the texts in a block and return an edge from each non-representative node to its representative."""
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        roots = nodes[
            find_cluster_representatives(
                block["text"].combine_chunks(), self.shingle_words, self.threshold
            )
        ]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the cluster id (`class_id`) and row count (`n_rows`) for each doc_id in `docs` (doc_id, text).

    Two documents share an edge if the Jaccard similarity of their shingles, weighted by occurrence count, meets
    the threshold. Each cluster is a connected component, identified by its smallest doc_id. Null, empty and blank
    texts form one cluster. Rows with the same id count as one document, which gets the smallest of their cluster
    ids if their texts differ. Rows with a null id are excluded. Other columns are ignored.
    """
    rows = docs.select(col("doc_id").cast("long").alias("doc_id"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketched = rows.select(
        "doc_id", apply_text_udf(similarity.sketch, _SKETCH_SCHEMA).alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    sketch_aggs = [first(name).alias(name) for name in ("load", "bands")]
    nodes = materialize(
        sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("node"), *sketch_aggs
        )
    )

    clusters = _build_verified_clusters(nodes, rows, similarity, block_shingles)
    labels = nodes.join(clusters, "node", "left").select(
        *_FINGERPRINT_COLUMNS, coalesce("component", "node").alias("class_id")
    )
    members = sketches.join(labels, list(_FINGERPRINT_COLUMNS))
    return members.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.count("*").alias("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest doc_id in each cluster from `cluster_near_duplicates`.

    Rows with a null id are kept.
    """
    is_representative = col("doc_id") == col("class_id")
    clusters = cluster_near_duplicates(docs, similarity, block_shingles)
    duplicates = materialize(clusters.filter(~is_representative | (col("n_rows") > 1)))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.filter(is_representative)).isEmpty():
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (band, node, first) for buckets with multiple nodes, where `first` is the bucket's smallest node."""
    node_bands = nodes.select("node", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    # Materialize the aggregate: AQE only splits a skewed bucket if the other side of the join is not a fresh aggregate.
    return materialize(
        node_bands.join(materialize(buckets.filter("size > 1").drop("size")), "band")
    )


def _build_verified_clusters(
    nodes: DataFrame, docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return (node, component) for the `nodes` (node, load, bands) that have a verified edge."""
    bucket_members = _find_bucket_members(nodes)
    groups = connected_components(
        bucket_members.select("node", col("first").alias("other"))
    )
    candidates = materialize(
        nodes.join(groups, "node").select(
            "node", "load", col("component").alias("group")
        )
    )
    texts = docs.select(col("doc_id").alias("node"), sanitize_text().alias("text"))
    texts = materialize(
        texts.join(
            broadcast_if_small(groups.select("node")), "node", "left_semi"
        ).distinct()
    )

    # Use smaller blocks when there are few candidates, to maintain parallelism.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    load_per_partition = (
        candidates.agg(zeroifnull(F.sum("load"))).first()[0] // n_partitions
    )
    block_load = min(max(load_per_partition, block_shingles // 5), block_shingles)
    return _CandidateVerifier(similarity, texts, block_load).classes(
        candidates, bucket_members
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates by comparing their `texts` (node, text) in blocks."""

    similarity: Similarity
    texts: DataFrame
    block_load: int

    def classes(self, pending: DataFrame, bucket_members: DataFrame) -> DataFrame:
        """Return (node, component) for the `pending` nodes (node, load, group); `group` is the candidate group."""
        assigned = self._in_blocks(pending)
        edges = new_edges = self._links(assigned)
        multi_block_nodes = pending = assigned.filter("divided").select(pending.columns)
        if multi_block_nodes.isEmpty():
            return connected_components(edges)
        # Only representatives of clusters with two or more nodes carry over, so each pass at least halves the nodes.
        previous_count = math.inf
        while 0 < (count := pending.count()) < previous_count:
            assigned = self._in_blocks(
                materialize(
                    pending.join(
                        new_edges.select("other").distinct().toDF("node"), "node"
                    )
                )
            )
            new_edges = self._links(assigned)
            edges = edges.union(new_edges)
            previous_count = count
            pending = assigned.filter("divided").select(pending.columns)
        unresolved_pairs = self._open_block_pairs(
            multi_block_nodes, connected_components(edges), bucket_members
        )
        return connected_components(edges.union(self._links(unresolved_pairs)))

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Assign each node a `block` and set `divided` if its `group` spans several. Small groups share blocks."""
        group_loads = materialize(
            nodes.groupBy("group").agg(F.sum("load").alias("total"))
        )
        is_small = col("total") <= self.block_load / 4
        small_load = (
            group_loads.filter(is_small).agg(zeroifnull(F.sum("total"))).first()[0]
        )
        shared_block = pmod(
            xxhash64("group"), max(1, math.ceil(small_load / self.block_load))
        )
        n_blocks = ceil(col("total") / self.block_load)
        block = when(is_small, shared_block).otherwise(
            xxhash64("group", pmod(xxhash64("node"), n_blocks))
        )
        assigned = nodes.join(group_loads, "group").withColumns(
            {"block": block, "divided": n_blocks > 1}
        )
        return materialize(assigned.drop("total"))

    def _links(self, assigned: DataFrame) -> DataFrame:
        blocks = self.texts.join(
            broadcast_if_small(assigned.select("node", "block")), "node"
        ).groupBy("block")
        find_edges = self.similarity.link
        return materialize(
            blocks.applyInArrow(
                lambda block: find_edges(block), "node bigint, other bigint"
            )
        )

    def _open_block_pairs(
        self, nodes: DataFrame, clusters: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return (node, block), where `block` identifies a pair of blocks with unconnected nodes in a shared bucket."""
        nodes = materialize(
            nodes.join(clusters, "node", "left").withColumn(
                "component", nvl("component", "node")
            )
        )
        is_large_cluster = (F.sum("load") > self.block_load / 4).alias("settled")
        nodes = nodes.join(
            materialize(nodes.groupBy("component").agg(is_large_cluster)), "component"
        )
        # Give each large cluster dedicated blocks and keep the rest of its candidate group together.
        group = xxhash64(
            "settled", when(col("settled"), col("component")).otherwise(col("group"))
        )
        members = materialize(
            members.join(
                self._in_blocks(materialize(nodes.withColumn("group", group))), "node"
            )
        )

        spans_clusters = (F.min("component") != F.max("component")).alias("mixed")
        blocks = collect_set(struct("group", "settled", "block")).alias("blocks")
        buckets = members.groupBy("band").agg(spans_clusters, blocks).filter("mixed")
        per_group = buckets.withColumn("group", explode(array_distinct("blocks.group")))
        partners = F.filter(
            "blocks", lambda other: ~other["settled"] | (other["group"] != col("group"))
        )["block"]
        group_partners = materialize(
            per_group.select("band", "group", partners.alias("partners"))
        )

        all_partners = array_distinct(flatten(collect_list("partners"))).alias(
            "partners"
        )
        per_node = (
            members.join(group_partners, ["band", "group"])
            .groupBy("node", "block")
            .agg(all_partners)
        )
        pair_id = xxhash64(least("block", "partner"), greatest("block", "partner"))
        return per_node.withColumn("partner", explode("partners")).select(
            "node", pair_id.alias("block")
        )
