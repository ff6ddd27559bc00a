"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking.

Corpus vectors are augmented with one component that equalizes their norms (Neyshabur and Srebro, 2015), so the
largest inner product corresponds to the smallest angle. The probe count is calibrated by running an exhaustive
search on a sample of queries. Every query then probes as many buckets as the sample needs to reach the target recall.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from tillwise.llm.arrays import (
    list_array,
    counts_to_parent_indices,
    find_runs,
    struct_array,
)
from tillwise.llm.cross_polytope import CrossPolytopeTables
from tillwise.llm.reranking import Reranker, as_matrix
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.workspace import materialize

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 20
NUM_HASH_TABLES = 8
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256
BUCKET_ROWS = 256
# Target number of vector components per cell. Cells more than twice this size are split into tiles.
ELEMENTS_PER_CELL = 1 << 19

_PROBES_PER_BATCH = 1 << 20
_TILES_PER_SENDER = 256


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    n_tables: int = NUM_HASH_TABLES,
    cell_numbers: int = ELEMENTS_PER_CELL,
) -> DataFrame:
    """Find the approximate top `k` `vectors` by inner product for each query. Both inputs are (vec_id, embedding).

    Returns query_id, rank (1-based), vec_id and score, the exact inner product in double precision. Ties go to the
    smaller vec_id, and the vector with the query's own id is excluded. A query whose probes find fewer than `k`
    vectors falls back to exhaustive search, so it returns fewer rows only if there are no more candidates.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or contain a null or non-finite
    component. For duplicate ids, the lexicographically greatest vector is used. Shorter vectors are zero-padded.
    Other columns are ignored.
    """
    search = _Search.prepare(queries, vectors, k, cell_numbers)
    if not search.n_stored:
        return _rank_neighbours(search.exhaustive(search.asking))
    n_buckets = math.ceil(search.n_stored / BUCKET_ROWS)
    n_cells = math.ceil(2 * search.n_stored / search.reranker.tile_rows)
    dimensions = search.reranker.dimensions
    index = _LSHIndex(
        CrossPolytopeTables(dimensions + 1, n_tables, n_buckets),
        dimensions,
        search.max_norm,
        n_cells,
    )
    n_probes = _calibrate_probe_count(search, index, target_recall)

    corpus = materialize(search.stored.withColumn("homes", index.homes())).select(
        "id", "embedding", inline("homes")
    )
    query_probes = materialize(
        search.asking.withColumn("visits", index.visits(n_probes))
    )
    results = materialize(
        search.reranker.nearest(
            query_probes.select("id", "embedding", inline("visits")), corpus
        )
    )

    complete = results.filter(size("nearest") == k)
    incomplete = materialize(
        search.asking.join(
            complete.select(col("query_id").alias("id")), "id", "left_anti"
        )
    )
    return _rank_neighbours(
        complete
        if incomplete.isEmpty()
        else complete.union(search.exhaustive(incomplete))
    )


def exact_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    cell_numbers: int = ELEMENTS_PER_CELL,
) -> DataFrame:
    """Compute the exact result that `nearest_neighbours` approximates, using a blockwise brute-force search."""
    search = _Search.prepare(queries, vectors, k, cell_numbers)
    return _rank_neighbours(search.exhaustive(search.asking))


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    matched = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return matched.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _rank_neighbours(results: DataFrame) -> DataFrame:
    exploded = results.select(
        "query_id", posexplode("nearest").alias("position", "near")
    )
    score = (0.0 - col("near.negated_score")).alias("score")
    return exploded.select(
        "query_id", (col("position") + 1).alias("rank"), "near.vec_id", score
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid (id, embedding) row per id. Single-precision vectors are not widened to double."""
    is_float32 = df.select("embedding").schema[0].dataType.elementType == FloatType()
    embedding = (
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    df = df.select(col("vec_id").cast("long").alias("id"), embedding)
    valid = df.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return _downsample_hot_keys(
        valid,
        col("id"),
        1,
        lambda duplicates: duplicates.groupBy("id").agg(F.max("embedding")),
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. Each task drops its excess rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))

    def keep_smallest_ids(duplicates: DataFrame) -> DataFrame:
        return (
            duplicates.withColumn("copy", row_number)
            .filter(col("copy") <= max_copies)
            .drop("copy")
        )

    return _downsample_hot_keys(
        vectors, xxhash64("embedding"), max_copies, keep_smallest_ids
    )


def _downsample_hot_keys(
    df: DataFrame,
    key: Column,
    max_rows: int,
    downsample: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `downsample` to rows whose `key` occurs more than `max_rows` times. Only keys are shuffled to find them."""
    hot_keys = broadcast_if_small(
        df.groupBy(key.alias("key")).count().filter(col("count") > max_rows)
    )
    if hot_keys.isEmpty():
        return df
    other_rows, hot_rows = (
        df.join(hot_keys, key == col("key"), how) for how in ("left_anti", "left_semi")
    )
    return other_rows.union(downsample(hot_rows))


@dataclass(frozen=True)
class _Search:
    """Prepared search inputs: the queries (`asking`) and the corpus (`stored`), both as (id, embedding)."""

    asking: DataFrame
    stored: DataFrame
    n_stored: int
    max_norm: float
    reranker: Reranker

    @classmethod
    def prepare(
        cls, queries: DataFrame, vectors: DataFrame, k: int, cell_numbers: int
    ) -> "_Search":
        if k < 1:
            raise ValueError("a search needs at least one neighbour")
        # Duplicate vectors tie on score, so only their k smallest ids, excluding the query's own, can be returned.
        corpus = materialize(
            _limit_duplicate_vectors(_select_valid_vectors(vectors), k + 1)
        )
        valid_queries = materialize(_select_valid_vectors(queries))
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, width, norm = corpus.agg(
            F.count("*"), F.max(size("embedding")), sqrt(F.max(squared_norm))
        ).first()
        dimensions = max(
            width or 1, valid_queries.agg(F.max(size("embedding"))).first()[0] or 1
        )
        tile_rows = max(2 * cell_numbers // max(dimensions, 64), 1)
        return cls(
            valid_queries,
            corpus,
            count,
            norm or 1.0,
            Reranker(k, dimensions, tile_rows),
        )

    def exhaustive(self, queries: DataFrame) -> DataFrame:
        """Return exact (query_id, nearest) results by assigning all vectors to a single bucket."""
        single_bucket = pmod("id", 1)
        # Every query is replicated to every tile, which can overload a single task even with few queries.
        n_partitions = 1 + self.n_stored // self.reranker.tile_rows // _TILES_PER_SENDER
        queries = (
            queries.repartition(n_partitions, "id") if n_partitions > 1 else queries
        )
        return self.reranker.nearest(
            queries.withColumns(
                {"cell": single_bucket, "buckets": array(single_bucket)}
            ),
            self.stored.withColumns({"cell": single_bucket, "bucket": single_bucket}),
        )


@dataclass(frozen=True)
class _LSHIndex:
    """Maps corpus vectors and query probes to LSH buckets. Each hash table is partitioned into `cells` cells."""

    hashes: CrossPolytopeTables
    dimensions: int
    max_norm: float
    cells: int

    def own_buckets(self, vectors: pa.Array) -> np.ndarray:
        """Return each corpus vector's bucket in each hash table."""
        scaled = as_matrix(vectors, self.dimensions) / self.max_norm
        extra_component = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self.hashes.probes(np.column_stack([scaled, extra_component]), 1)

    def probed_buckets(self, queries: pa.Array, n_probes: int) -> np.ndarray:
        """Return the buckets to probe per query and table, best first. The query's norm does not affect the result."""
        matrix = as_matrix(queries, self.dimensions)
        return self.hashes.probes(
            matrix / np.abs(matrix).max(axis=1, keepdims=True), n_probes
        )

    def _cells(self, buckets: np.ndarray) -> np.ndarray:
        return (
            np.arange(self.hashes.tables)[:, None] * self.cells + buckets % self.cells
        ).ravel()

    def homes(self) -> Column:
        """Return a column with the (cell, bucket) of `embedding` in each hash table."""

        def assign_buckets(vectors: pa.Array) -> pa.Array:
            buckets = self.own_buckets(vectors)
            entries = struct_array(cell=self._cells(buckets), bucket=buckets.ravel())
            return list_array(
                entries,
                counts_to_parent_indices(np.full(len(vectors), self.hashes.tables)),
                len(vectors),
            )

        return arrow_udf(assign_buckets, "array<struct<cell: bigint, bucket: bigint>>")(
            "embedding"
        )

    def visits(self, n_probes: int) -> Column:
        """Return a column with the buckets to probe for the query `embedding`, grouped by cell."""

        def plan_probes(queries: pa.Array) -> pa.Array:
            buckets = self.probed_buckets(queries, n_probes)
            query_idx = counts_to_parent_indices(np.full(len(queries), buckets[0].size))
            cells = self._cells(buckets)
            order = np.lexsort((cells, query_idx))
            starts, counts = find_runs(query_idx, cells[order])
            per_cell = list_array(
                buckets.ravel()[order], counts_to_parent_indices(counts), len(starts)
            )
            return list_array(
                struct_array(cell=cells[order][starts], buckets=per_cell),
                query_idx[starts],
                len(queries),
            )

        def plan_probe_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            step = max(1, _PROBES_PER_BATCH // (self.hashes.tables * n_probes))
            for batch in batches:
                yield from (
                    plan_probes(batch[start : start + step])
                    for start in range(0, len(batch), step)
                )

        return arrow_udf(
            plan_probe_batches, "array<struct<cell: bigint, buckets: array<bigint>>>"
        )("embedding")


def _calibrate_probe_count(search: _Search, index: _LSHIndex, recall: float) -> int:
    """Return the minimum probes per table needed to reach `recall` on a sample of `CALIBRATION_QUERIES` queries."""
    sample = (
        search.asking.orderBy(xxhash64("id"), "id")
        .limit(CALIBRATION_QUERIES)
        .toArrow()
        .sort_by("id")
    )
    exact = search.reranker.scan(sample, search.stored, search.n_stored)
    ground_truth = exact.select("query_id", explode("nearest.vec_id").alias("id"))
    neighbours = search.stored.join(broadcast_if_small(ground_truth), "id").toArrow()
    if not len(neighbours):
        return 1
    query_idx = np.searchsorted(
        sample["id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    true_buckets = index.own_buckets(neighbours["embedding"].combine_chunks())
    min_hits = math.ceil(recall * len(query_idx))

    probes_needed = np.full(len(query_idx), np.inf)
    probe_limit = 8
    while np.isfinite(probes_needed).sum() < min(min_hits, len(query_idx)):
        probe_limit = min(4 * probe_limit, index.hashes.buckets)
        for i, buckets in enumerate(
            index.probed_buckets(sample["embedding"].combine_chunks(), probe_limit)
        ):
            hits = (buckets == true_buckets[query_idx == i]).any(axis=1)
            probes_needed[query_idx == i] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    n_probes = int(np.sort(probes_needed)[:min_hits].max(initial=1))
    sample_recall = np.mean(probes_needed <= n_probes)
    log.info(
        "probing %d of %d buckets per table; recall on the sample is %.3f",
        n_probes,
        index.hashes.buckets,
        sample_recall,
    )
    return n_probes
