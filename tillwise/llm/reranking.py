"""Exact inner-product reranking of the vectors in each query's probed buckets.

Buckets are grouped into cells. A cell is one unit of work, and a query is shuffled to it once regardless of how many
of its buckets the query probes. Skewed cells are split into tiles with a bounded number of queries and vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from tillwise.llm.arrays import (
    list_array,
    counts_to_parent_indices,
    ranges,
    find_runs,
    struct_array,
)
from tillwise.llm.batches import arrow_schema
from tillwise.operators.joins import broadcast_if_small

_QUERIES_PER_BATCH = 256
_LISTS_PER_BATCH = 64
_ELEMENTS_PER_BATCH = 1 << 20
# Sorting these structs in ascending order puts the nearest first and breaks ties by the smaller id.
_RANKING_SCHEMA = "array<struct<negated_score: double, vec_id: bigint>>"
_NEIGHBOURS_SCHEMA = f"query_id bigint, part bigint, nearest {_RANKING_SCHEMA}"


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert a list array to a matrix of doubles, right-padding shorter vectors with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class Reranker:
    """Finds each query's top `k` vectors by inner product, using tiles of up to about `tile_rows` rows per side."""

    k: int
    dimensions: int
    tile_rows: int

    def nearest(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return (query_id, nearest) for `queries` (cell, buckets, id, embedding) in `vectors` (cell, bucket, id, ...)."""

        def count_partitions(df: DataFrame, part_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(F.count("*") / self.tile_rows).alias(f"{part_col}s")
            )

        partition_counts = broadcast_if_small(
            count_partitions(queries, "query_part").join(
                count_partitions(vectors, "vector_part"), "cell"
            )
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            salted_df = df.join(partition_counts, "cell").withColumn(
                salt_col, pmod(xxhash64("id"), col(f"{salt_col}s"))
            )
            replicated_df = salted_df.withColumn(
                replica_col,
                explode(sequence(lit(0).cast("long"), col(f"{replica_col}s") - 1)),
            )
            aliased_cols = [col(name).alias(name) for name in df.columns]
            return replicated_df.select(*aliased_cols, salt_col, replica_col).groupBy(
                "cell", "query_part", "vector_part"
            )

        tiles = group_by_tile(queries, "query_part", "vector_part").cogroup(
            group_by_tile(vectors, "vector_part", "query_part")
        )
        search = _TileSearch(self.k, self.dimensions, arrow_schema(_NEIGHBOURS_SCHEMA))
        neighbours_df = tiles.applyInArrow(
            lambda tile_queries, tile_vectors: search.run(tile_queries, tile_vectors),
            _NEIGHBOURS_SCHEMA,
        )
        return self._best_of_parts(
            neighbours_df, partition_counts.agg(F.max("vector_parts")).first()[0] or 1
        )

    def scan(self, queries: pa.Table, vectors: DataFrame, n_vectors: int) -> DataFrame:
        """Return (query_id, nearest) by scanning all `vectors` (id, embedding), sending a few `queries` to every task."""
        search = _TileSearch(self.k, self.dimensions, arrow_schema(_NEIGHBOURS_SCHEMA))
        tile_rows = self.tile_rows
        queries = queries.append_column(
            "buckets", pa.array([[0]] * len(queries), pa.list_(pa.int64()))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), tile_rows):
                    tile = pa.table(batch[start : start + tile_rows])
                    tile_queries = queries.append_column(
                        "vector_part", pa.repeat(tile["id"][0], len(queries))
                    )
                    yield from search.run(
                        tile_queries,
                        tile.append_column("bucket", pa.repeat(0, len(tile))),
                    ).to_batches()

        neighbours_df = vectors.mapInArrow(
            search_partition, _NEIGHBOURS_SCHEMA
        ).withColumn("part", xxhash64("part"))
        return self._best_of_parts(neighbours_df, math.ceil(n_vectors / tile_rows))

    def _best_of_parts(self, neighbours_df: DataFrame, n_partitions: int) -> DataFrame:
        """Tree-aggregate each query's top-k lists from about `n_partitions` vector partitions, a few dozen at a time."""
        while (n_partitions := math.ceil(n_partitions / _LISTS_PER_BATCH)) > 1:
            neighbours_df = neighbours_df.groupBy(
                "query_id", pmod("part", n_partitions).alias("part")
            ).agg(self._merged())
        return neighbours_df.groupBy("query_id").agg(self._merged())

    def _merged(self) -> Column:
        candidates = sort_array(flatten(collect_list("nearest")))

        def add_if_new(top_k: Column, candidate: Column) -> Column:
            should_skip = (size(top_k) == self.k) | try_element_at(
                top_k, lit(-1)
            ).eqNullSafe(candidate)
            return when(should_skip, top_k).otherwise(array_append(top_k, candidate))

        return aggregate(candidates, array().cast(_RANKING_SCHEMA), add_if_new).alias(
            "nearest"
        )


@dataclass(frozen=True)
class _TileSearch:
    """Executor-side top-k search within a single tile."""

    k: int
    dimensions: int
    schema: pa.Schema

    def run(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return self.schema.empty_table()
        vectors = vectors.sort_by("bucket")
        vector_matrix = as_matrix(
            vectors["embedding"].combine_chunks(), self.dimensions
        )
        vector_ids = vectors["id"].to_numpy()
        buckets = vectors["bucket"].to_numpy()
        results = []
        for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
            query_matrix = as_matrix(batch["embedding"], self.dimensions)
            query_idx, vector_idx = self._shortlist(
                batch, query_matrix, vector_matrix, vector_ids, buckets
            )
            scores = _deterministic_inner_products(
                query_matrix, vector_matrix, query_idx, vector_idx
            )
            order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
            run_starts, counts = find_runs(query_idx[order])
            top_k = order[ranges(run_starts, np.minimum(counts, self.k))]
            nearest = struct_array(
                negated_score=0.0 - scores[top_k], vec_id=vector_ids[vector_idx[top_k]]
            )
            columns = [
                batch["id"],
                batch["vector_part"],
                list_array(nearest, query_idx[top_k], len(batch)),
            ]
            results.append(
                pa.record_batch(columns, names=self.schema.names).cast(self.schema)
            )
        return pa.Table.from_batches(results)

    def _shortlist(
        self,
        batch: pa.RecordBatch,
        query_matrix: np.ndarray,
        vector_matrix: np.ndarray,
        vector_ids: np.ndarray,
        buckets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, vector index) pairs that score in the top k or within rounding error of it."""
        query_ids = batch["id"].to_numpy()
        probed_buckets = batch["buckets"].flatten().to_numpy()
        bucket_order = np.argsort(probed_buckets)
        probe_queries = counts_to_parent_indices(
            batch["buckets"].value_lengths().to_numpy()
        )[bucket_order]
        probed_buckets = probed_buckets[bucket_order]
        tolerance = (
            4
            * self.dimensions
            * np.finfo(float).eps
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vector_matrix).max()
        )
        top_scores = np.full((len(query_matrix), self.k), -np.inf)
        pairs = []
        pair_scores = []
        for start, count in zip(*find_runs(probed_buckets)):
            query_rows = probe_queries[start : start + count]
            vector_rows = slice(
                *np.searchsorted(buckets, probed_buckets[start] + [0, 1])
            )
            is_not_self = query_ids[query_rows, None] != vector_ids[vector_rows]
            scores = np.where(
                is_not_self,
                query_matrix[query_rows] @ vector_matrix[vector_rows].T,
                -np.inf,
            )
            top_scores[query_rows] = np.partition(
                np.hstack([top_scores[query_rows], scores]), -self.k
            )[:, -self.k :]
            query_idx, vector_idx = np.nonzero(
                is_not_self
                & (
                    scores
                    >= (top_scores[query_rows, 0] - tolerance[query_rows])[:, None]
                )
            )
            pairs.append(
                np.stack([query_rows[query_idx], vector_idx + vector_rows.start])
            )
            pair_scores.append(scores[query_idx, vector_idx])
        query_idx, vector_idx = np.hstack(pairs)
        is_candidate = (
            np.concatenate(pair_scores) >= (top_scores[:, 0] - tolerance)[query_idx]
        )
        return query_idx[is_candidate], vector_idx[is_candidate]


def _deterministic_inner_products(
    query_matrix: np.ndarray,
    vector_matrix: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products with left-to-right summation, so a pair's score is bit-identical in every tile."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, _ELEMENTS_PER_BATCH // query_matrix.shape[1])
    for start in range(0, len(query_idx), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.cumsum(
            query_matrix[query_idx[pairs]] * vector_matrix[vector_idx[pairs]], axis=1
        )[:, -1]
    return scores
