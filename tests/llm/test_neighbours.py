"""Test cross-polytope LSH, and check nearest neighbours against a brute-force inner product search."""

import math
import re
from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan, read_pandas, to_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tillwise.llm.neighbours import exact_neighbours, measure_recall, nearest_neighbours
from tillwise.llm.reranking import Reranker
from tillwise.sources.workspace import create_small_dataframe


def _create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    ).repartition(3)


def _brute_force_neighbours(ids: np.ndarray, matrix: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(matrix * matrix[query_idx], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_idx][:k]
        rows += [
            (int(ids[query_idx]), rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return rows


def _recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of exact neighbours retrieved with an identical score."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    actual_pairs, expected_pairs = (
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    )
    return len(actual_pairs & expected_pairs) / len(expected)


def test_fast_hadamard_transform_matches_matrix_product():
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) @ columns / 4
    )


def test_probes_start_at_hash_bucket_and_visit_every_bucket_once():
    tables = CrossPolytopeTables(6, tables=3, buckets=90)
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    probes = tables.probes(vectors, tables.buckets)
    assert tables.buckets == 96 and (np.sort(probes) == np.arange(96)).all()
    assert (probes[:, :, :1] == tables.probes(vectors, 1)).all() and (
        probes[:, :, :9] == tables.probes(vectors, 9)
    ).all()


def test_multiprobe_finds_similar_vectors_with_few_false_positives():
    rng = np.random.default_rng(0)
    tables = CrossPolytopeTables(64, tables=8, buckets=10_000)
    points = rng.normal(size=(300, 64))
    probes = tables.probes(points, 16)
    perturbed_buckets = tables.probes(
        points + rng.normal(scale=0.6, size=points.shape), 1
    )
    assert (probes == perturbed_buckets).any(axis=(1, 2)).mean() > 0.95
    assert (probes == np.roll(perturbed_buckets, 1, axis=0)).any(
        axis=(1, 2)
    ).mean() < 0.05


def test_recall_with_varying_norms_many_duplicates_and_skewed_cells(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(3_000)
    matrix = rng.normal(size=(3_000, 24)) * rng.uniform(0.2, 3, (3_000, 1))
    matrix[::3] = matrix[0] * 2
    vectors = _create_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.where("vec_id % 20 = 0")
    expected = _brute_force_neighbours(ids, matrix, 10)

    exact_df = exact_neighbours(
        queries.where("vec_id < 100"), vectors, 10, cell_numbers=800
    )
    assert_rows_equal(exact_df, [row for row in expected if row[0] < 100])
    approx_df = nearest_neighbours(queries, vectors, 10, cell_numbers=10_000)
    assert (
        _recall(to_sorted_rows(approx_df), expected) >= 0.9
        and measure_recall(approx_df, exact_df) >= 0.8
    )


def test_small_query_set_gets_exact_results_without_shuffling_vectors(spark):
    ids = np.arange(400)
    matrix = np.random.default_rng(0).integers(-3, 4, (400, 8)).astype(float)
    vectors = create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, embedding array<double>"
    )
    result_df = Reranker(k=5, dimensions=8, tile_rows=3).scan(
        vectors.where("id % 20 = 0").toArrow(), vectors, len(ids)
    )
    exchange_inputs = re.findall(r"Exchange\nInput.*", physical_plan(result_df))
    assert exchange_inputs and "embedding" not in "".join(exchange_inputs)
    ranked_df = result_df.selectExpr("query_id", "posexplode(nearest)")
    ranked_df = ranked_df.selectExpr(
        "query_id", "pos + 1", "col.vec_id", "0 - col.negated_score"
    )
    assert_rows_equal(ranked_df, _brute_force_neighbours(ids, matrix, 5))


def test_duplicate_ids_do_not_displace_identical_vectors_from_top_k(spark):
    rows = [
        (0, [1.0, 1.0]),
        *[(1, [3.0, 3.0])] * 9,
        (1, [2.0, 9.0]),
        *[(vec_id, [3.0, 3.0]) for vec_id in range(2, 21)],
    ]
    vectors = _create_vectors_df(spark, rows)
    expected = [
        (query_id, vec_id, vec_id, score)
        for query_id, score in ((0, 6.0), (20, 18.0))
        for vec_id in (1, 2, 3)
    ]
    assert_rows_equal(
        nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 3), expected
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (1, [2.0, 5.0]),
        (2, [-1.0, 0.0, 4.0]),
        (-20, [0.0, 1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    vectors = _create_vectors_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid_embeddings)],
    )
    expected = [(0, 1, 1, 2.0), (0, 2, 3, 2.0), (0, 3, -20, 0.0), (0, 4, 2, -1.0)]
    expected += [(-20, 1, 1, 5.0), (-20, 2, 0, 0.0), (-20, 3, 2, 0.0), (-20, 4, 3, 0.0)]
    assert_rows_equal(
        nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors), expected
    )


@pytest.mark.parametrize("queries, vectors", [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_empty_result_without_queries_or_candidates(spark, queries, vectors):
    row = (0, [1.0, 2.0])
    assert nearest_neighbours(
        _create_vectors_df(spark, [row] * queries),
        _create_vectors_df(spark, [row] * vectors),
    ).isEmpty()


def test_recall_on_generated_embeddings(spark, generated_folder):
    embeddings = read_pandas(generated_folder, "embeddings")
    expected = _brute_force_neighbours(
        embeddings.vec_id.values, np.stack(embeddings.embedding).astype(float), 20
    )
    assert (
        _recall(
            to_sorted_rows(jobs.embedding_neighbours(spark, generated_folder)), expected
        )
        >= 0.9
    )
