"""Test MinHash signatures against weighted Jaccard similarity, and clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    extract_normalized_words,
    sample_words,
)
from tests.support import assert_rows_equal, read_pandas
from tillwise.llm import jobs
from tillwise.llm.arrays import mix64
from tillwise.llm.components import connected_components
from tillwise.llm.dart_minhash import compute_signatures
from tillwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillwise.sources.workspace import create_small_dataframe


def _connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def _shingles(text: str | None) -> Counter:
    words = extract_normalized_words((text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) or (text or "").strip()
        for i in range(max(len(words) - 4, 1))
    )


def _expected_clusters(rows) -> list[tuple[int, int]]:
    shingle_sets = {
        doc_id: {
            (shingle, n)
            for shingle, count in _shingles(text).items()
            for n in range(count)
        }
        for doc_id, text in rows
    }

    def is_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)

    return list(
        _connected_components(
            shingle_sets,
            [
                (a, b)
                for a, b in combinations(shingle_sets, 2)
                if is_similar(shingle_sets[a], shingle_sets[b])
            ],
        ).items()
    )


def _apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    words = list(words)
    for word in sample_words(rng, n_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.fixture(scope="module")
def rows():
    """Build many variants of one text, a chain of cumulative edits, pairs at the threshold and unrelated texts."""
    rng = random.Random(0)
    base_words, chain_words, boundary_words = (
        sample_words(rng, length) for length in (120, 150, 54)
    )
    texts = [_apply_random_edits(rng, base_words, rng.randrange(5)) for _ in range(150)]
    for _ in range(20):
        texts.append(chain_words := _apply_random_edits(rng, chain_words, 2))
    texts += [
        boundary_words,
        boundary_words[:44],
        boundary_words[11:],
        boundary_words[:10] * 2,
        boundary_words[:10] * 9,
    ]
    texts += [sample_words(rng, rng.randint(1, 80)) for _ in range(50)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (-1, "Two words"),
        (-2, "two, WORDS!"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(scale):
    rng, size = np.random.default_rng(0), 40
    weights = rng.exponential(scale, size) * np.vstack(
        [np.ones(size), rng.uniform(0.3, 2, size)]
    )
    elements = np.tile(mix64(np.arange(size, dtype=np.uint64)), 2)
    signatures = compute_signatures(
        np.repeat([0, 1], size), elements, weights.ravel(), 2, 8_192
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.isfinite(signatures).all() and np.mean(
        signatures[0] == signatures[1]
    ) == pytest.approx(similarity, abs=0.02)
    single_signature = compute_signatures(
        np.zeros(size, int), elements[:size][::-1], weights[1][::-1], 1, 8_192
    )
    assert list(single_signature[0]) == list(signatures[1])


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (1_000, leaf) for leaf in range(900, 1_100) if leaf != 1_000
    ]
    edges += [tuple(rng.sample(range(-400, -1), 2)) for _ in range(180)]
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:5], (5_000, 5_000)], "node bigint, other bigint"
    )
    expected = _connected_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(connected_components(edges_df, links_per_task), expected.items())


@pytest.mark.parametrize("block_shingles", [500_000, 2_500])
def test_clusters_match_brute_force_across_block_sizes(spark, rows, block_shingles):
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"), _expected_clusters(rows)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, rows):
    docs = documents(spark, [*rows, *rows[:40], (None, rows[0][1])]).select(
        "score", "text", "doc_id", "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    canonical_ids = {cluster_id for _, cluster_id in _expected_clusters(rows)}
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "class_id"),
        [(doc_id, "class_id") for doc_id in [*canonical_ids, None]],
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_clusters_match_brute_force_on_generated_documents(spark, generated_folder):
    docs = read_pandas(generated_folder, "documents")
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in _expected_clusters(zip(docs.doc_id, docs.text))
    ]
    assert_rows_equal(jobs.duplicate_classes(spark, generated_folder), expected)
