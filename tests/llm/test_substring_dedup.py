"""Test anchor consistency, and substring deduplication against a brute-force set of all earlier windows."""

import random
import zlib
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_words,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tillwise.llm.arrays import mix64
from tillwise.llm.recompression import find_anchors
from tillwise.llm.substring_dedup import deduplicate_substrings


def _expected(rows, width: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(
        set(rows),
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    ):
        words = split_on_whitespace(row[1])
        removed = [False] * len(words)
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed[start : start + width] = [True] * width
            seen.add(window)
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        spans = [{"start": indices[0], "end": indices[-1] + 1} for indices in runs]
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results[row] = (row[0], len(words), sum(removed), spans, deduplicated_text)
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    "alphabet, width",
    [(2, 12), (2, 20), (3, 9), (5, 20), (1_000, 20), (1_000, 50), (4, 1)],
)
def test_equal_windows_have_equal_anchors_in_any_context(alphabet, width):
    rng, tokens = random.Random(alphabet), []
    while len(tokens) < 30_000:
        start = rng.randrange(len(tokens) + 1)
        tokens += tokens[start : start + rng.randint(0, 2 * width)]
        tokens += rng.choices(range(1, alphabet + 1), k=rng.randint(1, 6)) * rng.choice(
            [1, 1, 2, 7]
        )
    window_starts = np.arange(len(tokens) - width + 1)
    anchors, _, counts = find_anchors(
        mix64(np.array(tokens, np.uint64)), window_starts, width
    )
    ngrams = [tuple(tokens[start : start + width]) for start in window_starts]
    assert (
        counts.sum()
        == len(window_starts)
        > len(set(ngrams))
        == len(set(zip(ngrams, np.repeat(anchors, counts))))
    )


def test_anchors_are_sparse_and_rarely_collide():
    tokens = np.random.default_rng(0).integers(1, 500, 50_000).astype(np.uint64)
    anchors, _, _ = find_anchors(mix64(tokens), np.arange(len(tokens) - 19), 20)
    assert 0.97 * len(anchors) < len(set(anchors)) and len(anchors) < len(tokens) / 4


@pytest.mark.parametrize(
    "width, shard_bytes", [(20, 1 << 20), (20, 5_000), (3, 50_000)]
)
def test_deduplication_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(0)
    passages = [sample_words(rng, length) for length in (19, 20, 21, 55, 200)]
    rows = []
    for doc_id in rng.sample(range(-100, 1_000), 150):
        parts = [
            rng.choice([sample_words(rng, rng.randint(0, 30)), *passages])
            for _ in range(3)
        ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", "\n", " \t "]).join(
                    word for part in parts for word in part
                ),
            )
        )
    text = " ".join(sample_words(rng, 40))
    rows += [
        (2_000, text),
        (2_000, text),
        (None, text),
        (2_001, text.upper()),
        (2_001, f"{text.upper()} more"),
    ]
    rows += [
        (2_002, " ".join(sample_words(rng, 30_000) + passages[3])),
        *make_edge_case_documents(),
    ]
    assert_rows_equal(
        deduplicate_substrings(documents(spark, rows), width, shard_bytes),
        _expected(rows, width),
    )


def test_windows_do_not_cross_document_boundaries(spark):
    words = sample_words(random.Random(0), 20)
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[10:])), (3, " ".join(words))]
    assert (
        deduplicate_substrings(documents(spark, rows, partitions=1))
        .filter("n_removed > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_words(spark, rows):
    assert_rows_equal(
        deduplicate_substrings(documents(spark, rows)), _expected(rows, 20)
    )
