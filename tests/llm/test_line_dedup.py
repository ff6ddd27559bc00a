"""Test the minimal perfect hash, and check line deduplication against brute-force line counts."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows_equal, physical_plan
from tillwise.llm import line_dedup
from tillwise.llm.line_dedup import LineIndex, deduplicate_lines, drop_duplicate_lines
from tillwise.llm.perfect_hash import PerfectHash


def _normalize_line(line: str) -> bytes:
    return line.encode().strip(b" \t\n\x0b\x0c\r").lower()


def _expected(rows, threshold: int) -> list[tuple]:
    doc_counts = Counter(
        key
        for _, text in rows
        for key in set(map(_normalize_line, (text or "").split("\n")))
        if key
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[_normalize_line(line)] < threshold
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    variants = [
        "Menu",
        " MENU\t",
        "menu\r",
        "menu ",
        "Été",
        "été",
        "",
        "  ",
        *map(str, range(150)),
    ]
    doc_rows = [
        (doc_id, "\n".join(rng.choices(variants, k=rng.randint(1, 12))))
        for doc_id in range(120)
    ]
    doc_rows += [
        (200, "only here\n" * 5_000 + "menu"),
        (None, "menu\nno id"),
        (200, "same id\nmenu"),
        doc_rows[0],
    ]
    return doc_rows + make_edge_case_documents()


@pytest.fixture(scope="module")
def index(spark, rows) -> LineIndex:
    return LineIndex.of(documents(spark, rows), min_documents=5, shard_lines=10)


@pytest.mark.parametrize("size", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.bits) <= 3.5 * size + 256


@pytest.mark.parametrize("threshold", [5, 7])
@pytest.mark.parametrize("max_broadcast_lines", [1_000, 0])
def test_dedup_matches_brute_force_with_and_without_broadcast(
    spark, rows, index, threshold, max_broadcast_lines, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 500)
    assert index.n_shards > 3
    result_df = deduplicate_lines(
        documents(spark, rows), index, threshold, max_broadcast_lines
    )
    assert_rows_equal(result_df, _expected(rows, threshold))


@pytest.mark.parametrize("max_broadcast_lines", [1_000, 0])
def test_dedup_preserves_rows_columns_and_nulls(
    spark, rows, index, max_broadcast_lines
):
    docs = documents(spark, rows)
    cleaned_df = drop_duplicate_lines(
        docs, index, max_broadcast_lines=max_broadcast_lines
    )
    expected = [
        (doc_id, text and cleaned_text, "sender")
        for (doc_id, text), (*_, cleaned_text) in zip(rows, _expected(rows, 5))
    ]
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(cleaned_df.select("doc_id", "text", "sender"), expected)


def test_documents_are_neither_joined_nor_shuffled(spark, generated_folder, index):
    plan = physical_plan(
        deduplicate_lines(
            spark.read.parquet(f"{generated_folder}/documents.parquet"), index
        )
    )
    assert "Exchange" not in plan and "Join" not in plan


def test_rejects_threshold_below_index_minimum(spark, index):
    with pytest.raises(ValueError, match="at least 5"):
        deduplicate_lines(documents(spark, []), index, 4)


def test_handles_empty_tables(spark, rows, index):
    empty_df = documents(spark, [])
    assert deduplicate_lines(empty_df, index).isEmpty()
    assert_rows_equal(
        deduplicate_lines(documents(spark, rows), LineIndex.of(empty_df)),
        _expected(rows, len(rows) + 1),
    )
