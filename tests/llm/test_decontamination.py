"""Test benchmark contamination detection against a brute-force comparison of all word positions."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    extract_normalized_words,
    sample_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan
from tillwise.llm.decontamination import decontaminate, find_contamination
from tillwise.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from tillwise.sources.workspace import create_small_dataframe

_random = random.Random(0)
FIRST = sample_words(_random, 30)
SECOND = sample_words(_random, 14)
BENCHMARK_ITEMS = [
    (1, " ".join(FIRST)),
    (10, " ".join(SECOND)),
    (2, " ".join(FIRST[5:17] + SECOND[:3])),
    (3, "Short, odd item!"),
    (4, "again " * 12),
    (5, None),
    (6, "..."),
    (None, "tock tick"),
]
DOCUMENTS = [
    (1, " ".join(sample_words(_random, 20) + FIRST + sample_words(_random, 5))),
    (2, " ".join(FIRST[:9])),
    (3, " ".join(FIRST[9:18])),
    (4, ",\n".join(FIRST[3:13]).replace("a", "A")),
    (5, " ".join(SECOND[:10] + ["break"] + SECOND[2:] + ["short", "odd", "item"])),
    (6, "short odd thing"),
    (None, " ".join(SECOND)),
    (7, " ".join(sample_words(_random, 40_000) + FIRST[-10:])),
    *make_edge_case_documents(),
]
DOCUMENTS += DOCUMENTS[:2]


def _expected_contamination(text: str | None) -> tuple:
    words = extract_normalized_words(text)
    matched_positions = set()
    matches = []
    for item_id, item_words in sorted(
        (
            (str(key), extract_normalized_words(item_text))
            for key, item_text in BENCHMARK_ITEMS
        ),
        key=lambda pair: pair[0],
    ):
        candidates = []
        for item_start, word in enumerate(item_words):
            for start in (
                pos for pos, doc_word in enumerate(words) if doc_word == word
            ):
                length = 0
                while (
                    words[start + length : start + length + 1]
                    == item_words[item_start + length :][:1]
                    != []
                ):
                    length += 1
                if length >= min(10, len(item_words)):
                    matched_positions |= set(range(start, start + length))
                    candidates.append((-length, start, item_start))
        if candidates:
            length, start, item_start = min(candidates)
            matches.append((item_id, item_start, start, -length))
    return len(words), sorted(matched_positions), matches


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id bigint, text string"
        )
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_suffix_array_finds_all_occurrences(tokens, pattern):
    index = SuffixArray(np.array([*tokens, SEPARATOR_TOKEN]))
    (low,), (high,) = index.find(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(tokens))
        if tokens[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.order[low:high]) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force_across_block_sizes(
    spark, benchmark, block_bytes
):
    results = find_contamination(
        documents(spark, DOCUMENTS), benchmark, block_bytes=block_bytes
    ).collect()
    actual = [
        (*row[:3], sorted((str(match[0]), *match[1:]) for match in row.matches))
        for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *_expected_contamination(text)) for doc_id, text in DOCUMENTS),
        key=repr,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_removes_only_contaminated_documents(spark, benchmark, block_bytes):
    docs = documents(spark, DOCUMENTS)
    clean_df = decontaminate(docs, benchmark, block_bytes=block_bytes)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in DOCUMENTS if not _expected_contamination(row[1])[1]],
    )


def test_collects_only_one_block_of_large_benchmark(spark, monkeypatch):
    rng = random.Random(1)
    block_bytes = 8_000
    collected_tables = []
    items = [(item_id, " ".join(sample_words(rng, 15))) for item_id in range(400)]
    docs = documents(spark, items)
    benchmark_df = create_small_dataframe(spark, items, "item_id bigint, text string")
    original_to_arrow = type(benchmark_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(benchmark_df), "toArrow", spy_to_arrow)
    result_df = find_contamination(docs, benchmark_df, block_bytes=block_bytes)
    assert_rows_equal(
        result_df.select("doc_id", "matches.item_id"),
        [(item_id, [str(item_id)]) for item_id, _ in items],
    )
    assert sum(table.nbytes for table in collected_tables) < 2 * block_bytes
    assert "BroadcastNestedLoopJoin" not in physical_plan(result_df)


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert decontaminate(
        documents(spark, DOCUMENTS), benchmark.limit(0)
    ).count() == len(DOCUMENTS)


@pytest.mark.parametrize("operator", [find_contamination, decontaminate])
def test_corpus_is_not_shuffled(spark, generated_folder, benchmark, operator):
    docs = spark.read.parquet(f"{generated_folder}/documents.parquet")
    assert "Exchange" not in physical_plan(operator(docs, benchmark))
