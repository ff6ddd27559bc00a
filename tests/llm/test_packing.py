"""Test tokenization against the reference tokenizer and bin packing against exhaustive search."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain, combinations, product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_pandas
from tillwise.llm import bin_completion
from tillwise.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_completion,
    lower_bound,
)
from tillwise.llm.packing import assemble_sequences, pack_chunks
from tillwise.llm.tokens import TOKENIZER_FILE, tokenize_documents
from tillwise.sources.workspace import create_small_dataframe


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _min_bin_count(
    lengths: tuple[int, ...], rooms: tuple[int, ...], capacity: int
) -> int:
    if not lengths:
        return len(rooms)
    next_states = [(*rooms, capacity - lengths[0])]
    next_states += [
        (*rooms[:i], free - lengths[0], *rooms[i + 1 :]) for i, free in enumerate(rooms)
    ]
    return min(
        _min_bin_count(lengths[1:], tuple(sorted(state)), capacity)
        for state in next_states
        if min(state) >= 0
    )


def test_bin_completion_is_optimal_and_often_beats_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 40), (8, 20), (5, 25)])
        lengths = sorted(
            (rng.randint(low, high) for _ in range(rng.randint(1, 12))), reverse=True
        )
        bins = solve_bin_completion(lengths, 40, steps=10**7)
        assert Counter(chain(*bins)) == Counter(lengths) and max(map(sum, bins)) <= 40
        assert (
            lower_bound(lengths, 40)
            <= len(bins)
            == _min_bin_count(tuple(lengths), (), 40)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 40))
    assert num_improved >= 10


def test_fillings_yields_exactly_the_undominated_completions():
    rng = random.Random(1)
    for _ in range(100):
        largest, *others = sorted((rng.randint(2, 15) for _ in range(8)), reverse=True)
        free, expected = 30 - largest, set()
        for chosen in (
            subset
            for size in range(8)
            for subset in combinations(others, size)
            if sum(subset) <= free
        ):
            replaceable = (
                part
                for size in range(len(chosen) + 1)
                for part in combinations(chosen, size)
            )
            swaps = product(replaceable, Counter(others) - Counter(chosen))
            if not any(
                part != (new,) and 0 <= new - sum(part) <= free - sum(chosen)
                for part, new in swaps
            ):
                expected.add((largest, *chosen))
        state = bin_completion._SearchState([largest, *others], 30, steps=10**6)
        state.allowed_waste = 30
        actual = list(state.fillings())
        assert sorted(actual) == sorted(expected) and actual == sorted(
            actual, key=sum, reverse=True
        )


def test_zero_step_search_falls_back_to_best_fit_or_known_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert (
        len(solve_bin_completion(lengths, 10, steps=0))
        == len(best_fit_decreasing(lengths, 10))
        == 3
    )
    assert solve_bin_completion(lengths, 10, steps=0, known=[(5, 3, 2), (4, 3, 3)]) == [
        (5, 3, 2),
        (4, 3, 3),
    ]


def test_chunked_encoding_matches_full_text_encoding(spark, encode):
    parts = [
        "a",
        "Z",
        "7",
        " ",
        "\n",
        "'",
        "s",
        "ll",
        ".",
        "é",
        " ",
        " ",
        "　",
        "中",
        "\x1c",
        "\x85",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4_000)]
    for row in tokenize_documents(documents(spark, enumerate(texts))).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encode(
            texts[row.doc_id]
        ), repr(texts[row.doc_id])


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rng = random.Random(0)
    rows = [(i, " ".join(sample_words(rng, rng.randint(0, 45)))) for i in range(600)]
    rows += [
        *make_edge_case_documents(),
        (-1, " a" * 63),
        (-2, " a" * 64),
        (-3, " a" * 127),
        (None, "no id"),
    ]
    packed_df = pack_chunks(
        tokenize_documents(documents(spark, rows), capacity=64),
        capacity=64,
        shard_pieces=200,
    )

    chunks_by_doc = defaultdict(dict)
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        ends = list(accumulate(segment.length for segment in sequence.segments))
        assert [segment.offset for segment in sequence.segments] == [
            0,
            *ends[:-1],
        ] and ends[-1] == len(ids) <= 64
        for offset, length, doc_id, chunk_index in sequence.segments:
            chunks_by_doc[doc_id][chunk_index] = ids[offset : offset + length]
    for doc_id, text in rows:
        ordered_chunks = [
            chunks_by_doc[doc_id][chunk_index]
            for chunk_index in range(len(chunks_by_doc[doc_id]))
        ]
        assert list(chain(*ordered_chunks)) == encode(text) and all(
            len(chunk) == 64 for chunk in ordered_chunks[1:]
        )
    assert len(sequences) <= 1.005 * lower_bound(
        [len(chunk) for chunks in chunks_by_doc.values() for chunk in chunks.values()],
        64,
    )

    chunks_pdf = to_pandas(packed_df.where("doc_id = -2").orderBy("piece"))
    assert list(zip(chunks_pdf.start, chunks_pdf.length)) == [(0, 1), (1, 64)]


def test_packing_preserves_duplicate_chunks_and_input_columns(spark):
    chunks_df = (
        with_conflicting_columns(spark.range(7))
        .drop("length")
        .selectExpr("*", "3 AS length")
    )
    packed_pdf = to_pandas(pack_chunks(chunks_df, capacity=10))
    assert (
        sorted(packed_pdf.offset) == [0, 0, 0, 3, 3, 6, 6]
        and packed_pdf.sequence_id.nunique() == 3
    )
    assert set(packed_pdf.shard) == {"shard"} and set(packed_pdf.piece) == {"piece"}


def test_null_and_empty_texts_produce_one_token_each(spark):
    assert_rows_equal(
        tokenize_documents(documents(spark, [(1, None), (1, "")])),
        [(1, 0, 0, 1, bytes(4))] * 2,
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_chunks(tokenize_documents(documents(spark, [])))
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces are not 1 to 10"):
        pack_chunks(
            create_small_dataframe(spark, [(length,), (5,)], "length int"), capacity=10
        )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        tokenize_documents(
            documents(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"),
        )
