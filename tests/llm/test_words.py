"""Test the array helpers against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from tillwise.llm.arrays import count_hashes_per_list, mix64, split_by_weight
from tillwise.llm.words import NON_SPACE, Words, phrase_hashes

TEXTS = st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["before", *texts])[1:], NON_SPACE)
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert list(words.counts) == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_selected_words_are_joined_with_single_space(texts):
    words = Words.of(pa.array(texts), NON_SPACE)
    keep_mask = np.array(
        [word[0] == "a" for text in texts for word in split_on_whitespace(text)], bool
    )
    expected = [
        " ".join(word for word in split_on_whitespace(text) if word[0] == "a")
        for text in texts
    ]
    assert words.joined(keep_mask).to_pylist() == expected


def test_phrase_hashes_depend_only_on_words_and_order():
    tokens = np.random.default_rng(0).integers(1, 4, 2_000).astype(np.uint64)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(1_996)]
    hashes = phrase_hashes(mix64(tokens), np.arange(1_996), 5)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_count_hashes_per_list_matches_counter():
    list_ids, values = np.random.default_rng(0).integers(0, 9, (2, 500))
    hashes = mix64(values.astype(np.uint64))
    actual_list_ids, actual_hashes, counts = count_hashes_per_list(list_ids, hashes)
    assert dict(zip(zip(actual_list_ids, actual_hashes), counts)) == Counter(
        zip(list_ids, hashes)
    )
    assert list(actual_list_ids) == sorted(actual_list_ids)


def test_split_by_weight_respects_limit_without_splitting_items():
    assert split_by_weight(np.array([2, 2, 9, 1, 3, 0]), 4) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]
