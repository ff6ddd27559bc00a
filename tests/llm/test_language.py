"""Test language identification on synthetic languages: two in Latin script, one in Cyrillic and one in Han."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_pandas
from tillwise.llm import jobs
from tillwise.llm.language import (
    LanguageModel,
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
)
from tillwise.sources.workspace import create_small_dataframe

WORDS = {
    "aa": generate_vocabulary("ba ke mi no pu ra lé"),
    "bb": generate_vocabulary("sch ung ter ein ra öl ick"),
    "cc": generate_vocabulary("да не по ка ро ми"),
    "dd": generate_vocabulary("山 水 火 木 金"),
}


def _generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(sample_words(rng, n_words, WORDS[language]))


def _create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    rows = [
        (doc_id, _generate_text(rng, language, 60), language)
        for doc_id, language in enumerate([*WORDS] * 30)
    ]
    rows += [
        (None, None, "aa"),
        (900, "123", "digits"),
        (901, "unlabelled", None),
        (902, "αβγ", "und"),
        rows[0],
    ]
    return LanguageModel.fit(_create_labelled_df(spark, rows))


def _predict_languages(spark, model, texts):
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_viterbi_path_score_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 6, 5, 0])
    for penalty in (0.0, 0.7, 3.0):
        scores = rng.normal(size=(lengths.sum(), 3))
        offsets = np.cumsum(lengths)[:-1]
        for rows, path in zip(
            np.split(scores, offsets),
            np.split(viterbi_decode(scores, lengths, penalty), offsets),
        ):
            path_scores = {
                states: sum(row[state] for row, state in zip(rows, states))
                - penalty
                * sum(
                    prev_state != next_state
                    for prev_state, next_state in pairwise(states)
                )
                for states in product(range(3), repeat=len(rows))
            }
            assert path_scores[tuple(path)] == pytest.approx(max(path_scores.values()))


def test_identifies_language_of_unseen_texts(spark, model):
    rng, languages = random.Random(1), [*WORDS] * 25
    predictions = _predict_languages(
        spark,
        model,
        [_generate_text(rng, language, 6).upper() for language in languages],
    )
    assert (
        model.languages == tuple(WORDS)
        and [prediction.lang for prediction in predictions] == languages
    )
    assert min(prediction.score for prediction in predictions) > 0.99


def test_spans_split_on_language_and_script_changes_but_not_loanwords(spark, model):
    rng = random.Random(2)
    parts = [
        (language, _generate_text(rng, language, n_words))
        for language, n_words in [("aa", 40), ("bb", 9), ("cc", 1)]
    ]
    mixed_text = "« " + ". ".join(part for _, part in parts) + "!"
    loanword_text = (
        f"{_generate_text(rng, 'aa', 10)} schungter {_generate_text(rng, 'aa', 10)}"
    )
    mixed_pred, loanword_pred = _predict_languages(
        spark, model, [mixed_text, loanword_text]
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in mixed_pred.spans
    ] == parts
    assert mixed_pred.score == pytest.approx(
        sum(map(str.isalpha, parts[0][1])) / sum(map(str.isalpha, mixed_text))
    )
    assert [tuple(span) for span in loanword_pred.spans] == [
        (0, len(loanword_text), "aa")
    ]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    (prediction,) = _predict_languages(
        spark,
        model,
        [_generate_text(rng, "aa", 20_000) + " " + _generate_text(rng, "bb", 30_000)],
    )
    assert prediction.lang == "bb" and len(prediction.spans) == 2


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, "αβγ δεζ"),
        (None, "bake mino"),
        (None, "bake mino"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for prediction in predictions:
        has_letter = any(map(str.isalpha, dict(rows)[prediction.doc_id] or ""))
        assert (
            prediction.lang in (WORDS if has_letter else ["und"])
            and 0 <= prediction.score <= has_letter
        )
        assert prediction.doc_id != 1 or prediction.score == 0


def test_filter_drops_only_documents_without_known_language(spark, model):
    docs = documents(
        spark,
        [(1, "bake mino"), (2, "дане пока"), (3, None), (4, "12 + 3"), (5, "αβγ δεζ")],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,)])


def test_language_is_undetermined_without_training_labels(spark, model):
    empty_model = LanguageModel.fit(_create_labelled_df(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "bake")]), empty_model),
        [(1, "und", 0.0, [])],
    )
    assert_rows_equal(
        filter_by_language_score(
            documents(spark, [(1, "bake"), (2, "42")]), empty_model
        ).select("doc_id"),
        [(1,)],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_generated_documents(spark, generated_folder):
    ground_truth = to_pandas(
        jobs.read_corpus_table(spark, generated_folder, "documents")
    )
    held_out = (
        to_pandas(jobs.document_languages(spark, generated_folder))
        .merge(ground_truth)
        .query("held_out")
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.99
