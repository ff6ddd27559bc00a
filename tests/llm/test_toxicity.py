"""Test the toxicity factorization machine. All insults and group names are synthetic nonsense words."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder, read_pandas, to_pandas
from tillwise.llm import jobs, toxicity
from tillwise.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)
from tillwise.llm.training import binary_labels
from tillwise.sources.workspace import create_small_dataframe

FILLER_WORDS = generate_vocabulary()[:60]


def _create_labels_df(spark, rows):
    return binary_labels(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "doc_id bigint, toxic int")
        ),
        "toxic",
    )


@pytest.fixture(scope="module")
def paired():
    """Return documents and labels where toxicity depends on the (slur, group) pair, so no single word is predictive."""
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(1_200):
        slur, group = rng.randrange(2), rng.randrange(2)
        words = sample_words(rng, 20, FILLER_WORDS) + [
            ("grunk", "flarp")[slur],
            ("zorbs", "vexils")[group],
        ]
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        label_rows.append((doc_id, int(slur == group)))
    return rows, label_rows


def test_score_includes_all_pairwise_interactions(spark):
    text = "one two two THREE, Three three!"
    rng = np.random.default_rng(0)
    features = {
        word: np.sqrt(count / (6 + 50))
        for word, count in Counter(one=1, two=2, three=3).items()
    }
    buckets = pa.array(
        [toxicity._extract_terms(pa.array([word]))[1][0] for word in features]
    )
    model = FactorizationMachine(
        buckets, -0.3, rng.normal(size=3), rng.normal(size=(2, 3))
    )
    x = np.array(list(features.values()))
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
        for i, j in combinations(range(3), 2)
    )
    expected = 1 / (1 + np.exp(0.3 - model.weights @ x - interactions))
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, text)]), model), [(1, float(expected))]
    )


@pytest.mark.parametrize(
    "rank, least, most", [(0, 0.0, 0.65), (toxicity.RANK, 0.97, 1.0)]
)
def test_factors_learn_interaction_that_linear_model_misses(
    spark, paired, rank, least, most
):
    rows, label_rows = paired
    model = fit_toxicity_model(
        documents(spark, rows), _create_labels_df(spark, label_rows[:900]), rank=rank
    )
    scores = to_pandas(score_toxicity(documents(spark, rows[900:]), model))
    assert (
        least
        <= ((scores.score > 0.5) == scores.doc_id.map(dict(label_rows))).mean()
        <= most
    )


@pytest.mark.parametrize("size", [4_000, 9_000])
def test_learns_interactions_of_infrequent_terms_in_large_vocabulary(spark, size):
    """Each paired word is in 5% of each class's texts; 300 are more frequent and thousands more predictive alone."""
    rng, rows, label_rows = random.Random(2), [], []
    common = [f"c{i}" for i in range(300)]
    rare = [f"r{i}" for i in range(9_000)]
    for doc_id in range(size + 2_000):
        slur, group = divmod(doc_id // 10 % 4, 2)
        label = int(slur == group)
        signal_words = (
            ["snerk"] * label
            if doc_id % 10
            else [("grunk", "flarp")[slur], ("zorbs", "vexil")[group]]
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    sample_words(rng, 25, common)
                    + sample_words(rng, 5, rare)
                    + signal_words * 2
                ),
            )
        )
        label_rows.append((doc_id, label))
    model = fit_toxicity_model(
        documents(spark, rows), _create_labels_df(spark, label_rows[:size])
    )
    scores = to_pandas(score_toxicity(documents(spark, rows[size::10]), model))
    assert ((scores.score > 0.5) == scores.doc_id.map(dict(label_rows))).mean() >= 0.9
    train_buckets = toxicity._extract_terms(
        pa.array([text for _, text in rows[:size]])
    )[1]
    assert len(model.buckets) > 8_000 and set(model.buckets.to_pylist()) == set(
        train_buckets
    )


def test_training_on_capped_sample_with_edge_cases_is_independent_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        (
            key,
            " ".join(
                sample_words(rng, 30, FILLER_WORDS) + ["grunk"] * 2 * (key % 5 == 0)
            ),
        )
        for key in range(500)
    ]
    edge_case_rows = [*make_edge_case_documents(), (None, "grunk"), rows[0]]
    label_rows = [(key, int(key % 5 == 0)) for key in range(400)] + [
        (10_000, 0),
        (10_001, 0),
        (None, 1),
        (450, None),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    model, repartitioned_model = (
        fit_toxicity_model(df, _create_labels_df(spark, label_rows), rows_per_label=100)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert list(model.weights) == list(repartitioned_model.weights)
    scores = to_pandas(score_toxicity(docs_df, model))
    held_out = scores[scores.doc_id.between(400, 499)]
    assert (
        len(scores) == len(rows + edge_case_rows) and scores.score.between(0, 1).all()
    )
    assert ((held_out.score >= 0.3) == (held_out.doc_id % 5 == 0)).all()


@pytest.mark.parametrize(
    "marks, score", [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 0), (2, 1)], 1 / 2)]
)
def test_uninformative_labels_yield_smoothed_prior(spark, marks, score):
    docs_df = documents(spark, [(1, None), (2, "")])
    model = fit_toxicity_model(docs_df, _create_labels_df(spark, marks))
    assert_rows_equal(score_toxicity(docs_df, model), [(1, score), (2, score)])
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall_on_generated_documents(spark):
    folder = data_folder("sf0.1")
    held_out = (
        to_pandas(jobs.toxicity_scores(spark, folder))
        .merge(read_pandas(folder, "labels"))
        .query("held_out")
    )
    assert held_out.query("predicted == 1").toxic.mean() >= 0.9
    assert held_out.query("toxic == 1").predicted.mean() >= 0.9
