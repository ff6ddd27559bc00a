"""Test the quadratic discriminant against its closed form, and quality scoring on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_pandas, to_pandas
from tillwise.llm import jobs
from tillwise.llm.quality import (
    FEATURE_NAMES,
    QuadraticDiscriminant,
    document_statistics,
    score_quality,
)
from tillwise.llm.training import binary_labels
from tillwise.sources.workspace import create_small_dataframe


def _create_labels_df(spark, rows):
    return binary_labels(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "doc_id bigint, quality int")
        ),
        "quality",
    )


def test_document_statistics_match_hand_computed_values(spark):
    (actual,) = (
        documents(spark, [(1, "Go go go go!\n\nseven 7.")])
        .select(document_statistics())
        .first()
    )
    ratios = {
        "upper_case": 1 / 22,
        "digits": 1 / 22,
        "white_space": 6 / 22,
        "punctuation": 1 / 22,
        "symbols": 1 / 22,
        "short_words": 5 / 6,
        "repeated_words": 3 / 6,
        "doubled_words": 3 / 6,
        "commonest_word": 3 / 6,
        "repeated_trigrams": 1 / 6,
    }
    expected = {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()}
    expected |= {
        "words": np.log(7),
        "word_length": np.log1p(14 / 6),
        "words_per_line": np.log(4),
    }
    assert dict(zip(FEATURE_NAMES, actual)) == pytest.approx(expected)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 3 > 0
    # Both classes have the same mean, so only a quadratic boundary can separate them.
    points = (
        rng.normal(size=(600, 3))
        @ rng.normal(size=(3, 3))
        * np.where(labels, 1, 6)[:, None]
    )
    train_df = create_small_dataframe(
        spark,
        zip(points.tolist(), map(int, labels)),
        "features array<double>, label int",
    )
    model = QuadraticDiscriminant.fit(train_df, 3, pooling=0.1, sphering=0.02)
    actual = to_pandas(
        train_df.select(model.probability("features").alias("score"))
    ).score

    class_covariances = [
        np.cov(points[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled = (class_covariances[0] + 2 * class_covariances[1]) / 3
    densities = []
    for label, class_size in enumerate((200, 400)):
        blended = 0.9 * class_covariances[label] + 0.1 * pooled
        covariance = 0.98 * blended + 0.02 * np.diag(np.diag(pooled)) * np.mean(
            np.diag(blended) / np.diag(pooled)
        )
        centred = points - points[labels == label].mean(axis=0)
        distances = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        densities.append(
            (class_size + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert actual.values == pytest.approx(densities[1] / sum(densities), abs=1e-9)
    assert np.mean((actual > 0.5) == labels) > 0.9


def test_detects_unlabelled_low_quality_documents_and_scores_edge_cases(spark):
    rng = random.Random(0)
    # Synthetic low-quality text: all caps, symbol noise and repeated words.
    corruptions = [
        lambda word: word.upper() + "!!",
        lambda word: word + "$$$",
        lambda word: " ".join([word] * 9),
    ]
    rows, label_rows = [], []
    for doc_id in range(400):
        words = sample_words(rng, rng.randint(30, 200))
        is_good = doc_id % 4 > 0
        rows.append(
            (
                doc_id,
                " ".join(words if is_good else map(rng.choice(corruptions), words)),
            )
        )
        label_rows.append((doc_id, int(is_good)))
    edge_case_rows = [*make_edge_case_documents(), (None, "no id"), rows[0]]
    labels_df = _create_labels_df(
        spark,
        [
            *label_rows[:300],
            label_rows[0],
            (None, 1),
            (301, None),
            (302, 7),
            (9_999, 0),
        ],
    )
    scores = to_pandas(
        score_quality(documents(spark, rows + edge_case_rows), labels_df)
    )
    assert (
        len(scores) == len(rows + edge_case_rows) and scores.score.between(0, 1).all()
    )
    assert list(scores.score[scores.doc_id.isin([10_000, 10_001])]) == [0, 0]
    held_out = scores[scores.doc_id.between(300, 399)]
    assert ((held_out.score >= 0.7) == (held_out.doc_id % 4 > 0)).all()


@pytest.mark.parametrize(
    "marks, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0), (2, 1)], 1 / 2)]
)
def test_uninformative_labels_yield_smoothed_prior(spark, marks, score):
    docs_df = documents(spark, [(1, "same text"), (2, "same text")])
    assert_rows_equal(
        score_quality(docs_df, _create_labels_df(spark, marks)),
        [(1, score), (2, score)],
    )


def test_empty_input_produces_no_scores(spark):
    assert score_quality(
        documents(spark, []), _create_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, generated_folder, tmp_path
):
    scores_df = jobs.quality_scores(spark, generated_folder)
    held_out = (
        to_pandas(scores_df)
        .merge(read_pandas(generated_folder, "labels"))
        .query("held_out")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{generated_folder}/documents.parquet")
    labels_df = jobs.read_corpus_table(spark, generated_folder, "labels")
    flipped = when(
        col("doc_id").isin(held_out.doc_id.tolist()), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    rescored = to_pandas(jobs.quality_scores(spark, str(tmp_path))).sort_values(
        "doc_id"
    )
    assert rescored.score.values == pytest.approx(
        to_pandas(scores_df).sort_values("doc_id").score.values, abs=1e-9
    )
