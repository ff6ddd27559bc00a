"""Test that saved models reproduce the scores of freshly fitted ones. The texts and toxic term are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    documents,
    generate_vocabulary,
    make_edge_case_documents,
    sample_words,
)
from tests.support import assert_rows_equal, to_sorted_rows
from tillwise import cli
from tillwise.llm import jobs
from tillwise.sources.output import Output
from tillwise.sources.workspace import create_small_dataframe

VOCABULARIES = {
    "aa": generate_vocabulary("ba ke mi no"),
    "öö": generate_vocabulary("zug wyx qöl"),
}
SCORING_JOBS = [jobs.document_languages, jobs.quality_scores, jobs.toxicity_scores]


def _write_corpora(spark, folder, size: int) -> tuple[str, str]:
    """Write a labelled corpus and an unlabelled copy, and return both folder paths."""
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(size):
        lang = rng.choice(list(VOCABULARIES))
        is_low_quality = doc_id % 3 == 0
        is_toxic = doc_id % 5 == 0
        words = (
            sample_words(rng, 40, VOCABULARIES[lang])
            + ["$$$ 123"] * 9 * is_low_quality
            + ["grunk"] * is_toxic
        )
        rows.append((doc_id, " ".join(words), lang))
        label_rows.append((doc_id, int(not is_low_quality), int(is_toxic)))
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    labelled = f"{folder}/labelled"
    unlabelled = f"{folder}/bare"
    create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).write.parquet(f"{labelled}/documents.parquet")
    create_small_dataframe(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{labelled}/labels.parquet")
    documents(spark, [row[:2] for row in rows]).write.parquet(
        f"{unlabelled}/documents.parquet"
    )
    return labelled, unlabelled


@pytest.mark.parametrize("size", [0, 120])
def test_saved_models_score_unlabelled_corpus(spark, tmp_path, size):
    (labelled, unlabelled), model_folder = (
        _write_corpora(spark, tmp_path, size),
        f"{tmp_path}/models",
    )
    cli.main(["fit_models", labelled, "--output-folder", model_folder], jobs.JOBS)
    for job in SCORING_JOBS:
        assert_rows_equal(
            job(spark, unlabelled, model_folder=model_folder),
            to_sorted_rows(job(spark, labelled)),
        )


def test_rejects_incomplete_saved_model(spark, tmp_path):
    Output(spark, str(tmp_path)).write(
        jobs.LANGUAGE_MODEL,
        create_small_dataframe(spark, [], "name string, contents binary"),
    )
    with pytest.raises(FileNotFoundError, match="no finished model"):
        jobs.language_model(spark, str(tmp_path), model_folder=str(tmp_path))
