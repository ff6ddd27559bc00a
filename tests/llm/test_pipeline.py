"""Test the exact-match jobs against their SQL definitions, and the pipeline end to end."""

import random
import re
from pathlib import Path

import pytest

import corpus_pipeline
import tillwise
from tests.llm.corpus import (
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, read_pandas, to_pandas
from tillwise import cli
from tillwise.llm import jobs
from tillwise.sources.workspace import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def _write_input_tables(spark, folder: Path, rows, benchmark_rows) -> str:
    doc_rows = [
        (doc_id, text, "aa" if doc_id else None, None, len(text) if text else None)
        for doc_id, text in rows
    ]
    with_conflicting_columns(
        create_small_dataframe(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(
        spark, benchmark_rows, "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.shared_line_removal,
        jobs.repeated_passage_removal,
    ],
)
def test_exact_jobs_match_sql_definitions(spark, generated_folder, tmp_path, job):
    assert (
        assert_matches_sql(job(spark, generated_folder), generated_folder, job.__name__)
        > 0
    )
    rows = [
        (doc_id, text)
        for doc_id in range(0, 1_000, 100)
        for doc_id, text in make_edge_case_documents(doc_id)
    ]
    edge_case_folder = _write_input_tables(
        spark,
        tmp_path,
        rows,
        [(10, "tick tock"), (9, "TOCK " * 30), (2, "again " * 11), (None, "x")],
    )
    assert_matches_sql(job(spark, edge_case_folder), edge_case_folder, job.__name__)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = " ".join(sample_words(rng, 15))
    original = " ".join(sample_words(rng, 200))
    clean_docs = {
        doc_id: " ".join(sample_words(rng, 900 if doc_id == 1 else 60))
        for doc_id in range(1, 31)
    }
    injected_docs = {
        40: original,
        41: original,
        42: f"{original} nomi",
        43: f"bake {benchmark_text} mino",
        44: "12345",
        45: None,
    }
    rows = [
        (doc_id, f"{text}\nBake mino pura") for doc_id, text in clean_docs.items()
    ] + [*injected_docs.items(), (40, original)]
    folder = _write_input_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    retained_ids_by_stage = [[40, 40, 41, 42, 43], [40, 40, 41, 42, 43], [40, 43], [40]]
    docs_df = input_df = jobs.read_corpus_table(spark, folder, "documents")
    for (name, stage), retained_ids in zip(
        corpus_pipeline.STAGES, retained_ids_by_stage
    ):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes and sorted(
            to_pandas(docs_df).doc_id
        ) == [*clean_docs, *retained_ids]
    result_pdf = to_pandas(docs_df).set_index("doc_id")
    assert (
        result_pdf.text.to_dict() == {**clean_docs, 40: original}
        and (result_pdf.n_chars == result_pdf.text.str.len()).all()
    )

    chunks_pdf = to_pandas(corpus_pipeline.run(spark, folder))
    assert (
        set(chunks_pdf.doc_id) == set(result_pdf.index) and chunks_pdf.piece.max() >= 1
    )
    assert chunks_pdf.groupby("sequence_id").length.sum().max() <= 2_048
    assert chunks_pdf.sequence_id.nunique() == -(-chunks_pdf.length.sum() // 2_048)


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_documents(), (None, "no id"), (None, None)]]
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    chunks_df = corpus_pipeline.run(
        spark, _write_input_tables(spark, tmp_path, rows, [])
    )
    assert chunks_df.isEmpty() == (not rows)


def test_cli_runs_job_with_options(spark, tmp_path):
    folder = _write_input_tables(
        spark, tmp_path, [(1, "menu\nfirst"), (2, "menu\nsecond\nMenu")], []
    )
    cli.main(
        [
            "shared_line_removal",
            folder,
            "--output-folder",
            f"{folder}/out",
            "--min-documents",
            "2",
        ],
        jobs.JOBS,
    )
    assert sorted(read_pandas(tmp_path / "out", "shared_line_removal").n_dropped) == [
        1,
        2,
    ]


def test_other_library_modules_do_not_import_llm_package():
    package_dir = Path(tillwise.__file__).parent
    non_llm_files = [
        file
        for file in package_dir.rglob("*.py")
        if package_dir / "llm" not in file.parents
    ]
    assert not [
        file
        for file in non_llm_files
        if re.search(r"\bllm\b|corpus_pipeline", file.read_text())
    ]
