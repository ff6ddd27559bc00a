"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

A stage takes (spark, docs, sf_dir), where `sf_dir` is the input directory containing `documents` and `benchmark`.
All stages but the last return rows of `docs` with the same columns. See each stage's underlying operator for how
it handles nulls, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise.llm.decontamination import decontaminate
from tillwise.llm.jobs import tokenize_with_checksums, language_model, read_corpus_table
from tillwise.llm.language import filter_by_language_score
from tillwise.llm.line_dedup import LineIndex, drop_duplicate_lines
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.packing import pack_chunks
from tillwise.sources.workspace import generate_temp_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in any language labelled in the input data. Drop texts that are null or have no letters."""
    return filter_by_language_score(docs, language_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and update `n_chars`. A document may be left empty."""
    cleaned_df = drop_duplicate_lines(docs, LineIndex.of(docs))
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest doc_id per cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences: one row per chunk, with token IDs. An empty text yields one chunk."""
    return pack_chunks(tokenize_with_checksums(docs))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = generate_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
