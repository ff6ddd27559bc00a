"""Jobs that run each corpus operator on the full tables of an input folder, replacing large outputs with digests.

The folder holds Parquet tables: `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). Each job reads only the tables it needs.

The three scoring jobs train their models on the folder, never using the labels of held-out documents. If the
output folder of `fit_models` is passed as `model_folder`, they skip training and need only doc_id and text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from tillwise.concurrency import run_concurrently
from tillwise.llm.batches import limit_arrow_batch_size
from tillwise.llm.decontamination import MIN_WORDS, find_contamination
from tillwise.llm.language import LanguageModel, identify_languages
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.line_dedup import MIN_DOCUMENTS, LineIndex, deduplicate_lines
from tillwise.llm.near_duplicates import Similarity, cluster_near_duplicates
from tillwise.llm.neighbours import NUM_NEIGHBOURS, TARGET_RECALL, nearest_neighbours
from tillwise.llm.packing import pack_chunks
from tillwise.llm.quality import QualityModel, extract_features, score_quality
from tillwise.llm.saved_models import load_arrays, save_arrays
from tillwise.llm.substring_dedup import WINDOW_WORDS, deduplicate_substrings
from tillwise.llm.tokens import tokenize_documents
from tillwise.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)
from tillwise.llm.training import binary_labels, is_held_out
from tillwise.sources.output import Output
from tillwise.sources.workspace import materialize, create_small_dataframe

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20

LANGUAGE_MODEL = "language_model"
QUALITY_MODEL = "quality_model"
TOXICITY_MODEL = "toxicity_model"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all its columns, limiting the session's Arrow batch size to handle large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def benchmark_contamination(
    spark: SparkSession, folder: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Report each document's contaminated word count, with a count and digest of the matched benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return find_contamination(docs, benchmark, min_words).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Run `tokenize_documents` and add a CRC-32 checksum of each chunk's token ids."""
    return tokenize_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    return pack_chunks(
        tokenize_with_checksums(read_corpus_table(spark, folder, "documents")).drop(
            "token_ids"
        )
    )


def language_model(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> LanguageModel:
    """Load the language model from `model_folder` if given, otherwise fit it on the training split."""
    if model_folder:
        return LanguageModel.from_arrays(
            load_arrays(Output(spark, model_folder), LANGUAGE_MODEL)
        )
    return LanguageModel.fit(
        read_corpus_table(spark, folder, "documents").filter(~is_held_out())
    )


def document_languages(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each document's language and count its single-language spans. Training excludes held-out documents."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(docs, language_model(spark, folder, model_folder))
    predicted_lang = col("lang").alias("lang_pred")
    span_count = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), predicted_lang, "score", span_count
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return binary_labels(
        read_corpus_table(spark, folder, "labels").filter(~is_held_out()), label_col
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_scores(
    spark: SparkSession,
    folder: str,
    threshold: float = QUALITY_THRESHOLD,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each document is high quality. Training excludes held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    if model_folder:
        model = QualityModel.from_arrays(
            load_arrays(Output(spark, model_folder), QUALITY_MODEL)
        )
        return _with_prediction(model.score(extract_features(docs)), threshold)
    return _with_prediction(
        score_quality(docs, _read_training_labels(spark, folder, "quality")), threshold
    )


def toxicity_scores(
    spark: SparkSession,
    folder: str,
    threshold: float = TOXICITY_THRESHOLD,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each document is toxic. Training excludes held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    if model_folder:
        model = FactorizationMachine.from_arrays(
            load_arrays(Output(spark, model_folder), TOXICITY_MODEL)
        )
    else:
        model = fit_toxicity_model(docs, _read_training_labels(spark, folder, "toxic"))
    return _with_prediction(score_toxicity(docs, model), threshold)


def fit_models(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit and save the language, quality and toxicity models for a labelled corpus; return their paths and sizes."""
    output = Output.at(spark, output_folder)
    docs = read_corpus_table(spark, folder, "documents")
    models = run_concurrently(
        spark,
        lambda: language_model(spark, folder),
        lambda: QualityModel.fit(
            materialize(extract_features(docs)),
            _read_training_labels(spark, folder, "quality"),
        ),
        lambda: fit_toxicity_model(docs, _read_training_labels(spark, folder, "toxic")),
    )
    rows = []
    for name, model in zip((LANGUAGE_MODEL, QUALITY_MODEL, TOXICITY_MODEL), models):
        save_arrays(output, name, arrays := model.to_arrays())
        rows.append(
            (name, output.path(name), sum(array.size for array in arrays.values()))
        )
    return create_small_dataframe(
        spark, rows, "model string, path string, parameters bigint"
    )


def duplicate_classes(
    spark: SparkSession, folder: str, threshold: float = Similarity.threshold
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents"), Similarity(threshold)
    )
    return clusters.select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("keep")
    )


def shared_line_removal(
    spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop lines shared by too many documents; return per-document line counts and a digest of the remaining text."""
    docs = read_corpus_table(spark, folder, "documents")
    cleaned = deduplicate_lines(docs, LineIndex.of(docs, min_documents))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def repeated_passage_removal(
    spark: SparkSession, folder: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop duplicates of earlier passages; return per-document word counts and a digest of the remaining text."""
    cleaned = deduplicate_substrings(
        read_corpus_table(spark, folder, "documents"), window_words
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_neighbours(
    spark: SparkSession,
    folder: str,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours, by inner product, of each one with an id divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k, recall
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences, the sentences that declare them, and their most restrictive category."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    delimited_cols = [
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    ]
    return scanned.select(
        "doc_id", size("licenses").alias("n_licenses"), *delimited_cols, "category"
    )


JOBS = {
    job.__name__: job
    for job in (
        fit_models,
        document_languages,
        quality_scores,
        toxicity_scores,
        document_licenses,
        shared_line_removal,
        duplicate_classes,
        repeated_passage_removal,
        benchmark_contamination,
        embedding_neighbours,
        sequence_packing,
    )
}
