"""Document quality scoring with regularised quadratic discriminant analysis (QDA; Friedman, 1989).

Each document is represented by a few features, transformed to be approximately normal. High- and low-quality
documents are modelled as Gaussians with separate covariances, because low-quality documents are outliers in many
directions and cannot be separated by a linear decision boundary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    expr,
    lit,
    octet_length,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)

from tillwise.llm.arrays import (
    get_binary_buffers,
    count_hashes_per_list,
    list_array,
    counts_to_parent_indices,
    run_start_mask,
    sigmoid,
)
from tillwise.llm.batches import apply_text_udf, sanitize_text
from tillwise.llm.saved_models import Arrays
from tillwise.llm.words import ALPHANUMERIC, Words, byte_class, in_class, phrase_hashes
from tillwise.sources.workspace import materialize

POOLING = 0.05
WHITENING = 0.1

_CHARACTER_CLASSES = {
    "upper_case": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "white_space": byte_class(rb"\s"),
    "punctuation": byte_class(rb"[.,;:'\"()?-]"),
    "symbols": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "repeated_trigrams",
    "words",
    "word_length",
    "words_per_line",
)
_NON_NEWLINE_BYTES = byte_class(rb"[^\n]")
_SHORT_WORD_BYTES = 3

# Text length at which sampling noise affects a feature about as much as the document type does.
_NOISY_BYTES = 600


def document_statistics() -> Column:
    """Compute the features in `FEATURE_NAMES` for the `text` column as an array, treating null text as empty.

    Proportions use the variance-stabilising arcsine square root transform. The last three features measure size
    and are log-transformed.
    """
    return apply_text_udf(_compute_statistics, "array<double>")


def _compute_statistics(texts: pa.Array) -> pa.ListArray:
    n_docs = len(texts)

    def sum_per_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, n_docs)

    data, offsets = get_binary_buffers(texts)
    proportions = [
        np.diff(np.searchsorted(np.flatnonzero(in_class(data, char_class)), offsets))
        / np.maximum(np.diff(offsets), 1)
        for char_class in _CHARACTER_CLASSES.values()
    ]

    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
    doc_indices = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    distinct_word_docs, _, occurrences = count_hashes_per_list(doc_indices, hashes)
    max_word_frequency = np.ones(n_docs, np.int64)
    np.maximum.at(max_word_frequency, distinct_word_docs, occurrences)
    trigram_starts = words.window_starts(3)
    distinct_trigram_docs, _, _ = count_hashes_per_list(
        doc_indices[trigram_starts], phrase_hashes(hashes, trigram_starts, 3)
    )
    word_counts = np.maximum(words.counts, 1)
    proportions += [
        sum_per_doc(doc_indices[lengths <= _SHORT_WORD_BYTES]) / word_counts,
        (words.counts - sum_per_doc(distinct_word_docs)) / word_counts,
        sum_per_doc(doc_indices[~run_start_mask(doc_indices, hashes)]) / word_counts,
        (max_word_frequency - 1) / word_counts,
        (sum_per_doc(doc_indices[trigram_starts]) - sum_per_doc(distinct_trigram_docs))
        / word_counts,
    ]
    line_counts = np.maximum(Words.of(texts, _NON_NEWLINE_BYTES).counts, 1)
    size_features = [
        words.counts,
        sum_per_doc(doc_indices, lengths) / word_counts,
        words.counts / line_counts,
    ]
    features = np.column_stack(
        [*np.arcsin(np.sqrt(proportions)), *np.log1p(size_features)]
    )
    return list_array(
        features.ravel(),
        counts_to_parent_indices(np.full(n_docs, features.shape[1])),
        n_docs,
    )


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian. The covariance is factorised once and stored as its inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(np.diag(factor)).sum()),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        whitened = (points - self.mean) @ self.whitening.T
        return self.log_weight - np.einsum("ij,ij->i", whitened, whitened) / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary QDA classifier with one Gaussian each for labels 0 and 1."""

    negative: _Gaussian
    positive: _Gaussian

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        n_features: int,
        pooling: float = POOLING,
        sphering: float = WHITENING,
    ) -> "QuadraticDiscriminant":
        """Fit on all of `training_df` (features: array of `n_features` doubles, label: 0 or 1) in one aggregation.

        Each class covariance is shrunk by `pooling` towards the pooled covariance, then by `sphering`, which must
        be positive, towards a scaled identity in standardised units. This keeps it invertible even with constant
        features or a single row. If either label is missing, every score is the smoothed prior of label 1.
        """
        product_exprs = [
            f"sum(features[{i}] * features[{j}])"
            for i, j in zip(*np.tril_indices(n_features))
        ]
        sum_exprs = [f"sum(features[{i}])" for i in range(n_features)]
        agg_exprs = [
            expr(f"array({', '.join(terms)})") for terms in (sum_exprs, product_exprs)
        ]
        counts = np.zeros(2)
        means = np.zeros((2, n_features))
        covariances = np.zeros((2, n_features, n_features))
        for label, count, feature_sums, product_sums in (
            training_df.groupBy("label").agg(F.count("*"), *agg_exprs).collect()
        ):
            lower = np.zeros((n_features, n_features))
            lower[np.tril_indices(n_features)] = np.array(product_sums) / count
            counts[label], means[label] = count, np.array(feature_sums) / count
            covariances[label] = (
                lower + np.tril(lower, -1).T - np.outer(means[label], means[label])
            )

        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *[
                    _Gaussian.of(np.zeros(n_features), np.eye(n_features), prior)
                    for prior in priors
                ]
            )
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        variances = np.maximum(np.diag(pooled_cov), 1e-6)
        gaussians = []
        for mean, class_cov, prior in zip(means, covariances, priors):
            shrunk_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            spherical_cov = np.diag(variances) * max(
                np.mean(np.diag(shrunk_cov) / variances), 1e-3
            )
            gaussians.append(
                _Gaussian.of(
                    mean, (1 - sphering) * shrunk_cov + sphering * spherical_cov, prior
                )
            )
        return cls(*gaussians)

    def probability(self, features_col: str) -> Column:
        """Return the posterior probability of label 1, computed from the difference in class log densities."""

        def score(vectors: pa.Array) -> pa.Array:
            points = (
                vectors.flatten()
                .to_numpy()
                .reshape(len(vectors), len(self.positive.mean))
            )
            return pa.array(
                sigmoid(
                    self.positive.log_density(points)
                    - self.negative.log_density(points)
                )
            )

        return arrow_udf(score, "double")(features_col)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return doc_id, `size` in bytes and `features` (see `document_statistics`) per row of `docs` (doc_id, text)."""
    return docs.select(
        "doc_id",
        octet_length(sanitize_text()).alias("size"),
        document_statistics().alias("features"),
    )


def _apply_shrinkage(features_df: DataFrame, feature_means: list[float]) -> DataFrame:
    """Shrink the features of short texts towards the mean so their variance does not exceed that of long texts.

    Otherwise a text would be assigned to the higher-variance, low-quality class just for being short.
    """
    weight = sqrt(col("size") / (col("size") + _NOISY_BYTES))
    shrunk_features = zip_with(
        "features",
        lit(feature_means),
        lambda value, mean: mean + (value - mean) * weight,
    )
    return features_df.withColumn("features", shrunk_features)


@dataclass(frozen=True)
class QualityModel:
    """The feature means of a corpus and a QDA classifier fitted on its labelled documents."""

    centre: list[float]
    discriminant: QuadraticDiscriminant

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = POOLING,
        sphering: float = WHITENING,
    ) -> "QualityModel":
        """Fit on the output of `extract_features`, using `binary_labels` for any subset of its rows."""
        mean_expr = array(
            *[zeroifnull(avg(col("features")[i])) for i in range(len(FEATURE_NAMES))]
        )
        feature_means = features_df.agg(mean_expr).first()[0]
        training_df = _apply_shrinkage(
            features_df.join(labels, "doc_id"), feature_means
        )
        return cls(
            feature_means,
            QuadraticDiscriminant.fit(
                training_df, len(FEATURE_NAMES), pooling, sphering
            ),
        )

    def to_arrays(self) -> Arrays:
        """Export all parameters for `save_arrays`, including inverse Cholesky factors to avoid recomputing them."""
        class_params = vars(self.discriminant.negative), vars(
            self.discriminant.positive
        )
        stacked_params = {
            name: np.array([params[name] for params in class_params])
            for name in class_params[0]
        }
        return {"centre": np.array(self.centre), **stacked_params}

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> "QualityModel":
        """Restore a model from the output of `to_arrays`."""
        gaussians = map(
            _Gaussian,
            arrays["mean"],
            arrays["whitening"],
            arrays["log_weight"].tolist(),
        )
        return cls(arrays["centre"].tolist(), QuadraticDiscriminant(*gaussians))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return doc_id and `score` (probability of label 1) for `extract_features` rows. Empty text scores 0."""
        score = when(
            col("size") > 0, self.discriminant.probability("features")
        ).otherwise(0.0)
        return _apply_shrinkage(features_df, self.centre).select(
            "doc_id", score.alias("score")
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `QualityModel` on `docs` (doc_id, text) and score every document, reading the text only once.

    Every input row, including duplicates, is scored and, if labelled, used for training. Rows with a null id are
    only scored. Null or empty text scores 0. Other columns are ignored.
    """
    features_df = materialize(extract_features(docs))
    return QualityModel.fit(features_df, labels).score(features_df)
