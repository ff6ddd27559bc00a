"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors. This captures interactions that a linear model cannot, such as an insult and a mention of a group that
are toxic only in combination.

Terms are a text's lowercased words and their stems. A term's feature value is the square root of its relative
frequency, so feature vectors have roughly the same norm regardless of text length.

Every hash bucket seen in training gets a weight and a latent vector. Each task runs gradient descent on one shard,
and the parameters are averaged periodically (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillwise.llm.arrays import (
    combine_hashes,
    count_hashes_per_list,
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    sigmoid,
    struct_array,
)
from tillwise.llm.batches import apply_text_udf, sanitize_text
from tillwise.llm.saved_models import Arrays
from tillwise.llm.training import doc_random_value
from tillwise.llm.words import ALPHANUMERIC, Words
from tillwise.sources.workspace import materialize

ROWS_PER_LABEL = 10_000
SHARD_ROWS = 4096
RANK = 4

_BUCKET_BITS = 20
_STEM_BYTES = 6
# Smoothing added to each text's word count so that very short texts do not get extreme feature values.
_PADDING_WORDS = 50

_STEPS, _BATCH_ROWS, _AVERAGINGS = 1500, 256, 6
_WEIGHT_RATE, _FACTOR_RATE = 4.0, 0.5
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.03, 0.1
# AdaGrad's first step is the same size for every term, so rare terms would overfit before interactions are learned.
# Each term's squared-gradient accumulator therefore starts at this value divided by its squared document frequency.
_WEIGHT_DAMPING, _FACTOR_DAMPING = 1e-3, 1.0


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms as (text index, bucket, value) arrays, ordered by text."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    text_idx = words.owners()
    has_stem = words.ends - words.starts >= _STEM_BYTES
    hashes = np.concatenate(
        [words.hashes(), combine_hashes(words.hashes(_STEM_BYTES)[has_stem], 0)]
    )
    unused_bits = 64 - _BUCKET_BITS
    text_idx, hashes, counts = count_hashes_per_list(
        np.append(text_idx, text_idx[has_stem]), hashes >> unused_bits << unused_bits
    )
    values = np.sqrt(counts / (words.counts[text_idx] + _PADDING_WORDS))
    return text_idx, (hashes >> unused_bits).astype(np.int32), values


def _extract_known_terms(
    texts: pa.Array, buckets: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter the output of `_extract_terms` to `buckets`, replacing each bucket with its index in that array."""
    text_idx, term_buckets, values = _extract_terms(texts)
    term_idx = (
        pc.index_in(pa.array(term_buckets), value_set=buckets).fill_null(-1).to_numpy()
    )
    return text_idx[term_idx >= 0], term_idx[term_idx >= 0], values[term_idx >= 0]


@dataclass
class FactorizationMachine:
    """A fitted model with one weight and one column of `factors` for each hash bucket in `buckets`."""

    buckets: pa.Array
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def to_arrays(self) -> Arrays:
        """Export the model parameters for `save_arrays`."""
        return {name: np.array(value) for name, value in vars(self).items()}

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> "FactorizationMachine":
        """Restore a model from the output of `to_arrays`."""
        return cls(
            pa.array(arrays["buckets"]),
            float(arrays["bias"]),
            arrays["weights"],
            arrays["factors"],
        )

    def probability(self) -> Column:
        """Return the probability of label 1 for the `text` column. Null or wordless texts use only the bias."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self._log_odds(
                        *_extract_known_terms(texts, self.buckets), len(texts)
                    )[0]
                )
            )

        return apply_text_udf(score, "double")

    def _log_odds(
        self,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        values: np.ndarray,
        num_texts: int,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's log odds and per-factor sums. Squaring a sum covers all pairwise interactions at once."""
        factor_sums = [
            np.bincount(text_idx, factor[term_idx] * values, num_texts)
            for factor in self.factors
        ]
        self_interactions = np.square(self.factors).sum(axis=0)[term_idx] * np.square(
            values
        )
        unary_sums = np.bincount(
            text_idx, self.weights[term_idx] * values - self_interactions / 2, num_texts
        )
        return (
            self.bias + unary_sums + sum(np.square(total) / 2 for total in factor_sums),
            factor_sums,
        )


@dataclass
class _Descent:
    """AdaGrad training state. A bucket's `state` row holds its weight and factors, then their summed squared gradients.

    `bias` is also a (value, accumulator) pair. `shares` is the fraction of each bucket's regularization penalty
    applied by each shard that contains the bucket.
    """

    buckets: np.ndarray
    shares: np.ndarray
    bias: np.ndarray
    state: np.ndarray

    def within(self, buckets: np.ndarray) -> "_Descent":
        """Return a copy restricted to `buckets`."""
        bucket_idx = np.searchsorted(self.buckets, buckets)
        return _Descent(
            buckets, self.shares[bucket_idx], self.bias.copy(), self.state[bucket_idx]
        )

    def advance(
        self, shard: pa.Table, num_steps: int, batch_size: int, rng: np.random.Generator
    ) -> "_Descent":
        """Train on a shard and return its buckets' state. Uses log loss with L1 on weights and L2 on factors."""
        labels = shard["label"].to_numpy()
        term_counts = pc.list_value_length(shard["buckets"]).to_numpy()
        buckets, all_terms = np.unique(
            _flatten_to_numpy(shard["buckets"]), return_inverse=True
        )
        shard_state = self.within(buckets)
        offsets = counts_to_offsets(term_counts)
        all_values = _flatten_to_numpy(shard["values"])
        sample_size = min(batch_size, len(labels))
        penalty_scales = shard_state.shares / len(labels)
        scratch = np.zeros(len(buckets), np.intp)
        last_decay_step = np.zeros(len(buckets), np.float32)
        for step in range(num_steps):
            batch = rng.choice(len(labels), sample_size, replace=False)
            entry_idx = ranges(offsets[batch], term_counts[batch])
            active_terms, term_idx = _reindex_terms(all_terms[entry_idx], scratch)
            # Lazy regularization: update only this batch's buckets, first applying the decay for steps they skipped.
            state = np.ascontiguousarray(
                shard_state.state.take(active_terms, axis=0).transpose(1, 2, 0)
            )
            _apply_weight_decay(
                state,
                penalty_scales[active_terms],
                step - last_decay_step[active_terms],
            )
            _apply_gradient_step(
                shard_state.bias,
                state,
                term_counts[batch],
                term_idx,
                all_values[entry_idx],
                labels[batch],
            )
            shard_state.state[active_terms], last_decay_step[active_terms] = (
                state.transpose(2, 0, 1),
                step,
            )
        _apply_weight_decay(
            shard_state.state.transpose(1, 2, 0),
            penalty_scales,
            num_steps - last_decay_step,
        )
        return shard_state


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _reindex_terms(
    terms: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and the inverse indices without sorting. Overwrites `scratch`."""
    scratch[terms] = positions = np.arange(len(terms))
    distinct = terms[scratch[terms] == positions]
    scratch[distinct] = np.arange(len(distinct))
    return distinct, scratch[terms]


def _apply_gradient_step(
    bias: np.ndarray,
    state: np.ndarray,
    term_counts: np.ndarray,
    term_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Apply one AdaGrad update in place for a mini-batch. `term_counts` is the number of terms in each text."""
    (parameters, grad_sq_sums), num_terms = state, state.shape[2]
    has_terms = term_counts > 0
    starts = counts_to_offsets(term_counts)[:-1]

    def sum_per_text(entries: np.ndarray) -> np.ndarray:
        totals = np.zeros((*entries.shape[:-1], len(labels)), np.float32)
        totals[..., has_terms] = np.add.reduceat(entries, starts[has_terms], axis=-1)
        return totals

    scaled = parameters.take(term_idx, axis=1) * values
    sums = sum_per_text(scaled)
    interactions = np.square(sums[1:]).sum(axis=0) - sum_per_text(
        np.square(scaled[1:]).sum(axis=0)
    )
    errors = (
        (sigmoid(bias[0] + sums[0] + interactions / 2) - labels) / len(labels)
    ).astype(np.float32)

    bias[1] += errors.sum() ** 2
    bias[0] -= errors.sum() / np.sqrt(bias[1])

    weight_grads = np.repeat(errors, term_counts) * values
    other_sums = np.repeat(sums[1:], term_counts, axis=1) - scaled[1:]
    gradients = np.array(
        [
            np.bincount(term_idx, grad, num_terms)
            for grad in (weight_grads, *other_sums * weight_grads)
        ],
        np.float32,
    )
    grad_sq_sums += np.square(gradients)
    gradients /= np.sqrt(grad_sq_sums)
    parameters[0] -= _WEIGHT_RATE * gradients[0]
    parameters[1:] -= _FACTOR_RATE * gradients[1:]


def _apply_weight_decay(
    state: np.ndarray, penalty_scales: np.ndarray, pending_steps: np.ndarray
) -> None:
    """Apply `pending_steps` of deferred regularization to each bucket's parameters in place."""
    parameters, grad_sq_sums = state
    rates = penalty_scales / np.sqrt(grad_sq_sums)
    l1_threshold = rates[0] * pending_steps * (_WEIGHT_RATE * _WEIGHT_PENALTY)
    parameters[0] -= np.clip(parameters[0], -l1_threshold, l1_threshold)
    parameters[1:] *= np.exp(
        -pending_steps * np.log1p(rates[1:] * (_FACTOR_RATE * _FACTOR_PENALTY))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = RANK,
    rows_per_label: int = ROWS_PER_LABEL,
    shard_rows: int = SHARD_ROWS,
) -> FactorizationMachine:
    """Fit a model on the full texts of `docs` (doc_id, text), using `labels` as returned by `binary_labels`.

    Samples at most `rows_per_label` documents per label and deduplicates their texts. Every term in the sample gets
    parameters, and each task holds about `shard_rows` texts. `rank` 0 gives a linear model. If either label is
    missing, every score is the smoothed proportion of label 1.
    """
    labelled = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    label_counts = dict(labelled.groupBy("label").count().collect())
    prior = np.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    if len(label_counts) < 2:
        return FactorizationMachine(
            pa.array([], pa.int32()), prior, np.zeros(0), np.zeros((rank, 0))
        )

    non_toxic, toxic = (
        labelled.filter(col("label") == label).orderBy(doc_random_value(), "doc_id")
        for label in (0, 1)
    )
    sampled_labels = broadcast(
        non_toxic.limit(rows_per_label).union(toxic.limit(rows_per_label))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = materialize(texts.select("label", "text").distinct())
    num_shards = math.ceil(sample.count() / shard_rows)
    shards = materialize(_build_shards(sample, num_shards))

    train_state = _init_training_state(shards, prior, rank)
    num_rounds = _AVERAGINGS if num_shards > 1 else 1
    for seed in range(num_rounds):
        train_state = _train_and_average_shards(
            train_state,
            shards,
            _STEPS // num_rounds,
            math.ceil(_BATCH_ROWS / num_shards),
            seed,
        )
    # Correct the bias for the known log-odds shift caused by sampling the labels at different rates.
    bias = train_state.bias[0] + np.log(
        min(rows_per_label / label_counts[0], 1)
        / min(rows_per_label / label_counts[1], 1)
    )
    parameters = np.ascontiguousarray(train_state.state[:, 0].T)
    return FactorizationMachine(
        pa.array(train_state.buckets), bias, parameters[0], parameters[1:]
    )


def _build_shards(sample: DataFrame, num_shards: int) -> DataFrame:
    """Extract term features into one partition per shard. A row's shard depends only on its text and label."""

    def to_sparse_rows(texts: pa.Array) -> pa.StructArray:
        text_idx, *columns = _extract_terms(texts)
        buckets, values = (
            list_array(column, text_idx, len(texts)) for column in columns
        )
        return struct_array(buckets=buckets, values=values)

    features_col = apply_text_udf(
        to_sparse_rows, "struct<buckets: array<int>, values: array<float>>"
    ).alias("row")
    features_df = sample.select(
        xxhash64("text", "label").alias("order"), "label", features_col
    ).select("order", "label", "row.*")
    return features_df.repartitionById(
        num_shards, pmod("order", lit(num_shards)).cast("int")
    )


def _init_training_state(shards: DataFrame, bias: float, rank: int) -> _Descent:
    """Initialize zero weights and small random factors for every bucket in the shards."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(
                _flatten_to_numpy(batch["buckets"]), minlength=len(counts)
            )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(counts).astype(np.int32),
                "texts": counts[counts > 0],
            }
        )

    partial_counts = (
        shards.select("buckets")
        .mapInArrow(count_doc_freqs, "bucket int, texts bigint")
        .toArrow()
    )
    buckets, bucket_idx, shard_counts = np.unique(
        partial_counts["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    doc_freqs = np.bincount(bucket_idx, partial_counts["texts"].to_numpy())
    state = np.zeros((len(buckets), 2, 1 + rank), np.float32)
    state[:, 0, 1:] = np.random.default_rng(0).normal(0, 0.1, (len(buckets), rank))
    state[:, 1] = 1e-8 + np.outer(
        1 / np.square(doc_freqs), [_WEIGHT_DAMPING] + [_FACTOR_DAMPING] * rank
    )
    return _Descent(
        buckets, (1 / shard_counts).astype(np.float32), np.array([bias, 1e-4]), state
    )


def _train_and_average_shards(
    train_state: _Descent, shards: DataFrame, num_steps: int, batch_size: int, seed: int
) -> _Descent:
    """Train each shard in its own task, then average each bucket's state over the shards that contain it."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(train_state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard = pa.Table.from_batches(batches).sort_by("order")
            shard_state = broadcast_state.value.advance(
                shard, num_steps, batch_size, np.random.default_rng(seed)
            )
            arrays = {
                name: [getattr(shard_state, name).tobytes()]
                for name in ("buckets", "bias", "state")
            }
            yield pa.record_batch({"order": [shard["order"][0].as_py()], **arrays})

    results = sorted(
        shards.mapInArrow(
            train_shard, "order bigint, buckets binary, bias binary, state binary"
        ).collect()
    )
    broadcast_state.destroy()
    state_sum = np.zeros_like(train_state.state)
    for result in results:
        bucket_idx = np.searchsorted(
            train_state.buckets, np.frombuffer(result.buckets, np.int32)
        )
        state_sum[bucket_idx] += np.frombuffer(result.state, np.float32).reshape(
            -1, *state_sum.shape[1:]
        )
    bias = np.mean([np.frombuffer(result.bias) for result in results], axis=0)
    return _Descent(
        train_state.buckets,
        train_state.shares,
        bias,
        state_sum * train_state.shares[:, None, None],
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return doc_id and `score` for every row of `docs` (doc_id, text), including duplicates and null ids."""
    return docs.select("doc_id", model.probability().alias("score"))
