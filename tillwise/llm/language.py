"""Language identification, including span-level labels for mixed-language text.

A word is a run of letters in one script. Its candidate languages are those written in that script, and they are
scored on its character n-grams. The Viterbi algorithm then finds the highest-scoring language sequence, with a
penalty for each switch so that a full sentence starts a new span but a single loanword does not.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    split_by_weight,
    ranges,
    find_runs,
    struct_array,
)
from tillwise.llm.batches import apply_text_udf, text_slices, sanitize_text
from tillwise.llm.saved_models import Arrays
from tillwise.llm.scripts import NO_LETTER, SCRIPTS, script_table
from tillwise.llm.training import doc_random_value

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.25

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_SMOOTHING = 0.01
# A language counts as written in a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_FRACTION = 0.01
# Cap on one word's evidence against a candidate, so that a single word cannot outweigh the switch penalty.
_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1000.0
# Score matrix size limits (letters x languages): per slice of texts, and per n-gram lookup batch within a slice.
_SCORES_PER_SLICE = 8 << 20
_SCORES_AT_ONCE = 1 << 17

_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


class _NormalizedTexts:
    """Lower-cased code points and word boundaries for a slice of texts, with non-letters set to zero."""

    def __init__(self, texts: pa.Array, script_lookup: np.ndarray):
        lowercased = pc.utf8_lower(texts).to_pylist()
        self.text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in lowercased])) + 1
        )
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
        )
        self.scripts = script_lookup[code_points]
        self.points = np.where(self.scripts == NO_LETTER, 0, code_points)
        run_starts, run_lengths = find_runs(self.scripts)
        is_word = self.scripts[run_starts] != NO_LETTER
        self.starts = run_starts[is_word]
        self.lengths = run_lengths[is_word]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))


def _ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram at each letter, or 0 where there is none.

    Higher-order n-grams start one character earlier, and may have a word boundary at either end but not inside.
    """
    size = len(code_points)
    padded = np.concatenate(
        [np.zeros(1, np.uint32), code_points, np.zeros(_MAX_NGRAM_ORDER, np.uint32)]
    )
    in_word = code_points != 0
    yield (code_points * GOLDEN_GAMMA >> (64 - _BUCKET_BITS)).view(np.int64)
    hashes = (padded[:size] + GOLDEN_GAMMA) * GOLDEN_GAMMA
    for offset in range(1, _MAX_NGRAM_ORDER):
        hashes += padded[offset : offset + size]
        hashes *= GOLDEN_GAMMA
        yield (hashes >> (64 - _BUCKET_BITS)).view(np.int64) * in_word
        in_word &= padded[offset : offset + size] != 0


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi state of each word, given one row of scores per word and each text's word count.

    Texts are decoded as one batch, sorted longest first, so the active texts at each step form a prefix.
    """
    length_order = np.argsort(-word_counts, kind="stable")
    active_counts = np.searchsorted(
        -word_counts[length_order], -np.arange(word_counts.max(initial=0))
    )
    word_indices = counts_to_offsets(word_counts)[length_order][
        ranges(0, active_counts)
    ] + counts_to_parent_indices(active_counts)
    steps = list(zip(counts_to_offsets(active_counts).tolist(), active_counts.tolist()))

    # Each row of `trellis` holds every state's score relative to the best state after that word.
    trellis = scores[word_indices]
    previous = np.zeros((len(word_counts), scores.shape[1]), scores.dtype)
    for start, size in steps:
        current = trellis[start : start + size]
        current += np.maximum(previous[:size], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current

    backpointers = np.where(
        trellis >= -penalty, np.arange(scores.shape[1]), trellis.argmax(axis=1)[:, None]
    )
    states = trellis.argmax(axis=1)
    rows = np.arange(len(word_indices))
    next_states = np.zeros(0, np.int64)
    for start, size in reversed(steps):
        non_final = slice(start, start + len(next_states))
        states[non_final] = backpointers[rows[non_final], next_states]
        next_states = states[start : start + size]
    paths = np.empty_like(states)
    paths[word_indices] = states
    return paths


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model storing each language's n-gram bucket log probabilities and scripts."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
    ) -> "LanguageModel":
        """Fit on `docs` (doc_id, text, lang), sampling about `documents_per_language` full texts per language.

        Rows whose language is null or `und` are ignored, as are languages whose texts contain no letters.
        """
        labelled = docs.select(
            "doc_id",
            col("lang").cast("string").alias("lang"),
            sanitize_text().alias("text"),
        )
        labelled = labelled.filter(col("lang") != UNDETERMINED)
        doc_counts = dict(
            labelled.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"the documents are labelled with more than {MAX_LANGUAGES} languages"
            )

        feature_counts = np.zeros(
            (len(SCRIPTS) + (1 << _BUCKET_BITS), len(doc_counts)), np.float32
        )
        if doc_counts:
            lang_position = array_position(lit(list(doc_counts)), col("lang")).cast(
                "int"
            )
            fraction = element_at(
                lit([documents_per_language / count for count in doc_counts.values()]),
                lang_position,
            )
            sample = labelled.filter(doc_random_value() < fraction).select(
                (lang_position - 1).alias("language"), "text"
            )
            partial_counts = sample.mapInArrow(
                _count_features, "language int, feature int, occurrences bigint"
            )
            totals = (
                partial_counts.groupBy("feature", "language")
                .agg(F.sum("occurrences").cast("float"))
                .toArrow()
            )
            feature, language, occurrences = (
                column.to_numpy() for column in totals.columns
            )
            feature_counts[feature, language] = occurrences

        has_features = feature_counts.any(axis=0)
        script_counts = feature_counts[: len(SCRIPTS), has_features]
        ngram_counts = feature_counts[len(SCRIPTS) :, has_features]
        log_probabilities = np.log(
            ngram_counts / ngram_counts.sum(axis=0, dtype=np.float64)
            + _SMOOTHING / len(ngram_counts)
        )
        log_probabilities[0] = 0
        languages = tuple(
            name for name, has_letters in zip(doc_counts, has_features) if has_letters
        )
        written_in = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(axis=0)
        return cls(
            languages, np.ascontiguousarray(log_probabilities, np.float32), written_in
        )

    def to_arrays(self) -> Arrays:
        """Serialise the model parameters for `save_arrays`."""
        return {**vars(self), "languages": np.array(self.languages, str)}

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> "LanguageModel":
        """Restore a model from the output of `to_arrays`."""
        return cls(
            tuple(arrays["languages"].tolist()),
            arrays["log_probabilities"],
            arrays["written_in"],
        )

    def verdict(self, switch_penalty: float = SWITCH_PENALTY) -> Column:
        """Return the language prediction for the `text` column as a struct:

        - `lang`: the language assigned the most letters, with ties broken by language order;
        - `score`: that language's fraction of the letters, times its probability over the words assigned to it;
        - `spans`: (start, end, lang) as zero-based character offsets, from the first letter to just past the last.

        Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
        Letters in a script that no language uses can be assigned any language but do not add to the score.
        """
        script_lookup = script_table()
        slice_bytes = _SCORES_PER_SLICE // max(len(self.languages), 4)
        return apply_text_udf(
            lambda texts: self._label(
                _NormalizedTexts(texts, script_lookup), switch_penalty
            ),
            _PREDICTION_SCHEMA,
            max_bytes=slice_bytes,
        )

    def _word_scores(self, texts: _NormalizedTexts) -> np.ndarray:
        scores = np.zeros((len(texts.starts), len(self.languages)), np.float32)
        bounds = np.append(texts.starts, len(texts.points))
        for word_slice in split_by_weight(
            np.diff(bounds), _SCORES_AT_ONCE // len(self.languages)
        ):
            start, end = bounds[word_slice.start] - 1, bounds[word_slice.stop]
            buckets_by_order = _ngram_buckets(
                texts.points[start : end + _MAX_NGRAM_ORDER]
            )
            letter_scores = sum(
                self.log_probabilities.take(buckets[: end - start], axis=0)
                for buckets in buckets_by_order
            )
            # Each letter is counted once per n-gram order, so divide by the number of orders to avoid overcounting.
            scores[word_slice] = (
                np.add.reduceat(letter_scores, bounds[word_slice] - start)
                / _MAX_NGRAM_ORDER
            )
        candidates_by_script = self.written_in | ~self.written_in.any(
            axis=1, keepdims=True
        )
        is_candidate = candidates_by_script[texts.scripts[texts.starts]]
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            is_candidate,
            np.maximum(scores, -_WORD_EVIDENCE),
            np.float32(_EXCLUDED_SCORE),
        )

    def _label(self, texts: _NormalizedTexts, switch_penalty: float) -> pa.StructArray:
        num_texts = len(texts.counts)
        num_langs = len(self.languages)
        if not num_langs:
            return pa.array(
                [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * num_texts
            )
        scores = self._word_scores(texts)
        text_idx = counts_to_parent_indices(texts.counts)
        path = viterbi_decode(scores, texts.counts, switch_penalty)

        # Letters outside a language's scripts only break ties, so a text with no other letters still gets a language.
        in_script_lengths = (
            texts.lengths * self.written_in[texts.scripts[texts.starts], path]
        )
        letter_counts = np.bincount(
            text_idx * num_langs + path,
            in_script_lengths + 1e-9 * texts.lengths,
            num_texts * num_langs,
        )
        top_lang = letter_counts.reshape(num_texts, num_langs).argmax(axis=1)
        is_top_lang = path == top_lang[text_idx]
        logits = np.column_stack(
            [
                np.bincount(text_idx, column * is_top_lang, num_texts)
                for column in scores.T
            ]
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        letter_fraction = np.bincount(
            text_idx, in_script_lengths * is_top_lang, num_texts
        ) / np.maximum(np.bincount(text_idx, texts.lengths, num_texts), 1)

        labels = pa.array([*self.languages, UNDETERMINED])
        first_words, span_lengths = find_runs(text_idx, path)
        last_words = first_words + span_lengths - 1
        text_offsets = texts.text_starts[text_idx[first_words]]
        spans = struct_array(
            start=texts.starts[first_words] - text_offsets,
            end=texts.starts[last_words] + texts.lengths[last_words] - text_offsets,
            lang=labels.take(path[first_words]),
        )
        return struct_array(
            lang=labels.take(np.where(texts.counts > 0, top_lang, num_langs)),
            score=letter_fraction
            * odds[np.arange(num_texts), top_lang]
            / odds.sum(axis=1),
            spans=list_array(spans, text_idx[first_words], num_texts),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language within a partition: letters per script, followed by n-grams per hash bucket."""
    script_lookup = script_table()
    counts_by_lang = defaultdict(
        lambda: np.zeros(len(SCRIPTS) + (1 << _BUCKET_BITS), np.int64)
    )
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            script_counts, bucket_counts = np.split(
                counts_by_lang[language], [len(SCRIPTS)]
            )
            for row_slice in text_slices(texts):
                normalized = _NormalizedTexts(texts[row_slice], script_lookup)
                script_counts += np.bincount(
                    normalized.scripts, minlength=len(script_counts)
                )
                for buckets in _ngram_buckets(normalized.points):
                    bucket_counts += np.bincount(buckets, minlength=len(bucket_counts))
            script_counts[NO_LETTER] = bucket_counts[0] = 0
    for language, counts in counts_by_lang.items():
        features = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(features)),
                "feature": features,
                "occurrences": counts[features],
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return doc_id and the `LanguageModel.verdict` fields for every row, including duplicates and null ids."""
    return docs.select("doc_id", model.verdict(switch_penalty).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose language score is at least `min_score`, preserving all columns.

    This drops texts with no letters and texts almost entirely in scripts unseen in training. The score only
    compares the model's languages with each other, so gibberish or an unknown language in a known script passes, as
    does a mixed text whose dominant language covers a large enough fraction. A model with no languages
    drops only texts with no letters.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    return docs.filter(model.verdict()["score"] >= min_score)
