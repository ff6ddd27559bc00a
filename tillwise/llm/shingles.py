"""Weighted word shingles and exact Jaccard similarity within a bounded block of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillwise.llm.arrays import (
    combine_hashes,
    count_hashes_per_list,
    counts_to_offsets,
    counts_to_parent_indices,
    split_by_weight,
    ranges,
    run_start_mask,
    find_runs,
)
from tillwise.llm.batches import text_slices
from tillwise.llm.components import merge_labels
from tillwise.llm.words import ALPHANUMERIC, Words, phrase_hashes

# Shingles in more than this fraction of a block's texts use a dense matrix product; the rest use an inverted index.
_DENSITY_THRESHOLD = 1 / 24
_COUNTS_PER_BATCH = 1 << 20


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, hash, count) for each distinct shingle of `width` lowercased words, ignoring punctuation.

    A text with fewer than `width` words produces a single shingle. A text with no words also produces one, which
    matches only texts that are identical after stripping surrounding whitespace.
    """
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    widths = np.minimum(words.counts, width)
    counts = words.counts - widths + 1
    hashes = phrase_hashes(
        words.hashes(), ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    wordless_docs = np.flatnonzero(widths == 0)
    fallback_hashes = [
        xxh3_64_intdigest(text.strip().encode())
        for text in texts.take(wordless_docs).to_pylist()
    ]
    hashes[counts_to_offsets(counts)[wordless_docs]] = np.array(
        fallback_hashes, np.uint64
    )
    return count_hashes_per_list(counts_to_parent_indices(counts), hashes)


def find_cluster_representatives(
    texts: pa.Array, width: int, threshold: float
) -> np.ndarray:
    """For each text, return the index of the highest-degree text in its connected component.

    Two texts share an edge if their weighted Jaccard similarity is at least `threshold`. Similarities are computed
    in row batches and components are merged after each batch, so the full edge list is never materialized.
    """
    n_docs = len(texts)
    postings, offsets, doc_freqs = _build_inverted_index(texts, width)
    shingle_counts = np.bincount(postings, minlength=n_docs)

    is_frequent = doc_freqs > max(n_docs * _DENSITY_THRESHOLD, 1)
    dense = np.zeros((n_docs, is_frequent.sum()), np.float32)
    dense[
        postings[ranges(offsets[is_frequent], doc_freqs[is_frequent])],
        counts_to_parent_indices(doc_freqs[is_frequent]),
    ] = 1

    rare_shingles = np.flatnonzero(~is_frequent & (doc_freqs > 1))
    doc_indices = postings[ranges(offsets[rare_shingles], doc_freqs[rare_shingles])]
    doc_order = np.argsort(doc_indices)
    doc_indices = doc_indices[doc_order]
    shingle_indices = np.repeat(rare_shingles, doc_freqs[rare_shingles])[doc_order]
    row_costs = n_docs + np.bincount(
        doc_indices, doc_freqs[shingle_indices], n_docs
    ).astype(np.int64)

    labels = np.arange(n_docs)
    degrees = np.zeros(n_docs, np.int64)
    for rows in split_by_weight(row_costs, _COUNTS_PER_BATCH):
        batch_slice = slice(*np.searchsorted(doc_indices, [rows.start, rows.stop]))
        posting_counts = doc_freqs[shingle_indices[batch_slice]]
        flat_indices = (
            np.repeat((doc_indices[batch_slice] - rows.start) * n_docs, posting_counts)
            + postings[ranges(offsets[shingle_indices[batch_slice]], posting_counts)]
        )
        intersections = dense[rows] @ dense.T
        intersections = intersections + np.bincount(
            flat_indices, minlength=intersections.size
        ).reshape(intersections.shape)
        is_similar = (
            intersections
            / (shingle_counts[rows, None] + shingle_counts - intersections)
            >= threshold
        )
        degrees[rows] = is_similar.sum(axis=1)
        left, right = np.nonzero(is_similar & (labels[rows, None] != labels))
        labels = merge_labels(labels, left + rows.start, right)

    degree_order = np.lexsort((-degrees, labels))
    representatives = degree_order[run_start_mask(labels[degree_order])]
    return representatives[np.searchsorted(labels[representatives], labels)]


def _build_inverted_index(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated posting lists of text indices, with each shingle's offset and document frequency.

    The n-th occurrence of a shingle in a text is indexed separately, which reduces weighted Jaccard to set Jaccard.
    """
    postings, keys = [], []
    for rows in text_slices(texts):
        doc_indices, hashes, occurrences = weighted_shingles(texts[rows], width)
        postings.append(np.repeat(doc_indices + rows.start, occurrences))
        keys.append(
            combine_hashes(np.repeat(hashes, occurrences), ranges(0, occurrences))
        )
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    return np.concatenate(postings)[order], *find_runs(keys[order])
