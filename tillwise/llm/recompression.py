"""Recompression (Jeż, 2015): locally consistent parsing, where equal phrases get equal symbols except near their ends.

Rounds alternate between run compression and pair compression, replacing each run of one symbol or each left-right
pair with a new symbol. A new symbol's id is a hash of the symbols it replaces, and a hash of that id classifies it as
left or right. Ids are therefore consistent across tasks, with no dictionary to shuffle.

In each round, a word window drops any boundary symbol that could merge with one outside the window, so the rest
is parsed identically wherever the window occurs. The window's core is the symbol with the smallest id among the
last remaining symbols.
"""

import math

import numpy as np

from tillwise.llm.arrays import (
    combine_hashes,
    counts_to_offsets,
    ranges,
    run_start_mask,
    find_runs,
)
from tillwise.llm.words import phrase_hashes

# A core may span only a word or two, so include surrounding words to avoid matching unrelated texts.
ANCHOR_WORDS = 8

# Average growth in symbol length per pair compression round. Rounds stop when a window spans about five symbols.
_GROWTH, _SYMBOLS_PER_WINDOW = 4 / 3, 5


def _find_run_merges(
    word_hashes: np.ndarray, symbol_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return symbol masks for run compression: (starts a new symbol, may merge left, may merge right).

    A run can extend only if the adjacent word matches. After the first round, that word is inside the window.
    """
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    return (
        run_start_mask(symbol_ids),
        word_hashes[first_indices - 1] == word_hashes[last_indices],
        word_hashes.take(last_indices + 1, mode="wrap") == word_hashes[first_indices],
    )


def _find_pair_merges(symbol_ids: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Return masks like `_find_run_merges` for a round that merges each left symbol with a following right symbol."""
    is_right = combine_hashes(symbol_ids, seed).view(np.int64) < 0
    is_start = np.ones(len(symbol_ids), bool)
    is_start[1:] = is_right[:-1] | ~is_right[1:]
    return is_start, is_right, ~is_right


def _range_argmin(
    symbol_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of the first minimum in each inclusive range, comparing the upper 32 bits of each id."""
    indices = ranges(left, right - left + 1)
    keys = symbol_ids[indices] >> 32 << 32 | indices.view(np.uint64)
    return (
        np.minimum.reduceat(keys, counts_to_offsets(right - left + 1)[:-1]) & 0xFFFFFFFF
    ).view(np.int64)


def find_window_cores(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core's id and middle word index for each `width`-word window. `window_starts` must be ascending."""
    symbol_ids = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    # Adjacent windows quickly converge to the same symbol range [left, right], so only the first stays active.
    active_windows = np.arange(len(window_starts))
    left = window_starts
    right = window_starts + width - 1
    core_ids = np.zeros(len(window_starts), np.uint64)
    midpoints = np.full(len(window_starts), -1)
    n_rounds = 2 * max(1, round(math.log(width / _SYMBOLS_PER_WINDOW, _GROWTH)))
    for round_idx in range(n_rounds):
        if not len(active_windows):
            break
        merge_masks = (
            _find_pair_merges(symbol_ids, round_idx)
            if round_idx % 2
            else _find_run_merges(word_hashes, symbol_ids, offsets)
        )
        is_start, may_merge_left, may_merge_right = (
            merge_masks if round_idx else (merge_masks[0], True, True)
        )
        parent = np.cumsum(is_start) - 1
        new_left = (parent + may_merge_left)[left]
        new_right = (parent - may_merge_right)[right]

        finished = np.flatnonzero((new_left > new_right) | (round_idx == n_rounds - 1))
        core_idx = _range_argmin(symbol_ids, left[finished], right[finished])
        core_ids[active_windows[finished]], midpoints[active_windows[finished]] = (
            symbol_ids[core_idx],
            (offsets[core_idx] + offsets[core_idx + 1]) // 2,
        )
        remaining = np.flatnonzero(
            (new_left <= new_right) & run_start_mask(new_left, new_right)
        )
        active_windows = active_windows[remaining]
        left = new_left[remaining]
        right = new_right[remaining]

        boundaries = np.flatnonzero(np.append(is_start, True))
        sizes = np.diff(boundaries)
        merged = np.flatnonzero(sizes > 1)
        last_child_ids = symbol_ids[boundaries[merged + 1] - 1]
        symbol_ids = symbol_ids[boundaries[:-1]]
        offsets = offsets[boundaries]
        symbol_ids[merged] = combine_hashes(
            combine_hashes(symbol_ids[merged], sizes[merged]), last_child_ids
        )

    representatives = np.flatnonzero(midpoints >= 0)
    group_sizes = np.diff(representatives, append=len(window_starts))
    return np.repeat(core_ids[representatives], group_sizes), np.repeat(
        midpoints[representatives], group_sizes
    )


def find_anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (anchor hash, first window start, window count) for each run of windows sharing an anchor.

    An anchor combines a window's core symbol with `ANCHOR_WORDS` words of context from that window. It depends only
    on the window's contents, so identical windows always have the same anchor hash.
    """
    core_ids, midpoints = find_window_cores(word_hashes, window_starts, width)
    context_width = min(ANCHOR_WORDS, width)
    context_starts = np.clip(
        midpoints - context_width // 2,
        window_starts,
        window_starts + width - context_width,
    )
    run_starts, counts = find_runs(context_starts, core_ids)
    return (
        combine_hashes(
            phrase_hashes(word_hashes, context_starts[run_starts], context_width),
            core_ids[run_starts],
        ),
        window_starts[run_starts],
        counts,
    )
