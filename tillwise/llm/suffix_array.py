"""Suffix array construction and search for a single shard of tokens."""

import numpy as np

from tillwise.llm.arrays import run_start_mask

# Sentinel that terminates any match. It separates texts and replaces words that cannot match.
SEPARATOR_TOKEN = 0


class SuffixArray:
    """A suffix array over positive token ids. The last token must be `SEPARATOR_TOKEN`."""

    def __init__(self, tokens: np.ndarray):
        """Sort by prefix doubling (Larsson and Sadakane, 2007), re-sorting only the tied suffixes in each pass."""
        self.tokens = tokens
        self.order = np.flatnonzero(tokens != SEPARATOR_TOKEN)
        # Each separator gets a unique rank below all other tokens, so ties never extend past a separator.
        rank = np.cumsum(tokens == SEPARATOR_TOKEN) - 1
        n_separators = len(tokens) - len(self.order)
        tied = np.arange(len(self.order))
        keys = tokens[self.order]
        depth = 1
        while len(tied):
            key_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied][key_order]
            is_run_start = run_start_mask(keys[key_order])
            rank[suffixes] = n_separators + np.maximum.accumulate(
                np.where(is_run_start, tied, 0)
            )
            still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = rank[suffixes] * len(tokens) + rank[suffixes + depth]
            depth *= 2

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each `patterns[start:start + length]`, return the range of `order` whose suffixes have that prefix."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > depth) & (low < high))
            targets = patterns[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised lower-bound binary search over ranges of suffixes that share their first `depth` tokens."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low
