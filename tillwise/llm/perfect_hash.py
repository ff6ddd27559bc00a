"""Minimal perfect hashing with cascading bit arrays (BBHash; Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit; colliding keys move to
the next, smaller array. A key's slot is its rank, the number of set bits before its own, so n keys map to slots
0 to n - 1. This takes about 3.3 bits per key, and the keys themselves are not stored.
"""

import numpy as np

from tillwise.llm.arrays import combine_hashes, mix64, counts_to_offsets


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(combine_hashes(keys[:, 0], level) ^ keys[:, 1]) % np.uint64(64 * n_words)
    ).astype(np.int64)


class PerfectHash:
    """Maps distinct 128-bit keys, given as rows of two unsigned integers, to consecutive slots."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self.level_words, self.bits = level_words, bits
        self._ranks = counts_to_offsets(np.bitwise_count(bits))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for `keys`, which must not be empty."""
        levels = []
        while len(keys):
            n_words = -(-2 * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) for level in levels], "<i8"), np.concatenate(levels)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (word_offset, n_words) in enumerate(
            zip(counts_to_offsets(self.level_words), self.level_words)
        ):
            positions = _bit_positions(keys[pending], level, n_words)
            word_idx = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = self.bits[word_idx] & mask != 0
            slots[pending[found]] = (
                self._ranks[word_idx]
                + np.bitwise_count(self.bits[word_idx] & (mask - 1))
            )[found]
            pending = pending[~found]
        return slots
