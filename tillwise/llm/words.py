"""Split batches of texts into words, represented as byte offsets and hashes instead of Python strings."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_binary_buffers,
    combine_hashes,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


def in_class(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each byte in a table of 256 one-byte entries."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


# Both classes treat every non-ASCII character as a word character, so they work directly on UTF-8 bytes.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Word spans. Word `i` is `data[starts[i]:ends[i]]`; text `t` contains words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray) -> "Words":
        """Split non-null texts into maximal runs of `word_bytes`. A space is appended to each text in `data`."""
        data, text_offsets = get_binary_buffers(texts)
        data = np.insert(data, text_offsets[1:], ord(" "))
        boundaries = np.flatnonzero(np.diff(in_class(data, word_bytes), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return counts_to_parent_indices(self.counts)

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return binary_array(self.data, boundaries).take(np.arange(0, 2 * len(self), 2))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to its first `max_bytes` bytes."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return combine_hashes(uint64_view[positions] << unused_bits, remaining)

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_blocks)
            byte_offsets = 8 * ranges(1, extra_blocks)
            block_hashes = hash_block(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
            hashes[long_words] += np.add.reduceat(
                block_hashes, counts_to_offsets(extra_blocks)[:-1]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that lies within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by `mask` into one space-separated string per text."""
        word_offsets = counts_to_offsets(mask)[self.offsets]
        has_separator = np.ones(word_offsets[-1], bool)
        has_separator[word_offsets[word_offsets > 0] - 1] = False
        lengths = (self.ends - self.starts)[mask] + has_separator
        data = self.data[ranges(self.starts[mask], lengths)]
        byte_offsets = counts_to_offsets(lengths)
        data[byte_offsets[1:][has_separator] - 1] = ord(" ")
        return binary_array(data, byte_offsets[word_offsets]).cast(pa.string())


def phrase_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a position-independent polynomial hash of the n-gram of `widths` words at each start index."""
    size = len(word_hashes) + 1
    powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(size, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
    )
    prefix_sums = np.zeros(size, np.uint64)
    np.cumsum(word_hashes * powers[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
