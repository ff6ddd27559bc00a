"""NumPy and Arrow helpers for ragged arrays: variable-length lists stored in one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer, such as a count, a seed or another hash."""
    return mix64(
        hashes
        + (np.atleast_1d(values).astype(np.uint64, copy=False) + 1) * GOLDEN_GAMMA
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def split_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Split items into consecutive slices weighing at most `max_weight`. An oversized item gets its own slice."""
    prefix_sums = counts_to_offsets(weights)
    slices = []
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        slices.append(slice(start, stop))
        start = stop
    return slices


def count_hashes_per_list(
    parent_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (parent index, hash, count) arrays for the distinct hashes in each list, ordered by parent index."""
    index_bits = max(int(parent_indices.max(initial=0)).bit_length(), 1)
    order = np.argsort(
        parent_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    parent_indices = parent_indices[order]
    hashes = hashes[order]
    run_starts, counts = find_runs(parent_indices, hashes)
    return parent_indices[run_starts], hashes[run_starts], counts


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array that contains no nulls."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list of fixed-width values."""
    byte_offsets = offsets.astype(np.int64, copy=False) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(
    values: pa.Array | np.ndarray, parents: np.ndarray, size: int
) -> pa.ListArray:
    """Group `values` into an Arrow array of `size` lists. Values must be sorted by their parent index in `parents`."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(parents, minlength=size)).astype(np.int32), values
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
