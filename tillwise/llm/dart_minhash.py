"""DartMinHash (Christiani, 2020): weighted MinHash with runtime additive in set size and signature length.

For each element, a Poisson process seeded only by the element's hash generates points ("darts") in a (weight, rank)
plane. A dart hits a weighted set if it falls below the weight of its element in that set. Each dart is assigned to
one signature coordinate, and the signature stores the minimum rank per coordinate. Two sets match in a coordinate
if the lowest-ranked dart of their union hits both, with probability equal to their weighted Jaccard similarity.
"""

import math

import numpy as np

from tillwise.llm.arrays import combine_hashes, counts_to_parent_indices, ranges

# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def compute_signatures(
    parent_indices: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return one signature of minimum ranks per set, given each element's set index, hash and positive weight."""
    # Split the weight axis into strips [0, 1), [1, 2), [2, 4), ... so the strip count is logarithmic in the weight.
    strip_counts = np.maximum(np.ceil(np.log2(weights)), 0).astype(np.int64) + 1
    element_ids = counts_to_parent_indices(strip_counts)
    levels = ranges(0, strip_counts)
    width = np.exp2(np.maximum(levels - 1, 0))
    coverage = weights[element_ids] / width - (levels > 0)
    set_id = parent_indices[element_ids]
    seed = combine_hashes(element_hashes[element_ids], levels)

    total_weights = np.bincount(parent_indices, weights, num_sets)
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    # This many darts usually fills every coordinate. Sets with an empty coordinate are retried with twice as many.
    darts = num_hashes * (math.log(num_hashes) + 3)
    while len(set_id):
        max_height = darts / total_weights[set_id] * width
        strip, height, random_bits = _generate_darts(
            seed, np.ceil(max_height).astype(np.int64)
        )
        is_hit = (height < max_height[strip]) & (
            (random_bits >> 16 & 0xFFFF) < coverage[strip] * 0x10000
        )
        strip = strip[is_hit]
        coordinate = (random_bits[is_hit] & 0xFFFF) * num_hashes >> 16
        np.minimum.at(
            min_ranks.ravel(),
            set_id[strip] * num_hashes + coordinate,
            height[is_hit] / width[strip],
        )
        retry = np.isinf(min_ranks).any(axis=1)[set_id]
        set_id = set_id[retry]
        seed = seed[retry]
        width = width[retry]
        coverage = coverage[retry]
        darts = 2 * darts
    return min_ranks


def _generate_darts(
    seeds: np.ndarray, cell_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate the darts in the lowest `cell_counts` unit-area cells of each strip.

    Return each dart's strip index, height in cells and random bits (the low 32 are still unused).
    """
    strip = counts_to_parent_indices(cell_counts)
    row = ranges(0, cell_counts)
    cell_seeds = combine_hashes(seeds[strip], row)
    dart_counts = _POISSON_LOOKUP[(cell_seeds >> 48).view(np.int64)]
    cell = counts_to_parent_indices(dart_counts)
    random_bits = combine_hashes(cell_seeds[cell], ranges(0, dart_counts))
    return (
        strip[cell],
        row[cell] + (random_bits >> 32).view(np.int64) / 2**32,
        random_bits.view(np.int64),
    )


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of `rows_per_band` coordinates.

    Keys are seeded with the band index so that identical values in different bands do not collide.
    """
    bands = signatures.view(np.uint64).reshape(len(signatures), -1, rows_per_band)
    keys = np.arange(bands.shape[1], dtype=np.uint64)
    for row in range(rows_per_band):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)
