"""Word shingle sets and their SetSketches, based on Ertl, "SetSketch" (VLDB 2021).

Each register encodes the minimum of the set's exponentially distributed hashes, quantised to a power of
``SKETCH_BASE``. The sketch of a union is the element-wise maximum of the registers. Equal minima give equal
registers, so the per-register collision probability of two sets is at least their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa

from supplyplan.llm.words import (
    NON_SPACE,
    HASH_MULTIPLIER,
    Ragged,
    hash_words,
    concat_ranges,
    mix64,
)

# With this base and rate, 16-bit registers cover all set sizes that can occur.
NUM_REGISTERS = 192
SKETCH_BASE = 1.001
SKETCH_RATE = 20

# Allowed probability of missing a pair exactly at the threshold, applied separately to LSH banding and
# the likelihood-ratio test. The miss rate drops steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6

_FACTORS, _OFFSETS = (
    mix64(np.arange(1, 2 * NUM_REGISTERS + 1)).astype(np.uint32).reshape(2, -1) | 1
)
_GRID = np.linspace(0, 1, 51)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with 1 to ``width`` words yields one shingle.
    """
    words = hash_words(texts, NON_SPACE)
    padded = np.insert(
        words.values.view(np.uint64), np.repeat(words.bounds[1:], width - 1), 0
    )
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    shingles = Ragged.of_sizes(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.bounds[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.bounds),
    )


def compute_sketches(sets: Ragged) -> np.ndarray:
    """Compute one row of registers per set; empty sets get all zeros."""
    elements = sets.values.astype(np.uint32)
    non_empty_rows = np.flatnonzero(sets.sizes)
    starts = sets.bounds[non_empty_rows]
    hashes = np.empty_like(elements)
    minima = np.empty((NUM_REGISTERS, len(non_empty_rows)), np.uint32)
    for minimum, factor, offset in zip(minima, _FACTORS, _OFFSETS):
        np.multiply(elements, factor, out=hashes)
        hashes += offset
        np.minimum.reduceat(hashes, starts, out=minimum)
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / SKETCH_RATE
    registers = np.zeros((len(sets), NUM_REGISTERS), np.uint16)
    registers[non_empty_rows] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(SKETCH_BASE)), 0, 2**16 - 1
    )
    return registers


def registers_per_band(similarity: float) -> int:
    """Return the largest LSH band width that meets ``FALSE_NEGATIVE_RATE`` at this similarity, or 1 if none does."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_REGISTERS // width)
            <= FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def estimate_jaccard(
    a: np.ndarray,
    b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard estimate and whether it may meet the threshold.

    The likelihood uses both set sizes and the counts of greater, smaller and equal registers. A pair is
    pruned only if its size ratio is below the threshold, or its estimate is below the threshold and more
    than a million times as likely as the threshold itself.
    """
    fraction_a = (size_a / (size_a + size_b))[:, None]
    fraction_b = (size_b / (size_a + size_b))[:, None]
    upper_bound = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    grid = np.column_stack(
        (np.minimum(upper_bound, threshold), np.outer(upper_bound, _GRID))
    )

    def compute_probability(excess: np.ndarray) -> np.ndarray:
        return -np.log1p(-excess * (SKETCH_BASE - 1) / SKETCH_BASE) / np.log(
            SKETCH_BASE
        )

    p_greater = compute_probability(fraction_a - fraction_b * grid)
    p_less = compute_probability(fraction_b - fraction_a * grid)
    outcomes = ((a > b, p_greater), (a < b, p_less), (a == b, 1 - p_greater - p_less))
    log_likelihood = sum(
        mask.sum(axis=1)[:, None] * np.log(np.maximum(prob, 1e-300))
        for mask, prob in outcomes
    )
    estimate = grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]
    is_candidate = (estimate >= threshold) | (
        log_likelihood[:, 0] - log_likelihood.max(axis=1) >= np.log(FALSE_NEGATIVE_RATE)
    )
    return estimate, is_candidate & (upper_bound >= threshold)
