"""Suffix arrays and longest previous factors of the text segments in one bucket."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foliomill.llm.arrays import concat_ranges

# This byte never occurs in valid UTF-8, so it can terminate each segment.
_END_SENTINEL = 0xFF


def build_suffix_matrix(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return one sentinel-padded row per segment suffix of at least ``min_length`` bytes, in input order."""
    lengths = np.diff(offsets)
    width = lengths.max()
    padded = np.full((len(lengths), 2 * width), _END_SENTINEL, np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data
    starts = concat_ranges(
        np.arange(len(lengths)) * 2 * width, lengths - min_length + 1
    )
    return sliding_window_view(padded.ravel(), width)[starts]


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with an earlier suffix, capped at ``max_length``.

    The best match is the nearest suffix with a smaller position on either side in the suffix array
    (Crochemore and Ilie, 2008).
    """
    suffix_array = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel())
    factors = np.zeros(len(suffixes), np.int64)
    prefixes = suffixes[:, :max_length]
    for order in (suffix_array, suffix_array[::-1]):
        nearest = previous_smaller(positions[order])
        later = order[nearest >= 0]
        earlier = order[nearest[nearest >= 0]]
        mismatches = prefixes[later] != prefixes[earlier]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), max_length
        )
        factors[later] = np.maximum(factors[later], lcp_lengths)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if none. Values must be non-negative.

    Runs a vectorized exponential search over a sparse table of range minima. Each cursor skips left over blocks
    with no smaller value, first doubling the block size and then halving it.
    """
    sparse_table = [np.concatenate([[-1], values])]
    cursors = np.arange(len(values))
    active_by_level = [np.arange(len(values))]
    while len(active_by_level[-1]):
        block_size = 1 << len(sparse_table) - 1
        minima = sparse_table[-1]
        active = active_by_level[-1]
        active_by_level.append(active[minima[cursors[active]] >= values[active]])
        cursors[active_by_level[-1]] -= block_size
        sparse_table.append(
            np.concatenate(
                [
                    minima[:block_size],
                    np.minimum(minima[block_size:], minima[:-block_size]),
                ]
            )
        )
    for level in reversed(range(len(active_by_level) - 1)):
        active = active_by_level[level + 1]
        cursors[active[sparse_table[level][cursors[active]] >= values[active]]] -= (
            1 << level
        )
    return cursors - 1
