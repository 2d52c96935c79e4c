"""Split texts into segments so that identical byte windows always fall in segments with the same fingerprint.

A window's minimizer is its n-gram with the smallest hash (Roberts et al., 2004). Adjacent windows usually
share a minimizer, and together form a segment.
"""

from typing import NamedTuple

import numpy as np

from foliomill.llm.arrays import (
    ODD_MULTIPLIER,
    mark_run_starts,
    sliding_uint64,
    mask_low_bytes,
    mix64,
)

_WINDOWS_PER_BLOCK = 1 << 15


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows at offset ``start`` of text ``row``, sorted by ``row, start``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    fingerprint: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Segments:
    """Assign every window of every text to exactly one segment.

    A segment contains duplicate windows only if its text has another segment with the same fingerprint.
    """
    eligible_rows = np.flatnonzero(np.diff(offsets) >= window)
    if not len(eligible_rows):
        return Segments(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    change_points, hashes = _find_minimizer_changes(data, window, gram)
    boundaries = np.sort(np.concatenate([change_points, offsets[eligible_rows]]))
    row = np.searchsorted(offsets, boundaries, "right") - 1
    is_valid = mark_run_starts(boundaries) & (boundaries + window <= offsets[row + 1])
    boundaries = boundaries[is_valid]
    row = row[is_valid]
    start = boundaries - offsets[row]
    fingerprint = hashes[np.searchsorted(change_points, boundaries, "right") - 1]

    # In periodic text the same minimizer shifts every few bytes. After the first shift, sparse boundaries suffice.
    is_run_start = mark_run_starts(row, fingerprint)
    keep_mask = (
        is_run_start | np.roll(is_run_start, 1) | mark_run_starts(start // window)
    )
    row = row[keep_mask]
    start = start[keep_mask]
    fingerprint = fingerprint[keep_mask]
    is_last = np.roll(mark_run_starts(row), -1)
    stop = np.where(is_last, np.diff(offsets)[row] - window + 1, np.roll(start, -1))
    return Segments(row, start, stop - start, mix64(fingerprint))


def _find_minimizer_changes(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the minimizer position changes, and the new minimizers' hashes.

    Ties go to the leftmost n-gram. The data is processed in blocks that fit in the CPU cache.
    """
    position_bits = (_WINDOWS_PER_BLOCK + window).bit_length()
    block_positions = np.arange(_WINDOWS_PER_BLOCK + window, dtype=np.uint64)
    position_mask = np.uint64((1 << position_bits) - 1)
    block_results = []
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_byte_ngrams(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1], gram
        )
        minima = _sliding_minimum(
            hashes & ~position_mask | block_positions[: len(hashes)], window - gram + 1
        )
        change_points = np.flatnonzero(mark_run_starts(minima))
        positions = (minima[change_points] & position_mask).astype(np.int64)
        block_results.append(
            (block_start + change_points, block_start + positions, hashes[positions])
        )
    change_points, positions, hashes = map(
        np.concatenate, zip(*block_results, strict=True)
    )
    has_changed = mark_run_starts(positions)
    return change_points[has_changed], hashes[has_changed]


def _hash_byte_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at each position by repeatedly combining the hashes of two shorter n-grams."""
    size = min(gram, 8)
    hashes = (
        mask_low_bytes(sliding_uint64(data)[: len(data) - size + 1], size)
        * ODD_MULTIPLIER
    )
    while size < gram:
        step = min(size, gram - size)
        left = hashes[:-step]
        hashes = (left ^ (left >> 29)) * ODD_MULTIPLIER + hashes[step:]
        size += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values
