"""Vectorised longest common subsequence (LCS) for text pairs, the one similarity metric not built into Spark.

A single pass of the all-substrings LCS algorithm (Alves et al., 2008) gives the LCS of one text with
every substring of another, so a sliding-window comparison costs no more than a full comparison.
"""

from collections.abc import Sequence

import numpy as np

_CELLS_PER_BATCH = 1 << 16


def lcs_ratios(
    left_texts: Sequence[str],
    right_texts: Sequence[str],
    scales: Sequence[int],
    sliding: bool,
) -> np.ndarray:
    """Return ``scale * LCS length / combined length`` for each pair of non-empty texts.

    If ``sliding`` is true, compare the left text with the best-matching window of the right text instead.
    The window is as long as the left text, but may be truncated at either end of the right text.
    """
    left_texts, right_texts, scales = (
        np.array(left_texts, object),
        np.array(right_texts, object),
        np.array(scales, np.int64),
    )
    left_lengths, right_lengths = (
        np.fromiter(map(len, texts), np.int64) for texts in (left_texts, right_texts)
    )
    # Bucket pairs by length so that short texts are not padded to the length of a long one.
    length_buckets = (2 * np.log2(np.maximum(left_lengths, right_lengths))).astype(int)
    ratios = np.zeros(len(left_texts))
    for bucket in np.unique(length_buckets):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        batch_size = max(_CELLS_PER_BATCH >> (bucket // 2 + 1), 1)
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            starts = _compute_lcs_increment_starts(
                _to_code_point_matrix(left_texts[rows], left_lengths[rows], padding=-1),
                _to_code_point_matrix(
                    right_texts[rows], right_lengths[rows], padding=-2
                ),
            )
            if sliding:
                lcs_lengths, window_lengths = _windows(
                    starts, left_lengths[rows], right_lengths[rows]
                )
            else:
                lcs_lengths = (starts == 0).sum(axis=0, keepdims=True)
                window_lengths = right_lengths[rows]
            ratios[rows] = (
                scales[rows] * lcs_lengths / (left_lengths[rows] + window_lengths)
            ).max(axis=0)
    return ratios


def _to_code_point_matrix(
    texts: np.ndarray, lengths: np.ndarray, padding: int
) -> np.ndarray:
    """Encode texts as a padded matrix of code points, with one column per text."""
    matrix = np.full((len(texts), lengths.max()), padding, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.frombuffer(
        "".join(texts).encode("utf-32-le"), "<i4"
    )
    return np.ascontiguousarray(matrix.T)


def _compute_lcs_increment_starts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position in the right text, return the earliest window start for which it increments the LCS.

    LCS(left, right[i:j]) is then the number of positions k in [i, j) with ``starts[k] <= i``. The dynamic
    programming grid is filled one antidiagonal at a time, because cells on an antidiagonal are independent.
    """
    height, width = len(left), len(right)
    starts = np.repeat(
        np.arange(1, width + 1, dtype=np.int32)[:, None], right.shape[1], axis=1
    )
    left_reversed = left[::-1]
    carry = np.zeros_like(left)
    for shift in range(1 - height, width):
        columns = slice(max(shift, 0), min(shift + height, width))
        rows = slice(columns.start - shift, columns.stop - shift)
        swap_delta = carry[rows] - starts[columns]
        swap_delta *= (swap_delta > 0) | (left_reversed[rows] == right[columns])
        starts[columns] += swap_delta
        carry[rows] -= swap_delta
    return starts


def _windows(
    starts: np.ndarray, left_lengths: np.ndarray, right_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCS length and window length of every window, indexed by end position."""
    positions, pair_indices = np.indices(starts.shape)
    increment_at = np.maximum(
        positions + 1, np.where(starts > 0, starts + left_lengths, 0)
    )
    decrement_at = positions + 1 + left_lengths
    deltas = np.zeros((decrement_at.max() + 1, starts.shape[1]), np.int64)
    np.add.at(deltas, (increment_at, pair_indices), 1)
    deltas[decrement_at, pair_indices] -= 1
    ends = np.arange(len(deltas))[:, None]
    return deltas.cumsum(axis=0), np.clip(ends, 0, right_lengths) - np.clip(
        ends - left_lengths, 0, right_lengths
    )
