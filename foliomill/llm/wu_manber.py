"""Word-level Wu-Manber (1994) multi-pattern search for patterns with the same number of words.

Each cursor hashes the last block of words in its window. A shift table gives how far the window can advance
before that block could be part of a pattern. When the shift is zero, the block's bucket holds the patterns to verify.
Many cursors advance in lockstep, so each step is one vectorized operation. Skipped words are never hashed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliomill.llm.arrays import (
    WordSpans,
    hash_ngrams,
    concat_ranges,
    slice_by_size,
    spans_to_binary_array,
    span_hashes,
)

_WORDS_PER_CURSOR = 128
_SLOTS_PER_BLOCK = 16
_CHECKS_PER_BATCH = 20_000


def build_phrases(words: WordSpans, starts: np.ndarray, size: int) -> pa.Array:
    """Return the ``size`` words beginning at each index in ``starts``, joined by spaces."""
    word_indices = [starts + offset for offset in range(size)]
    columns = [
        spans_to_binary_array(words.data, words.starts[indices], words.lengths[indices])
        for indices in word_indices
    ]
    return pc.binary_join_element_wise(*columns, pa.scalar(b" "))


class WuManberMatcher:
    """Shift and hash tables for the ``size``-word patterns that begin at ``starts``. Patterns must be distinct."""

    def __init__(self, words: WordSpans, starts: np.ndarray, size: int):
        self.size = size
        self._block = min(size, 2 if size < 8 else 3)
        self._patterns = pa.concat_arrays(
            [
                build_phrases(words, starts[batch_slice], size)
                for batch_slice in slice_by_size(
                    np.ones_like(starts), _CHECKS_PER_BATCH
                )
            ]
        )
        last_block_offset = size - self._block
        hashes = words.hashes()
        num_slots = (
            1 << (_SLOTS_PER_BLOCK * min(len(hashes), len(starts) * size)).bit_length()
        )
        self._shifts = np.full(
            num_slots, last_block_offset + 1, np.min_scalar_type(size)
        )
        for offset in range(last_block_offset + 1):
            self._shifts[
                self._slot(hash_ngrams(hashes, starts + offset, self._block))
            ] = (last_block_offset - offset)
        keys = self._bucket_keys(words, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start word indices, pattern indices)."""
        starts = self._stops(words)
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch_slice in slice_by_size(counts, _CHECKS_PER_BATCH):
            candidate_starts = np.repeat(starts[batch_slice], counts[batch_slice])
            pattern_ids = self._by_key[
                concat_ranges(bucket_starts[batch_slice], counts[batch_slice])
            ]
            is_match = pc.equal(
                build_phrases(words, candidate_starts, self.size),
                self._patterns.take(pattern_ids),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            yield candidate_starts[is_match], pattern_ids[is_match]

    def _stops(self, words: WordSpans) -> np.ndarray:
        """Return the start indices of the candidate windows, where the shift is zero."""
        window_counts = np.maximum(np.diff(words.bounds) - self.size + 1, 0)
        cursor_counts = -(-window_counts // _WORDS_PER_CURSOR)
        cursors = np.repeat(
            words.bounds[:-1], cursor_counts
        ) + _WORDS_PER_CURSOR * concat_ranges(
            np.zeros_like(cursor_counts), cursor_counts
        )
        limits = np.minimum(
            cursors + _WORDS_PER_CURSOR,
            np.repeat(words.bounds[:-1] + window_counts, cursor_counts),
        )
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slot(self._block_hashes(words, cursors + self.size - self._block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: WordSpans, starts: np.ndarray) -> np.ndarray:
        """Return each window's key: the last block's hash selects the bucket, and the first block's sorts within it."""
        suffix_hashes = self._block_hashes(words, starts + self.size - self._block)
        return suffix_hashes << 32 | self._block_hashes(words, starts) >> 32

    def _block_hashes(self, words: WordSpans, starts: np.ndarray) -> np.ndarray:
        word_indices = (starts[:, None] + np.arange(self._block)).ravel()
        hashes = span_hashes(
            words.data, words.starts[word_indices], words.lengths[word_indices]
        )
        return hash_ngrams(
            hashes, np.arange(0, len(word_indices), self._block), self._block
        )

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & np.uint64(len(self._shifts) - 1)
