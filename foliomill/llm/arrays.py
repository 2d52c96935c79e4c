"""Vectorised byte access, tokenisation and 64-bit hashing for text columns, using flat NumPy arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 1 << 20

# Constants from the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Words as byte ranges of ``data``. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, separators: bytes) -> WordSpans:
    """Lowercase ASCII letters and split the texts on ``separators``, which must include the space character."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(_as_binary(texts), empty, space)
    )
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(code not in separators for code in range(256))), bool
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(
        np.frombuffer(lowercased, np.uint8),
        starts,
        ends - starts,
        np.searchsorted(starts, offsets),
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary column and its value offsets, including the final end offset."""
    texts = _as_binary(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by slicing ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``chunk_bytes`` bytes to bound memory usage per chunk."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch[column], chunk_bytes)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, never splitting an individual text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in slice_by_bytes(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given contiguous segments with lengths ``counts``."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort each segment delimited by ``bounds`` in place."""
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:stop].sort()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including one past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    return values & _LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash byte ranges of any length by mixing each 8-byte block with its offset and summing the results."""
    blocks = sliding_uint64(data)
    salt = mix64(np.array([seed + 1], np.uint64))
    hashes = mix64(mask_low_bytes(blocks[starts], lengths) + salt)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        block_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = mask_low_bytes(
            blocks[starts[span_ids] + block_offsets], lengths[span_ids] - block_offsets
        )
        tail_blocks += block_offsets.astype(np.uint64) * ODD_MULTIPLIER + salt
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks), counts_to_offsets(tail_counts)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))


def spans_to_binary_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary column."""
    return to_binary_array(
        data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
    )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` consecutive words beginning at each index in ``starts``."""
    ngram_hashes = word_hashes[starts]
    for offset in range(1, ngram_size):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += word_hashes[starts + offset]
    return mix64(ngram_hashes)


def _as_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")
