"""Represent documents as sets of hashed word shingles, stored only for near-duplicate candidates."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.llm.arrays import (
    WHITE_SPACE,
    mark_run_starts,
    chunk_batches,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sort_segments,
    split_words,
)
from foliomill.llm.corpus import DOC_KEY_COLUMNS, skew_join_groups, select_key_and_text
from foliomill.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    choose_bucket_count,
    hash_to_bucket,
    pack_records,
    reduce_by_bucket,
)
from foliomill.steps import MaterializedStep, materialize_step

PARITY_WORDS = 8

_OCCURRENCE_DTYPE = np.dtype([("check", "<u4"), ("owner", "<u8")])
_OWNER_DTYPE = np.dtype([("owner", "<u8")])
_MULTIPLE_OWNERS = 0
# The prefilter samples this multiple of the largest fraction of unshared shingles that a candidate can have.
_PREFILTER_MARGIN = 1.6
_BYTES_PER_WORD = 5
_BYTES_PER_CHUNK = 4 << 20


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``shingle_size``-word shingles as a flat array and offsets."""
    words = split_words(texts, WHITE_SPACE)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than ``shingle_size`` words still produces a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0)
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingles = hash_ngrams(
        padded,
        concat_ranges(counts_to_offsets(n_words + shingle_size - 1)[:-1], counts),
        shingle_size,
    )
    sort_segments(shingles, counts_to_offsets(counts))
    is_first = mark_run_starts(shingles, counts_to_segment_ids(counts))
    return shingles[is_first], counts_to_offsets(is_first)[counts_to_offsets(counts)]


def summarize_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> MaterializedStep:
    """Materialize each row's key, shingle set ``size`` and ``digest``, plus ``parity`` and ``shingles`` for candidates.

    A text has no near-duplicate if more than ``1 - threshold`` of its shingles occur only in it and its exact copies.
    This holds for most texts, and a fixed sample of the hash space is enough to prove it, so their sets are
    never stored. ``parity`` has one bit for each of 512 hash buckets, set if the bucket's shingle count is odd.
    """
    texts = select_key_and_text(docs)
    variant_stats = texts.groupBy("variant").agg(
        F.count("*").alias("copies"), F.sum(F.octet_length("text")).alias("bytes")
    )
    max_copies, total_bytes = variant_stats.agg(F.max("copies"), F.sum("bytes")).first()
    sample_fraction = min(float(1 - threshold) * _PREFILTER_MARGIN, 1.0)
    num_buckets = choose_bucket_count(
        docs.sparkSession, sample_fraction * (total_bytes or 0) / _BYTES_PER_WORD
    )
    unshared_counts = materialize_step(
        _count_unshared_shingles(texts, shingle_size, sample_fraction, num_buckets)
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_size)
            set_sizes = np.diff(offsets)
            max_shared = set_sizes - chunk["unshared"].fill_null(0).to_numpy()
            is_pruned = (set_sizes == 0) | (
                max_shared * threshold.denominator < set_sizes * threshold.numerator
            )
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in np.split(shingles, offsets[1:-1])
            ]
            shingles, offsets = shingles[
                np.repeat(~is_pruned, set_sizes)
            ], counts_to_offsets(set_sizes * ~is_pruned)
            parity = _compute_parity_bits(shingles, set_sizes[~is_pruned])
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOC_KEY_COLUMNS},
                    "size": set_sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "parity": pa.ListArray.from_arrays(
                        counts_to_offsets(PARITY_WORDS * ~is_pruned), parity
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        offsets, shingles.view(np.int64)
                    ),
                }
            )

    schema = "doc long, variant long, size long, digest binary, parity array<long>, shingles array<long>"
    summaries = materialize_step(
        skew_join_groups(
            texts, unshared_counts.rows, ["variant"], max_copies, "left"
        ).mapInArrow(summarize_batches, schema)
    )
    unshared_counts.discard()
    return summaries


def _compute_parity_bits(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    counts = np.bincount(
        counts_to_segment_ids(set_sizes) * n_bits
        + (shingles % n_bits).astype(np.int64),
        minlength=len(set_sizes) * n_bits,
    )
    return np.packbits(counts & 1).view(np.int64)


def _count_unshared_shingles(
    texts: DataFrame, shingle_size: int, sample_fraction: float, num_buckets: int
) -> DataFrame:
    """Count the shingles unique to each text ``variant``, within a hash-based sample of ``sample_fraction``."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _BYTES_PER_CHUNK):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_size)
            is_sampled = (shingles >> 32) < int(sample_fraction * 2**32)
            owners = np.repeat(
                chunk["variant"].to_numpy().view(np.uint64), np.diff(offsets)
            )
            hashes, owners = _deduplicate_occurrences(
                mix64(shingles[is_sampled]), owners[is_sampled]
            )
            yield pack_records(
                hash_to_bucket(hashes, num_buckets),
                _OCCURRENCE_DTYPE,
                check=hashes,
                owner=owners,
            )

    def emit_unshared_owners(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, owners = _deduplicate_occurrences(records["check"], records["owner"])
        owners = np.sort(owners[owners != _MULTIPLE_OWNERS])
        yield pack_records(
            hash_to_bucket(owners, num_buckets), _OWNER_DTYPE, owner=owners
        )

    def count_by_owner(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        owners, counts = np.unique(records["owner"], return_counts=True)
        yield pa.record_batch({"variant": owners.view(np.int64), "unshared": counts})

    occurrences = texts.select("variant", "text").mapInArrow(
        emit_occurrences, PACKED_RECORDS_SCHEMA
    )
    unshared_owners = reduce_by_bucket(
        occurrences,
        num_buckets,
        _OCCURRENCE_DTYPE,
        emit_unshared_owners,
        PACKED_RECORDS_SCHEMA,
    )
    return reduce_by_bucket(
        unshared_owners,
        num_buckets,
        _OWNER_DTYPE,
        count_by_owner,
        "variant long, unshared long",
    )


def _deduplicate_occurrences(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by hash, so a common shingle is shuffled once per chunk, and flag hashes with multiple owners."""
    order = np.argsort(hashes)
    is_first = mark_run_starts(hashes[order])
    first_indices = order[is_first]
    shared_groups = np.unique(
        (np.cumsum(is_first) - 1)[mark_run_starts(owners[order]) & ~is_first]
    )
    owners = owners.copy()
    unique_indices = np.sort(first_indices)
    owners[first_indices[shared_groups]] = _MULTIPLE_OWNERS
    return hashes[unique_indices], owners[unique_indices]
