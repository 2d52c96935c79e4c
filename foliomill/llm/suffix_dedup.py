"""Remove passages that occur earlier in the corpus (Lee et al., 2022), using one suffix array per bucket.

Suffixes are partitioned by the minimizer of their first ``min_bytes`` bytes, so suffixes with the same prefix of
that length always land in the same bucket, and adjacent suffixes are shuffled together as one text segment.

1. Count the segment fingerprints. Most are unique, and the bytes of those segments are never shuffled.
2. Shuffle the other segments to their buckets. Of identical segments, only the earliest is forwarded or sorted.
3. Build each bucket's suffix array and compute the longest previous factor of every suffix.
4. Run a second pass for skewed segments, whose minimizer is too frequent for one bucket, keyed by the full window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.arrays import (
    mark_run_starts,
    chunk_batches,
    mix64,
    counts_to_segment_ids,
    concat_ranges,
    slice_by_size,
    spans_to_binary_array,
    span_hashes,
    to_byte_buffer,
)
from foliomill.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach_results,
    evaluate_once,
    select_key_and_text,
    text_or_empty,
)
from foliomill.llm.minimizers import split_into_segments
from foliomill.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    choose_bucket_count,
    hash_to_bucket,
    pack_records,
    reduce_by_bucket,
)
from foliomill.llm.suffix_arrays import longest_previous_factors, build_suffix_matrix
from foliomill.operators.joins import lookup_join, checkpoint_and_measure
from foliomill.steps import MaterializedStep, materialize_step

# ``copies`` holds the fingerprint's count within the chunk on its first record, and 0 on the others.
_OCCURRENCE_DTYPE = np.dtype(
    [("check", "<u4"), ("owner", "<i8"), ("copies", "<u4"), ("segment", "<u4")]
)
# A null ``content`` marks the row's ``windows`` as repeats; rows with content are still unresolved.
_RESULTS_SCHEMA = "doc long, variant long, start long, windows long, content binary"
_SEGMENTS_SCHEMA = f"{_RESULTS_SCHEMA}, bucket long, crowded boolean"

_BYTES_PER_CHUNK = 4 << 20
_SEGMENT_BYTES_PER_BATCH = 4 << 20
_SUFFIXES_PER_BATCH = 50_000
_NUM_SALTS = 64


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, segments_per_bucket: int = 5000
) -> DataFrame:
    """Add ``kept``, the text's UTF-8 bytes without repeats, and ``removed``, the maximal ``start, end`` spans removed.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts earlier, either in an earlier
    document or in the same one, overlaps included. Substrings are matched against the original input and never
    cross documents. Removal may split a multi-byte character; ``make_valid_utf8`` still converts ``kept`` to a string.
    ``segments_per_bucket`` bounds the size of a suffix array and does not affect the result.

    Every row is returned. Null and short texts lose no bytes, and duplicate rows are not repeats of each other.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    fragments = select_key_and_text(docs).selectExpr(
        *DOC_KEY_COLUMNS, "0L AS start", "binary(text) AS content"
    )
    first_pass = _find_repeats(
        fragments, min_bytes, max(2 * min_bytes // 5, 1), segments_per_bucket
    )
    repeats = first_pass.rows.filter("content IS NULL")
    if first_pass.summary["put_off"]:
        deferred = first_pass.rows.filter("content IS NOT NULL").drop("windows")
        repeats = repeats.union(
            _find_repeats(deferred, min_bytes, min_bytes, None).rows
        )

    repeat_span = F.struct(
        "start", (F.col("start") + F.col("windows") + (min_bytes - 1)).alias("end")
    )
    spans_by_doc = (
        repeats.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(repeat_span).alias("covered"))
    )
    merged_spans = materialize_step(
        spans_by_doc.select(
            *DOC_KEY_COLUMNS,
            evaluate_once(F.sort_array("covered"), _merge_spans).alias("spans"),
        )
    )
    first_pass.discard()

    content = text_or_empty().cast("binary")
    return attach_results(
        docs,
        merged_spans.rows,
        lambda result: {
            "kept": F.when(result.isNull(), content).otherwise(
                _remove_spans(content, result["spans"])
            ),
            "removed": F.coalesce(result["spans"], F.array()),
        },
    )


def _find_repeats(
    fragments: DataFrame, window: int, gram: int, skew_threshold: int | None
) -> MaterializedStep:
    """Materialize the repeats in text fragments, deferring segments whose fingerprint count exceeds ``skew_threshold``.

    A task's output depends on which rows share a chunk, so rows are sorted to keep task retries deterministic.
    """
    fragments = fragments.withColumn("owner", F.xxhash64(*DOC_KEY_COLUMNS, "start"))
    candidates = _find_candidate_segments(fragments, window, gram, skew_threshold)
    candidate_rows = candidates.rows
    if candidates.summary["crowded"]:
        skewed_keys = checkpoint_and_measure(
            candidate_rows.filter("crowded").select("check", "crowded").distinct()
        )
        candidate_rows = lookup_join(
            candidate_rows.drop("crowded"), skewed_keys, ["check"]
        )
    # Pack the segment index and the skew flag into one value, with the flag in the lowest bit.
    packed_id = 2 * F.col("segment") + F.coalesce("crowded", F.lit(False)).cast("long")
    candidates_by_owner = (
        candidate_rows.repartition("owner")
        .groupBy("owner")
        .agg(F.collect_set(packed_id).alias("choices"))
    )

    segments = (
        fragments.join(candidates_by_owner, "owner")
        .sortWithinPartitions("owner")
        .mapInArrow(
            partial(_extract_candidate_segments, window=window, gram=gram),
            _SEGMENTS_SCHEMA,
        )
    )
    by_bucket = segments.repartition("bucket").sortWithinPartitions("bucket")
    results = materialize_step(
        by_bucket.mapInArrow(
            partial(_find_repeats_in_buckets, window=window), _RESULTS_SCHEMA
        ),
        put_off=F.count("content"),
    )
    candidates.discard()
    return results


def _find_candidate_segments(
    fragments: DataFrame, window: int, gram: int, skew_threshold: int | None
) -> MaterializedStep:
    """Materialize ``owner, segment, check, crowded`` for the segments whose fingerprint occurs more than once."""
    total_windows = (
        fragments.agg(
            F.sum(F.greatest(F.octet_length("content") - (window - 1), F.lit(0)))
        ).first()[0]
        or 0
    )
    num_buckets = choose_bucket_count(
        fragments.sparkSession, 2 * total_windows / (window - gram + 2)
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "content", _BYTES_PER_CHUNK):
            row_ids, _, _, fingerprints = split_into_segments(
                *to_byte_buffer(chunk["content"]), window, gram
            )
            owners = chunk["owner"].to_numpy()[row_ids]
            segment_ids = np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
            _, first_indices, counts = np.unique(
                fingerprints, return_index=True, return_counts=True
            )
            copies = np.zeros(len(row_ids), np.int64)
            copies[first_indices] = counts
            # Duplicates within the chunk are always candidates, so spread them across buckets to avoid skew.
            partition_keys = np.where(
                copies > 0, fingerprints, mix64((owners + segment_ids).view(np.uint64))
            )
            fields = {
                "check": fingerprints,
                "owner": owners,
                "copies": copies,
                "segment": segment_ids,
            }
            yield pack_records(
                hash_to_bucket(partition_keys, num_buckets), _OCCURRENCE_DTYPE, **fields
            )

    def select_candidates(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, group_ids = np.unique(records["check"], return_inverse=True)
        total_copies = np.bincount(group_ids, records["copies"])[group_ids]
        is_candidate = (total_copies > 1) | (records["copies"] == 0)
        columns = {
            name: records[name][is_candidate].astype(np.int64)
            for name in ("owner", "segment", "check")
        }
        yield pa.record_batch(
            {
                **columns,
                "crowded": total_copies[is_candidate] > (skew_threshold or np.inf),
            }
        )

    occurrences = (
        fragments.select("owner", "content")
        .sortWithinPartitions("owner")
        .mapInArrow(emit_occurrences, PACKED_RECORDS_SCHEMA)
    )
    schema = "owner long, segment long, check long, crowded boolean"
    return materialize_step(
        reduce_by_bucket(
            occurrences, num_buckets, _OCCURRENCE_DTYPE, select_candidates, schema
        ),
        crowded=F.count_if("crowded"),
    )


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in ``choices`` from each fragment and assign them to buckets."""
    for chunk in chunk_batches(batches, "content", _BYTES_PER_CHUNK):
        data, offsets = to_byte_buffer(chunk["content"])
        segments = split_into_segments(data, offsets, window, gram)
        packed_ids = pc.list_flatten(chunk["choices"]).to_numpy()
        fragment_ids = counts_to_segment_ids(
            pc.list_value_length(chunk["choices"]).to_numpy()
        )
        bounds = 2 * np.searchsorted(segments.row, np.arange(len(chunk) + 1))
        # Fragments whose ``owner`` hashes collide also get each other's segment indices, which may be out of range.
        packed_ids = packed_ids + bounds[fragment_ids]
        segment_ids, skew_flags = np.divmod(
            np.sort(packed_ids[packed_ids < bounds[fragment_ids + 1]]), 2
        )
        for batch_slice in slice_by_size(
            segments.windows[segment_ids] + window, _SEGMENT_BYTES_PER_BATCH
        ):
            row_ids, starts, window_counts, fingerprints = (
                column[segment_ids[batch_slice]] for column in segments
            )
            spans = (offsets[row_ids] + starts, window_counts + window - 1)
            is_skewed = skew_flags[batch_slice] == 1
            # This pass only matches skewed segments with exact duplicates, so bucket them by salted content hash.
            salts = (
                chunk["owner"].to_numpy().view(np.uint64)[row_ids[is_skewed]]
                % _NUM_SALTS
            )
            fingerprints[is_skewed] = (
                span_hashes(data, spans[0][is_skewed], spans[1][is_skewed]) + salts
            )
            columns = {name: chunk[name].take(row_ids) for name in DOC_KEY_COLUMNS} | {
                "start": chunk["start"].to_numpy()[row_ids] + starts,
                "windows": window_counts,
                "content": spans_to_binary_array(data, *spans),
                "bucket": fingerprints.view(np.int64),
                "crowded": is_skewed,
            }
            earliest, duplicates = _split_duplicates(pa.record_batch(columns))
            arbitrary_buckets = (
                duplicates["variant"].to_numpy() + duplicates["doc"].to_numpy()
            )
            yield earliest
            yield _replace_column(duplicates, "bucket", pa.array(arbitrary_buckets))


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in segments sorted by bucket, buffering only one bucket's distinct segments between batches."""
    buffered = []
    for batch in batches:
        is_unresolved = batch["content"].is_valid()
        yield _to_result_batch(batch.filter(pc.invert(is_unresolved)))
        distinct, duplicates = _split_duplicates(
            pa.concat_batches([*buffered, batch.filter(is_unresolved)])
        )
        yield _to_result_batch(duplicates)
        last_bucket_start = int(
            np.searchsorted(distinct["bucket"].to_numpy(), batch["bucket"][-1].as_py())
        )
        yield from _find_repeats_in_distinct_segments(
            distinct[:last_bucket_start], window
        )
        buffered = [distinct[last_bucket_start:]]
    for distinct in buffered:
        yield from _find_repeats_in_distinct_segments(distinct, window)


def _find_repeats_in_distinct_segments(
    segments: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    yield _to_result_batch(segments.filter(segments["crowded"]))
    segments = segments.filter(pc.invert(segments["crowded"]))
    is_bucket_start = mark_run_starts(segments["bucket"].to_numpy())
    is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
    segments = segments.filter(~is_singleton)
    bucket_starts = np.flatnonzero(is_bucket_start[~is_singleton])
    bounds = np.append(bucket_starts, len(segments))
    for batch_slice in slice_by_size(
        np.add.reduceat(segments["windows"].to_numpy(), bucket_starts),
        _SUFFIXES_PER_BATCH,
    ):
        yield _find_repeated_windows(
            segments[bounds[batch_slice.start] : bounds[batch_slice.stop]], window
        )


def _find_repeated_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of consecutive suffixes whose longest previous factor is at least ``window`` bytes."""
    window_counts = segments["windows"].to_numpy()
    segment_ids, suffix_offsets = counts_to_segment_ids(window_counts), concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    positions = (
        _rank_by_corpus_position(segments)[segment_ids] * window_counts.max()
        + suffix_offsets
    )
    factors = longest_previous_factors(
        build_suffix_matrix(*to_byte_buffer(segments["content"]), window),
        positions,
        window,
    )
    segment_ids, suffix_offsets = (
        segment_ids[factors == window],
        suffix_offsets[factors == window],
    )
    run_starts = np.flatnonzero(
        mark_run_starts(segment_ids, suffix_offsets - np.arange(len(suffix_offsets)))
    )
    runs = {
        "start": segments["start"].to_numpy()[segment_ids[run_starts]]
        + suffix_offsets[run_starts],
        "windows": np.diff(run_starts, append=len(suffix_offsets)),
        "content": pa.nulls(len(run_starts), pa.binary()),
    }
    return pa.record_batch(
        {name: segments[name].take(segment_ids[run_starts]) for name in DOC_KEY_COLUMNS}
        | runs
    )


def _split_duplicates(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest occurrence of each segment, in input order, and the later duplicates with null content."""
    content_ids = segments["content"].dictionary_encode().indices.to_numpy()
    ranks = _rank_by_corpus_position(segments)
    order = np.lexsort((ranks, content_ids))
    earliest = order[mark_run_starts(content_ids[order])]
    duplicates = segments.filter(ranks > ranks[earliest][content_ids])
    return segments.take(np.sort(earliest)), _replace_column(
        duplicates, "content", pa.nulls(len(duplicates), pa.binary())
    )


def _rank_by_corpus_position(segments: pa.RecordBatch) -> np.ndarray:
    """Dense-rank segments by start position in the corpus. Matching segments of duplicate rows share a rank."""
    columns = [
        segments[name].to_numpy() for name in ("start", *reversed(DOC_KEY_COLUMNS))
    ]
    order = np.lexsort(columns)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(mark_run_starts(*(column[order] for column in columns)))
    return ranks


def _replace_column(
    batch: pa.RecordBatch, name: str, values: pa.Array
) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, values)


def _to_result_batch(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.drop_columns(["bucket", "crowded"])


def _merge_spans(covered: Column) -> Column:
    """Merge sorted spans that are adjacent or overlapping."""
    first_spans = F.filter(
        covered,
        lambda span, i: F.coalesce(
            span["start"] > F.get(covered, i - 1)["end"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        covered,
        lambda span, i: F.coalesce(
            span["end"] < F.get(covered, i + 1)["start"], F.lit(True)
        ),
    )
    return F.arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("long")),
            F.array_append(spans["start"], F.octet_length(data).cast("long")),
            lambda start, end: F.substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return evaluate_once(content, concat_gaps)
