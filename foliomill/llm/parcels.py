"""Shuffle small fixed-size records in packed form, with one row per input chunk and bucket.

A corpus has one fingerprint for every few dozen bytes. As individual rows, they would cost more to shuffle
than the text itself.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foliomill.llm.arrays import to_binary_array, mark_run_starts, to_byte_buffer
from foliomill.session import task_count
from foliomill.settings import Setting

PACKED_RECORDS_SCHEMA = "bucket int, records binary"

# A task needs about 100 bytes of memory per record in its bucket. This setting never affects results.
RECORDS_PER_BUCKET = Setting("spark.foliomill.recordsPerBucket", 1_000_000)


def choose_bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count high enough that each bucket fits in task memory and every core gets one."""
    return task_count(spark, int(num_records), RECORDS_PER_BUCKET.of(spark))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign buckets by the high 32 bits of each hash, so records only need to store the low 32 bits."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_records(
    bucket: np.ndarray, record_dtype: np.dtype, **fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records, given as one array per field, into one row per bucket."""
    order = np.argsort(bucket, kind="stable")
    records = np.empty(len(order), record_dtype)
    for name, values in fields.items():
        records[name] = values[order]
    bucket = bucket[order].astype(np.int32)
    bucket_starts = np.flatnonzero(mark_run_starts(bucket))
    return pa.record_batch(
        {
            "bucket": bucket[bucket_starts],
            "records": to_binary_array(records, np.append(bucket_starts, len(order))),
        }
    )


def reduce_by_bucket(
    packed_df: DataFrame,
    num_buckets: int,
    record_dtype: np.dtype,
    reduce_func: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition packed rows by bucket and call ``reduce_func`` on all of each bucket's records, in arbitrary order."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffers := [to_byte_buffer(batch["records"])[0] for batch in batches]:
            yield from reduce_func(np.concatenate(buffers).view(record_dtype))

    return packed_df.repartitionById(num_buckets, "bucket").mapInArrow(
        reduce_partition, schema
    )
