"""Map each row to zero or more rows in Python, with bounded memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_BATCH = 16 << 20
_ROW_OVERHEAD_BYTES = 512


def flat_map(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns in ``output_ddl``, emitting one row per dict that ``func`` yields.

    Other columns are repeated on each output row, and missing dict keys become null. Results are flushed as
    soon as they fill a batch, so the pages of a long file are never all in memory at once.
    """
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[dict]
    ) -> pa.RecordBatch:
        result_batch = pa.RecordBatch.from_pylist(results, arrow_schema)
        return pa.record_batch(
            [
                *(batch[name].take(row_indices) for name in passthrough_cols),
                *result_batch.columns,
            ],
            passthrough_cols + output_schema.names,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for row_index, values in enumerate(
                zip(*(batch[name] for name in input_cols), strict=True)
            ):
                for result in func(*(value.as_py() for value in values)):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += _estimate_row_bytes(result)
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return df.mapInArrow(
        process_batches,
        StructType(
            [df.schema[name] for name in passthrough_cols] + output_schema.fields
        ).toNullable(),
    )


def _estimate_row_bytes(row: dict) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row.values() if isinstance(value, str | bytes)
    )
