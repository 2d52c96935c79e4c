"""Pack documents into training sequences by best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

``tokenize_and_split`` produces the pieces, ``pack_pieces`` assigns them to sequences, and ``assemble_sequences``
concatenates them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.llm.arrays import (
    to_binary_array,
    chunk_batches,
    counts_to_segment_ids,
    concat_ranges,
)
from foliomill.llm.best_fit import plan_best_fit
from foliomill.llm.corpus import text_or_empty
from foliomill.llm.tokenizing import Vocabulary
from foliomill.steps import materialize_step

_ID_BYTES = 4
_MIN_RANK_BUCKETS = 1000
_BYTES_PER_CHUNK = 2 << 20


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``, with ``ids`` encoded as little-endian uint32.
    Every row is processed, including duplicates and rows with a null id. A null or empty text yields only ``end_id``.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _BYTES_PER_CHUNK):
            ids, offsets = vocabulary.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row = counts_to_segment_ids(piece_counts)
            start = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "start": start,
                    "length": np.minimum(doc_lengths[row] - start, capacity),
                    "doc_tokens": doc_lengths[row],
                    "ids": to_binary_array(
                        ids, np.append(offsets[row] + row + start, len(ids))
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_task: int = 100_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length`` columns.

    The result matches a single sequential best-fit-decreasing pass over all pieces: the packing is planned from
    the length histogram, and each piece's placement is derived from its rank. Sequences are numbered from 0 and
    have no gaps. Pieces of equal length are ranked in buckets of at most about ``pieces_per_task``, in a hash order
    that scatters adjacent documents and is independent of partitioning.
    Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    length = F.col("length").cast("long")
    invalid_count = F.count_if(
        ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    )
    piece_struct = F.struct("*").alias("piece")
    materialized = materialize_step(
        pieces.drop("sequence_id", "offset").select(
            length, F.xxhash64("doc_id", "start").alias("lot"), piece_struct
        ),
        misfits=invalid_count,
    )
    if materialized.summary["misfits"]:
        raise ValueError(
            f"{materialized.summary['misfits']} pieces do not have a length from 1 to {capacity}."
        )
    length_counts = dict(materialized.rows.groupBy("length").count().collect())
    plan = plan_best_fit(length_counts, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def assign_placement(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.place(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    ranked = _rank_pieces(
        materialized.rows,
        np.array([length_counts.get(size, 0) for size in range(capacity + 1)]),
        pieces_per_task,
    )
    return ranked.select("piece", assign_placement("rank").alias("place")).select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, n_tokens, ids, pieces``, with ``ids`` padded to ``capacity``.

    ``pieces`` lists each piece's ``offset, length, doc_id, start``, for building attention masks.
    """
    padding = F.lit(np.full(capacity, pad_id, "<u4").tobytes())
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.substring(
                F.concat(concatenated_ids, padding), 1, capacity * _ID_BYTES
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _rank_pieces(
    pieces: DataFrame, histogram: np.ndarray, pieces_per_task: int
) -> DataFrame:
    """Rank pieces from 0 by descending ``length``, then by hash bucket (``part``), then by hash (``lot``)."""
    length_offsets = histogram.sum() - np.cumsum(histogram)
    bucket_size = min(histogram.sum() // _MIN_RANK_BUCKETS + 1, pieces_per_task)
    bucketed = pieces.withColumn(
        "part", F.pmod("lot", _lookup_by_length(histogram // bucket_size + 1))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    bucket_counts = bucketed.groupBy("length", "part").count()
    bucket_offsets = materialize_step(
        bucket_counts.select(
            "length",
            "part",
            (_lookup_by_length(length_offsets) + preceding_count).alias("first"),
        )
    ).rows
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("lot")) - 1
    )
    return bucketed.join(bucket_offsets, ["length", "part"]).withColumn(
        "rank", F.col("first") + rank_in_bucket
    )


def _lookup_by_length(values: np.ndarray) -> Column:
    """Index ``values`` by each row's ``length``. One string literal reaches Spark far faster than one per value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")[
        F.col("length").cast("int")
    ]
