"""Detect benchmark contamination by finding word n-grams that documents share with benchmark items."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.arrays import (
    NON_ALPHANUMERIC,
    WordSpans,
    mark_run_starts,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    slice_by_size,
    split_words,
    make_text_udf,
)
from foliomill.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach_results,
    select_key_and_text,
    text_or_empty,
)
from foliomill.llm.wu_manber import WuManberMatcher, build_phrases
from foliomill.steps import materialize_step

_HITS_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"
_ITEM_OVERHEAD_BYTES = 16
_WINDOWS_PER_BATCH = 50_000


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted word indices) and ``item_ids`` (sorted string ids of the matching items).

    A word is a hit if it is part of a match of ``window`` consecutive words from a ``benchmark`` item
    (``item_id, text``), or of an entire shorter item. Words are runs of letters, digits and non-ASCII characters,
    and matching is ASCII case-insensitive. Null texts have no words. Items without words never match, items with a
    null id produce hits but are not listed, and items sharing an id count as one. All rows of ``docs`` are returned.

    The benchmark is sized and broadcast in blocks of about ``block_bytes`` of text; each block's index takes roughly
    20 times that. A single block needs no shuffle, and each additional block costs one more scan of ``docs``.
    """
    search_udfs = (
        _make_search_udf(docs, items, window)
        for items in _partition_benchmark(benchmark, block_bytes)
    )
    hits = next(search_udfs)(text_or_empty())
    array_columns = ("hit_words", "item_ids")
    extra_hit_dfs = [
        materialize_step(
            select_key_and_text(docs)
            .select(*DOC_KEY_COLUMNS, search_udf("text").alias("hits"))
            .select(*DOC_KEY_COLUMNS, F.inline(_hits_as_array("hits")))
        ).rows
        for search_udf in search_udfs
    ]
    if not extra_hit_dfs:
        return docs.withColumns(
            {name: hits[name] for name in ("n_words", *array_columns)}
        )

    aggregations = [
        F.flatten(F.collect_set(name)).alias(name) for name in array_columns
    ]
    return attach_results(
        docs,
        reduce(DataFrame.union, extra_hit_dfs)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*aggregations),
        lambda result: {"n_words": hits["n_words"]}
        | {
            name: F.sort_array(
                F.array_union(hits[name], F.coalesce(result[name], F.array()))
            )
            for name in array_columns
        },
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark hits, unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        with_benchmark_hits(wrapped, benchmark, window)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )


def _hits_as_array(hits_col: str) -> Column:
    """Wrap the hits struct in an array, empty if nothing matched. A row filter would make Spark run the UDF twice."""
    return F.filter(F.array(hits_col), lambda hits: F.size(hits["hit_words"]) > 0)


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into blocks of about ``block_bytes``, yielding at least one block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    materialized = materialize_step(items, bytes=F.sum(item_bytes))
    num_blocks = (materialized.summary["bytes"] or 0) // block_bytes + 1
    for block in range(num_blocks):
        yield materialized.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
    materialized.discard()


def _make_search_udf(
    docs: DataFrame, items: pa.Table, window: int
) -> Callable[[Column], Column]:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items, window)
    )
    return make_text_udf(lambda texts: broadcast_index.value.hits(texts), _HITS_SCHEMA)


class _WindowIndex:
    """A matcher for the distinct n-grams of one size, with an inverted index from n-gram to benchmark items."""

    def __init__(
        self, words: WordSpans, starts: np.ndarray, item_indices: np.ndarray, size: int
    ):
        batches = slice_by_size(np.ones_like(starts), _WINDOWS_PER_BATCH)
        phrases = pa.concat_arrays(
            [build_phrases(words, starts[batch], size) for batch in batches]
        )
        pattern_ids = phrases.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(pattern_ids, return_index=True)
        self.tables = WuManberMatcher(words, starts[first_indices], size)
        pattern_ids, self._items = _distinct_pairs(
            pattern_ids[item_indices >= 0], item_indices[item_indices >= 0]
        )
        self._bounds = np.searchsorted(pattern_ids, np.arange(len(first_indices) + 1))

    def items_of(
        self, rows: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (row, pattern) pairs to distinct (row, item) pairs."""
        rows, pattern_ids = _distinct_pairs(rows, pattern_ids)
        counts = self._bounds[pattern_ids + 1] - self._bounds[pattern_ids]
        return _distinct_pairs(
            np.repeat(rows, counts),
            self._items[concat_ranges(self._bounds[pattern_ids], counts)],
        )


class _BenchmarkIndex:
    """Search index for one block of items. Short items get separate matchers so they don't reduce the others' shifts."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].drop_null().unique().sort()
        item_indices = pc.index_in(items["item_id"], self._ids).fill_null(-1).to_numpy()
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        n_words = np.diff(words.bounds)
        window_sizes = np.minimum(n_words, window)
        self._windows = []
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            counts = np.where(window_sizes == size, n_words - size + 1, 0)
            self._windows.append(
                _WindowIndex(
                    words,
                    concat_ranges(words.bounds[:-1], counts),
                    item_indices[counts_to_segment_ids(counts)],
                    size,
                )
            )

    def hits(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_ALPHANUMERIC)
        is_hit = np.zeros(len(words.starts), bool)
        row_item_pairs = [np.zeros((2, 0), np.int64)]
        for window_index in self._windows:
            for starts, pattern_ids in window_index.tables.search(words):
                is_hit[starts[:, None] + np.arange(window_index.tables.size)] = True
                row_item_pairs.append(
                    window_index.items_of(
                        np.searchsorted(words.bounds, starts, "right") - 1, pattern_ids
                    )
                )
        rows, item_indices = _distinct_pairs(*np.concatenate(row_item_pairs, axis=1))
        hit_indices = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hit_indices, words.bounds)
        columns = [
            np.diff(words.bounds),
            pa.ListArray.from_arrays(
                hit_bounds,
                hit_indices - np.repeat(words.bounds[:-1], np.diff(hit_bounds)),
            ),
            pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(rows, minlength=len(texts))),
                self._ids.take(item_indices),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    unique_indices = order[mark_run_starts(first[order], second[order])]
    return first[unique_indices], second[unique_indices]
