"""Helpers for building document keys and joining per-document results back to the input rows."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.operators.joins import tiled_join
from foliomill.settings import LOOKUP_TILE_ROWS

# Composite document key. It is never null, preserves id order, and distinguishes texts that share an id.
DOC_KEY_COLUMNS = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64(text_or_empty()).alias("variant")]


def key_to_doc_id(doc: Column) -> Column:
    """Convert the ``doc`` key column back to a nullable ``doc_id``."""
    return F.nullif(doc, F.lit(_NULL_ID_SENTINEL))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key columns and ``text``."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def attach_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to ``docs`` by left-joining ``results``, which must have at most one row per key.

    ``derive_columns`` receives the matching row as a struct (null if unmatched) and returns the new columns by name.
    """
    joined, join_keys, result_col = _join_results(docs, results, "left")
    return joined.withColumns(derive_columns(F.col(result_col))).drop(
        *join_keys, result_col
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``keys``, deduplicated by key."""
    joined, join_keys, _ = _join_results(
        docs, keys.select(*DOC_KEY_COLUMNS), "left_semi"
    )
    return joined.dropDuplicates(join_keys).drop(*join_keys)


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    max_group_size: int | None,
    how="inner",
) -> DataFrame:
    """Join each row to its group's row, splitting skewed keys if ``max_group_size`` is too large for one task."""
    tile_rows = LOOKUP_TILE_ROWS.of(df.sparkSession)
    if (max_group_size or 0) <= tile_rows:
        return df.join(groups, list(on), how)
    return tiled_join(df, groups, on, tile_rows, how)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it per element if ``func`` iterates an array."""
    return F.transform(F.array(value), func)[0]


def _join_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, list[str], str]:
    """Join on unique temporary column names to avoid collisions. Results grow with the corpus, so are never broadcast."""
    *join_keys, result_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in (*DOC_KEY_COLUMNS, "found")
    )
    keyed_results = results.select(*DOC_KEY_COLUMNS, F.struct("*")).toDF(
        *join_keys, result_col
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_columns(), strict=True)))
    return (
        keyed_docs.join(keyed_results.hint("merge"), join_keys, how),
        join_keys,
        result_col,
    )
