"""Joins that handle data skew, where a single key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
)

from foliomill.session import materialize
from foliomill.settings import BROADCAST_BYTES, LOOKUP_TILE_ROWS

_ROW_OVERHEAD_BYTES = 32
_WORD_BYTES = 8
_ROWS_PROBED_PER_TILE = 100


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with a measured size, so broadcast decisions never rely on planner estimates."""

    rows: DataFrame
    count: int
    bytes: int
    summary: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rearrange columns; the measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def checkpoint_and_measure(
    df: DataFrame,
    *metrics: Column,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> Measured:
    """Checkpoint ``df``, computing its size and any named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    row_bytes = _estimate_value_bytes(F.struct("*"), df.schema) + F.lit(
        _ROW_OVERHEAD_BYTES
    )
    checkpointed_df = keep(
        df.observe(
            observation,
            F.count("*").alias("_count"),
            F.sum(row_bytes).alias("_bytes"),
            *metrics,
        )
    )
    stats = observation.get
    return Measured(
        checkpointed_df, stats.pop("_count"), stats.pop("_bytes") or 0, stats
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Return an upper bound on a value's size in bytes within a Spark row."""
    if isinstance(data_type, StructType):
        return 2 * _WORD_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, NumericType | BooleanType | DatetimeType):
        return 4 * _WORD_BYTES if isinstance(data_type, DecimalType) else _WORD_BYTES
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value).cast("long")
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + 1 + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        content_bytes = _WORD_BYTES * F.octet_length(value.cast("string")).cast("long")
    return 4 * _WORD_BYTES + F.coalesce(content_bytes, F.lit(0))


def lookup_join(
    df: DataFrame,
    lookup: Measured,
    on: Sequence[str],
    how: str = "left",
    rows_per_key: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, broadcasting it if small and salting skewed keys otherwise.

    Detecting skewed keys takes an extra scan of the join keys in ``df``, unless ``rows_per_key`` rules out skew.
    """
    if lookup.is_small:
        return df.join(lookup.join_side(), list(on), how)
    tile_rows = LOOKUP_TILE_ROWS.of(df.sparkSession)
    return tiled_join(df, lookup.rows, on, tile_rows, how, rows_per_key=rows_per_key)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int,
    how: str = "inner",
    *,
    rows_per_key: int | None = None,
    tasks: int | None = None,
    probe: Callable[[float], Sequence[DataFrame]] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which no task gets much more than ``tile_rows`` rows of one key.

    The rows of a skewed key are salted into buckets on both sides, and each pair of buckets (a tile) is joined
    separately. Every pair of rows falls in exactly one tile, so the result is the same as for a plain join.

    Skewed keys are detected by sampling both sides; sampling error affects only load balancing.
    ``probe`` can supply the samples more cheaply, and a known upper bound in ``rows_per_key`` can skip
    sampling. ``tasks`` sets the parallelism of a join whose cost Spark cannot estimate from its input.
    """
    on = list(on)
    if rows_per_key is None or rows_per_key > tile_rows:
        fraction = min(_ROWS_PROBED_PER_TILE / tile_rows, 1.0)
        samples = (
            probe(fraction)
            if probe
            else [side.sample(fraction, seed=0) for side in (left, right)]
        )
        skewed_keys = checkpoint_and_measure(
            _find_skewed_keys(
                samples if how == "inner" else samples[:1], on, fraction * tile_rows
            )
        )
        if skewed_keys.count:
            left = _salt_and_replicate(
                left, skewed_keys, on, own="_left", other="_right"
            )
            right = _salt_and_replicate(
                right, skewed_keys, on, own="_right", other="_left"
            )
            on += ["_left_part", "_right_part"]
    if tasks:
        left, right = left.repartition(tasks, *on), right.repartition(tasks, *on)
    return left.join(right.hint("merge"), on, how).drop("_left_part", "_right_part")


def _find_skewed_keys(
    samples: Sequence[DataFrame], on: list[str], rows_per_bucket: float
) -> DataFrame:
    """Return the number of salt buckets per side for each join key that needs more than one tile."""
    key_dfs = [
        sample.select(F.xxhash64(*on).alias("_key"), F.lit(index).alias("side"))
        for index, sample in enumerate(samples)
    ]
    bucket_counts = [
        F.expr(
            f"greatest(ceil(count_if(side = {index}) / {rows_per_bucket}D), 1) AS {side}_parts"
        )
        for index, side in enumerate(("_left", "_right"))
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("_key")
        .agg(*bucket_counts)
        .filter("_left_parts * _right_parts > 1")
    )


def _salt_and_replicate(
    df: DataFrame, skewed_keys: Measured, on: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket on its own side, and replicate it for every bucket on the other side."""
    # Unlike a random salt, this one is stable across task retries. String columns are excluded so that Spark
    # need not read them just for the salt, and the partition ID spreads out rows with identical values.
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    salt = F.xxhash64(*numeric_cols, F.spark_partition_id())
    own_buckets, other_buckets = (
        F.coalesce(f"{side}_parts", F.lit(1)) for side in (own, other)
    )
    return (
        df.withColumns({"_key": F.xxhash64(*on), "_salt": salt})
        .join(skewed_keys.join_side(), "_key", "left")
        .select(
            *df.columns,
            F.pmod("_salt", own_buckets).alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"{other}_part"),
        )
    )
