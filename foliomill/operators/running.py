"""Running aggregates within groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1024


def running_sum(
    rows: DataFrame, group: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    return _running_aggregate(
        rows,
        group,
        order,
        value,
        name,
        F.sum,
        lambda block_sum, carry: block_sum + F.coalesce(carry, F.lit(0)),
    )


def running_max(
    rows: DataFrame, group: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``value`` within each group, including the current row and ignoring nulls."""
    return _running_aggregate(rows, group, order, value, name, F.max, F.greatest)


def _running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate within blocks of the integer ``order`` column, then combine with the preceding blocks' totals.

    A window over the whole group would put it in a single partition. Here each window partition holds either one
    block, or one pre-aggregated row per block. Only groups that span several blocks have a carry-over value.
    """
    with_blocks = rows.withColumns(
        {"_group": F.struct(*group), "_block": F.floor(F.col(order) / BLOCK_SIZE)}
    )
    preceding_blocks_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_totals = (
        with_blocks.groupBy("_group", "_block")
        .agg(aggregate(value).alias("_total"))
        .select(
            "_group",
            "_block",
            aggregate(F.col("_total")).over(preceding_blocks_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return with_blocks.join(preceding_totals, ["_group", "_block"], "left").select(
        *rows.columns,
        combine(aggregate(value).over(within_block_window), F.col("_carried")).alias(
            name
        )
    )
