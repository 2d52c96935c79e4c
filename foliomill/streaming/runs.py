"""Run streaming queries to completion with the ``availableNow`` trigger."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliomill.session import override_defaults
from foliomill.sources.tables import table_folder

# Settings whose defaults ignore cluster size: 200 state partitions, fixed for the lifetime of a
# checkpoint, and one listing task per file in a micro-batch.
_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def append_to_table(
    stream_df: DataFrame,
    checkpoint_dir: str,
    table: str,
    table_format: str | None = None,
) -> None:
    """Append all available data to a catalog table. The sink's commit log guarantees exactly-once writes."""
    spark = stream_df.sparkSession
    # An explicit path lets a later session find the table even with a non-persistent catalog.
    options = (
        {} if spark.catalog.tableExists(table) else {"path": table_folder(spark, table)}
    )
    table_format = table_format or spark.conf.get("spark.sql.sources.default")
    _run_available_now(
        stream_df,
        checkpoint_dir,
        lambda writer: writer.toTable(table, table_format, **options),
    )
    spark.catalog.refreshTable(table)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, bool], None],
    mode: str = "append",
) -> None:
    """Call ``write_batch(batch_df, maybe_replayed)`` for each available micro-batch.

    Spark replays the last batch after a failure, so ``maybe_replayed`` is true for the first batch of each run.
    Some of its rows may already be written, and ``write_batch`` must either upsert or skip them.
    """
    batch_counter = count()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        write_batch(batch_df, next(batch_counter) == 0)

    _run_available_now(
        stream_df,
        checkpoint_dir,
        lambda writer: writer.outputMode(mode).foreachBatch(process_batch).start(),
    )


def _run_available_now(
    stream_df: DataFrame,
    checkpoint_dir: str,
    start_query: Callable[[DataStreamWriter], StreamingQuery],
) -> None:
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    with override_defaults(
        spark,
        dict.fromkeys(_PARALLELISM_SETTINGS, spark.sparkContext.defaultParallelism),
    ):
        start_query(writer).awaitTermination()
