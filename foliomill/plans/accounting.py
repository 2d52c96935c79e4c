"""Report the status of every file in a folder across the batch and streaming ingest tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part
from foliomill.functions.paths import path_basename, is_hidden, strip_path_prefix
from foliomill.operators.documents import OK
from foliomill.operators.inference import was_refused
from foliomill.plans.ingest import text_table_name
from foliomill.sources.tables import read_table
from foliomill.streaming.ingest import empty_files_table_name

_COUNT_COLUMNS = [
    f"{side}_{metric}"
    for side in ("batch", "stream")
    for metric in ("pages", "named", "refused")
]


def build_file_status_report(
    spark: SparkSession, batch_table: str, stream_table: str, scheme: str
) -> DataFrame:
    """Return one row per file found by the last batch ingest, using only the stored tables.

    ``status`` is the file's read status. ``stream_state`` is ``skipped`` for hidden files, which streams ignore,
    ``stale`` if the stream read different content or never read the file, ``unreadable``, or ``current``. The
    remaining columns count the file's pages in each table: in total, with a name, and refused by the model.
    ``scheme`` is the prefix of streamed paths.
    """

    def read_stream_table(table: str) -> DataFrame:
        return read_table(spark, table).withColumn(
            "path", strip_path_prefix(F.col("path"), scheme)
        )

    file_status = F.max(F.when(F.col("page_number").isNull(), F.col("status")))
    files = read_table(spark, text_table_name(batch_table)).groupBy("path")
    files = files.agg(
        F.coalesce(file_status, F.lit(OK)).alias("status"),
        F.max("sha256").alias("sha256"),
    )
    processed_files, empty_files = (
        read_stream_table(name_fn(stream_table)).select("path", "sha256")
        for name_fn in (text_table_name, empty_files_table_name)
    )
    stream_hashes = (
        processed_files.union(empty_files)
        .groupBy("path")
        .agg(F.max("sha256").alias("streamed"))
    )
    stream_state = (
        F.when(is_hidden(path_basename(F.col("path"))), "skipped")
        .when(~F.col("streamed").eqNullSafe(F.col("sha256")), "stale")
        .when(F.col("status") != OK, "unreadable")
        .otherwise("current")
    )
    return (
        files.join(stream_hashes, "path", "left")
        .join(_page_counts(read_table(spark, batch_table), "batch"), "path", "left")
        .join(_page_counts(read_stream_table(stream_table), "stream"), "path", "left")
        .select("path", "status", stream_state.alias("stream_state"), *_COUNT_COLUMNS)
        .fillna(0, _COUNT_COLUMNS)
    )


def _page_counts(pages: DataFrame, side: str) -> DataFrame:
    return pages.groupBy("path").agg(
        F.count("*").alias(f"{side}_pages"),
        F.count_if(has_name_part(F.col("extract"))).alias(f"{side}_named"),
        F.count_if(was_refused(F.col("extract_status"))).alias(f"{side}_refused"),
    )
