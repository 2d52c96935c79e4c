"""Operators for the page table: ``path``, ``page_number``, ``content`` and ``extract``.

Rows with the same key are duplicates caused by redelivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.paths import strip_path_prefix
from foliomill.operators.joins import lookup_join, checkpoint_and_measure

FILE_KEY = ["path"]
PAGE_KEY = ["path", "page_number"]
PAGE_COLUMNS = [*PAGE_KEY, "content", "extract"]


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(PAGE_KEY)


def keep_latest_versions(pages: DataFrame) -> DataFrame:
    """Keep the rows with the latest ``modification_time`` for each file."""
    latest = checkpoint_and_measure(
        pages.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    )
    return lookup_join(pages, latest, ["path", "modification_time"], "inner")


def as_batch_pages(stream_pages: DataFrame, scheme: str) -> DataFrame:
    """Convert an append-only stream table to the batch schema, keeping latest versions and stripping ``scheme``."""
    return keep_latest_versions(
        stream_pages.withColumn("path", strip_path_prefix(F.col("path"), scheme))
    ).select(PAGE_COLUMNS)
