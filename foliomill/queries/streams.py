"""Reports that read a dataset as a stream and return the streaming query's output table."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.functions.names import has_extract, name_part_columns
from foliomill.queries.inputs import new_scratch_table_name
from foliomill.session import new_folder_path
from foliomill.sources.datasets import read_dataset, stream_dataset
from foliomill.streaming.monitors import maintain_file_ledger, maintain_reply_health
from foliomill.streaming.names import link_arriving_pages, maintain_daily_name_maps
from foliomill.streaming.sections import maintain_sections


def stream_mini_batch_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one name map per day of incoming pages."""
    daily_maps = maintain_daily_name_maps(
        stream_dataset(spark, data_dir, "streamed_pages"),
        *_new_checkpoint_and_table(spark, "maps")
    )
    return daily_maps.select(
        "batch_date",
        *name_part_columns("name"),
        *name_part_columns("match", "match_"),
        "score"
    )


def stream_known_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every incoming page to its person in the registry."""
    pages = stream_dataset(spark, data_dir, "streamed_pages")
    registry = read_dataset(spark, data_dir, "known_people")
    linked_pages = link_arriving_pages(
        pages, registry, *_new_checkpoint_and_table(spark, "linked_pages")
    )
    return linked_pages.select(
        "path",
        "modification_time",
        "page_number",
        *name_part_columns(),
        "person_id",
        "score"
    )


def stream_entity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of each file's latest version."""
    sections = maintain_sections(
        stream_dataset(spark, data_dir, "streamed_pages"),
        *_new_checkpoint_and_table(spark, "sections")
    )
    return sections.select(
        "path",
        has_extract(),
        *name_part_columns(),
        "modification_time",
        "contents",
        "pages"
    )


def stream_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each delivered path's deliveries and versions, and whether it overwrote an existing file."""
    deliveries = stream_dataset(spark, data_dir, "pdf_arrivals")
    originals = read_dataset(spark, data_dir, "pdf_files")
    return maintain_file_ledger(
        deliveries, originals, *_new_checkpoint_and_table(spark, "ledger")
    )


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model request outcomes per endpoint and hour."""
    return maintain_reply_health(
        stream_dataset(spark, data_dir, "model_replies"),
        *_new_checkpoint_and_table(spark, "health")
    )


def _new_checkpoint_and_table(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return an unused checkpoint location and table name."""
    return new_folder_path(spark, "stream"), new_scratch_table_name(spark, name)
