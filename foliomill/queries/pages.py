"""Reports on the stored page tables."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.functions.names import has_extract, name_part_columns
from foliomill.operators import quality, sections, sizing
from foliomill.operators.pages import PAGE_KEY, deduplicate_pages
from foliomill.plans.reconciliation import read_stored_names, read_stored_sections
from foliomill.plans.upkeep import merge_streamed_pages
from foliomill.queries.inputs import SCHEME, register_dataset_table, create_working_copy
from foliomill.sources.datasets import read_dataset, repartition_small_scan


def stored_names_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each stored row's extracted name with SQL."""
    return read_stored_names(
        spark, register_dataset_table(spark, data_dir, "page_extracts")
    )


def entity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each document's pages and texts by person."""
    grouped = read_stored_sections(
        spark, register_dataset_table(spark, data_dir, "page_extracts")
    )
    return grouped.select(
        "path", has_extract(), *name_part_columns(), "contents", "pages"
    )


def entity_section_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sections at 100-page boundaries, so that row size stays bounded regardless of document length."""
    grouped = sections.sections(
        deduplicate_pages(_pages(spark, data_dir)), pages_per_part=100
    )
    return grouped.select(
        "path", has_extract(), *name_part_columns(), "part", "contents", "pages"
    )


def entity_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's page ranges in each document."""
    return sections.page_ranges(_pages(spark, data_dir))


def fill_nameless_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing names from the nearest earlier page that has one."""
    return sections.forward_fill_names(_pages(spark, data_dir)).select(
        *PAGE_KEY, *name_part_columns(), "source_page"
    )


def document_primary_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person that each document is mostly about."""
    return sections.find_primary_characters(_pages(spark, data_dir))


def page_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each document for missing, duplicate, blank and nameless pages."""
    return quality.audit_pages(_pages(spark, data_dir))


def name_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extracted name appears in its page's text."""
    return quality.check_name_grounding(repartition_small_scan(_pages(spark, data_dir)))


def distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of files and names, per folder and overall."""
    return sizing.estimate_distinct_counts(_pages(spark, data_dir))


def batch_stream_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and incremental page tables page by page."""
    return quality.compare_pages(
        _pages(spark, data_dir), read_dataset(spark, data_dir, "streamed_pages"), SCHEME
    )


def merge_stream_into_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental page table into the batch page table, and return the result."""
    table = create_working_copy(deduplicate_pages(_pages(spark, data_dir)), "pages")
    merged = merge_streamed_pages(
        read_dataset(spark, data_dir, "streamed_pages"), table, SCHEME
    )
    return merged.select(
        *PAGE_KEY, "content", has_extract(), *name_part_columns(), "origin"
    )


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "page_extracts")
