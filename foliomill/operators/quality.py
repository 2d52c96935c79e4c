"""Data quality checks for stored page tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part, name_part_columns
from foliomill.functions.text import is_blank, normalize_unicode, collapse_whitespace
from foliomill.operators.pages import PAGE_KEY, as_batch_pages
from foliomill.operators.sections import find_run_boundaries


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count each file's duplicate rows, blank pages and pages without a name, and list its missing pages."""
    per_page = pages.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("copies"),
        F.max(is_blank(F.col("content"))).alias("blank"),
        F.max(~has_name_part(F.col("extract"))).alias("nameless"),
    )
    per_file = per_page.groupBy("path").agg(
        F.count("*").alias("page_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.max("page_number").alias("last_page"),
        F.count_if("blank").alias("blank_pages"),
        F.count_if("nameless").alias("nameless_pages"),
    )
    return per_file.join(_find_missing_pages(pages), "path", "left").select(
        "path",
        "page_count",
        "repeated_rows",
        "last_page",
        F.coalesce("missing_pages", F.array()).alias("missing_pages"),
        "blank_pages",
        "nameless_pages",
    )


def _find_missing_pages(pages: DataFrame) -> DataFrame:
    """List each file's missing page numbers, collecting only the gap boundaries rather than every page."""
    boundaries = find_run_boundaries(pages.filter(F.col("page_number") > 0), ["path"])
    # With 1 prepended, the sorted boundaries alternate between a gap's first page and the next existing page.
    gap_bounds = boundaries.groupBy("path").agg(
        F.array_prepend(F.sort_array(F.collect_list("edge")), 1).alias("bounds")
    )

    def expand_gap(start: Column, index: Column) -> Column:
        end = F.get("bounds", index + 1)
        return F.when((index % 2 == 0) & (start < end), F.sequence(start, end - 1))

    missing_pages = F.flatten(F.array_compact(F.transform("bounds", expand_gap)))
    return gap_bounds.select(
        "path", missing_pages.cast("array<int>").alias("missing_pages")
    )


def check_name_grounding(pages: DataFrame) -> DataFrame:
    """Check whether each extracted name occurs on its page, ignoring case, Unicode form and line breaks."""

    def normalize(text: Column) -> Column:
        return collapse_whitespace(F.lower(normalize_unicode(text, "NFC")))

    def occurs_in_text(part_col: str) -> Column:
        return F.when(F.col(part_col) != "", F.col("text").contains(F.col(part_col)))

    checked = (
        pages.filter(has_name_part(F.col("extract")))
        .withColumns(
            {
                "text": F.coalesce(normalize(F.col("content")), F.lit("")),
                "first": normalize(F.col("extract.firstname")),
                "last": normalize(F.col("extract.lastname")),
            }
        )
        .select(
            *PAGE_KEY,
            *name_part_columns(),
            occurs_in_text("first").alias("first_found"),
            occurs_in_text("last").alias("last_found")
        )
    )
    return checked.distinct().withColumn(
        "grounded", F.coalesce(F.least("first_found", "last_found"), F.lit(False))
    )


def compare_pages(
    batch_pages: DataFrame, stream_pages: DataFrame, scheme: str
) -> DataFrame:
    """Compare the batch table with the latest streamed version of each file, returning a ``status`` per page.

    ``scheme`` is the prefix of streamed paths. Page text is compared by hash to avoid shuffling it.
    """
    batch_pages, stream_pages = (
        pages.withColumn("content", F.unhex(F.sha2("content", 256)))
        for pages in (batch_pages, stream_pages)
    )

    def nest_values(pages: DataFrame, side: str) -> DataFrame:
        return pages.select(
            *PAGE_KEY, F.struct("content", "extract").alias(side)
        ).distinct()

    status = (
        F.when(F.col("stream").isNull(), "batch_only")
        .when(F.col("batch").isNull(), "stream_only")
        .when(
            ~F.col("batch.content").eqNullSafe(F.col("stream.content")), "text_differs"
        )
        .when(
            ~F.col("batch.extract").eqNullSafe(F.col("stream.extract")), "name_differs"
        )
        .otherwise("same")
    )
    joined = nest_values(batch_pages, "batch").join(
        nest_values(as_batch_pages(stream_pages, scheme), "stream"), PAGE_KEY, "full"
    )
    return joined.select(*PAGE_KEY, status.alias("status"))
