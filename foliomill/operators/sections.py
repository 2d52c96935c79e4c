"""Group each document's pages by the person they are about."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part, label, name_part_columns
from foliomill.operators.pages import PAGE_KEY, deduplicate_pages
from foliomill.operators.running import running_max, running_sum


def sections(
    pages: DataFrame,
    group_cols: Sequence[str] = ("path", "extract"),
    pages_per_part: int | None = None,
) -> DataFrame:
    """Return one row per group, with ``contents`` and ``pages`` as parallel arrays in page order, keeping nulls.

    Each row holds an entire section. If a document may be too large for one row, set ``pages_per_part`` to
    split sections at multiples of that page number and add a ``part`` column.
    """
    if pages_per_part:
        pages = pages.withColumn(
            "part", F.ceil(F.col("page_number") / pages_per_part).cast("int")
        )
        group_cols = [*group_cols, "part"]
    return (
        pages.groupBy(*group_cols)
        .agg(_collect_sorted_pages().alias("ordered"))
        .select(
            *group_cols,
            F.col("ordered.content").alias("contents"),
            F.col("ordered.page_number").alias("pages"),
        )
    )


def sections_by_match(matched_pages: DataFrame) -> DataFrame:
    """Return the pages, concatenated text and spelling count for each ``path`` and canonical name (``match``)."""
    extract = F.col("extract")
    spelling_count = F.size(
        F.collect_set(F.when(has_name_part(extract), extract))
    ).cast("long")
    return matched_pages.groupBy("path", "match").agg(
        F.sort_array(F.collect_list("page_number")).alias("pages"),
        F.concat_ws("", _collect_sorted_pages()["content"]).alias("section_text"),
        spelling_count.alias("spellings"),
    )


def find_run_boundaries(pages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the start (inclusive) and end (exclusive) of each run of consecutive pages in a group.

    Each page emits a start marker at its own number and an end marker at the next. Numbers inside a run get
    both markers and are dropped, so a plain aggregation finds the boundaries without sorting any document.
    """
    markers = pages.selectExpr(
        *group_cols,
        "stack(2, page_number + 0L, true, page_number + 1L, false) AS (edge, opens)",
    )
    return (
        markers.groupBy(*group_cols, "edge")
        .agg((F.min("opens") == F.max("opens")).alias("kept"))
        .filter("kept")
        .drop("kept")
    )


def page_ranges(pages: DataFrame) -> DataFrame:
    """Return maximal ranges of consecutive pages with the same name, numbered per file and name.

    Pages without a name form ranges of their own.
    """
    group_cols = ["path", "firstname", "lastname"]
    boundaries = find_run_boundaries(
        pages.select(*PAGE_KEY, *name_part_columns()), group_cols
    )
    return (
        running_sum(boundaries, group_cols, "edge", F.lit(1), "edge_number")
        .groupBy(
            *group_cols,
            F.ceil(F.col("edge_number") / 2).cast("int").alias("range_number"),
        )
        .agg(
            F.min("edge").cast("int").alias("first_page"),
            (F.max("edge") - 1).cast("int").alias("last_page"),
        )
        .select(
            "path", "first_page", "last_page", "firstname", "lastname", "range_number"
        )
    )


def forward_fill_names(pages: DataFrame) -> DataFrame:
    """Forward-fill ``extract`` within each file, recording the page it came from as ``source_page``."""
    named_page = F.when(
        has_name_part(F.col("extract")), F.struct("page_number", "extract")
    )
    filled = running_max(
        deduplicate_pages(pages), ["path"], "page_number", named_page, "source"
    )
    return filled.withColumns(
        {"extract": F.col("source.extract"), "source_page": F.col("source.page_number")}
    ).drop("source")


def find_primary_characters(pages: DataFrame) -> DataFrame:
    """Return the name that occurs on the most pages of each file, breaking ties by first appearance."""
    name, count = F.col("name"), F.col("count")
    per_name = (
        pages.select(
            *PAGE_KEY,
            F.when(has_name_part(F.col("extract")), F.col("extract")).alias("name"),
        )
        .distinct()
        .groupBy("path", "name")
        .agg(F.count("*").alias("count"), F.min("page_number").alias("first_page"))
    )
    top_name = F.min(
        F.when(name.isNotNull(), F.struct(-count, "first_page", count, name))
    )
    return (
        per_name.groupBy("path")
        .agg(
            top_name.alias("winner"),
            F.sum(count).alias("page_count"),
            F.count(name).alias("name_count"),
        )
        .select(
            "path",
            *name_part_columns("winner.name"),
            F.coalesce("winner.count", F.lit(0)).alias("name_pages"),
            "page_count",
            "name_count",
        )
    )


def index_by_person(matched_pages: DataFrame) -> DataFrame:
    """Summarize each canonical name (``match``): spellings, file and page counts, and the file with most pages."""
    per_file = (
        matched_pages.filter(F.col("match").isNotNull())
        .groupBy("match", "path")
        .agg(
            F.count("*").alias("count"),
            F.collect_set(label(F.col("extract"))).alias("labels"),
        )
    )
    is_first_label = F.col("index") == 0
    return (
        per_file.select(
            "match", "path", "count", F.posexplode("labels").alias("index", "label")
        )
        .groupBy("match")
        .agg(
            F.sort_array(F.collect_set("label")).alias("spellings"),
            F.count_if(is_first_label).alias("file_count"),
            F.sum(F.when(is_first_label, F.col("count"))).alias("page_count"),
            F.min(F.struct(-F.col("count"), "path"))["path"].alias("top_path"),
        )
    )


def _collect_sorted_pages() -> Column:
    return F.sort_array(F.collect_list(F.struct("page_number", "content")))
