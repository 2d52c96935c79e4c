"""Jobs that write PDF files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.backends.pdf_libraries import BUILT_IN_PDF_BACKEND, PdfBackend
from foliomill.functions.names import name_part_columns
from foliomill.functions.paths import path_basename
from foliomill.operators.documents import (
    TextLayerReader,
    fail_on_errors,
    page_notes,
    select_pages,
    extract_single_page_pdfs,
)
from foliomill.operators.joins import checkpoint_and_measure
from foliomill.operators.layout import (
    layout_flowing_rows,
    load_glyph_widths,
    layout_paged_rows,
)
from foliomill.operators.pages import PAGE_KEY
from foliomill.operators.running import running_sum
from foliomill.session import materialize, task_count
from foliomill.settings import FILES_PER_TASK
from foliomill.sources.folders import Folder, repartition_file_list
from foliomill.sources.pdf_sink import write_page_pdfs, write_text_pdfs
from foliomill.sources.tables import read_table

_MAX_READABLE_NAME_CHARS = 120


def write_flowing_pdfs(sheets: DataFrame, font: DataFrame, folder: str) -> DataFrame:
    """Write each draft as continuous text, and return the manifest of written pages."""
    return write_text_pdfs(layout_flowing_rows(sheets, load_glyph_widths(font)), folder)


def write_paged_pdfs(sheets: DataFrame, font: DataFrame, folder: str) -> DataFrame:
    """Write each draft with every sheet on a new page, and return the manifest of written pages."""
    return write_text_pdfs(layout_paged_rows(sheets, load_glyph_widths(font)), folder)


def write_person_pdfs(
    documents: DataFrame,
    table: str,
    folder: str,
    pdf: PdfBackend = BUILT_IN_PDF_BACKEND,
) -> DataFrame:
    """Write one PDF per document and name in the page ``table``, copying the matching pages unchanged.

    Returns the extracted name, output ``file_name`` and new ``page_number`` for each ``path`` and ``source_page``.
    """
    pages = read_table(documents.sparkSession, table)
    assignments = pages.select(*PAGE_KEY, *name_part_columns()).withColumn(
        "file_name", _section_file_name()
    )
    payloads = select_pages(extract_single_page_pdfs(documents, pdf))
    manifest = write_page_pdfs(
        payloads.join(assignments.hint("merge"), PAGE_KEY), folder, pdf
    )
    return assignments.withColumnRenamed("page_number", "source_page").join(
        manifest, ["file_name", "source_page"]
    )


def write_dossiers(
    documents: DataFrame,
    table: str,
    folder: str,
    pdf: PdfBackend = BUILT_IN_PDF_BACKEND,
    pages_per_volume: int = 500,
) -> DataFrame:
    """Write a dossier per ``person_id`` in the page ``table``, with pages from all documents in path and page order.

    Dossiers are split into volumes to handle skew: a person on a third of all pages is written by many tasks.
    Returns the ``person_id``, ``dossier_page``, output ``file_name`` and ``page_number`` for each linked ``path`` and
    ``source_page``. A rerun overwrites the volumes; obsolete ones are omitted from the result but not deleted.
    """
    spark = documents.sparkSession
    sort_cols = ["person_id", *PAGE_KEY]
    linked_pages = (
        read_table(spark, table)
        .select(*sort_cols)
        .filter("person_id IS NOT NULL")
        .distinct()
    )
    sorted_pages = linked_pages.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_pages = materialize(
        sorted_pages.withColumn("place", F.monotonically_increasing_id())
    )
    volume_expr = f"(dossier_page - 1) DIV {pages_per_volume} + 1"
    assignments = checkpoint_and_measure(
        running_sum(
            sorted_pages, ["person_id"], "place", F.lit(1), "dossier_page"
        ).selectExpr(
            "path",
            "page_number AS source_page",
            "person_id",
            "dossier_page",
            f"format_string('person-%d-%04d.pdf', person_id, {volume_expr}) AS file_name",
            f"int((dossier_page - 1) % {pages_per_volume} + 1) AS page_number",
        ),
        F.approx_count_distinct("path").alias("files"),
    )
    # Join destinations to each file before splitting it, so page payloads are shuffled only once, by volume.
    num_partitions = task_count(
        spark, assignments.summary["files"], FILES_PER_TASK.of(spark)
    )
    destinations = assignments.rows.select(
        "path", "source_page", "file_name", "page_number"
    )
    destinations_by_file = page_notes(
        destinations.repartition(num_partitions, "path"), "path", "source_page"
    )
    source_files = destinations_by_file.join(
        documents.repartition(num_partitions, "path").hint("merge"), "path", "left"
    )
    output_pages = select_pages(extract_single_page_pdfs(source_files, pdf)).select(
        "path", "note.*", "payload"
    )
    unreadable_page_error = F.raise_error(
        F.format_string("Page %d of %s can no longer be read.", "source_page", "path")
    )
    write_page_pdfs(
        output_pages.withColumn(
            "payload", F.coalesce("payload", unreadable_page_error)
        ),
        folder,
        pdf,
    )
    return assignments.rows


def read_manifest_pages(
    manifest: DataFrame,
    folder: str,
    pdf: PdfBackend = BUILT_IN_PDF_BACKEND,
    keep_rows: bool = False,
) -> DataFrame:
    """Read back a manifest's files, returning ``file_name``, ``page_number`` and the text layer as ``content``.

    With ``keep_rows``, return the manifest rows with ``content`` added, without shuffling any text.
    """
    if keep_rows:
        files = page_notes(manifest, "file_name", "page_number")
        page_selector = "note.*"
    else:
        files = manifest.filter(F.col("page_number") == 1).select("file_name")
        page_selector = "page_number"
    partitioned_files = repartition_file_list(files)
    location = Folder.of(manifest.sparkSession, folder).location_of(F.col("file_name"))
    results = TextLayerReader(pdf)(
        partitioned_files.withColumns({"path": location, "location": location})
    )
    return select_pages(fail_on_errors(results)).select(
        "file_name", page_selector, "content"
    )


def _section_file_name() -> Column:
    """Build a readable, filesystem-safe file name, with a hash suffix to avoid collisions between sections."""
    readable_name = F.concat_ws(
        "-", path_basename(F.col("path")), "firstname", "lastname"
    )
    sanitized_name = F.left(
        F.regexp_replace(readable_name, "[^A-Za-z0-9]+", "-"),
        F.lit(_MAX_READABLE_NAME_CHARS),
    )
    return F.format_string(
        "%s-%s.pdf",
        sanitized_name,
        F.md5(F.to_json(F.struct("path", "firstname", "lastname"))),
    )
