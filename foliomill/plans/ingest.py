"""Batch ingest of PDF files into a page table.

Text extraction and inference are persisted separately, so rerunning one expensive stage does not repeat the
other. For a page table ``T``, the table ``T_text`` holds the result of reading each file, and the view
``T_quarantine`` lists the files that could not be read, with the reason.
"""

from collections.abc import Iterator
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.backends.endpoints import Endpoint
from foliomill.backends.pdf_libraries import BUILT_IN_PDF_BACKEND, PdfBackend
from foliomill.backends.renderers import Renderer
from foliomill.operators import documents as docs
from foliomill.operators.documents import PageReader
from foliomill.operators.extraction import with_extract
from foliomill.operators.inference import repartition_for_inference
from foliomill.operators.pages import PAGE_KEY
from foliomill.session import materialize, task_count
from foliomill.settings import FILES_PER_TASK
from foliomill.sources.folders import Folder, list_folder, resolve_paths
from foliomill.sources.tables import StoredTable, validate_table_name
from foliomill.steps import materialize_step


def text_table_name(table: str) -> str:
    return f"{table}_text"


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def ingest_folder(
    spark: SparkSession,
    folder: Folder | str,
    table: str,
    reader: PageReader,
    model: Endpoint,
    strict: bool = False,
    table_format: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the pages of every file directly inside ``folder``, and return it."""
    return ingest_documents(
        list_folder(spark, folder), table, reader, model, strict, table_format
    )


def ingest_documents(
    documents: DataFrame,
    table: str,
    reader: PageReader,
    model: Endpoint,
    strict: bool = False,
    table_format: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the documents' ``path, page_number, content, extract, extract_status`` and return it.

    With ``strict``, an invalid file fails the job before any table is modified. An unavailable model
    always fails the job before ``table`` is modified.
    """
    spark = documents.sparkSession
    results = docs.fail_on_errors(reader(documents)) if strict else reader(documents)
    stored_results = StoredTable(spark, text_table_name(table), table_format).replace(
        results
    )
    create_quarantine_view(spark, quarantine_table_name(table), text_table_name(table))
    pages = build_page_rows(
        repartition_for_inference(stored_results, stored_results.count(), model), model
    )
    return StoredTable(spark, table, table_format).replace(pages)


def build_page_rows(results: DataFrame, model: Endpoint) -> DataFrame:
    """Build page table rows by running name extraction on the pages in ``results``."""
    return with_extract(docs.select_pages(results).select(*PAGE_KEY, "content"), model)


def store_page_texts(
    documents: DataFrame,
    table: str,
    reader: PageReader,
    min_batches: int = 4,
    files_per_batch: int = 200_000,
) -> DataFrame:
    """Read and append the documents not yet in ``table``, and return all of its pages.

    Results are committed in at least ``min_batches`` equal batches of up to about ``files_per_batch`` files, so an
    interruption loses only one batch. Pending files are identified by path alone, and file contents are never shuffled.
    """
    spark = documents.sparkSession
    target_table = StoredTable(spark, table)
    processed_paths = (
        (target_table.read() if target_table.exists() else documents.limit(0))
        .select("path")
        .distinct()
    )
    for batch in _iter_pending_batches(
        documents, processed_paths, min_batches, files_per_batch
    ):
        # Write each file's pages from a single task so that they are stored atomically.
        target_table.append(reader(batch).repartition("path"))
    if not target_table.exists():
        target_table.replace(reader(documents.limit(0)))
    create_quarantine_view(spark, quarantine_table_name(table), table)
    return docs.select_pages(target_table.read())


def _iter_pending_batches(
    documents: DataFrame,
    processed_paths: DataFrame,
    min_batches: int,
    files_per_batch: int,
) -> Iterator[DataFrame]:
    """Yield batches of the documents that are not in ``processed_paths``.

    If the contents are stored in a table, batches are range-partitioned by source file, so each scans only its
    own data files. A batch's list of paths is small enough to broadcast.
    """
    spark = documents.sparkSession
    has_content = "content" in documents.columns
    with_source_file = documents.withColumn("_place", _source_file_column(documents))
    pending = materialize_step(
        with_source_file.drop("content").join(processed_paths, "path", "left_anti")
    )
    partitioned = pending.rows.repartitionByRange(
        max(min_batches, ceil(pending.count / files_per_batch)), "_place", "path"
    )
    assignments = materialize_step(
        partitioned.withColumn("_wave", F.spark_partition_id())
    ).rows
    batch_stats = (
        assignments.groupBy("_wave")
        .agg(F.count("*"), F.min("_place"), F.max("_place"))
        .collect()
    )
    for batch_id, file_count, min_source_file, max_source_file in sorted(batch_stats):
        batch = assignments.filter(F.col("_wave") == batch_id).drop("_place", "_wave")
        if has_content:
            candidates = with_source_file.filter(
                F.col("_place").between(min_source_file, max_source_file)
            ).drop("_place")
            yield candidates.join(
                F.broadcast(batch.select("path")), "path", "left_semi"
            )
        else:
            yield batch.repartition(
                task_count(spark, file_count, FILES_PER_TASK.of(spark)), "path"
            )


def _source_file_column(df: DataFrame) -> Column:
    """Return each row's source file path, or an empty string if the source is not file-based."""
    try:
        df.select("_metadata.file_path")
    except AnalysisException:
        return F.lit("")
    return F.col("_metadata.file_path")


def store_page_payloads(
    documents: DataFrame, table: str, renderer: Renderer, dpi: int = docs.DEFAULT_DPI
) -> DataFrame:
    """Render every page, overwrite ``table`` with the results, and return its pages."""
    spark = documents.sparkSession
    stored_results = StoredTable(spark, table).replace(
        docs.split_pages(documents, renderer, dpi)
    )
    create_quarantine_view(spark, quarantine_table_name(table), table)
    return docs.select_pages(stored_results)


def split_listed_files(
    paths: DataFrame,
    folder: Folder | str,
    renderer: Renderer,
    dpi: int = docs.DEFAULT_DPI,
) -> DataFrame:
    """Render only the files listed in the ``path`` column, returning a row per page or one with an error ``status``."""
    results = docs.split_pages(resolve_paths(paths, folder), renderer, dpi)
    return results.filter(
        F.col("page_number").isNotNull() | (F.col("status") != docs.OK)
    )


def validate_documents(
    documents: DataFrame,
    quarantine_table: str,
    strict: bool = False,
    pdf: PdfBackend = BUILT_IN_PDF_BACKEND,
) -> DataFrame:
    """Return each file's ``status`` and ``page_count``, and overwrite ``quarantine_table`` with the invalid files.

    With ``strict``, an invalid file fails the job instead.
    """
    results = docs.validate(documents, pdf)
    results = materialize(docs.fail_on_errors(results) if strict else results)
    StoredTable(documents.sparkSession, quarantine_table).replace(
        docs.select_errors(results).hint("rebalance")
    )
    return results


def create_quarantine_view(spark: SparkSession, view: str, *result_tables: str) -> None:
    """Expose the error rows of ``result_tables`` as a view, so it always stays in sync with them."""
    query_template = (
        f"SELECT path, status, reason FROM {{}} WHERE status != '{docs.OK}'"
    )
    errors_query = " UNION ALL ".join(
        query_template.format(validate_table_name(table)) for table in result_tables
    )
    spark.sql(f"CREATE OR REPLACE VIEW {validate_table_name(view)} AS {errors_query}")
