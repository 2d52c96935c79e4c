"""End-to-end pipelines that run several stages with a shared configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.backends.endpoints import Endpoint
from foliomill.backends.pdf_libraries import BUILT_IN_PDF_BACKEND, PdfBackend
from foliomill.functions.paths import path_basename
from foliomill.matching.criteria import DEFAULT_THRESHOLD
from foliomill.operators.documents import PageReader
from foliomill.plans.accounting import build_file_status_report
from foliomill.plans.ingest import ingest_folder
from foliomill.plans.publishing import (
    read_manifest_pages,
    write_dossiers,
    write_paged_pdfs,
)
from foliomill.plans.reconciliation import (
    link_people,
    build_reconciled_sections,
    read_stored_sections,
)
from foliomill.sources.folders import Folder, list_folder
from foliomill.sources.tables import read_table
from foliomill.streaming.ingest import ingest_new_files


@dataclass(frozen=True)
class Archive:
    """Configuration for ingesting a folder of PDF files into page tables.

    Each batch ingest overwrites ``table``. Incremental ingest appends to ``stream_table`` using ``checkpoint``.
    ``reader`` validates the files and extracts their text, and ``pdf`` copies their pages into new files.
    """

    folder: Folder
    table: str
    reader: PageReader
    model: Endpoint
    threshold: float = DEFAULT_THRESHOLD
    stream_table: str | None = None
    checkpoint: str | None = None
    pdf: PdfBackend = BUILT_IN_PDF_BACKEND

    def ingest(self, spark: SparkSession) -> DataFrame:
        return ingest_folder(spark, self.folder, self.table, self.reader, self.model)

    def ingest_new_files(self, spark: SparkSession) -> DataFrame:
        if not (self.stream_table and self.checkpoint):
            raise ValueError(
                "Incremental ingest needs a stream table and a checkpoint."
            )
        return ingest_new_files(
            spark,
            self.folder,
            self.checkpoint,
            self.stream_table,
            self.reader,
            self.model,
        )


def ingest_and_group(spark: SparkSession, archive: Archive) -> DataFrame:
    """Ingest the folder, then group the resulting table by document and extracted name."""
    archive.ingest(spark)
    return read_stored_sections(spark, archive.table)


def ingest_and_report_status(spark: SparkSession, archive: Archive) -> DataFrame:
    """Run incremental and batch ingest, then report each file's status in both page tables."""
    archive.ingest_new_files(spark)
    archive.ingest(spark)
    return build_file_status_report(
        spark, archive.table, archive.stream_table, archive.folder.scheme
    )


def compile_dossiers(
    archive: Archive, registry: DataFrame, output_folder: str
) -> DataFrame:
    """Ingest the archive, link its pages to ``registry`` in ``<table>_linked``, and write a dossier per person.

    Returns every page's ``path, source_page, person_id, dossier_page, content, file_name``, with the content
    read back from ``output_folder``. For unlinked pages, all but the first two columns are null.
    """
    spark = registry.sparkSession
    linked_table = f"{archive.table}_linked"
    link_people(archive.ingest(spark), registry, linked_table, archive.threshold)
    manifest = write_dossiers(
        list_folder(spark, archive.folder), linked_table, output_folder, archive.pdf
    )
    dossier_pages = read_manifest_pages(
        manifest, output_folder, archive.pdf, keep_rows=True
    )
    unlinked_pages = (
        read_table(spark, linked_table)
        .filter("person_id IS NULL")
        .selectExpr("path", "page_number AS source_page")
    )
    return dossier_pages.unionByName(unlinked_pages, allowMissingColumns=True).select(
        *unlinked_pages.columns, "person_id", "dossier_page", "content", "file_name"
    )


def publish_and_reconcile(
    sheets: DataFrame, font: DataFrame, archive: Archive
) -> DataFrame:
    """Write drafts to the archive folder, ingest it, and group pages by ``file_name`` and canonical name."""
    spark = sheets.sparkSession
    write_paged_pdfs(sheets, font, archive.folder.location)
    archive.ingest(spark)
    sections = build_reconciled_sections(spark, archive.table, archive.threshold)
    return sections.withColumn("file_name", path_basename(F.col("path")))
