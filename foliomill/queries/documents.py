"""Reports on PDF files, page images and drafts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.backends.renderers import SinglePageRenderer
from foliomill.backends.stand_ins import stand_in
from foliomill.functions.images import to_base64
from foliomill.functions.names import NAME_PARTS, name_part_columns
from foliomill.operators import layout, pictures
from foliomill.operators.documents import (
    extract_embedded_scans,
    select_pages,
    read_text_layers,
)
from foliomill.operators.pages import PAGE_KEY
from foliomill.plans import ingest, publishing, upkeep
from foliomill.plans.end_to_end import Archive, publish_and_reconcile
from foliomill.queries.inputs import (
    read_pdf_documents,
    new_scratch_table_name,
    without_scheme,
)
from foliomill.session import new_folder_path
from foliomill.sources.datasets import read_dataset, repartition_small_scan
from foliomill.sources.folders import Folder


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status and page count, and write invalid files to a quarantine table."""
    validated = ingest.validate_documents(
        read_pdf_documents(spark, data_dir), new_scratch_table_name(spark, "quarantine")
    )
    return validated.select("path", "status", "page_count")


def split_pages_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page of each readable file, with its pixel size at 300 dpi and its base64 payload."""
    table = new_scratch_table_name(spark, "payloads")
    pages = ingest.store_page_payloads(
        read_pdf_documents(spark, data_dir), table, SinglePageRenderer()
    )
    return pages.select(
        *PAGE_KEY,
        "width_px",
        "height_px",
        to_base64(F.col("payload")).alias("page_encoded_img")
    )


def page_text_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every page's text layer, flagging the pages that need OCR."""
    documents = read_dataset(spark, data_dir, "pdf_files").select("path", "content")
    page_texts = ingest.store_page_texts(
        documents, new_scratch_table_name(spark, "texts"), read_text_layers
    )
    return page_texts.select(*PAGE_KEY, "content", "needs_ocr")


def encode_page_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64-encode the embedded JPEG scan of each page that has one."""
    payload = F.col("payload")
    return select_pages(
        extract_embedded_scans(read_pdf_documents(spark, data_dir))
    ).select(
        *PAGE_KEY,
        to_base64(payload).alias("page_encoded_img"),
        F.length(payload).cast("long").alias("byte_count")
    )


def decode_page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's status, byte count, hash and pixel dimensions."""
    decoded = pictures.decode_pictures(
        repartition_small_scan(read_dataset(spark, data_dir, "page_images"))
    )
    return pictures.inspect_jpegs(decoded).drop("payload")


def line_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's laid-out lines with their page and line numbers."""
    sheets, font = _read_drafts_and_font(spark, data_dir)
    return layout.layout_flowing_rows(sheets, layout.load_glyph_widths(font)).filter(
        F.col("line_number").isNotNull()
    )


def pdf_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each draft as a PDF file of continuous text, and read its pages back."""
    output_dir = new_folder_path(spark, "pdfs")
    return publishing.read_manifest_pages(
        publishing.write_flowing_pdfs(
            *_read_drafts_and_font(spark, data_dir), output_dir
        ),
        output_dir,
    )


def pdf_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each draft as a PDF file with a new page per sheet, and read its pages back."""
    output_dir = new_folder_path(spark, "pdfs")
    return publishing.read_manifest_pages(
        publishing.write_paged_pdfs(
            *_read_drafts_and_font(spark, data_dir), output_dir
        ),
        output_dir,
    )


def drafts_to_reconciled_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drafts as PDF files, ingest them, and group their pages by preferred name."""
    archive = Archive(
        Folder(new_folder_path(spark, "pdfs")),
        new_scratch_table_name(spark, "pages"),
        read_text_layers,
        stand_in(),
    )
    grouped = publish_and_reconcile(*_read_drafts_and_font(spark, data_dir), archive)
    return grouped.select(
        "file_name", *name_part_columns("match", "match_"), "pages", "spellings"
    )


def split_pdfs_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one PDF file per document and person, and read their pages back."""
    documents, table = _ingest_sample_documents(spark, data_dir)
    output_dir = new_folder_path(spark, "sections")
    manifest = publishing.write_person_pdfs(documents, table, output_dir)
    pages = manifest.join(
        publishing.read_manifest_pages(manifest, output_dir).hint("merge"),
        ["file_name", "page_number"],
    )
    return pages.selectExpr(
        "path",
        "source_page",
        *NAME_PARTS,
        "page_number",
        "content",
        "file_name AS output_file"
    )


def reingest_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries into the page table and return it."""
    _, table = _ingest_sample_documents(spark, data_dir)
    deliveries = without_scheme(read_dataset(spark, data_dir, "pdf_arrivals"))
    updated = upkeep.upsert_deliveries(deliveries, table, read_text_layers, stand_in())
    return updated.select(*PAGE_KEY, "content", *name_part_columns(), "action")


def _read_drafts_and_font(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "draft_sheets"), read_dataset(
        spark, data_dir, "font_widths"
    )


def _ingest_sample_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    documents = without_scheme(read_pdf_documents(spark, data_dir))
    table = new_scratch_table_name(spark, "pages")
    ingest.ingest_documents(documents, table, read_text_layers, stand_in())
    return documents, table
