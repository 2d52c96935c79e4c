"""Reports for the scanned-page pipeline: rendering, OCR and hosted model inference.

All except ``recognize_page_payloads`` require real backends, configured by the session settings in ``settings``.
"""

from pyspark.sql import DataFrame, SparkSession

from foliomill import settings
from foliomill.backends.endpoints import Endpoint, chat_endpoint
from foliomill.backends.recognizers import TesseractRecognizer, read_text_layer
from foliomill.backends.renderers import JpegRenderer, SinglePageRenderer
from foliomill.functions.names import name_part_columns
from foliomill.operators.accuracy import compute_error_rates
from foliomill.operators.documents import ScanReader, select_pages, split_pages
from foliomill.operators.pages import PAGE_KEY
from foliomill.operators.pictures import encode_pictures, recognize_pictures
from foliomill.operators.reply_log import with_parsed_names
from foliomill.plans.ingest import ingest_documents, store_page_payloads
from foliomill.plans.replies import store_replies
from foliomill.plans.upkeep import upsert_deliveries
from foliomill.queries.inputs import (
    read_pdf_documents,
    new_scratch_table_name,
    without_scheme,
)
from foliomill.sources.datasets import read_dataset, repartition_small_scan


def scanned_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rendering, OCR and extraction on every page, then do the same for new and changed deliveries."""
    reader = _build_scan_reader(spark)
    model = _configured_model(spark)
    table = new_scratch_table_name(spark, "pages")
    ingest_documents(
        without_scheme(read_pdf_documents(spark, data_dir)), table, reader, model
    )
    pages = upsert_deliveries(
        without_scheme(read_dataset(spark, data_dir, "pdf_arrivals")),
        table,
        reader,
        model,
    )
    return pages.select(*PAGE_KEY, "content", *name_part_columns(), "action")


def hosted_model_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured model on each page, then store and parse its replies."""
    texts = read_dataset(spark, data_dir, "page_texts")
    replies = store_replies(
        texts, new_scratch_table_name(spark, "replies"), _configured_model(spark)
    )
    return with_parsed_names(replies).select(
        *PAGE_KEY, "endpoint", "status", "outcome", *name_part_columns()
    )


def render_page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every page as a base64-encoded 300 dpi JPEG image. Requires PyMuPDF."""
    pages = store_page_payloads(
        read_pdf_documents(spark, data_dir),
        new_scratch_table_name(spark, "pictures"),
        JpegRenderer(),
    )
    return encode_pictures(pages)


def ocr_page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on every stored image. Requires Tesseract."""
    recognizer = TesseractRecognizer(settings.OCR_COMMAND.of(spark))
    return recognize_pictures(
        repartition_small_scan(read_dataset(spark, data_dir, "page_images")), recognizer
    )


def recognition_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's OCR error rates by rendering and recognizing its pages that have no embedded scan."""
    return compute_error_rates(
        read_pdf_documents(spark, data_dir), _build_scan_reader(spark)
    )


def recognize_page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run splitting and then recognition, using single-page PDFs and their text layers instead of images and OCR."""
    encoded_pages = encode_pictures(
        select_pages(
            split_pages(read_pdf_documents(spark, data_dir), SinglePageRenderer())
        )
    )
    return recognize_pictures(encoded_pages, read_text_layer).select(
        *PAGE_KEY, "status", "content"
    )


def _build_scan_reader(spark: SparkSession) -> ScanReader:
    return ScanReader(
        JpegRenderer(), TesseractRecognizer(settings.OCR_COMMAND.of(spark))
    )


def _configured_model(spark: SparkSession) -> Endpoint:
    url = settings.MODEL_URL.of(spark)
    if not url:
        raise ValueError(
            f"Set {settings.MODEL_URL.name} to a chat-completions endpoint."
        )
    return chat_endpoint(
        url, settings.MODEL_NAME.of(spark), settings.MODEL_KEY_VARIABLE.of(spark)
    )
