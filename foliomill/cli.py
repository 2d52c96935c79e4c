"""Command-line interface for the main jobs. See ``python -m foliomill --help``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from foliomill.backends.endpoints import Endpoint, chat_endpoint
from foliomill.backends.pdf_libraries import BUILT_IN_PDF_BACKEND, MuPdfBackend
from foliomill.backends.recognizers import TesseractRecognizer
from foliomill.backends.renderers import JpegRenderer
from foliomill.backends.stand_ins import stand_in
from foliomill.matching.criteria import DEFAULT_THRESHOLD
from foliomill.operators.documents import (
    DEFAULT_DPI,
    PageReader,
    ScanReader,
    TextLayerReader,
)
from foliomill.operators.extraction import with_extract
from foliomill.operators.pictures import encode_pictures, recognize_pictures
from foliomill.plans import ingest, publishing, reconciliation
from foliomill.session import build_session, task_count
from foliomill.settings import FILES_PER_TASK
from foliomill.shipping import ship_package
from foliomill.sources.folders import list_folder
from foliomill.sources.tables import StoredTable, read_table
from foliomill.streaming.ingest import ingest_new_files


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        dict(item.split("=", 1) for item in options.conf)
    )
    ship_package(spark)
    options.job(spark, options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Turn a folder of PDF files into a page table."""
    reader = _build_page_reader(options)
    endpoint = _build_model_endpoint(options)
    if options.checkpoint:
        ingest_new_files(
            spark, options.folder, options.checkpoint, options.table, reader, endpoint
        )
    else:
        ingest.ingest_folder(
            spark, options.folder, options.table, reader, endpoint, options.strict
        )


def _render(spark: SparkSession, options: Namespace) -> None:
    """Store every page of a folder's files as a JPEG picture in base64."""
    files_df = list_folder(spark, options.folder)
    pages_df = ingest.store_page_payloads(
        files_df, f"{options.table}_payloads", JpegRenderer(), options.dpi
    )
    StoredTable(spark, options.table).replace(encode_pictures(pages_df))


def _recognize(spark: SparkSession, options: Namespace) -> None:
    """Store the recognised text of a table of page pictures."""
    images_df = read_table(spark, options.source)
    images_df = images_df.repartition(
        task_count(spark, images_df.count(), FILES_PER_TASK.of(spark))
    )
    StoredTable(spark, options.table).replace(
        recognize_pictures(images_df, TesseractRecognizer(options.tesseract))
    )


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Store a table of page texts with each page's primary character."""
    texts_df = read_table(spark, options.source)
    StoredTable(spark, options.table).replace(
        with_extract(texts_df, _build_model_endpoint(options))
    )


def _sections(spark: SparkSession, options: Namespace) -> None:
    """Store each document's pages per person."""
    sections_df = reconciliation.read_stored_sections(
        spark, options.source, options.pages_per_part
    )
    StoredTable(spark, options.table).replace(sections_df)


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Store a page table with the preferred spelling of each name."""
    StoredTable(spark, options.table).replace(
        reconciliation.reconcile(spark, options.source, options.threshold)
    )


def _write_pdfs(spark: SparkSession, options: Namespace) -> None:
    """Write PDF files from Parquet datasets of draft sheets and font widths."""
    write_fn = (
        publishing.write_flowing_pdfs
        if options.flowing
        else publishing.write_paged_pdfs
    )
    write_fn(
        spark.read.parquet(options.sheets),
        spark.read.parquet(options.font),
        options.folder,
    )


def _build_page_reader(options: Namespace) -> PageReader:
    if options.ocr:
        return ScanReader(
            JpegRenderer(), TesseractRecognizer(options.tesseract), options.dpi
        )
    return TextLayerReader(MuPdfBackend() if options.mupdf else BUILT_IN_PDF_BACKEND)


def _build_model_endpoint(options: Namespace) -> Endpoint:
    if options.stand_in:
        return stand_in()
    return chat_endpoint(
        *options.model, options.key_variable, max_tasks=options.max_model_tasks
    )


def _build_parser() -> ArgumentParser:
    render_parser, ocr_parser, model_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    render_parser.add_argument("--dpi", type=int, default=DEFAULT_DPI)
    ocr_parser.add_argument(
        "--tesseract", default="tesseract", help="the OCR program on the executors"
    )
    model_group = model_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--model", nargs=2, metavar=("URL", "NAME"), help="a chat-completions endpoint"
    )
    model_group.add_argument(
        "--stand-in", action="store_true", help='take the words after "named" instead'
    )
    model_parser.add_argument(
        "--key-variable", help="the executors' environment variable with the access key"
    )
    model_parser.add_argument(
        "--max-model-tasks", type=int, help="how many tasks may call the model at once"
    )

    parser = ArgumentParser(prog="foliomill")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, positionals: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        for positional in positionals.split():
            subparser.add_argument(positional)
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, "folder table", render_parser, ocr_parser, model_parser
    )
    ingest_parser.add_argument(
        "--ocr",
        action="store_true",
        help="render and recognise pages, ignoring text layers",
    )
    ingest_parser.add_argument(
        "--mupdf",
        action="store_true",
        help="read text layers with PyMuPDF, which opens any file",
    )
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--checkpoint", help="append only the files not seen under this checkpoint"
    )
    mode_group.add_argument(
        "--strict", action="store_true", help="fail on an unreadable file"
    )
    add_command("render", _render, "folder table", render_parser)
    add_command("recognize", _recognize, "source table", ocr_parser)
    add_command("extract", _extract, "source table", model_parser)
    add_command("sections", _sections, "source table").add_argument(
        "--pages-per-part", type=int
    )
    add_command("reconcile", _reconcile, "source table").add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD
    )
    add_command("write-pdfs", _write_pdfs, "sheets font folder").add_argument(
        "--flowing", action="store_true"
    )
    return parser
