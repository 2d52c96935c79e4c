"""Read PDF files into page-level rows.

The input, "documents", has one row per file, with either its bytes in ``content`` or a ``location`` for
the task to open; other columns are passed through. The output, "outcomes", covers every input file with
either one row per page or a single row without ``page_number``. ``status`` is ``ok`` or an error code,
``reason`` describes the error, and ``sha256`` identifies the file version.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.backends.pdf_libraries import BUILT_IN_PDF_BACKEND, PdfBackend
from foliomill.backends.pdf_reader import UnreadableFileError
from foliomill.backends.recognizers import Recognizer, UnrecognizedPageError
from foliomill.backends.renderers import RenderedPage, Renderer
from foliomill.operators.flat_map import flat_map
from foliomill.session import task_count
from foliomill.settings import FILES_PER_TASK
from foliomill.sources.files import read_file

OK = "ok"
# The resolution at which pages are rendered for OCR.
DEFAULT_DPI = 300
# The number of consecutive pages of a file that a task renders as one chunk.
PAGES_PER_PART = 32

# Transforms documents into outcomes with ``page_number``, ``content`` and ``needs_ocr``.
PageReader = Callable[[DataFrame], DataFrame]

_TEXT_COLUMNS = "content string, needs_ocr boolean"
_PAYLOAD_COLUMNS = "page_number int, payload binary"


def validate(
    documents: DataFrame, backend: PdfBackend = BUILT_IN_PDF_BACKEND
) -> DataFrame:
    """Return one outcome per file, with ``page_count`` set for readable files."""
    return _read_outcomes(
        documents,
        lambda content: [{"page_count": backend.page_count(content)}],
        "page_count int",
    )


@dataclass(frozen=True)
class TextLayerReader:
    """A ``PageReader`` that extracts each page's text layer without a shuffle.

    ``needs_ocr`` flags pages that contain an image, or text that the ``pdf`` backend cannot extract.
    """

    pdf: PdfBackend = BUILT_IN_PDF_BACKEND

    def __call__(self, documents: DataFrame) -> DataFrame:
        def extract_text(content: bytes) -> Iterator[dict]:
            for page_number, layers in enumerate(self.pdf.layers(content), 1):
                yield {
                    "page_number": page_number,
                    "content": layers.text,
                    "needs_ocr": layers.needs_ocr,
                }

        return _read_outcomes(
            documents, extract_text, f"page_number int, {_TEXT_COLUMNS}"
        )


read_text_layers = TextLayerReader()


def extract_embedded_scans(
    documents: DataFrame, backend: PdfBackend = BUILT_IN_PDF_BACKEND
) -> DataFrame:
    """Return outcomes for pages that contain an image, with the raw image bytes as ``payload``."""

    def extract_scans(content: bytes) -> Iterator[dict]:
        for page_number, layers in enumerate(backend.layers(content), 1):
            if layers.scan is not None:
                yield {"page_number": page_number, "payload": layers.scan}

    return _read_outcomes(documents, extract_scans, _PAYLOAD_COLUMNS)


def extract_single_page_pdfs(
    documents: DataFrame, backend: PdfBackend = BUILT_IN_PDF_BACKEND
) -> DataFrame:
    """Return outcomes with each page as a single-page PDF in ``payload``, without a shuffle."""

    def extract_pages(content: bytes) -> Iterator[dict]:
        return (
            {"page_number": number, "payload": page}
            for number, page in enumerate(backend.cut(content, 1), 1)
        )

    return _read_outcomes(documents, extract_pages, _PAYLOAD_COLUMNS)


def page_notes(df: DataFrame, file_col: str, page_col: str) -> DataFrame:
    """Group page-level rows by ``file_col``, collecting their other columns into a ``page_notes`` array.

    Given documents with that column, ``extract_single_page_pdfs`` and ``TextLayerReader`` emit a page once per
    matching row, with the row attached as ``note``; an unavailable page gets the status ``missing``. Unlike
    joining the rows to the outcomes, this does not shuffle page content.
    """
    # Page numbers start at 1, so a null page number maps to 0 and is reported as missing.
    entry = F.struct(
        F.coalesce(page_col, F.lit(0)).alias("page_number"),
        F.struct(*df.drop(file_col).columns).alias("note"),
    )
    return df.groupBy(file_col).agg(F.collect_list(entry).alias("page_notes"))


def split_pages(
    documents: DataFrame,
    renderer: Renderer,
    dpi: int = DEFAULT_DPI,
    num_partitions: int | None = None,
) -> DataFrame:
    """Render each page and return outcomes with its ``width_px``, ``height_px`` and ``payload``."""
    page_ddl = "width_px int, height_px int, payload binary"
    return _render_pages(
        documents, renderer, dpi, num_partitions, RenderedPage._asdict, page_ddl
    )


@dataclass(frozen=True)
class ScanReader:
    """A ``PageReader`` that renders every page and runs OCR on it.

    Both steps run in the same task, so images are never shuffled or stored. A page that cannot be
    recognised keeps its row, with null content and the status ``unrecognized``.
    """

    renderer: Renderer
    recognizer: Recognizer
    dpi: int = DEFAULT_DPI
    tasks: int | None = None

    def __call__(self, documents: DataFrame) -> DataFrame:
        def run_ocr(page: RenderedPage) -> dict:
            outcome = recognize_page(self.recognizer, page.payload)
            return {**outcome, "needs_ocr": outcome["status"] != OK}

        return _render_pages(
            documents, self.renderer, self.dpi, self.tasks, run_ocr, _TEXT_COLUMNS
        )


def recognize_page(recognizer: Recognizer, payload: bytes) -> dict:
    """Run OCR on one page and return its ``status`` with either ``content`` or a failure ``reason``."""
    try:
        return {"status": OK, "content": recognizer(payload)}
    except UnrecognizedPageError as error:
        return {"status": "unrecognized", "reason": str(error)}


def select_pages(outcomes: DataFrame) -> DataFrame:
    """Return the page-level rows without the ``status``, ``reason`` and ``sha256`` columns."""
    return outcomes.filter(F.col("page_number").isNotNull()).drop(
        "status", "reason", "sha256"
    )


def select_errors(outcomes: DataFrame) -> DataFrame:
    """Return the ``path``, ``status`` and ``reason`` of each failed outcome."""
    return outcomes.filter(F.col("status") != OK).select("path", "status", "reason")


def fail_on_errors(outcomes: DataFrame) -> DataFrame:
    """Add an assertion that fails the job on the first outcome whose status is not ``ok``."""
    message = F.format_string("Cannot read %s: %s", "path", "reason")
    return outcomes.filter(F.assert_true(F.col("status") == OK, message).isNull())


def _read_outcomes(
    documents: DataFrame, read_fn: Callable[[bytes], Iterable[dict]], result_ddl: str
) -> DataFrame:
    source_col = "content" if "content" in documents.columns else "location"

    def read_document(value: bytes | str | None) -> Iterator[dict]:
        content = read_file(value) if isinstance(value, str) else value
        if content is None:
            yield {"status": "missing", "reason": "there is no such file"}
            return
        digest = hashlib.sha256(content).hexdigest()
        for row in _read_with_status(read_fn, content):
            yield {"sha256": digest, **row}

    output_ddl = f"sha256 string, status string, reason string, {result_ddl}"
    if "page_notes" not in documents.columns:
        return flat_map(documents, [source_col], read_document, output_ddl)
    note_field = documents.schema["page_notes"].dataType.elementType["note"]
    output_ddl += f", note {note_field.dataType.simpleString()}"
    return flat_map(
        documents,
        [source_col, "page_notes"],
        lambda value, notes: _attach_page_notes(read_document(value), notes),
        output_ddl,
    )


def _attach_page_notes(outcomes: Iterable[dict], entries: list[dict]) -> Iterator[dict]:
    """Join one file's pages to their notes by page number. File-level outcomes pass through unchanged."""
    entries_by_page = defaultdict(list)
    for entry in entries:
        entries_by_page[entry["page_number"]].append(entry)
    for outcome in outcomes:
        if "page_number" in outcome:
            yield from (
                {**outcome, **entry}
                for entry in entries_by_page.pop(outcome["page_number"], ())
            )
        else:
            yield outcome
    for unmatched in entries_by_page.values():
        yield from (
            {"status": "missing", "reason": "there is no such page", **entry}
            for entry in unmatched
        )


def _read_with_status(
    read_fn: Callable[[bytes], Iterable[dict]], content: bytes
) -> Iterator[dict]:
    """Add a status to each row from ``read_fn``, always yielding at least one row."""
    try:
        rows = iter(read_fn(content))
        yield {"status": OK, **next(rows, {})}
        yield from ({"status": OK, **row} for row in rows)
    except UnreadableFileError as error:
        yield {"status": error.status, "reason": error.reason}


def _render_pages(
    documents: DataFrame,
    renderer: Renderer,
    dpi: int,
    num_partitions: int | None,
    page_to_row: Callable[[RenderedPage], dict],
    page_ddl: str,
) -> DataFrame:
    """Split files into chunks of pages and repartition them, so that a long file is rendered on many cores."""

    def split_into_chunks(content: bytes) -> Iterator[dict]:
        for index, chunk in enumerate(renderer.cut(content, PAGES_PER_PART)):
            yield {"first_page": 1 + index * PAGES_PER_PART, "part": chunk}

    def process_chunk(
        status: str, reason: str | None, first_page: int | None, chunk: bytes | None
    ) -> Iterable[dict]:
        def render(content: bytes) -> Iterator[dict]:
            for page_number, page in enumerate(
                renderer.render(content, dpi), first_page
            ):
                yield {"page_number": page_number, **page_to_row(page)}

        return (
            [{"status": status, "reason": reason}]
            if chunk is None
            else _read_with_status(render, chunk)
        )

    if not num_partitions:
        # A streaming source already limits the number of files per micro-batch.
        spark = documents.sparkSession
        file_count = 0 if documents.isStreaming else documents.count()
        num_partitions = task_count(spark, file_count, FILES_PER_TASK.of(spark))
    chunks_df = _read_outcomes(
        documents, split_into_chunks, "first_page int, part binary"
    ).repartition(num_partitions, "path", "first_page")
    output_ddl = f"status string, reason string, page_number int, {page_ddl}"
    return flat_map(
        chunks_df, ["status", "reason", "first_page", "part"], process_chunk, output_ddl
    )
