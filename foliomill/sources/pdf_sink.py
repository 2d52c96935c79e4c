"""Write PDF files from executors, one per ``file_name``.

Spark prepares and sorts the pages in parallel; the task that writes a file only streams them out.
Each file is written atomically, so a retried task or a rerun simply overwrites it.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.backends.pdf_libraries import BUILT_IN_PDF_BACKEND, PdfBackend
from foliomill.backends.pdf_reader import PdfStream
from foliomill.backends.pdf_writer import PdfWriter
from foliomill.session import materialize
from foliomill.sources.files import create_folder, open_atomic_write
from foliomill.sources.folders import Folder

# Page geometry in points: A4 page size, origin of the first row, and a 10 mm row height.
_A4_MEDIA_BOX = [b"0", b"0", b"595.28", b"841.89"]
_LEFT = 31.19
_FIRST_BASELINE = 795.77
_ROW_HEIGHT = 720 / 25.4
_FONT_SIZE = 12
_FONT = {
    b"/Type": b"/Font",
    b"/Subtype": b"/Type1",
    b"/BaseFont": b"/Helvetica",
    b"/Encoding": b"/WinAnsiEncoding",
}

_MANIFEST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "source_page": pa.int32(), "page_number": pa.int32()}
)
_ROWS_PER_BATCH = 10_000


def write_text_pdfs(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write laid-out ``file_name, page_number, line_number, row_text`` rows as PDFs and return the manifest."""
    baseline = _FIRST_BASELINE - _ROW_HEIGHT * (F.col("line_number") - 1)
    escaped_text = F.regexp_replace("row_text", r"[\\()]", r"\\$0")
    text_object = F.format_string(
        f"BT /F1 {_FONT_SIZE} Tf {_LEFT} %.2f Td (%s) Tj ET", baseline, escaped_text
    )
    line_struct = F.when(
        F.col("row_text") != "", F.struct("line_number", text_object.alias("show"))
    )
    content_stream = F.concat_ws(
        "\n", F.sort_array(F.collect_list(line_struct))["show"]
    )
    lines_by_page = _repartition_by_file(lines_df).groupBy("file_name", "page_number")
    return _write_pdfs(
        lines_by_page.agg(F.encode(content_stream, "ISO-8859-1").alias("payload")),
        folder,
        _write_content_streams,
    )


def write_page_pdfs(
    pages: DataFrame, folder: str, pdf: PdfBackend = BUILT_IN_PDF_BACKEND
) -> DataFrame:
    """Merge the single-page PDFs in ``file_name, page_number, payload`` rows by file and return the manifest."""
    return _write_pdfs(
        _repartition_by_file(pages.select("file_name", "page_number", "payload")),
        folder,
        pdf.bind,
    )


def _write_content_streams(drawings: Iterable[bytes], sink: BinaryIO) -> None:
    writer = PdfWriter(sink)
    resources = writer.add_object({b"/Font": {b"/F1": writer.add_object(_FONT)}})
    for content_stream in drawings:
        contents = writer.add_object(
            PdfStream({b"/Filter": b"/FlateDecode"}, zlib.compress(content_stream))
        )
        writer.add_page(
            {
                b"/MediaBox": _A4_MEDIA_BOX,
                b"/Resources": resources,
                b"/Contents": contents,
            }
        )
    writer.finish()


def _repartition_by_file(df: DataFrame) -> DataFrame:
    """Repartition by file. The explicit count stops AQE from coalescing small partitions that hold many files."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_name"
    )


def _write_pdfs(
    pages: DataFrame,
    folder: str,
    write_pdf: Callable[[Iterable[bytes], BinaryIO], None],
) -> DataFrame:
    """Write the PDFs eagerly and return a manifest mapping ``source_page`` to ``page_number`` for each file."""
    folder = Folder.of(pages.sparkSession, folder).location

    def iter_payloads(
        file_pages: Iterable[dict], source_pages: list[int]
    ) -> Iterator[bytes]:
        for page in file_pages:
            source_pages.append(page["page_number"])
            yield page["payload"]

    def write_files(rows: Iterator[dict]) -> Iterator[dict]:
        for file_name, file_pages in groupby(rows, itemgetter("file_name")):
            source_pages = []
            with open_atomic_write(folder, file_name) as sink:
                write_pdf(iter_payloads(file_pages, source_pages), sink)
            for page_number, source_page in enumerate(source_pages, 1):
                yield {
                    "file_name": file_name,
                    "source_page": source_page,
                    "page_number": page_number,
                }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest = write_files(row for batch in batches for row in batch.to_pylist())
        while entries := list(islice(manifest, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)

    create_folder(folder)
    sorted_df = pages.sortWithinPartitions("file_name", "page_number")
    return materialize(
        sorted_df.mapInArrow(
            write_partition, "file_name string, source_page int, page_number int"
        )
    )
