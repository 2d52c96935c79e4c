"""PDF backends for validating, reading, splitting and merging files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, Protocol

from foliomill.backends.pdf_reader import (
    PageLayers,
    UnreadableFileError,
    validate_pdf_markers,
    read_pages,
)
from foliomill.backends.pdf_writer import PdfWriter, build_pdf


class PdfBackend(Protocol):
    """PDF library interface. Instances are pickled and sent to the executors.

    Every method raises ``UnreadableFileError`` for an invalid file.
    """

    def page_count(self, content: bytes) -> int:
        """Validate a file and return its page count."""

    def layers(self, content: bytes) -> Iterable[PageLayers]:
        """Return each page's text layer and scanned image, in document order."""

    def cut(self, content: bytes, pages_per_part: int) -> Iterator[bytes]:
        """Validate a file and split it into consecutive PDFs, each containing only its own pages."""

    def bind(self, parts: Iterable[bytes], sink: BinaryIO) -> None:
        """Merge several PDF files into one and write it to ``sink``."""


class BuiltInPdfBackend:
    """Pure-Python backend. Only supports files with a single plain xref table."""

    def page_count(self, content: bytes) -> int:
        return len(read_pages(content))

    def layers(self, content: bytes) -> Iterable[PageLayers]:
        return (page.layers() for page in read_pages(content))

    def cut(self, content: bytes, pages_per_part: int) -> Iterator[bytes]:
        pages = read_pages(content)
        for start in range(0, len(pages), pages_per_part):
            yield (
                content
                if len(pages) <= pages_per_part
                else build_pdf(pages[start : start + pages_per_part])
            )

    def bind(self, parts: Iterable[bytes], sink: BinaryIO) -> None:
        writer = PdfWriter(sink)
        for part in parts:
            for page in read_pages(part):
                writer.copy_page(page)
        writer.finish()


class MuPdfBackend:
    """Backend that supports any PDF file. Requires PyMuPDF on the executors."""

    def page_count(self, content: bytes) -> int:
        with self.opened(content) as document:
            return document.page_count

    def layers(self, content: bytes) -> Iterable[PageLayers]:
        page_layers = []
        with self.opened(content) as document:
            for page in document:
                images = page.get_image_info(xrefs=True)
                scans = [
                    document.xref_stream_raw(image["xref"])
                    for image in images
                    if image["xref"]
                ]
                page_layers.append(
                    PageLayers(
                        page.get_text(), scans[-1] if scans else None, bool(images)
                    )
                )
        return page_layers

    def cut(self, content: bytes, pages_per_part: int) -> Iterator[bytes]:
        import fitz

        with self.opened(content) as document:
            if 0 < document.page_count <= pages_per_part:
                yield content
                return
            for start in range(0, document.page_count, pages_per_part):
                with fitz.open() as part:
                    last_page = min(start + pages_per_part, document.page_count) - 1
                    part.insert_pdf(document, from_page=start, to_page=last_page)
                    # Cleaning removes shared resources that these pages do not use.
                    yield part.tobytes(garbage=3, clean=True)

    def bind(self, parts: Iterable[bytes], sink: BinaryIO) -> None:
        import fitz

        with fitz.open() as merged:
            for part in parts:
                with self.opened(part) as document:
                    merged.insert_pdf(document)
            sink.write(merged.tobytes(garbage=3, clean=True))

    @staticmethod
    @contextmanager
    def opened(content: bytes) -> Iterator:
        import fitz

        validate_pdf_markers(content)
        try:
            with fitz.open(stream=content, filetype="pdf") as document:
                if document.needs_pass:
                    raise UnreadableFileError("encrypted", "the file needs a password")
                yield document
        except (RuntimeError, ValueError) as error:
            raise UnreadableFileError("damaged", str(error)) from error


BUILT_IN_PDF_BACKEND = BuiltInPdfBackend()
