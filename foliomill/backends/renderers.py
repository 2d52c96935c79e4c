"""Page renderers that convert a PDF file into one payload per page for text recognition."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from foliomill.backends.pdf_libraries import BuiltInPdfBackend, MuPdfBackend
from foliomill.backends.pdf_reader import read_pages
from foliomill.backends.pdf_writer import build_pdf


class RenderedPage(NamedTuple):
    width_px: int | None
    height_px: int | None
    payload: bytes


class Renderer(Protocol):
    """Page renderer interface. Instances are pickled and sent to the executors.

    Both methods raise ``UnreadableFileError`` for an invalid file.
    """

    def cut(self, content: bytes, pages_per_part: int) -> Iterator[bytes]:
        """Validate a file and cheaply split it into consecutive PDFs that can be rendered independently."""

    def render(self, content: bytes, dpi: int) -> Iterator[RenderedPage]:
        """Yield the rendered pages one at a time, in document order."""


class SinglePageRenderer(BuiltInPdfBackend):
    """Pure-Python renderer that emits each page as a single-page PDF instead of rasterizing it."""

    def render(self, content: bytes, dpi: int) -> Iterator[RenderedPage]:
        for page in read_pages(content):
            yield RenderedPage(*page.pixel_size(dpi), build_pdf([page]))


@dataclass(frozen=True)
class JpegRenderer(MuPdfBackend):
    """Rasterizes each page to a JPEG image. Requires PyMuPDF on the executors."""

    quality: int = 75

    def render(self, content: bytes, dpi: int) -> Iterator[RenderedPage]:
        with self.opened(content) as document:
            for page in document:
                pixmap = page.get_pixmap(dpi=dpi)
                jpeg = pixmap.tobytes("jpeg", jpg_quality=self.quality)
                yield RenderedPage(pixmap.width, pixmap.height, jpeg)
