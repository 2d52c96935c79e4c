"""Text recognizers: callables that extract the text from a single page's payload."""

import io
from collections.abc import Callable
from dataclasses import dataclass

from foliomill.backends.pdf_reader import UnreadableFileError, read_pages

Recognizer = Callable[[bytes], str]


class UnrecognizedPageError(Exception):
    """Raised for an invalid payload. Any other exception, such as a missing executable, fails the job."""


def read_text_layer(payload: bytes) -> str:
    """Read the text layer of a ``SinglePageRenderer`` payload. No OCR is run, so scanned images yield no text."""
    try:
        return "\n".join(page.layers().text for page in read_pages(payload))
    except UnreadableFileError as error:
        raise UnrecognizedPageError(error.reason) from error


@dataclass(frozen=True)
class TesseractRecognizer:
    """OCR with default settings and no cleanup. Requires Tesseract, pytesseract and Pillow on the executors."""

    command: str = "tesseract"
    language: str | None = None

    def __call__(self, payload: bytes) -> str:
        import pytesseract
        from PIL import Image

        pytesseract.pytesseract.tesseract_cmd = self.command
        try:
            image = Image.open(io.BytesIO(payload))
            image.load()
        except OSError as error:
            raise UnrecognizedPageError(str(error)) from error
        return pytesseract.image_to_string(image, lang=self.language)
