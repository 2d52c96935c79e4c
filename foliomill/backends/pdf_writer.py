"""Write a PDF file page by page, keeping only object offsets in memory."""

import io
from collections.abc import Callable, Iterable
from itertools import chain, count
from typing import BinaryIO

from foliomill.backends.pdf_reader import PdfObjectResolver, Page, PdfStream

_CATALOG, _PAGE_TREE = 1, 2


class PdfWriter:
    """Streaming PDF writer. Accepts values in the representation that ``pdf_reader`` returns."""

    def __init__(self, sink: BinaryIO):
        self._sink = sink
        self._numbers = count(_PAGE_TREE + 1)
        self._offsets: dict[int, int] = {}
        self._pages: list[int] = []
        self._source: PdfObjectResolver | None = None
        self._copies: dict[int, int] = {}
        sink.write(b"%PDF-1.4\n")

    def add_object(
        self,
        value,
        object_number: int | None = None,
        renumber: Callable[[int], int] = int,
    ) -> int:
        object_number = object_number or next(self._numbers)
        self._offsets[object_number] = self._sink.tell()
        self._sink.write(
            b"%d 0 obj\n%s\nendobj\n"
            % (object_number, _serialize_value(value, renumber))
        )
        return object_number

    def add_page(self, attributes: dict, renumber: Callable[[int], int] = int) -> None:
        page = {b"/Type": b"/Page", **attributes, b"/Parent": b"%d 0 R" % _PAGE_TREE}
        self._pages.append(self.add_object(page, None, renumber))

    def copy_page(self, page: Page) -> None:
        """Copy a page and the objects it uses from another file, excluding other pages and their images."""
        if page.objects is not self._source:
            self._source, self._copies = page.objects, {}
        pending = []

        def renumber(source_number: int) -> int:
            if source_number not in self._copies:
                self._copies[source_number] = next(self._numbers)
                pending.append(source_number)
            return self._copies[source_number]

        self.add_page(page.pruned(), renumber)
        while pending:
            source_number = pending.pop()
            value = page.objects.find(source_number)
            if (
                isinstance(value, PdfStream)
                and value.header.get(b"/Subtype") == b"/Form"
            ):
                value = PdfStream(page.pruned(value), value.data)
            is_page = isinstance(value, dict) and value.get(b"/Type") in (
                b"/Page",
                b"/Pages",
            )
            self.add_object(
                None if is_page else value, self._copies[source_number], renumber
            )

    def finish(self) -> None:
        page_tree = {
            b"/Type": b"/Pages",
            b"/Kids": self._pages,
            b"/Count": b"%d" % len(self._pages),
        }
        self.add_object(page_tree, _PAGE_TREE)
        self.add_object({b"/Type": b"/Catalog", b"/Pages": _PAGE_TREE}, _CATALOG)
        xref_offset = self._sink.tell()
        xref_size = len(self._offsets) + 1
        entries = b"".join(
            b"%010d 00000 n \n" % self._offsets[object_number]
            for object_number in range(1, xref_size)
        )
        trailer = _serialize_value({b"/Size": b"%d" % xref_size, b"/Root": _CATALOG})
        self._sink.write(b"xref\n0 %d\n0000000000 65535 f \n%s" % (xref_size, entries))
        self._sink.write(
            b"trailer\n%s\nstartxref\n%d\n%%%%EOF\n" % (trailer, xref_offset)
        )


def build_pdf(pages: Iterable[Page]) -> bytes:
    """Build a PDF file containing only the given pages."""
    sink = io.BytesIO()
    writer = PdfWriter(sink)
    for page in pages:
        writer.copy_page(page)
    writer.finish()
    return sink.getvalue()


def _serialize_value(value, renumber: Callable[[int], int] = int) -> bytes:
    """Serialize a value to PDF syntax, using an explicit stack to support any nesting depth."""
    if isinstance(value, PdfStream):
        header = _serialize_value(
            {**value.header, b"/Length": b"%d" % len(value.data)}, renumber
        )
        return b"%s\nstream\n%s\nendstream" % (header, value.data)
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict | list):
            is_list = isinstance(value, list)
            items = value if is_list else chain.from_iterable(value.items())
            reversed_parts = [part for item in items for part in (b" ", item)][:0:-1]
            stack += (
                [b"]", *reversed_parts, b"["]
                if is_list
                else [b">>", *reversed_parts, b"<<"]
            )
        else:
            tokens.append(
                b"%d 0 R" % renumber(value)
                if isinstance(value, int)
                else value or b"null"
            )
    return b"".join(tokens)
