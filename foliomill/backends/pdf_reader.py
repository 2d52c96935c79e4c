"""Minimal pure-Python PDF parser for extracting pages, text layers and scanned images.

Supports files with a plain xref table and uncompressed or Flate content streams. Parsed values mirror the PDF
syntax: a dict, a list, a ``PdfStream``, an ``int`` for an indirect reference, or raw bytes for anything else.
"""

import re
import zlib
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from math import ceil
from typing import NamedTuple

_TOKEN = re.compile(
    rb"(?:\s|%[^\r\n]*)*+(?:(\d+)\s+\d+\s+R\b|(<<|>>|[\[\](]|<[^>]*>|/?[^\s()<>\[\]/%]+))"
)
_OBJECT = re.compile(rb"\s*(\d+)\s+\d+\s+obj")
_STREAM_START = re.compile(rb"\s*stream\r?\n")
_STREAM_END = re.compile(rb"\s*endstream")
_XREF_LINE = re.compile(rb"(\d+) +(\d+)(?: +([nf]))?")
_PAREN_OR_ESCAPE = re.compile(rb"\\.|[()]", re.DOTALL)
_CONTENT_TOKEN = re.compile(
    rb"\((?:(?P<plain>[^()\\]*)\)\s*Tj\b)?|%[^\r\n]*|(?P<drawn>/[^\s()<>\[\]/%]+)\s+Do\b"
    rb"|(?P<unread>[\]>]\s*(?:T[Jj]\b|['\"])|BI\s*/)"
)
_SHOW_TEXT_OPERATOR = re.compile(rb"\s*(?:(Tj)\b|['\"])")
_NUMBER = re.compile(rb"[+-]?(\d+\.?\d*|\.\d+)")
_ESCAPE = re.compile(r"\\([0-7]{1,3})|\\(\r\n|.)", re.DOTALL)

# Backslash escapes in literal strings; an escaped line break is a line continuation.
_ESCAPES = {
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "b": "\b",
    "f": "\f",
    "\n": "",
    "\r": "",
    "\r\n": "",
}
_INHERITED_PAGE_KEYS = (b"/Resources", b"/MediaBox", b"/CropBox", b"/Rotate")
_LETTER_MEDIA_BOX = [b"0", b"0", b"612", b"792"]
_POINTS_PER_INCH = 72
_PARSE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
    ArithmeticError,
    zlib.error,
)


class UnreadableFileError(Exception):
    """Raised when a file cannot be split into pages. ``status`` is a short error code."""

    def __init__(self, status: str, reason: str):
        super().__init__(status, reason)
        self.status, self.reason = status, reason


class PdfStream(NamedTuple):
    header: dict
    data: bytes


class PageLayers(NamedTuple):
    """A page's text layer and scanned image. ``needs_ocr`` flags visible content missing from the extracted text."""

    text: str
    scan: bytes | None
    needs_ocr: bool


def validate_pdf_markers(content: bytes) -> None:
    """Raise ``UnreadableFileError`` if the content is empty or lacks the PDF header or EOF marker."""
    if not content:
        raise UnreadableFileError("empty", "the file has no bytes")
    if not content.startswith(b"%PDF-"):
        raise UnreadableFileError("not_pdf", "the file does not start with %PDF-")
    if not content.rstrip(b" \t\r\n\f").endswith(b"%%EOF"):
        raise UnreadableFileError("truncated", "the file does not end with %%EOF")


def read_pages(content: bytes) -> list["Page"]:
    """Validate and return all pages in document order, or raise ``UnreadableFileError``."""
    validate_pdf_markers(content)
    try:
        resolver = PdfObjectResolver(content)
        if b"/Encrypt" in resolver.trailer:
            raise UnreadableFileError("encrypted", "the trailer has an /Encrypt entry")
        return [Page(resolver, attributes) for attributes in _leaves(resolver)]
    except _PARSE_ERRORS as error:
        raise UnreadableFileError("damaged", str(error)) from error


class PdfObjectResolver:
    """Looks up objects through the xref table, so that page text is never mistaken for PDF syntax."""

    def __init__(self, content: bytes):
        self._content = content
        self._offsets: dict[int, int] = {}
        self._parsed: dict[int, object] = {}
        xref_offset = int(content[content.rindex(b"startxref") :].split()[1])
        if not content.startswith(b"xref", xref_offset):
            raise ValueError("there is no plain xref table")
        trailer_offset = content.index(b"trailer", xref_offset)
        self.trailer, _ = _parse_value(content, trailer_offset + len(b"trailer"))
        object_number = 0
        for first_field, _, entry_type in _XREF_LINE.findall(
            content, xref_offset, trailer_offset
        ):
            if entry_type == b"n":
                self._offsets[object_number] = int(first_field)
            object_number = object_number + 1 if entry_type else int(first_field)

    def resolve(self, value):
        """Dereference ``value`` if it is an indirect reference; otherwise return it unchanged."""
        if not isinstance(value, int):
            return value
        if value in self._parsed:
            return self._parsed[value]
        object_match = value in self._offsets and _OBJECT.match(
            self._content, self._offsets[value]
        )
        if not object_match or int(object_match[1]) != value:
            raise ValueError(f"object {value} is missing")
        obj, end = _parse_value(self._content, object_match.end())
        stream_match = _STREAM_START.match(self._content, end)
        if not stream_match:
            self._parsed[value] = obj
            return obj
        length = obj[b"/Length"]
        if isinstance(length, int):
            length, _ = _parse_value(
                self._content, _OBJECT.match(self._content, self._offsets[length]).end()
            )
        end = stream_match.end() + int(length)
        if not _STREAM_END.match(self._content, end):
            raise ValueError(f"stream {value} does not have its stated length")
        return PdfStream(obj, self._content[stream_match.end() : end])

    def find(self, value, *keys: bytes):
        """Look up ``keys`` in nested dicts. Return None for missing or malformed objects, per the PDF spec."""
        try:
            for key in keys:
                value = self.resolve(value)[key]
            return self.resolve(value)
        except _PARSE_ERRORS:
            return None


class Page:
    """A single page, including the attributes it inherits from the page tree."""

    def __init__(self, objects: PdfObjectResolver, attributes: dict):
        self.objects = objects
        self.attributes = attributes
        dimensions = _sides(
            *map(
                objects.resolve,
                objects.resolve(attributes.get(b"/MediaBox", _LETTER_MEDIA_BOX)),
            )
        )
        swap_axes = int(objects.resolve(attributes.get(b"/Rotate", b"0"))) % 180 == 90
        self._sides = dimensions[::-1] if swap_axes else dimensions
        contents = objects.resolve(attributes.get(b"/Contents", []))
        streams = (
            map(objects.resolve, contents) if isinstance(contents, list) else [contents]
        )
        self._drawing = b"\n".join(map(_decode_stream, streams))

    def pixel_size(self, dpi: int) -> tuple[int | None, int | None]:
        """Return the width and height in pixels, each None if it overflows a signed 32-bit integer."""
        width, height = (
            ceil(points * dpi / _POINTS_PER_INCH) for points in self._sides
        )
        return width if width < 2**31 else None, height if height < 2**31 else None

    def layers(self) -> PageLayers:
        """Extract the text layer and scanned image.

        Only literal strings shown with ``Tj`` are extracted; any other text sets ``needs_ocr``.
        """
        strings, xobject_names, has_unsupported = _parse_content_stream(self._drawing)
        xobjects = [
            self.objects.find(self.attributes, b"/Resources", b"/XObject", name)
            for name in xobject_names
        ]
        xobjects = [xobject for xobject in xobjects if isinstance(xobject, PdfStream)]
        scans = [
            xobject.data
            for xobject in xobjects
            if xobject.header.get(b"/Subtype") == b"/Image"
        ]
        return PageLayers(
            "\n".join(strings),
            scans[-1] if scans else None,
            has_unsupported or bool(xobjects),
        )

    def pruned(self, form: PdfStream | None = None) -> dict:
        """Return the page's attributes, or the header of ``form`` if given, with unused XObjects removed.

        Pages often share one resource dictionary that lists every scanned image in the file.
        """
        owner = self.attributes if form is None else form.header
        resources = self.objects.find(
            owner if b"/Resources" in owner else self.attributes, b"/Resources"
        )
        xobjects = self.objects.find(resources, b"/XObject")
        if not isinstance(xobjects, dict):
            return owner
        try:
            _, used_names, _ = _parse_content_stream(
                self._drawing if form is None else _decode_stream(form)
            )
        except _PARSE_ERRORS:
            used_names = []
        used_xobjects = {
            name: xobjects[name] for name in used_names if name in xobjects
        }
        return {**owner, b"/Resources": {**resources, b"/XObject": used_xobjects}}


def _parse_content_stream(data: bytes) -> tuple[list[str], list[bytes], bool]:
    """Return the stream's text strings, the XObject names it uses, and whether it has unsupported content."""
    strings = []
    xobject_names = []
    has_unsupported = False
    pos = 0
    while token := _CONTENT_TOKEN.search(data, pos):
        pos = token.end()
        if token["plain"] is not None:
            strings.append(token["plain"].decode("latin-1"))
        elif token["drawn"]:
            xobject_names.append(token["drawn"])
        elif token["unread"]:
            has_unsupported = True
        elif token[0] == b"(":
            pos = _find_string_end(data, pos)
            operator = _SHOW_TEXT_OPERATOR.match(data, pos)
            if operator and operator[1]:
                strings.append(
                    _ESCAPE.sub(
                        _unescape, data[token.end() : pos - 1].decode("latin-1")
                    )
                )
            elif operator:
                has_unsupported = True
    return strings, xobject_names, has_unsupported


@lru_cache(maxsize=64)
def _sides(*box: bytes) -> tuple[Decimal, Decimal]:
    """Return a box's width and height as decimals, so that rounding up to pixels is exact."""
    if not all(map(_NUMBER.fullmatch, box)):
        raise ValueError("a page's size is not a number")
    left, bottom, right, top = (Decimal(edge.decode()) for edge in box)
    return abs(right - left), abs(top - bottom)


def _leaves(resolver: PdfObjectResolver) -> Iterator[dict]:
    stack = [(resolver.resolve(resolver.trailer[b"/Root"])[b"/Pages"], {})]
    visited = set()
    while stack:
        object_number, inherited = stack.pop()
        node = {**inherited, **resolver.resolve(object_number)}
        if b"/Kids" not in node:
            yield node
            continue
        if object_number in visited:
            raise ValueError("the page tree holds a cycle")
        visited.add(object_number)
        inherited = {key: node[key] for key in _INHERITED_PAGE_KEYS if key in node}
        stack += [
            (child, inherited) for child in reversed(resolver.resolve(node[b"/Kids"]))
        ]


def _parse_value(data: bytes, pos: int) -> tuple[object, int]:
    stack: list[list] = []
    while token := _TOKEN.match(data, pos):
        pos = token.end()
        value = int(token[1]) if token[1] else token[2]
        if value in (b"<<", b"["):
            stack.append([])
            continue
        if value == b"]":
            value = stack.pop()
        elif value == b">>":
            items = stack.pop()
            value = dict(zip(items[::2], items[1::2], strict=True))
        elif value == b"(":
            pos = _find_string_end(data, pos)
            value = data[token.end() - 1 : pos]
        if not stack:
            return value, pos
        stack[-1].append(value)
    raise ValueError(f"unexpected syntax at byte {pos}")


def _find_string_end(data: bytes, pos: int) -> int:
    depth = 1
    for token in _PAREN_OR_ESCAPE.finditer(data, pos):
        depth += (token[0] == b"(") - (token[0] == b")")
        if not depth:
            return token.end()
    return len(data)


def _unescape(escape: re.Match) -> str:
    octal, char = escape.groups()
    return chr(int(octal, 8) & 0xFF) if octal else _ESCAPES.get(char, char)


def _decode_stream(stream: PdfStream) -> bytes:
    stream_filter = stream.header.get(b"/Filter")
    if stream_filter in (b"/FlateDecode", [b"/FlateDecode"]):
        return zlib.decompress(stream.data)
    if stream_filter:
        raise ValueError("a content stream has an unknown filter")
    return stream.data
