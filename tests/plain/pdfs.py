"""Reference PDF utilities: a regex-based parser, a minimal writer and character-level text layout."""

import codecs
import re
import zlib
from collections import defaultdict
from decimal import Decimal
from math import ceil
from typing import NamedTuple


class Page(NamedTuple):
    text: str
    size: tuple
    scan: bytes | None


def read(content):
    """Return a PDF's status and pages. Objects are located by a sequential scan, not through the xref table."""
    if not content:
        return "empty", []
    if content[:5] != b"%PDF-":
        return "not_pdf", []
    if content.rstrip()[-5:] != b"%%EOF":
        return "truncated", []
    trailer = content[content.rfind(b"trailer") :]
    if b"/Encrypt" in trailer:
        return "encrypted", []
    headers, streams, offset = {}, {}, 0
    while match := re.compile(rb"(\d+) 0 obj\n(.*)\n(stream\n)?").search(
        content, offset
    ):
        headers[match[1]], offset = match[2], match.end()
        if match[3]:
            offset += int(re.search(rb"/Length (\d+)", match[2])[1])
            streams[match[1]] = content[match.end() : offset]

    def walk_page_tree(object_id, media_box):
        header = headers[object_id]
        media_box = (
            re.findall(rb"/MediaBox \[0 0 (\S+) (\S+)\]", header) or [media_box]
        )[0]
        if kids := re.search(rb"/Kids \[(.*?)\]", header):
            return [
                page
                for kid in re.findall(rb"(\d+) 0 R", kids[1])
                for page in walk_page_tree(kid, media_box)
            ]
        contents_id = re.search(rb"/Contents (\d+)", header)[1]
        content_stream = (
            zlib.decompress(streams[contents_id])
            if b"Flate" in headers[contents_id]
            else streams[contents_id]
        )
        text_lines = re.findall(rb"Td \((.*)\) Tj ET$", content_stream, re.MULTILINE)
        raw_text = re.sub(rb"\\([()])|(\\.)", rb"\1\2", b"\n".join(text_lines))
        size = tuple(ceil(Decimal(side.decode()) * 300 / 72) for side in media_box)
        image_ref = re.search(rb"/I1 (\d+)", header)
        return [
            Page(
                codecs.decode(raw_text, "unicode_escape"),
                size[::-1] if re.search(rb"/Rotate (90|270)", header) else size,
                image_ref and streams[image_ref[1]],
            )
        ]

    try:
        catalog = headers[re.search(rb"/Root (\d+)", trailer)[1]]
        return "ok", walk_page_tree(re.search(rb"/Pages (\d+)", catalog)[1], None)
    except (KeyError, zlib.error):
        return "damaged", []


def stream(data, header=b""):
    return b"<<%s/Length %d>>\nstream\n%s\nendstream" % (header, len(data), data)


def assemble(objects, trailer=b""):
    """Build a PDF from ``objects``, numbered from 1. The first object must be the catalog."""
    content = b"%PDF-1.3\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id, body in enumerate(objects, 1):
        xref_table += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    return (
        content
        + xref_table
        + b"trailer\n<</Root 1 0 R%s>>\nstartxref\n%d\n%%%%EOF\n"
        % (trailer, len(content))
    )


def build_text_pdf(*texts, trailer=b""):
    """Build a PDF with one line of text on each page."""
    kids = b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(texts)))
    objects = [
        b"<</Type /Catalog /Pages 2 0 R>>",
        b"<</Type /Pages /Kids [%s] /MediaBox [0 0 612 792]>>" % kids,
    ]
    for text in texts:
        objects.append(
            b"<</Type /Page /Parent 2 0 R /Contents %d 0 R>>" % (len(objects) + 2)
        )
        objects.append(stream(b"BT 10 10 Td (%s) Tj ET" % text.encode("latin-1")))
    return assemble(objects, trailer)


def wrap_lines(lines, glyph_widths):
    rows = []
    for line in lines or []:
        for segment in (
            []
            if line is None
            else line.replace("\r", "").removesuffix("\n").split("\n")
        ):
            row, offset = "", 0
            while offset < len(segment):
                row += segment[offset] if segment[offset] in glyph_widths else "?"
                offset += 1
                if sum(map(glyph_widths.get, row)) > 44409:
                    head, _, overflow = (
                        row.rpartition(" ") if " " in row else (row[:-1], "", row[-1])
                    )
                    rows.append(head)
                    row, offset = "", offset - len(overflow)
            rows.append(row)
    return rows


def lay_out_pages(sheets, glyph_widths, flowing):
    """Wrap and paginate the sheets, returning the text rows for each ``(file_name, page_number)``."""
    drafts = defaultdict(dict)
    for sheet in sheets:
        drafts[sheet["file_name"]][sheet["sheet_number"]] = wrap_lines(
            sheet["text_lines"], glyph_widths
        )
    layout = {}
    for file_name, draft in drafts.items():
        blocks = [draft[sheet_number] for sheet_number in sorted(draft)]
        blocks = [[row for block in blocks for row in block]] if flowing else blocks
        pages = [
            block[start : start + 27]
            for block in blocks
            for start in range(0, max(len(block), 1), 27)
        ]
        layout.update(
            {
                (file_name, page_number): rows
                for page_number, rows in enumerate(pages, 1)
            }
        )
    return layout
