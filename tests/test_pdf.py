"""Tests for the PDF helpers using handwritten files. The malformed files are synthetic."""

import zlib
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.backends.pdf_reader import UnreadableFileError, read_pages
from foliomill.backends.pdf_writer import build_pdf
from foliomill.backends.renderers import SinglePageRenderer
from tests.plain import pdfs

SCAN_BYTES = b"\xff\xd8 endstream \xff\xd9"
PDF_OBJECTS = [
    b"<</Type /Catalog /Pages 2 0 R>>",
    b"<</Type /Pages /Kids [5 0 R 3 0 R] /MediaBox [0 0 595.28 841.89]>>",
    b"<</Type /Page /Parent 2 0 R /Contents 4 0 R>>",
    pdfs.stream(
        rb"(a \(b\) (c) \\ caf\351\n\7) Tj (unshown) Td () Tj (/I1 Do /Encrypt endobj) Tj % (note) Tj"
    ),
    b"<</Type /Pages /Parent 2 0 R /Kids [6 0 R 9 0 R] /Rotate 90 /MediaBox [0 0 612 792]>>",
    b"<</Type /Page /Parent 5 0 R /Resources <</XObject <</I1 8 0 R>>>> /Contents 7 0 R>>",
    pdfs.stream(zlib.compress(b"q /I1 Do Q"), b"/Filter /FlateDecode "),
    pdfs.stream(SCAN_BYTES, b"/Subtype /Image /Filter /DCTDecode "),
    b"<</Type /Page /Parent 5 0 R /Rotate 180 /MediaBox [10 20 82 164] /Resources <</XObject <</I1 8 0 R>>>>>>",
]
EXPECTED_PAGES = [
    ((3300, 2550), "", SCAN_BYTES),
    ((300, 600), "", None),
    ((2481, 3508), "a (b) (c) \\ café\n\a\n\n/I1 Do /Encrypt endobj", None),
]
BYTE_MUTATIONS = st.tuples(
    st.integers(0, len(pdfs.assemble(PDF_OBJECTS)) - 1),
    st.sampled_from(b"0159 R/[]<>()\xff"),
)


def describe_pages(content):
    return [(page.pixel_size(300), *page.layers()[:2]) for page in read_pages(content)]


def build_pdf_with_object(object_number, body):
    return pdfs.assemble(
        [*PDF_OBJECTS[: object_number - 1], body, *PDF_OBJECTS[object_number:]]
    )


def test_pages_follow_page_tree_order_and_inherit_attributes():
    assert describe_pages(pdfs.assemble(PDF_OBJECTS) + b" \r\n\f") == EXPECTED_PAGES


def test_copied_pages_preserve_size_rotation_text_and_scan():
    content = pdfs.assemble(PDF_OBJECTS)
    assert (
        describe_pages(build_pdf(reversed(read_pages(content)))) == EXPECTED_PAGES[::-1]
    )
    assert [describe_pages(part) for part in SinglePageRenderer().cut(content, 2)] == [
        EXPECTED_PAGES[:2],
        EXPECTED_PAGES[2:],
    ]


@pytest.mark.parametrize(
    ("status", "content"),
    [
        ("empty", b""),
        ("not_pdf", b" " + pdfs.assemble(PDF_OBJECTS)),
        ("truncated", pdfs.assemble(PDF_OBJECTS)[:-3]),
        ("encrypted", pdfs.assemble(PDF_OBJECTS[:3], b" /Encrypt 3 0 R")),
        ("damaged", pdfs.assemble(PDF_OBJECTS[:-1])),
        (
            "damaged",
            build_pdf_with_object(
                7, pdfs.stream(zlib.compress(b"q Q" * 9)[:-6], b"/Filter /FlateDecode ")
            ),
        ),
        ("damaged", build_pdf_with_object(5, b"<</Type /Pages /Kids [2 0 R]>>")),
        ("damaged", b"%PDF-1.4\n%%EOF"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_files_are_classified_by_status(status, content):
    with pytest.raises(UnreadableFileError) as exc_info:
        read_pages(content)
    assert exc_info.value.status == status


def test_oversized_valid_files_are_not_reported_as_damaged():
    deeply_nested_pdf = build_pdf_with_object(
        3, b"<</Type /Page /Deep " + b"[" * 5000 + b"]" * 5000 + b">>"
    )
    assert len(describe_pages(build_pdf(read_pages(deeply_nested_pdf)))) == 3
    huge_page_pdf = build_pdf_with_object(
        3, b"<</Type /Page /MediaBox [0 0 72000000 72000000000]>>"
    )
    assert describe_pages(huge_page_pdf)[2][0] == (300_000_000, None)
    compressor = zlib.compressobj(1)
    decompression_bomb = (
        b"".join(compressor.compress(b" " * (1 << 20)) for _ in range(513))
        + compressor.flush()
    )
    assert (
        len(
            read_pages(
                build_pdf_with_object(
                    4, pdfs.stream(decompression_bomb, b"/Filter /FlateDecode ")
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    ("drawing", "needs_ocr"),
    [
        (b"[(A) -20 (da)] TJ", True),
        (b"<416461> Tj", True),
        (b"(Ada) '", True),
        (b"BI /W 1 /H 1 ID x EI", True),
        (b"(Text about [(x)] TJ and <41> Tj) Tj", False),
    ],
)
def test_unextracted_text_requires_ocr(drawing, needs_ocr):
    assert (
        read_pages(build_pdf_with_object(4, pdfs.stream(drawing)))[2].layers().needs_ocr
        == needs_ocr
    )


@pytest.mark.parametrize("form_resources", [None, b"", b"/Resources 3 0 R "])
def test_copied_page_includes_only_its_own_scan(form_resources):
    num_pages = 100
    scans = [b"scan %03d " % index * 1000 for index in range(100)]
    kids = b" ".join(b"%d 0 R" % (4 + 4 * index) for index in range(num_pages))
    xobject_entries = b" ".join(
        b"/I%d %d 0 R /F%d %d 0 R" % (n, 6 + 4 * n, n, 7 + 4 * n)
        for n in range(num_pages)
    )
    objects = [
        PDF_OBJECTS[0],
        b"<</Type /Pages /Kids [%s] /Resources 3 0 R>>" % kids,
        b"<</XObject <<%s>>>>" % xobject_entries,
    ]
    for index, scan in enumerate(scans):
        objects.append(
            b"<</Type /Page /Parent 2 0 R /Contents %d 0 R>>" % (len(objects) + 2)
        )
        objects.append(
            pdfs.stream(b"/%s%d Do" % (b"I" if form_resources is None else b"F", index))
        )
        objects.append(pdfs.stream(scan, b"/Subtype /Image "))
        objects.append(
            pdfs.stream(
                b"/I%d Do" % index, b"/Subtype /Form " + (form_resources or b"")
            )
        )
    content = pdfs.assemble(objects)
    payloads = [page.payload for page in SinglePageRenderer().render(content, 300)]
    assert [[scan for scan in scans if scan in payload] for payload in payloads] == [
        [scan] for scan in scans
    ]
    assert sum(map(len, payloads)) < 1.1 * len(content)


@given(st.lists(BYTE_MUTATIONS, max_size=4))
@settings(max_examples=1500, deadline=None)
def test_corrupted_bytes_raise_only_unreadable_file_error(mutations):
    content = bytearray(pdfs.assemble(PDF_OBJECTS))
    for offset, value in mutations:
        content[offset] = value
    with suppress(UnreadableFileError):
        describe_pages(bytes(content))
        list(SinglePageRenderer().render(bytes(content), 300))
