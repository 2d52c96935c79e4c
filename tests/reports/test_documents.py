import base64
import binascii
import hashlib
import re
import struct
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from foliomill.backends.recognizers import read_text_layer
from foliomill.backends.renderers import SinglePageRenderer
from foliomill.backends.stand_ins import stand_in
from foliomill.queries import documents, scans
from tests.helpers import assert_rows_equal, load_dataset, collect_rows
from tests.plain import names, pdfs
from tests.plain.replies import extract_introduced_name


@pytest.fixture(scope="module")
def pages(data_dir):
    pages_by_path = {
        row["path"]: pdfs.read(row["content"])[1]
        for row in load_dataset(data_dir, "pdf_files")
    }
    return {
        (path, page_number): page
        for path, file_pages in pages_by_path.items()
        for page_number, page in enumerate(file_pages, 1)
    }


def expected_layout(data_dir, flowing):
    glyph_widths = {
        row["glyph"]: row["width"] for row in load_dataset(data_dir, "font_widths")
    }
    return pdfs.lay_out_pages(
        load_dataset(data_dir, "draft_sheets"), glyph_widths, flowing
    )


def expected_page_texts(data_dir, flowing):
    return {
        key: "\n".join(filter(None, rows))
        for key, rows in expected_layout(data_dir, flowing).items()
    }


def test_file_validation(spark, data_dir):
    parsed_files = [
        (row["path"], *pdfs.read(row["content"]))
        for row in load_dataset(data_dir, "pdf_files")
    ]
    expected = [
        (path, status, len(file_pages) if status == "ok" else None)
        for path, status, file_pages in parsed_files
    ]
    assert_rows_equal(documents.file_validation(spark, data_dir), expected)


def test_split_page_payloads_match_source_pages(spark, data_dir, pages):
    rows = collect_rows(documents.split_pages_by_bytes(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(pages)
    for path, page_number, width, height, payload in rows:
        assert (width, height) == pages[path, page_number].size
        assert pdfs.read(base64.b64decode(payload, validate=True)) == (
            "ok",
            [pages[path, page_number]],
        )


def test_page_text_stage(spark, data_dir, pages):
    expected = [(*key, page.text, page.scan is not None) for key, page in pages.items()]
    assert_rows_equal(documents.page_text_stage(spark, data_dir), expected)


def test_recognize_page_payloads(spark, data_dir, pages):
    expected = [(*key, "ok", page.text) for key, page in pages.items()]
    assert_rows_equal(scans.recognize_page_payloads(spark, data_dir), expected)


def test_render_page_images_encodes_every_page(spark, data_dir, pages, monkeypatch):
    monkeypatch.setattr(scans, "JpegRenderer", SinglePageRenderer)
    result_df = scans.render_page_images(spark, data_dir)
    assert_rows_equal(
        result_df.filter("page.page_encoded_img != ''").select(
            "path", "page.page_number"
        ),
        pages,
    )


def test_ocr_processes_every_image_or_reports_error_status(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        scans,
        "TesseractRecognizer",
        Mock(return_value=lambda image: f" {len(image)}\f"),
    )
    decoded = collect_rows(
        documents.decode_page_images(spark, data_dir).select(
            "path", "status", "byte_count"
        )
    )
    expected = [
        (path, "ok", f" {size}\f") if size else (path, status, None)
        for path, status, size in decoded
    ]
    assert_rows_equal(
        scans.ocr_page_images(spark, data_dir).select("path", "status", "content"),
        expected,
    )


def test_encode_page_scans(spark, data_dir, pages):
    page_scans = {key: page.scan for key, page in pages.items() if page.scan}
    expected = [
        (*key, base64.b64encode(scan).decode(), len(scan))
        for key, scan in page_scans.items()
    ]
    assert_rows_equal(documents.encode_page_scans(spark, data_dir), expected)


def test_decode_page_images(spark, data_dir):
    def inspect_image(encoded):
        encoded = re.sub(r"[ \t\r\n\f]", "", encoded or "")
        try:
            image = base64.b64decode(encoded, validate=True)
        except binascii.Error:
            return "bad_base64", None, None, None, None
        if not encoded:
            return "missing", None, None, None, None
        size_and_hash = len(image), hashlib.sha256(image).hexdigest()
        if image[:2] != b"\xff\xd8":
            return "not_jpeg", *size_and_hash, None, None
        if image[-2:] != b"\xff\xd9" or b"\xff\xc0" not in image:
            return "truncated", *size_and_hash, None, None
        return (
            "ok",
            *size_and_hash,
            *struct.unpack_from(">HH", image, image.index(b"\xff\xc0") + 5)[::-1],
        )

    image_rows = [
        (row["path"], *row["page"].values())
        for row in load_dataset(data_dir, "page_images")
    ]
    expected = [
        (path, page_number, *inspect_image(encoded))
        for path, page_number, encoded in image_rows
    ]
    assert_rows_equal(documents.decode_page_images(spark, data_dir), expected)


def test_line_layout(spark, data_dir):
    layout = expected_layout(data_dir, flowing=True)
    expected = [
        (*key, line_number, row)
        for key, rows in layout.items()
        for line_number, row in enumerate(rows, 1)
    ]
    assert_rows_equal(documents.line_layout(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("report", "flowing"),
    [(documents.pdf_from_lines, True), (documents.pdf_from_pages, False)],
)
def test_generated_pdfs_round_trip(spark, data_dir, report, flowing):
    assert_rows_equal(
        report(spark, data_dir),
        [(*key, text) for key, text in expected_page_texts(data_dir, flowing).items()],
    )


def test_drafts_to_reconciled_sections(spark, data_dir):
    null_name = (None, None)
    names_by_page = {
        key: extract_introduced_name(text)
        for key, text in sorted(expected_page_texts(data_dir, flowing=False).items())
    }
    mapping = names.name_map(
        [name for name in dict.fromkeys(names_by_page.values()) if name != null_name]
    )
    sections = defaultdict(dict)
    for (file_name, page_number), name in names_by_page.items():
        sections[file_name, *mapping.get(name, [null_name])[0]][page_number] = name
    expected = [
        (*key, sorted(section), len(set(section.values()) - {null_name}))
        for key, section in sections.items()
    ]
    assert_rows_equal(
        documents.drafts_to_reconciled_sections(spark, data_dir), expected
    )


def test_split_pdfs_by_person(spark, data_dir, pages):
    expected, section_sizes = [], Counter()
    for (path, page_number), page in sorted(pages.items()):
        name = extract_introduced_name(page.text)
        section_sizes[path, name] += 1
        expected.append(
            (
                path.removeprefix("vol:"),
                page_number,
                *name,
                section_sizes[path, name],
                page.text,
            )
        )
    rows = collect_rows(documents.split_pdfs_by_person(spark, data_dir))
    assert Counter(row[:-1] for row in rows) == Counter(expected)
    files = {
        (path, firstname, lastname, output)
        for path, _, firstname, lastname, _, _, output in rows
    }
    assert len(files) == len({file[-1] for file in files}) == len(section_sizes)


@pytest.mark.parametrize(
    "report", [documents.reingest_changed_files, scans.scanned_ingest]
)
def test_ingest_upserts_new_and_changed_files(spark, data_dir, report, monkeypatch):
    monkeypatch.setattr(scans, "JpegRenderer", SinglePageRenderer)
    monkeypatch.setattr(
        scans, "TesseractRecognizer", Mock(return_value=read_text_layer)
    )
    monkeypatch.setattr(scans, "_configured_model", lambda _: stand_in())
    files = {
        row["path"]: (row["content"], "kept")
        for row in load_dataset(data_dir, "pdf_files")
    }
    arrivals = sorted(
        load_dataset(data_dir, "pdf_arrivals"), key=lambda row: row["arrival_id"]
    )
    for path, content in {row["path"]: row["content"] for row in arrivals}.items():
        if pdfs.read(content)[0] == "ok" and files.get(path) != (content, "kept"):
            files[path] = (content, "replaced" if path in files else "added")
    expected = [
        (
            path.removeprefix("vol:"),
            page_number,
            page.text,
            *extract_introduced_name(page.text),
            action,
        )
        for path, (content, action) in files.items()
        for page_number, page in enumerate(pdfs.read(content)[1], 1)
    ]
    assert_rows_equal(report(spark, data_dir), expected)
