import base64
import io
import os
import sys
from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from foliomill.backends.pdf_libraries import MuPdfBackend
from foliomill.backends.pdf_reader import UnreadableFileError
from foliomill.backends.recognizers import (
    TesseractRecognizer,
    UnrecognizedPageError,
    read_text_layer,
)
from foliomill.backends.renderers import JpegRenderer, SinglePageRenderer
from foliomill.operators import documents, pictures
from foliomill.operators.accuracy import compute_error_rates
from foliomill.plans.ingest import split_listed_files
from foliomill.settings import FILES_PER_TASK
from foliomill.sources.files import open_atomic_write
from foliomill.sources.folders import Folder, list_folder, with_file_details
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.plain import pdfs

DOCUMENTS_SCHEMA = "path string, content binary"
PAGE_IMAGES_SCHEMA = (
    "path string, page struct<page_number: int, page_encoded_img: string>"
)


def test_list_folder_includes_every_top_level_file(spark, tmp_path):
    names = ["_a.pdf", ".b", "c d+e%20[1].PDF", "f:g#h?.gz", "empty"]
    for name in names:
        (tmp_path / name).write_bytes(b"" if name == "empty" else b"abc")
        os.utime(tmp_path / name, (86400, 86400))
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "skipped.pdf").write_bytes(b"abc")
    listing_df = with_file_details(
        list_folder(spark, Folder(f"file:{tmp_path}", alias="vol:/inbox"))
    ).drop("location")
    modified_at = datetime(1970, 1, 2, tzinfo=UTC)
    assert_rows_equal(
        listing_df,
        [
            (f"/inbox/{name}", 0 if name == "empty" else 3, modified_at)
            for name in names
        ],
    )


def test_partition_count_scales_with_file_count(spark, tmp_path, configure):
    configure({FILES_PER_TASK.name: 3})
    for number in range(60):
        (tmp_path / str(number)).touch()
    listing_df = list_folder(spark, str(tmp_path))
    assert listing_df.rdd.getNumPartitions() == 20
    assert (
        documents.split_pages(listing_df, SinglePageRenderer()).rdd.getNumPartitions()
        == 20
    )


def test_folder_without_scheme_uses_default_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./inbox", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        folder = Folder.of(spark, "/inbox")
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    assert (folder.location, folder.scheme, folder.prefix) == (
        "viewfs://cluster/inbox",
        "",
        "/inbox/",
    )


def test_split_listed_files_prevents_path_traversal(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    contents = {
        "outside.pdf": pdfs.build_text_pdf("x"),
        "inbox/a.pdf": pdfs.build_text_pdf("x", "y"),
        "inbox/none.pdf": pdfs.build_text_pdf(),
        "inbox/bad": b"?",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    missing_paths = ["a.pdf", ""]
    missing_paths += [
        f"/inbox/{name}"
        for name in ("A.pdf", "a.pdf ", "../outside.pdf", "", "..", "\0", "x" * 300)
    ]
    requested_paths = [
        *missing_paths,
        None,
        "vol:/inbox/a.pdf",
        "/inbox/a.pdf",
        "/inbox/none.pdf",
        "/inbox/bad",
    ]
    paths_df = make_df(spark, [(path,) for path in requested_paths], "path string")
    result_df = split_listed_files(
        paths_df,
        Folder(str(tmp_path / "inbox"), "vol:/inbox"),
        SinglePageRenderer(),
        dpi=72,
    )
    expected = [
        ("/inbox/a.pdf", 1, "ok", 612),
        ("/inbox/a.pdf", 2, "ok", 612),
        ("/inbox/bad", None, "not_pdf", None),
    ]
    expected += [(path, None, "missing", None) for path in missing_paths]
    assert_rows_equal(
        result_df.select("path", "page_number", "status", "width_px"), expected
    )


def test_interrupted_atomic_write_preserves_existing_file(tmp_path):
    (tmp_path / "a.pdf").write_bytes(b"old")
    with pytest.raises(KeyboardInterrupt), open_atomic_write(
        str(tmp_path), "a.pdf"
    ) as sink:
        sink.write(b"half")
        raise KeyboardInterrupt
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"old"
    ]
    with pytest.raises(ValueError, match="plain file name"), open_atomic_write(
        str(tmp_path), "../a.pdf"
    ):
        pass


def test_ocr_distributes_large_file_across_partitions(spark):
    def fail_on_page_seven(payload):
        if read_text_layer(payload) == "7":
            raise UnrecognizedPageError("smudged")
        return read_text_layer(payload)

    files_df = make_df(
        spark,
        [("long", pdfs.build_text_pdf(*map(str, range(1, 301)))), ("bad", b"")],
        DOCUMENTS_SCHEMA,
    )
    result_df = documents.ScanReader(SinglePageRenderer(), fail_on_page_seven)(files_df)
    expected = [
        ("long", number, "ok", str(number)) for number in range(1, 301) if number != 7
    ]
    expected += [("long", 7, "unrecognized", None), ("bad", None, "empty", None)]
    assert_rows_equal(
        result_df.select("path", "page_number", "status", "content"), expected
    )
    assert (
        result_df.filter("path = 'long'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_error_rates_use_character_and_word_edit_distance(spark):
    def recognize_with_errors(payload):
        if read_text_layer(payload) == "smudged":
            raise UnrecognizedPageError("smudged")
        return read_text_layer(payload).replace("m", "rn").replace("very ", "") + "\n\f"

    texts_by_path = {
        "a": ["a very  warm home", "fine"],
        "b": ["smudged"],
        "blank": [""],
        "scan": ["m) Tj <41> Tj (m"],
    }
    files_df = make_df(
        spark,
        [(path, pdfs.build_text_pdf(*texts)) for path, texts in texts_by_path.items()]
        + [("bad", b"")],
        DOCUMENTS_SCHEMA,
    )
    assert_rows_equal(
        compute_error_rates(
            files_df, documents.ScanReader(SinglePageRenderer(), recognize_with_errors)
        ),
        [
            ("a", 2, 20, 5, 9 / 20, 3 / 5),
            ("b", 1, 7, 1, 1, 1),
            ("blank", 1, 0, 0, None, None),
        ],
    )


def test_image_validation_classifies_payloads(spark):
    # Synthetic JPEG: a 1x1 thumbnail embedded in a segment, followed by a 640x40 frame header.
    thumbnail = b"\xff\xe1\x00\x0b\xff\xc0\x00\x0b\x08\x00\x01\x00\x01"
    jpeg = (
        b"\xff\xd8"
        + thumbnail
        + b"\xff\xc0\x00\x0b\x08\x00\x28\x02\x80\x01\x01\x11\x00"
        + b"\0" * 99
        + b"\xff\xd9"
    )
    jpeg_base64 = base64.b64encode(jpeg).decode()
    cases = {
        jpeg_base64: "ok",
        base64.encodebytes(jpeg).decode() + "\f\t": "ok",
        None: "missing",
        " \n": "missing",
        jpeg_base64[:-1]: "bad_base64",
        "QQ==QQ==": "bad_base64",
        "Q===": "bad_base64",
        "QUJD" * 50_000: "not_jpeg",
        jpeg_base64[:40]: "truncated",
        base64.b64encode(b"\xff\xd8" + thumbnail + b"\xff\xd9").decode(): "truncated",
    }
    rows = [(status, (1, encoded)) for encoded, status in cases.items()]
    decoded_df = pictures.decode_pictures(make_df(spark, rows, PAGE_IMAGES_SCHEMA))
    inspected_df = pictures.inspect_jpegs(decoded_df)
    expected = [
        (status, status, *((640, 40, jpeg) if status == "ok" else [None] * 3))
        for status in cases.values()
    ]
    assert_rows_equal(
        inspected_df.select("path", "status", "width", "height", "payload"), expected
    )
    assert set(
        collect_rows(pictures.encode_pictures(inspected_df.filter("status = 'ok'")))
    ) == {("ok", (1, jpeg_base64))}


def test_jpeg_renderer_delegates_to_pymupdf(monkeypatch):
    mock_fitz, page = MagicMock(), MagicMock()
    monkeypatch.setitem(sys.modules, "fitz", mock_fitz)
    document = mock_fitz.open.return_value.__enter__.return_value
    document.configure_mock(needs_pass=False, page_count=5)
    document.__iter__.return_value = [page]
    page.get_pixmap.return_value.configure_mock(
        width=20, height=30, **{"tobytes.return_value": b"picture"}
    )
    content = pdfs.build_text_pdf("x")
    assert list(JpegRenderer().render(content, 300)) == [(20, 30, b"picture")]
    page.get_pixmap.assert_called_once_with(dpi=300)
    assert len(list(JpegRenderer().cut(content, 2))) == 3
    assert [tuple(call.kwargs.values()) for call in document.insert_pdf.mock_calls] == [
        (0, 1),
        (2, 3),
        (4, 4),
    ]
    document.needs_pass = True
    with pytest.raises(UnreadableFileError, match="encrypted"):
        list(JpegRenderer().render(content, 300))


def test_mupdf_backend_delegates_page_count_read_and_merge(monkeypatch):
    mock_fitz = MagicMock()
    page = MagicMock()
    sink = io.BytesIO()
    monkeypatch.setitem(sys.modules, "fitz", mock_fitz)
    document = mock_fitz.open.return_value.__enter__.return_value
    document.configure_mock(
        needs_pass=False, page_count=1, **{"tobytes.return_value": b"bound"}
    )
    document.__iter__.return_value, document.xref_stream_raw.side_effect = [page], {
        8: b"scan"
    }.get
    page.get_text.return_value, page.get_image_info.return_value = "Ada\n", [
        {"xref": 8},
        {"xref": 0},
    ]
    content = pdfs.build_text_pdf("x")
    assert MuPdfBackend().page_count(content) == 1 and MuPdfBackend().layers(
        content
    ) == [("Ada\n", b"scan", True)]
    MuPdfBackend().bind([content, content], sink)
    assert sink.getvalue() == b"bound" and document.insert_pdf.call_count == 2


def test_tesseract_recognizer_delegates_to_pytesseract_and_pillow(monkeypatch):
    mock_tesseract = MagicMock()
    mock_pil = MagicMock()
    monkeypatch.setitem(sys.modules, "pytesseract", mock_tesseract)
    monkeypatch.setitem(sys.modules, "PIL", mock_pil)
    mock_tesseract.image_to_string.return_value = " Nora Quill\n\f"
    assert TesseractRecognizer("/opt/ocr", "deu")(b"picture") == " Nora Quill\n\f"
    assert mock_tesseract.pytesseract.tesseract_cmd == "/opt/ocr"
    assert mock_pil.Image.open.call_args.args[0].read() == b"picture"
    mock_tesseract.image_to_string.assert_called_once_with(
        mock_pil.Image.open.return_value, lang="deu"
    )
    mock_tesseract.image_to_string.side_effect = FileNotFoundError
    with pytest.raises(FileNotFoundError):
        TesseractRecognizer()(b"picture")
    mock_pil.Image.open.side_effect = OSError("half a picture")
    with pytest.raises(UnrecognizedPageError, match="half a picture"):
        TesseractRecognizer()(b"pict")


def test_rendering_and_ocr_with_real_libraries():
    for module in ("fitz", "PIL", "pytesseract"):
        pytest.importorskip(module)
    content_stream = pdfs.stream(b"BT /F1 24 Tf 72 700 Td (Nora Quill) Tj ET")
    font = b"<</Font <</F1 <</Type /Font /Subtype /Type1 /BaseFont /Helvetica>>>>>>"
    page = (
        b"<</Type /Page /Parent 2 0 R /MediaBox [0 0 612 792] /Resources %s /Contents 4 0 R>>"
        % font
    )
    page_tree = b"<</Type /Pages /Kids [3 0 R] /Count 1>>"
    content = pdfs.assemble(
        [b"<</Type /Catalog /Pages 2 0 R>>", page_tree, page, content_stream]
    )
    (rendered,) = JpegRenderer().render(content, 300)
    assert "Nora Quill" in TesseractRecognizer()(rendered.payload)
