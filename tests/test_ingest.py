"""Tests for batch and incremental ingestion, including failure recovery. The malformed files are synthetic."""

import os
import re

import pytest
from pyspark.errors import PySparkException

from foliomill.backends.endpoints import Endpoint, TransientError
from foliomill.backends.pdf_libraries import BuiltInPdfBackend
from foliomill.backends.recognizers import read_text_layer
from foliomill.backends.renderers import SinglePageRenderer
from foliomill.backends.stand_ins import stand_in
from foliomill.cli import main
from foliomill.operators.documents import (
    ScanReader,
    TextLayerReader,
    fail_on_errors,
    read_text_layers,
)
from foliomill.plans import ingest, publishing, upkeep
from foliomill.plans.end_to_end import Archive, compile_dossiers
from foliomill.plans.publishing import write_dossiers, write_person_pdfs
from foliomill.sources.folders import Folder, list_folder, with_file_details
from foliomill.sources.tables import StoredTable, read_table
from foliomill.streaming.ingest import ingest_new_files
from foliomill.streaming.runs import append_to_table
from tests.helpers import (
    PAGES_SCHEMA,
    assert_rows_equal,
    drop_catalog_metadata,
    make_df,
    get_executed_plan,
    collect_rows,
    get_shuffled_columns,
)
from tests.plain.pdfs import read, build_text_pdf

DOCUMENTS_SCHEMA = "path string, content binary"
LINKS_SCHEMA = "path string, page_number int, person_id long"
SCAN_READER = ScanReader(SinglePageRenderer(), read_text_layer)


def make_failing_model(trigger_word):
    """Return a stub endpoint that fails the job if any prompt contains ``trigger_word``."""
    stub_call = stand_in().call

    def call(prompts):
        if any(trigger_word in prompt for prompt in prompts):
            raise RuntimeError(f"asked about {trigger_word}")
        return stub_call(prompts)

    return Endpoint("failing", call)


def select_extracted_names(pages_df):
    return pages_df.selectExpr(
        "substring_index(path, '/', -1)", "page_number", "extract.firstname"
    )


def read_quarantine(spark, table):
    return spark.table(ingest.quarantine_table_name(table)).selectExpr(
        "substring_index(path, '/', -1)", "status"
    )


def test_batch_ingest_overwrites_table_atomically(spark, tmp_path, table):
    def run(model, strict=False):
        return ingest.ingest_folder(
            spark, str(tmp_path), table, read_text_layers, model, strict
        )

    (tmp_path / "a.pdf").write_bytes(
        build_text_pdf("named Old", "named Older", "named Oldest")
    )
    run(stand_in())
    files = {
        "a.pdf": build_text_pdf("named Ada", ""),
        "_b": build_text_pdf("named Bo"),
        "c": b"",
        "d": b"?",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [("a.pdf", 1, "Ada"), ("a.pdf", 2, None), ("_b", 1, "Bo")]
    assert_rows_equal(select_extracted_names(run(stand_in())), expected)
    assert_rows_equal(read_quarantine(spark, table), [("c", "empty"), ("d", "not_pdf")])
    with pytest.raises(PySparkException, match="Cannot read"):
        run(stand_in(), strict=True)
    with pytest.raises(PySparkException, match="asked about Bo"):
        run(make_failing_model("Bo"))
    assert_rows_equal(select_extracted_names(spark.table(table)), expected)


@pytest.mark.parametrize("incremental", [False, True])
def test_endpoint_outage_fails_run_but_rejected_prompt_is_recorded(
    spark, tmp_path, table, incremental
):
    def raise_transient_error(_):
        raise TransientError

    def run(model):
        archive = Archive(
            Folder(str(inbox)),
            table,
            read_text_layers,
            model,
            85,
            table,
            str(tmp_path / "checkpoint"),
        )
        return archive.ingest_new_files(spark) if incremental else archive.ingest(spark)

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a").write_bytes(build_text_pdf("named Ada"))
    run(stand_in())
    commits = set(tmp_path.glob("checkpoint/extract/commits/*"))
    (inbox / "b").write_bytes(build_text_pdf("named Bo", "named Cy" + "." * 500))
    with pytest.raises(PySparkException, match="out of service"):
        run(Endpoint("down", raise_transient_error))
    drop_catalog_metadata(spark, table)
    assert_rows_equal(
        select_extracted_names(read_table(spark, table)), [("a", 1, "Ada")]
    )
    assert set(tmp_path.glob("checkpoint/extract/commits/*")) == commits
    stored_df = run(stand_in(max_prompt_chars=500)).selectExpr(
        "length(content)", "extract.firstname", "extract_status"
    )
    assert_rows_equal(
        stored_df, [(9, "Ada", "ok"), (8, "Bo", "ok"), (508, None, "too_long")]
    )


def test_ingest_overwrites_existing_managed_table(spark, table):
    spark.range(3).write.saveAsTable(table)
    files_df = make_df(spark, [("a", build_text_pdf("named Ada"))], DOCUMENTS_SCHEMA)
    assert_rows_equal(
        select_extracted_names(
            ingest.ingest_documents(files_df, table, read_text_layers, stand_in())
        ),
        [("a", 1, "Ada")],
    )


@pytest.mark.parametrize("source", ["rows", "table", "folder"])
def test_text_stage_resumes_after_interruption(
    spark, table, tmp_path, source, as_if_huge
):
    contents = {
        str(number): build_text_pdf("x") if number else b"" for number in range(12)
    }
    files_df = make_df(
        spark,
        [(f"/{name}", content) for name, content in contents.items()],
        DOCUMENTS_SCHEMA,
    )
    if source == "table":
        files_df.repartition(5).write.parquet(str(tmp_path / "files"))
        files_df = spark.read.parquet(str(tmp_path / "files"))
    elif source == "folder":
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        files_df = list_folder(spark, Folder(str(tmp_path), alias="/"))
    batches = []

    def read_and_interrupt_once(batch_df):
        if source != "folder":
            assert not re.search(r"\bExchange", get_executed_plan(batch_df))
        if paths := collect_rows(batch_df.select("path")):
            batches.append(paths)
            if len(batches) == 3:
                raise KeyboardInterrupt
        return read_text_layers(batch_df)

    with pytest.raises(KeyboardInterrupt):
        ingest.store_page_texts(files_df, table, read_and_interrupt_once)
    drop_catalog_metadata(spark, table)
    resumed_df = ingest.store_page_texts(files_df, table, read_and_interrupt_once)
    assert_rows_equal(
        resumed_df, [(f"/{number}", 1, "x", False) for number in range(1, 12)]
    )
    assert sum(map(len, batches)) - len(batches[2]) == 12
    assert_rows_equal(read_quarantine(spark, table), [("0", "empty")])


def test_upsert_deliveries_replaces_whole_files_idempotently(spark, table):
    old_pdf = build_text_pdf("named Old", "named Old")
    files_df = make_df(
        spark,
        [(path, old_pdf) for path in ("same", "shorter", "emptied", "spoilt")],
        DOCUMENTS_SCHEMA,
    )
    ingest.ingest_documents(files_df, table, read_text_layers, stand_in())
    new_pdf = build_text_pdf("named New")
    arrivals = [
        ("same", new_pdf),
        ("same", old_pdf),
        ("shorter", new_pdf),
        ("emptied", build_text_pdf()),
    ]
    arrivals += [("spoilt", b"?"), ("added", new_pdf)]
    delivery_rows = [(arrival_id, *row) for arrival_id, row in enumerate(arrivals)]
    deliveries_df = make_df(
        spark, delivery_rows * 2, f"arrival_id long, {DOCUMENTS_SCHEMA}"
    )
    expected = [
        (path, number, "Old", "kept")
        for path in ("same", "spoilt")
        for number in (1, 2)
    ]
    expected += [("shorter", 1, "New", "replaced"), ("added", 1, "New", "added")]
    updated_df = upkeep.upsert_deliveries(
        deliveries_df, table, read_text_layers, make_failing_model("Old")
    )
    assert_rows_equal(
        updated_df.select("path", "page_number", "extract.firstname", "action"),
        expected,
    )
    rerun_df = upkeep.upsert_deliveries(
        deliveries_df, table, read_text_layers, make_failing_model("named")
    )
    assert_rows_equal(select_extracted_names(rerun_df), [row[:3] for row in expected])
    assert_rows_equal(read_quarantine(spark, table), [("spoilt", "not_pdf")])


def test_merge_streamed_pages_replaces_whole_files_idempotently(spark, table):
    existing_rows = [
        (path, number, "old", ("Old", None))
        for path in ("/a", "/b")
        for number in (1, 2)
    ]
    StoredTable(spark, table).replace(make_df(spark, existing_rows, PAGES_SCHEMA))
    versions = [
        ("vol:/a", 3, "older", None, 1),
        ("vol:/a", 1, None, None, 2),
        ("vol:/vol:", 1, "new", None, 1),
    ]
    streamed_df = make_df(
        spark, versions * 2, f"{PAGES_SCHEMA}, modification_time timestamp"
    )
    expected = [("/a", 1, None, None, "stream"), ("/vol:", 1, "new", None, "stream")]
    expected += [(*row, "batch") for row in existing_rows[2:]]
    for _ in range(2):
        assert_rows_equal(
            upkeep.merge_streamed_pages(streamed_df, table, "vol:"), expected
        )


def test_validation_quarantines_invalid_files_or_fails_in_strict_mode(spark, table):
    files = [
        ("none", build_text_pdf()),
        ("two", build_text_pdf("", "")),
        ("locked", build_text_pdf(trailer=b" /Encrypt 9 0 R")),
    ]
    validated_df = ingest.validate_documents(
        make_df(spark, files, DOCUMENTS_SCHEMA), table
    )
    assert_rows_equal(
        validated_df.select("path", "page_count"),
        [("none", 0), ("two", 2), ("locked", None)],
    )
    assert_rows_equal(
        spark.table(table),
        [("locked", "encrypted", "the trailer has an /Encrypt entry")],
    )
    with pytest.raises(PySparkException, match="Cannot read locked"):
        ingest.validate_documents(
            make_df(spark, files, DOCUMENTS_SCHEMA), table, strict=True
        )


def test_similar_sections_do_not_collide_on_file_name(spark, table, tmp_path):
    source_pdf = build_text_pdf("named Zoé", "", "named Zoë", "named Zoé")
    files_df = make_df(
        spark,
        [("/x/a.pdf", source_pdf), ("/y/a.pdf", source_pdf), ("/bad", b"?")],
        DOCUMENTS_SCHEMA,
    )
    ingest.ingest_documents(files_df, table, read_text_layers, stand_in())
    for _ in range(2):
        write_person_pdfs(files_df, table, str(tmp_path))
    written_texts = sorted(
        [page.text for page in read(path.read_bytes())[1]]
        for path in tmp_path.glob("*.pdf")
    )
    assert written_texts == sorted(
        [[""], ["named Zoé", "named Zoé"], ["named Zoë"]] * 2
    )


def test_custom_pdf_backend_is_used_to_validate_read_and_split(spark, table, tmp_path):
    class ReversedPdfBackend(BuiltInPdfBackend):
        """Backend for byte-reversed PDFs, a test-only format that the built-in reader cannot open."""

        def page_count(self, content):
            return super().page_count(content[::-1])

        def layers(self, content):
            return super().layers(content[::-1])

        def cut(self, content, pages_per_part):
            return super().cut(content[::-1], pages_per_part)

    files_df = make_df(
        spark, [("a", build_text_pdf("named Ada", "named Bo")[::-1])], DOCUMENTS_SCHEMA
    )
    assert_rows_equal(
        ingest.validate_documents(
            files_df, f"{table}_bad", pdf=ReversedPdfBackend()
        ).select("page_count"),
        [(2,)],
    )
    ingest.ingest_documents(
        files_df, table, TextLayerReader(ReversedPdfBackend()), stand_in()
    )
    write_person_pdfs(files_df, table, str(tmp_path), ReversedPdfBackend())
    assert sorted(
        read(path.read_bytes())[1][0].text for path in tmp_path.glob("*.pdf")
    ) == ["named Ada", "named Bo"]


def test_long_dossier_is_split_into_volumes(spark, table, tmp_path):
    files_df = make_df(
        spark,
        [
            (path, build_text_pdf(*(path + number for number in "1234")))
            for path in "ba"
        ],
        DOCUMENTS_SCHEMA,
    )
    links = [
        (path, number, person_id)
        for path in "ba"
        for number, person_id in enumerate([7, None, 7, 8], 1)
    ]
    StoredTable(spark, table).replace(
        make_df(spark, links * 2, "path string, page_number int, person_id long")
    )
    for _ in range(2):
        write_dossiers(files_df, table, str(tmp_path), pages_per_volume=3)
    assert {
        path.name: [page.text for page in read(path.read_bytes())[1]]
        for path in tmp_path.glob("*.pdf")
    } == {
        "person-7-0001.pdf": ["a1", "a3", "b1"],
        "person-7-0002.pdf": ["b3"],
        "person-8-0001.pdf": ["a4", "b4"],
    }
    with pytest.raises(PySparkException, match="can no longer be read"):
        write_dossiers(files_df.filter("path = 'a'"), table, str(tmp_path))


def test_dossier_page_payload_is_shuffled_only_for_volume_write(
    spark, table, tmp_path, monkeypatch
):
    original_write = publishing.write_page_pdfs
    shuffled_columns = set()

    def spy_write_page_pdfs(pages_df, *args):
        shuffled_columns.update(get_shuffled_columns(pages_df))
        return original_write(pages_df, *args)

    monkeypatch.setattr(publishing, "write_page_pdfs", spy_write_page_pdfs)
    (tmp_path / "a").write_bytes(
        build_text_pdf("named Bo Lind", "named Nora Quill", "", "named Nora Quil")
    )
    (tmp_path / "b").write_bytes(b"?")
    archive = Archive(
        Folder(f"file:{tmp_path}", alias="/inbox"), table, read_text_layers, stand_in()
    )
    register_df = make_df(
        spark,
        [(7, "Nora", "Quill")],
        "person_id long, firstname string, lastname string",
    )
    result_df = compile_dossiers(archive, register_df, str(tmp_path / "out"))
    assert (
        "path" in shuffled_columns
        and "payload" not in shuffled_columns
        and "content" not in get_shuffled_columns(result_df)
    )
    expected = [
        ("/inbox/a", 1, None, None, None, None),
        ("/inbox/a", 2, 7, 1, "named Nora Quill", "person-7-0001.pdf"),
        ("/inbox/a", 3, None, None, None, None),
        ("/inbox/a", 4, 7, 2, "named Nora Quil", "person-7-0001.pdf"),
    ]
    assert_rows_equal(result_df, expected)
    unmatched_df = compile_dossiers(
        archive, register_df.limit(0), str(tmp_path / "none")
    )
    assert_rows_equal(
        unmatched_df, [(*row[:2], None, None, None, None) for row in expected]
    )


def test_source_file_join_shuffles_only_page_volume_and_position(
    spark, table, tmp_path, monkeypatch
):
    shuffled_columns = set()
    monkeypatch.setattr(
        publishing,
        "write_page_pdfs",
        lambda pages_df, *_: shuffled_columns.update(get_shuffled_columns(pages_df)),
    )
    files_df = make_df(
        spark, [("a", build_text_pdf("one", "two")), (None, None)], DOCUMENTS_SCHEMA
    )
    StoredTable(spark, table).replace(
        make_df(spark, [("a", 2, 7), ("a", 2, 7), ("a", 1, None)], LINKS_SCHEMA)
    )
    assert_rows_equal(
        write_dossiers(files_df, table, str(tmp_path)),
        [("a", 2, 7, 1, "person-7-0001.pdf", 1)],
    )
    assert "file_name" in shuffled_columns and not shuffled_columns & {
        "person_id",
        "dossier_page",
    }


def test_page_linked_to_two_people_appears_in_both_dossiers(spark, table, tmp_path):
    files_df = make_df(
        spark,
        [("a", build_text_pdf("one", "two")), ("b", b"?"), (None, None)],
        DOCUMENTS_SCHEMA,
    )
    StoredTable(spark, table).replace(
        make_df(
            spark, [("a", 2, 7), ("a", 2, 8), ("a", 1, 8), ("b", 1, None)], LINKS_SCHEMA
        )
    )
    manifest_df = write_dossiers(files_df, table, str(tmp_path))
    pages_df = publishing.read_manifest_pages(
        manifest_df, str(tmp_path), keep_rows=True
    )
    assert_rows_equal(
        pages_df.select("person_id", "dossier_page", "content"),
        [(7, 1, "two"), (8, 1, "one"), (8, 2, "two")],
    )


@pytest.mark.parametrize(
    "page", [("a", 2), ("a", None), ("bad", 1), ("null", 1), (None, 1)]
)
def test_write_dossiers_fails_on_missing_linked_page(spark, table, tmp_path, page):
    files_df = make_df(
        spark,
        [
            ("a", build_text_pdf("one")),
            ("bad", b"?"),
            ("null", None),
            (None, build_text_pdf("")),
        ],
        DOCUMENTS_SCHEMA,
    )
    StoredTable(spark, table).replace(
        make_df(spark, [("a", 1, 7), (*page, 7)], LINKS_SCHEMA)
    )
    with pytest.raises(PySparkException, match="can no longer be read"):
        write_dossiers(files_df, table, str(tmp_path))
    assert not list(tmp_path.glob("*.pdf"))


def test_only_nameless_pages_are_retried(spark, table):
    existing_rows = [
        ("a", 1, "named Kept", ("", None)),
        ("a", 2, "named Ada", None),
        ("a", 3, "", (None, None)),
        ("b", 1, None, None),
    ]
    StoredTable(spark, table).replace(make_df(spark, existing_rows, PAGES_SCHEMA))
    result_df = upkeep.retry_nameless_pages(spark, table, make_failing_model("Kept"))
    expected = [
        existing_rows[0],
        ("a", 2, "named Ada", ("Ada", None)),
        *existing_rows[2:],
    ]
    actions = ["kept", "recovered", "still_nameless", "kept"]
    assert_rows_equal(
        result_df,
        [(*row, action) for row, action in zip(expected, actions, strict=True)],
    )
    upkeep.retry_nameless_pages(spark, table, make_failing_model("named"))
    assert_rows_equal(spark.table(table).drop("extract_status"), expected)


@pytest.mark.parametrize(
    "reader", [read_text_layers, SCAN_READER], ids=["layers", "scans"]
)
def test_incremental_runs_read_each_file_once(spark, tmp_path, table, reader):
    inbox = tmp_path / "in [box]"
    checkpoint = str(tmp_path / "checkpoint")
    inbox.mkdir()

    def run(model):
        return ingest_new_files(
            spark, str(inbox), checkpoint, table, reader, model, files_per_batch=3
        )

    (inbox / "a {1}+%20#[2].PDF").write_bytes(build_text_pdf("named Ada"))
    (inbox / "_hidden.pdf").write_bytes(build_text_pdf("named Hidden"))
    (inbox / "empty").write_bytes(b"")
    (inbox / "year=2025").mkdir()
    (inbox / "year=2025" / "inner.pdf").write_bytes(build_text_pdf("named Inner"))
    assert_rows_equal(
        select_extracted_names(run(stand_in())), [("a {1}+%20#[2].PDF", 1, "Ada")]
    )

    for name in ("a {1}+%20#[2].PDF", "empty", "backdated"):
        (inbox / name).write_bytes(build_text_pdf("named Bo", "named Cy"))
    os.utime(inbox / "backdated", (86400, 86400))
    (inbox / "bad").write_bytes(b"?")
    with pytest.raises(PySparkException, match="asked about Cy"):
        run(make_failing_model("Cy"))
    expected = [
        ("a {1}+%20#[2].PDF", 1, "Ada"),
        ("backdated", 1, "Bo"),
        ("backdated", 2, "Cy"),
    ]
    assert_rows_equal(select_extracted_names(run(make_failing_model("Ada"))), expected)
    assert_rows_equal(
        select_extracted_names(run(make_failing_model("named"))), expected
    )
    assert_rows_equal(
        read_quarantine(spark, table), [("empty", "empty"), ("bad", "not_pdf")]
    )
    spark.sql(f"DROP TABLE {table}")
    assert_rows_equal(select_extracted_names(read_table(spark, table)), expected)
    with pytest.raises(ValueError, match="A stream appends"):
        StoredTable(spark, table).replace(spark.range(1))


def test_incremental_run_skips_processed_files_and_subfolders(
    spark, tmp_path, table, monkeypatch, configure
):
    inbox, inspected_files = tmp_path / "inbox é", []
    (inbox / "inner").mkdir(parents=True)
    # The file in the subfolder exceeds this limit, so Spark fails if it reads it.
    configure({"spark.sql.sources.binaryFile.maxLength": 5000})
    for name, content in {
        "a": build_text_pdf("x"),
        "bad": b"?",
        "empty": b"",
        "_b": b"",
        "inner/c": b"?" * 9000,
    }.items():
        (inbox / name).write_bytes(content)

    def spy_with_file_details(listing_df):
        inspected_files.append(
            [
                path.rpartition("/")[2]
                for (path,) in collect_rows(listing_df.select("path"))
            ]
        )
        return with_file_details(listing_df)

    monkeypatch.setattr(
        "foliomill.streaming.ingest.with_file_details", spy_with_file_details
    )
    for _ in range(2):
        pages_df = ingest_new_files(
            spark,
            str(inbox),
            str(tmp_path / "checkpoint"),
            table,
            read_text_layers,
            stand_in(),
        )
    assert inspected_files == [["empty"], []] and pages_df.count() == 1


def test_checkpoint_tracks_file_listings_not_individual_files(spark, tmp_path, table):
    inbox = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    inbox.mkdir()
    for number in range(200):
        (inbox / str(number)).write_bytes(build_text_pdf("named Ada"))
    pages_df = ingest_new_files(
        spark, str(inbox), str(checkpoint), table, read_text_layers, stand_in()
    )
    assert_rows_equal(
        select_extracted_names(pages_df),
        [(str(number), 1, "Ada") for number in range(200)],
    )
    tracked_path_count = sum(
        log.read_text().count('"path"')
        for log in checkpoint.glob("text/sources/0/[0-9]*")
    )
    assert 0 < tracked_path_count <= spark.sparkContext.defaultParallelism


def test_restart_after_read_failure_ingests_each_file_exactly_once(
    spark, tmp_path, table
):
    inbox = tmp_path / "inbox"
    checkpoint = str(tmp_path / "check [point]")
    inbox.mkdir()

    def run(reader):
        return ingest_new_files(
            spark, str(inbox), checkpoint, table, reader, stand_in(), files_per_batch=2
        )

    for name in "abcde":
        (inbox / name).write_bytes(build_text_pdf("named Ada"))
    (inbox / "withdrawn").write_bytes(b"?")
    with pytest.raises(PySparkException, match="Cannot read"):
        run(lambda files_df: fail_on_errors(read_text_layers(files_df)))
    (inbox / "withdrawn").unlink()
    for name in ("f", "g._COPYING_"):
        (inbox / name).write_bytes(build_text_pdf("named Ada"))
    drop_catalog_metadata(spark, table)
    assert_rows_equal(
        select_extracted_names(run(read_text_layers)),
        [(name, 1, "Ada") for name in "abcdef"],
    )
    assert_rows_equal(read_quarantine(spark, table), [("withdrawn", "missing")])


def test_resumes_from_binary_file_stream_checkpoint_with_same_columns(
    spark, tmp_path, table
):
    inbox = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")
    inbox.mkdir()

    def load_binary_files(spark_reader):
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        columns = (
            "substr(path, 6) AS path",
            "modificationTime AS modification_time",
            "length",
            "content",
        )
        return spark_reader.load(str(inbox), "binaryFile", schema).selectExpr(
            *columns, "_metadata.file_path"
        )

    def write_input_file(name):
        (inbox / name).write_bytes(build_text_pdf("named Ada"))
        os.utime(inbox / name, (86400.5, 86400.5))

    write_input_file("early")
    append_to_table(
        read_text_layers(load_binary_files(spark.readStream)),
        f"{checkpoint}/text",
        ingest.text_table_name(table),
    )
    write_input_file("late é\u00a0{1}+%20#[2]?&'.pdf")
    pages_df = ingest_new_files(
        spark, str(inbox), checkpoint, table, read_text_layers, stand_in()
    )
    expected_df = load_binary_files(spark.read).drop("content")
    assert_rows_equal(pages_df.select(*expected_df.columns), collect_rows(expected_df))


def test_cli_end_to_end(spark, tmp_path, table):
    lines = (
        ["A pilot named Jon Marsh flew."],
        ["Nothing happened."],
        ["The pilot named John Marsh landed."],
    )
    sheets_path, font_path, pdf_dir = (
        str(tmp_path / name) for name in ("sheets", "font", "pdfs")
    )
    rows = [("log.pdf", number, text) for number, text in enumerate(lines)]
    make_df(
        spark, rows, "file_name string, sheet_number int, text_lines array<string>"
    ).write.parquet(sheets_path)
    make_df(
        spark, [(chr(code), 500) for code in range(32, 127)], "glyph string, width int"
    ).write.parquet(font_path)
    main(["write-pdfs", sheets_path, font_path, pdf_dir])
    main(["ingest", pdf_dir, table, "--stand-in"])
    main(["sections", table, f"{table}_sections"])
    main(["reconcile", table, f"{table}_matched", "--threshold", "90"])
    sections_df = spark.table(f"{table}_sections").select("extract.firstname", "pages")
    assert_rows_equal(sections_df, [("Jon", [1]), (None, [2]), ("John", [3])])
    matched_df = spark.table(f"{table}_matched").select(
        "page_number", "match.firstname"
    )
    assert_rows_equal(matched_df, [(1, "Jon"), (2, None), (3, "Jon")])
