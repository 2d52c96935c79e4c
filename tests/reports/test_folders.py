"""End-to-end tests of the folder-based jobs on all sample files."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from foliomill.backends.renderers import SinglePageRenderer
from foliomill.backends.stand_ins import stand_in
from foliomill.operators.documents import read_text_layers
from foliomill.plans.end_to_end import (
    Archive,
    compile_dossiers,
    ingest_and_report_status,
    ingest_and_group,
)
from foliomill.plans.ingest import split_listed_files
from foliomill.sources.folders import Folder, list_folder, with_file_details
from tests.helpers import assert_rows_equal, collect_rows
from tests.plain import folders as plain
from tests.plain import pdfs


def write_files(files, folder):
    for path, row in files.items():
        file = Path(folder.location, path.split("/")[-1])
        file.write_bytes(row["content"])
        os.utime(file, (row["modification_time"].timestamp(),) * 2)


@pytest.fixture
def archive(data_dir, tmp_path, table):
    (tmp_path / "inbox").mkdir()
    folder = Folder(str(tmp_path / "inbox"), alias="vol:/inbox")
    checkpoint = str(tmp_path / "checkpoint")
    write_files(plain.load_initial_files(data_dir), folder)
    return Archive(
        folder,
        table,
        read_text_layers,
        stand_in(),
        stream_table=f"{table}_new",
        checkpoint=checkpoint,
    )


def test_list_folder(spark, data_dir, archive):
    assert_rows_equal(
        with_file_details(list_folder(spark, archive.folder)).drop("location"),
        plain.expected_listing(data_dir),
    )


def test_split_listed_files(spark, data_dir, archive):
    paths_df = spark.read.parquet(f"{data_dir}/path_list.parquet")
    pages_df = split_listed_files(paths_df, archive.folder, SinglePageRenderer())
    assert_rows_equal(
        pages_df.select("path", "page_number", "status", "width_px", "height_px"),
        plain.expected_requested_pages(data_dir),
    )


def test_batch_ingest_writes_pages_and_returns_sections(spark, data_dir, archive):
    sections_df = ingest_and_group(spark, archive)
    assert_rows_equal(
        sections_df.select("path", "extract.*", "contents", "pages"),
        plain.sections(data_dir),
    )
    pages_df = spark.table(archive.table).select(
        "path", "page_number", "content", "extract.*"
    )
    assert_rows_equal(pages_df, plain.expected_batch_pages(data_dir))


def test_incremental_ingest(spark, data_dir, archive):
    archive.ingest_new_files(spark)
    write_files(plain.load_arrived_files(data_dir), archive.folder)
    pages_df = archive.ingest_new_files(spark)
    columns = [
        "path",
        "modification_time",
        "length",
        "content",
        "page_number",
        "extract.*",
    ]
    assert_rows_equal(pages_df.select(columns), plain.streamed_pages(data_dir))


def test_status_report_covers_every_file_in_batch_and_stream_tables(
    spark, data_dir, archive
):
    archive = replace(archive, model=stand_in(max_prompt_chars=600))
    expected = plain.expected_accounts(data_dir, 600)
    assert any(row[-1] for row in expected) and any(
        row[2] == "stale" for row in expected
    )
    archive.ingest_new_files(spark)
    write_files(plain.load_arrived_files(data_dir), archive.folder)
    for _ in range(2):
        assert_rows_equal(ingest_and_report_status(spark, archive), expected)


def test_each_dossier_contains_exactly_the_matched_pages(
    spark, data_dir, archive, tmp_path
):
    result_df = compile_dossiers(
        archive,
        spark.read.parquet(f"{data_dir}/known_people.parquet"),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        result_df.drop("file_name"), plain.expected_dossier_pages(data_dir)
    )
    source_pages = {
        path: pdfs.read(row["content"])[1]
        for path, row in plain.load_initial_files(data_dir).items()
    }
    expected = {}
    written_df = result_df.filter("person_id IS NOT NULL").select(
        "file_name", "dossier_page", "path", "source_page"
    )
    for file_name, _, path, page_number in sorted(collect_rows(written_df)):
        expected.setdefault(file_name, []).append(source_pages[path][page_number - 1])
    assert {
        file.name: pdfs.read(file.read_bytes())[1]
        for file in tmp_path.glob("out/*.pdf")
    } == expected
