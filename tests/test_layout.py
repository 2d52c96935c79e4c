import pytest
from hypothesis import given
from hypothesis import strategies as st

from foliomill.operators.layout import ROW_WIDTH, load_glyph_widths, wrap_text
from foliomill.plans.publishing import (
    read_manifest_pages,
    write_flowing_pdfs,
    write_paged_pdfs,
)
from tests.helpers import assert_rows_equal, make_df
from tests.plain import pdfs

CHAR_WIDTHS = {
    " ": 3000,
    "a": ROW_WIDTH // 3,
    "b": 9000,
    **dict.fromkeys("?()\\é", 500),
}
SHEETS_SCHEMA = "file_name string, sheet_number int, text_lines array<string>"


@pytest.fixture
def font(spark):
    return make_df(spark, CHAR_WIDTHS.items(), "glyph string, width int")


@given(st.text("ab ", max_size=60))
def test_wrap_text_matches_reference_implementation(text):
    assert list(wrap_text(text, CHAR_WIDTHS)) == pdfs.wrap_lines([text], CHAR_WIDTHS)


def test_wrap_text_allows_exact_fit_and_drops_one_space_at_break():
    assert list(wrap_text("aaa  aaaa", CHAR_WIDTHS)) == ["aaa", "", "aaa", "a"]
    assert list(wrap_text("aaa ", CHAR_WIDTHS)) == ["aaa", ""]


@pytest.mark.parametrize(
    ("write", "flowing"), [(write_flowing_pdfs, True), (write_paged_pdfs, False)]
)
def test_written_pdfs_match_expected_layout(spark, tmp_path, font, write, flowing):
    sheets = [
        ("_blank.pdf", 1, None),
        ("_blank.pdf", 4, []),
        ("odd %20.gz", 2, ["(a\\) é𠮷\t", None, "", "a\r\nb\n\n", "aaaaa b"]),
        ("full.pdf", 1, ["a"] * 27),
        ("full.pdf", 2, [None]),
        *[("long.pdf", number * 700, ["b"] * number * 7) for number in (1, 2, 2, 4, 5)],
    ]
    write(
        make_df(spark, [("long.pdf", 1, ["b"] * 999)], SHEETS_SCHEMA),
        font,
        str(tmp_path),
    )
    manifest_df = write(make_df(spark, sheets, SHEETS_SCHEMA), font, str(tmp_path))
    expected_layout = pdfs.lay_out_pages(
        make_df(spark, sheets, SHEETS_SCHEMA).collect(), CHAR_WIDTHS, flowing
    )
    expected = {
        (*key, "\n".join(filter(None, rows))) for key, rows in expected_layout.items()
    }
    assert_rows_equal(read_manifest_pages(manifest_df, str(tmp_path)), expected)
    pages_by_file = {
        path.name: pdfs.read(path.read_bytes())[1]
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert {
        (name, number, page.text)
        for name in pages_by_file
        for number, page in enumerate(pages_by_file[name], 1)
    } == expected
    assert {page.size for pages in pages_by_file.values() for page in pages} == {
        (2481, 3508)
    }


def test_rejects_font_with_too_many_glyphs(spark):
    with pytest.raises(ValueError, match="at most 256"):
        load_glyph_widths(
            make_df(
                spark,
                [(chr(code), 1) for code in range(32, 400)],
                "glyph string, width int",
            )
        )
