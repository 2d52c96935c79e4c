import pytest
from pyspark.sql import functions as F

from foliomill.functions.paths import path_dirname
from foliomill.functions.prompts import CONTEXT_MARKER
from foliomill.operators import quality, sections, sizing
from foliomill.operators.running import BLOCK_SIZE
from tests.helpers import (
    NAME,
    PAGES_SCHEMA,
    assert_rows_equal,
    make_df,
    get_executed_plan,
    collect_rows,
)

ADA = ("Ada", "Byron")
BO = ("Bo", None)
NOBODY = (None, None)
MULTI_BLOCK_OFFSET = 3 * BLOCK_SIZE


@pytest.fixture
def pages(spark):
    rows = [
        ("a", 7, "seven", ADA),
        ("a", 2, None, ADA),
        ("a", 2, None, ADA),
        ("a", 1, "one", ADA),
        ("a", 3, " \f", None),
        ("a", 4, "four", NOBODY),
        ("a", 5, "five", BO),
        ("b", 2, "two", None),
        ("b", 3, "three", BO),
        ("b", MULTI_BLOCK_OFFSET - 1, "x", None),
        ("b", MULTI_BLOCK_OFFSET, "y", None),
    ]
    return make_df(spark, rows, PAGES_SCHEMA).repartition(3)


def test_sections_group_by_name_and_keep_arrays_aligned(pages):
    expected = [
        ("a", ADA, ["one", None, None, "seven"], [1, 2, 2, 7]),
        ("a", None, [" \f"], [3]),
        ("a", NOBODY, ["four"], [4]),
        ("a", BO, ["five"], [5]),
    ]
    assert_rows_equal(sections.sections(pages.filter("path = 'a'")), expected)


def test_long_sections_can_be_split_into_parts(pages):
    parts_df = sections.sections(
        pages.filter("extract.firstname = 'Ada'"), pages_per_part=2
    )
    assert_rows_equal(parts_df.select("part", "pages"), [(1, [1, 2, 2]), (4, [7])])


def test_page_ranges_end_at_gaps_and_span_blocks(pages):
    expected = [
        ("a", 1, 2, *ADA, 1),
        ("a", 3, 4, *NOBODY, 1),
        ("a", 5, 5, *BO, 1),
        ("a", 7, 7, *ADA, 2),
        ("b", 2, 2, *NOBODY, 1),
        ("b", 3, 3, *BO, 1),
        ("b", MULTI_BLOCK_OFFSET - 1, MULTI_BLOCK_OFFSET, *NOBODY, 2),
    ]
    assert_rows_equal(sections.page_ranges(pages), expected)


def test_forward_fill_does_not_cross_file_boundaries(pages):
    filled_df = sections.forward_fill_names(pages).filter(
        "NOT source_page <=> page_number"
    )
    expected = [
        ("a", 3, ADA, 2),
        ("a", 4, ADA, 2),
        ("b", 2, None, None),
        ("b", MULTI_BLOCK_OFFSET - 1, BO, 3),
        ("b", MULTI_BLOCK_OFFSET, BO, 3),
    ]
    assert_rows_equal(filled_df.drop("content"), expected)


def test_find_primary_characters_breaks_ties_by_first_page(spark):
    rows = [
        ("a", 2, "", ADA),
        ("a", 2, "", ADA),
        ("a", 1, "", BO),
        ("a", 3, "", None),
        ("b", 1, "", NOBODY),
    ]
    assert_rows_equal(
        sections.find_primary_characters(make_df(spark, rows, PAGES_SCHEMA)),
        [("a", *BO, 1, 3, 2), ("b", *NOBODY, 0, 1, 0)],
    )


def test_name_variants_are_grouped_by_match(spark):
    ada_variant = ("Ade", "Byron")
    rows = [
        ("b", 2, "two", ada_variant, ADA),
        ("b", 1, "one", ADA, ADA),
        ("a", 1, None, ada_variant, ADA),
        ("a", 2, "x", ada_variant, ADA),
        ("a", 3, None, None, None),
        ("a", 4, None, NOBODY, None),
    ]
    matched_df = make_df(spark, rows, f"{PAGES_SCHEMA}, match {NAME}")
    expected = [
        ("b", ADA, [1, 2], "onetwo", 2),
        ("a", ADA, [1, 2], "x", 1),
        ("a", None, [3, 4], "", 0),
    ]
    assert_rows_equal(sections.sections_by_match(matched_df), expected)
    assert_rows_equal(
        sections.index_by_person(matched_df),
        [(ADA, ["Ada Byron", "Ade Byron"], 2, 4, "a")],
    )


def test_prompt_sizes_count_code_points(spark):
    rows = [("/f/a", "𠮷" * length) for length in range(100)] + [("/g/a", None)]
    texts_df = make_df(spark, rows, "path string, content string")
    overhead = len(CONTEXT_MARKER)
    expected = [
        (
            "/f",
            100,
            4950 + 100 * overhead,
            overhead + 99,
            overhead + 49,
            overhead + 89,
            overhead + 98,
        )
    ]
    assert_rows_equal(sizing.summarize_prompt_sizes(texts_df, instruction=""), expected)


def test_audit_pages_reports_quality_metrics_per_file(pages):
    assert_rows_equal(
        quality.audit_pages(pages),
        [
            ("a", 6, 1, 7, [6], 2, 2),
            (
                "b",
                4,
                0,
                MULTI_BLOCK_OFFSET,
                [1, *range(4, MULTI_BLOCK_OFFSET - 1)],
                0,
                3,
            ),
        ],
    )


def test_grounding_ignores_case_and_unicode_form_but_not_accents(spark):
    cases = [
        ("ZOË  van\r\nDAM", ("Zoë", " van Dam"), True, True, True),
        ("Zoe Dam", ("Zoë", "am"), False, True, False),
        ("Zoë", ("Zoë", " "), True, None, True),
        (None, ("", None), None, None, False),
    ]
    pages_df = make_df(
        spark,
        [("a", page_number, *case[:2]) for page_number, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    result_df = quality.check_name_grounding(pages_df).select(
        "page_number", "first_found", "last_found", "grounded"
    )
    assert_rows_equal(
        result_df, [(page_number, *case[2:]) for page_number, case in enumerate(cases)]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_compare_pages_uses_latest_file_version(spark):
    batch_rows = [
        ("/a", 1, None, ADA),
        ("/a", 2, "", None),
        ("/a", 3, None, None),
        ("/a", 4, "x", BO),
    ]
    latest_pages = [(1, None, ADA), (2, None, BO), (3, None, NOBODY), (5, "x", BO)]
    stream_rows = [("vol:/a", *page, 2) for page in latest_pages * 2] + [
        ("vol:/a", 4, "x", BO, 1)
    ]
    streamed_df = make_df(
        spark, stream_rows, f"{PAGES_SCHEMA}, modification_time timestamp"
    )
    statuses = ["same", "text_differs", "name_differs", "batch_only", "stream_only"]
    comparison_df = quality.compare_pages(
        make_df(spark, batch_rows, PAGES_SCHEMA), streamed_df, "vol:"
    )
    assert_rows_equal(
        comparison_df,
        [("/a", page_number, status) for page_number, status in enumerate(statuses, 1)],
    )


def test_name_reports_prune_content_column(spark, pages, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    pages.write.parquet(str(tmp_path / "pages"))
    stored_df = spark.read.parquet(str(tmp_path / "pages"))
    for report_fn in (
        sections.page_ranges,
        sections.find_primary_characters,
        sections.forward_fill_names,
        sizing.estimate_distinct_counts,
    ):
        assert "content" not in get_executed_plan(report_fn(stored_df).drop("content"))


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    def collect_estimates(df):
        return sorted(
            collect_rows(sizing.estimate_distinct_counts(df).drop("row_count"))
        )

    name_expr = "struct(string(id) AS firstname, '' AS lastname) AS extract"
    pages_df = spark.range(90_000).selectExpr("concat('/f/', id) AS path", name_expr)
    baseline = collect_estimates(pages_df)
    with_duplicates = collect_estimates(pages_df.union(pages_df).repartition(3))
    assert baseline == with_duplicates and baseline[0][1:] == pytest.approx(
        (90_000, 90_000), rel=0.05
    )


def test_path_dirname_returns_parent_directory(spark):
    cases = [("/a/é b/c.pdf", "/a/é b"), ("/c.pdf", ""), ("c.pdf", ""), ("a/", "a")]
    assert_rows_equal(
        make_df(spark, cases, "path string, folder string").select(
            "path", path_dirname(F.col("path"))
        ),
        cases,
    )
