"""Lay out drafts on A4 pages: wrap lines into printed rows and paginate the rows.

A draft is a set of sheets: ``file_name``, ``sheet_number`` and ``text_lines``. Sheets are wrapped
independently and positioned with a running sum, so a long draft is never collected in a single task.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.operators.running import running_sum
from foliomill.session import materialize

# A4 with 12-point text: 10 mm rows between margins of 10 and 15 mm. The row width
# (188 mm) is expressed in thousandths of the font size.
ROWS_PER_PAGE = 27
ROW_WIDTH = 44409

_MAX_GLYPHS = 256
_MISSING_GLYPH = "?"


def load_glyph_widths(font: DataFrame) -> dict[str, int]:
    """Collect a single-byte font's ``glyph`` and ``width`` columns into a dict."""
    widths = dict(font.select("glyph", "width").take(_MAX_GLYPHS + 1))
    if len(widths) > _MAX_GLYPHS or _MISSING_GLYPH not in widths:
        raise ValueError(
            f"A font needs {_MISSING_GLYPH!r} and may have at most {_MAX_GLYPHS} glyphs."
        )
    return widths


def wrap_text(text: str, widths: dict[str, int]) -> Iterator[str]:
    """Wrap printable text at the last space that fits, dropping that space, or mid-word if there is none."""
    cumulative_widths = [0, *accumulate(map(widths.__getitem__, text))]
    start = 0
    while cumulative_widths[-1] - cumulative_widths[start] > ROW_WIDTH:
        overflow_index = max(
            bisect_right(cumulative_widths, cumulative_widths[start] + ROW_WIDTH) - 1,
            start + 1,
        )
        space_index = text.rfind(" ", start, overflow_index + 1)
        yield text[start : overflow_index if space_index < 0 else space_index]
        start = overflow_index if space_index < 0 else space_index + 1
    yield text[start:]


def layout_flowing_rows(sheets: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Lay out rows with no page breaks between sheets, returning ``file_name, page_number, line_number, row_text``.

    An empty sheet produces a row with a null ``line_number``, so a file without text still has a page.
    """
    row_count = F.size("rows")
    positioned = running_sum(
        _wrap_sheets(sheets, widths), ["file_name"], "sheet_number", row_count, "end"
    )
    return _assign_page_and_line_numbers(
        positioned.withColumn(
            "start", F.when(row_count > 0, F.col("end") - row_count).otherwise(0)
        )
    )


def layout_paged_rows(sheets: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Like ``layout_flowing_rows``, but each sheet starts a new page and an empty sheet produces a blank page."""
    padded_row_count = (
        F.greatest(F.ceil(F.size("rows") / ROWS_PER_PAGE), F.lit(1)) * ROWS_PER_PAGE
    )
    positioned = running_sum(
        _wrap_sheets(sheets, widths),
        ["file_name"],
        "sheet_number",
        padded_row_count,
        "end",
    )
    return _assign_page_and_line_numbers(
        positioned.withColumn("start", F.col("end") - padded_row_count)
    )


def _wrap_sheets(sheets: DataFrame, widths: dict[str, int]) -> DataFrame:
    @F.arrow_udf("array<string>")
    def wrap_lines(batch: pa.Array) -> pa.Array:
        rows = [
            [row for line in lines or [] for row in wrap_text(line, widths)]
            for lines in batch.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.string()))

    unprintable_pattern = (
        "[^\n" + "".join(rf"\x{{{ord(glyph):x}}}" for glyph in widths) + "]"
    )

    def sanitize_and_split(line: Column) -> Column:
        stripped = F.regexp_replace(F.replace(line, F.lit("\r")), r"\n\z", "")
        return F.split(
            F.regexp_replace(stripped, unprintable_pattern, _MISSING_GLYPH), "\n"
        )

    rows = wrap_lines(
        F.flatten(F.transform(F.array_compact("text_lines"), sanitize_and_split))
    )
    deduplicated = sheets.dropDuplicates(["file_name", "sheet_number"])
    return materialize(
        deduplicated.select("file_name", "sheet_number", rows.alias("rows"))
    )


def _assign_page_and_line_numbers(positioned: DataFrame) -> DataFrame:
    rows = positioned.select(
        "file_name", "start", F.posexplode_outer("rows").alias("offset", "row_text")
    )
    row_index = F.col("start") + F.col("offset")
    return rows.select(
        "file_name",
        (F.floor(F.coalesce(row_index, "start") / ROWS_PER_PAGE) + 1)
        .cast("int")
        .alias("page_number"),
        (row_index % ROWS_PER_PAGE + 1).cast("int").alias("line_number"),
        "row_text",
    )
