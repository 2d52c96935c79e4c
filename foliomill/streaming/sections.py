"""Incrementally maintain a sections table from a stream of pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.operators.pages import (
    FILE_KEY,
    PAGE_COLUMNS,
    deduplicate_pages,
    keep_latest_versions,
)
from foliomill.operators.sections import sections
from foliomill.session import materialize
from foliomill.sources.tables import StoredTable, read_table, filter_by_keys
from foliomill.streaming.runs import for_each_batch

_SECTION_KEY = ["path", "modification_time", "extract"]


def maintain_sections(pages: DataFrame, checkpoint: str, table: str) -> DataFrame:
    """Upsert the sections of each file's latest version into ``table`` and return the table.

    The target table is the only state. For each file in a micro-batch, the stored sections are exploded
    into pages, merged with the new pages, and replaced. This keeps page text out of the state store.
    """

    def upsert_batch(batch: DataFrame, _: bool) -> None:
        target = StoredTable(batch.sparkSession, table)
        if target.exists():
            affected_sections = filter_by_keys(
                target.read(), batch, FILE_KEY, "left_semi"
            )
            exploded_pages = F.inline(F.arrays_zip("pages", "contents")).alias(
                "page_number", "content"
            )
            batch = materialize(
                batch.unionByName(
                    affected_sections.select(*_SECTION_KEY, exploded_pages)
                )
            )
        target.upsert(
            sections(deduplicate_pages(keep_latest_versions(batch)), _SECTION_KEY),
            FILE_KEY,
        )

    for_each_batch(
        pages.select(*PAGE_COLUMNS, "modification_time"), checkpoint, upsert_batch
    )
    return read_table(pages.sparkSession, table)
