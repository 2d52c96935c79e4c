"""Jobs that store model replies and rebuild the page table from the reply log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.backends.endpoints import Endpoint
from foliomill.functions.prompts import PRIMARY_CHARACTER_PROMPT, prompt
from foliomill.operators.inference import with_deduplicated_replies
from foliomill.operators.pages import PAGE_COLUMNS, PAGE_KEY, deduplicate_pages
from foliomill.operators.reply_log import with_page_progress
from foliomill.session import materialize
from foliomill.sources.tables import StoredTable


def store_replies(
    pages: DataFrame,
    table: str,
    endpoint: Endpoint,
    instruction: str = PRIMARY_CHARACTER_PROMPT,
) -> DataFrame:
    """Overwrite ``table`` with each page's ``endpoint``, ``status`` and raw ``reply``, and return it."""
    pages_with_replies = with_deduplicated_replies(
        pages, prompt(F.col("content"), instruction), endpoint
    )
    replies = pages_with_replies.select(
        *PAGE_KEY, F.lit(endpoint.name).alias("endpoint"), "status", "reply"
    )
    return StoredTable(pages.sparkSession, table).replace(deduplicate_pages(replies))


def rebuild_pages(
    texts: DataFrame, log: DataFrame, table: str, pending_table: str
) -> DataFrame:
    """Rebuild the page ``table`` using only logged replies, and write the pages to retry to ``pending_table``.

    Returns every page with its ``state``, its number of ``requests`` and the selected ``request_id``.
    """
    spark = texts.sparkSession
    progress = materialize(with_page_progress(texts, log))
    StoredTable(spark, table).replace(progress.select(PAGE_COLUMNS))
    StoredTable(spark, pending_table).replace(
        progress.filter(F.col("state") != "done").select(*PAGE_KEY, "state")
    )
    return progress
