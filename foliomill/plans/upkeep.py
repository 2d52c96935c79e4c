"""Jobs that incrementally update a stored page table. Each update is atomic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.backends.endpoints import Endpoint
from foliomill.functions.names import has_name_part
from foliomill.functions.paths import strip_path_prefix
from foliomill.operators.documents import OK, PageReader
from foliomill.operators.extraction import with_extract
from foliomill.operators.joins import lookup_join, checkpoint_and_measure
from foliomill.operators.pages import (
    FILE_KEY,
    PAGE_COLUMNS,
    PAGE_KEY,
    as_batch_pages,
    deduplicate_pages,
)
from foliomill.plans.ingest import build_page_rows, text_table_name
from foliomill.session import materialize, task_count
from foliomill.settings import FILES_PER_TASK
from foliomill.sources.tables import StoredTable


def upsert_deliveries(
    deliveries: DataFrame, table: str, reader: PageReader, model: Endpoint
) -> DataFrame:
    """Upsert each path's latest delivery (``arrival_id, path, content``) into an ingested ``table``.

    Only content that is new for its path is parsed. An unreadable delivery is quarantined and leaves
    the stored pages unchanged. Returns the table with an ``action`` column: added, replaced or kept.
    """
    spark = deliveries.sparkSession
    page_table = StoredTable(spark, table)
    text_table = StoredTable(spark, text_table_name(table))
    changed_files = checkpoint_and_measure(
        _find_changed_files(deliveries, text_table.read())
    )
    documents = lookup_join(deliveries, changed_files, ["arrival_id"], "inner").select(
        "path", "action", "content"
    )
    # Deduplicate repeated deliveries after text extraction, because text is cheaper to shuffle than the raw bytes.
    num_partitions = task_count(spark, changed_files.count, FILES_PER_TASK.of(spark))
    read_results = materialize(
        deduplicate_pages(reader(documents).repartition(num_partitions, *PAGE_KEY))
    )
    readable_files = checkpoint_and_measure(
        read_results.groupBy("path", "action")
        .agg(
            F.every((F.col("status") == OK) | F.col("page_number").isNotNull()).alias(
                "readable"
            )
        )
        .filter("readable")
        .drop("readable")
    )
    flagged_results = lookup_join(read_results.drop("action"), readable_files, ["path"])
    accepted_pages = flagged_results.filter(F.col("action").isNotNull()).drop("action")

    # Write the content hashes last, so that after an interruption the same deliveries are simply reprocessed.
    updated_pages = page_table.upsert(
        build_page_rows(accepted_pages, model), FILE_KEY, readable_files.rows
    )
    text_updates = flagged_results.filter(
        F.col("action").isNotNull() | (F.col("status") != OK)
    ).drop("action")
    text_table.upsert(text_updates, FILE_KEY, readable_files.rows)
    return lookup_join(updated_pages, readable_files, ["path"]).fillna(
        "kept", ["action"]
    )


def _find_changed_files(deliveries: DataFrame, stored_texts: DataFrame) -> DataFrame:
    """Return each path's latest ``arrival_id`` and ``action``, unless ``stored_texts`` has that path and hash."""
    known_hashes = stored_texts.select("path", "sha256").distinct()
    known_paths = known_hashes.select(
        "path", F.lit("replaced").alias("action")
    ).distinct()
    return (
        deliveries.groupBy("path")
        .agg(
            F.max(F.struct("arrival_id", F.sha2("content", 256).alias("sha256"))).alias(
                "last"
            )
        )
        .select("path", "last.*")
        .join(known_hashes, ["path", "sha256"], "left_anti")
        .join(known_paths, "path", "left")
        .select("arrival_id", F.coalesce("action", F.lit("added")).alias("action"))
    )


def merge_streamed_pages(
    streamed_pages: DataFrame, table: str, scheme: str
) -> DataFrame:
    """Upsert the latest version of each streamed file into ``table``, replacing all of that file's pages.

    ``scheme`` is the prefix of the streamed paths. Returns the table with an ``origin`` column: stream or batch.
    """
    latest_pages = deduplicate_pages(as_batch_pages(streamed_pages, scheme))
    merged = StoredTable(streamed_pages.sparkSession, table).upsert(
        latest_pages, FILE_KEY
    )
    paths = streamed_pages.select(
        strip_path_prefix(F.col("path"), scheme).alias("path"),
        F.lit("stream").alias("origin"),
    )
    return lookup_join(
        merged, checkpoint_and_measure(paths.distinct()), ["path"]
    ).fillna("batch", ["origin"])


def retry_nameless_pages(spark: SparkSession, table: str, model: Endpoint) -> DataFrame:
    """Retry extraction with ``model`` for pages that have text but no name, and upsert the recovered names.

    Returns the table with an ``action`` column: recovered, still_nameless or kept.
    """
    page_table = StoredTable(spark, table)
    needs_retry = F.col("content").isNotNull() & ~has_name_part(F.col("extract"))
    retried = with_extract(page_table.read().filter(needs_retry), model)
    recovered = materialize(retried.filter(has_name_part(F.col("extract"))))
    recovered_keys = checkpoint_and_measure(
        recovered.select(*PAGE_KEY, F.lit(True).alias("recovered")).distinct()
    )
    flagged_pages = lookup_join(
        page_table.upsert(recovered, PAGE_KEY, recovered_keys.rows),
        recovered_keys,
        PAGE_KEY,
        rows_per_key=1,
    )
    action = (
        F.when(F.col("recovered"), "recovered")
        .when(needs_retry, "still_nameless")
        .otherwise("kept")
    )
    return flagged_pages.select(*PAGE_COLUMNS, action.alias("action"))
