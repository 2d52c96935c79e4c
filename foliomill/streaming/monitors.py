"""Streaming aggregations over file deliveries and model requests.

Rows are deduplicated and counted however late they arrive, so there is no watermark: the state holds one
small key per distinct row, distributed evenly across the state store's partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part
from foliomill.functions.times import utc_hour
from foliomill.operators.reply_log import was_answered, with_parsed_names
from foliomill.sources.tables import StoredTable, read_table
from foliomill.streaming.runs import for_each_batch

_REPLY_KINDS = ("failed", "blank", "corrupt", "nameless", "named")


def maintain_file_ledger(
    deliveries_df: DataFrame, originals_df: DataFrame, checkpoint_dir: str, table: str
) -> DataFrame:
    """Upsert one row per delivered path into ``table``, and return it.

    ``state`` (new, unchanged or changed) compares the latest delivery with that path's content in the static
    ``originals_df``. The originals are hashed once, into ``<table>_originals``; file content is never shuffled.
    """
    content_hash = F.sha2("content", 256)
    baseline_store = StoredTable(deliveries_df.sparkSession, f"{table}_originals")
    if not baseline_store.exists():
        baseline_store.replace(
            originals_df.select("path", content_hash.alias("original"))
        )
    baseline_df = baseline_store.read()

    # Streaming does not support distinct counts, so unpivot each delivery into ID and hash rows and deduplicate.
    deduplicated_df = (
        deliveries_df.select("path", "arrival_id", content_hash.alias("sha256"))
        .selectExpr(
            "*",
            "stack(2, true, string(arrival_id), false, sha256) AS (is_delivery, fact)",
        )
        .dropDuplicates(["path", "is_delivery", "fact"])
    )
    path_stats_df = deduplicated_df.groupBy("path").agg(
        F.count_if("is_delivery").alias("deliveries"),
        F.count_if(~F.col("is_delivery")).alias("versions"),
        F.max("arrival_id").alias("last_arrival_id"),
        F.max_by("sha256", "arrival_id").alias("sha256"),
    )

    def upsert_batch(batch_df: DataFrame, _: bool) -> None:
        original_hash = F.col("original")
        state = (
            F.when(original_hash.isNull(), "new")
            .when(original_hash == F.col("sha256"), "unchanged")
            .otherwise("changed")
        )
        updates_df = batch_df.join(baseline_df, "path", "left").select(
            "path", state.alias("state"), *batch_df.columns[1:]
        )
        StoredTable(batch_df.sparkSession, table).upsert(updates_df, ["path"])

    for_each_batch(path_stats_df, checkpoint_dir, upsert_batch, mode="update")
    return read_table(deliveries_df.sparkSession, table)


def maintain_reply_health(
    log_df: DataFrame, checkpoint_dir: str, table: str
) -> DataFrame:
    """Upsert request counts by outcome, per endpoint and UTC hour, into ``table``, and return it."""
    key_cols = ["endpoint", "hour_start"]
    reply_kind = (
        F.when(~was_answered(), "failed")
        .when(F.col("outcome") != "parsed", F.col("outcome"))
        .when(has_name_part(F.col("extract")), "named")
        .otherwise("nameless")
    )
    counts_df = (
        with_parsed_names(log_df)
        .select(
            "request_id",
            "endpoint",
            utc_hour(F.col("requested_at")).alias("hour_start"),
            reply_kind.alias("kind"),
        )
        .dropDuplicates(["request_id"])
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("requests"),
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in _REPLY_KINDS],
        )
    )

    def upsert_batch(batch_df: DataFrame, _: bool) -> None:
        StoredTable(batch_df.sparkSession, table).upsert(batch_df, key_cols)

    for_each_batch(counts_df, checkpoint_dir, upsert_batch, mode="update")
    return read_table(log_df.sparkSession, table)
