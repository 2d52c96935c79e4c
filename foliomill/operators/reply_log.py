"""Analyze the log of past model requests without calling the model again.

The log has ``request_id``, ``path``, ``page_number``, ``endpoint``, ``requested_at``, ``status_code``
and ``reply``. Rows with the same ``request_id`` are duplicates.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part, name_part_columns
from foliomill.functions.replies import (
    parse_embedded_json,
    parse_name_lenient,
    outcome,
    parse_reply,
    cast_reply_fields,
)
from foliomill.operators.pages import PAGE_KEY, deduplicate_pages


def was_answered() -> Column:
    return F.col("status_code") == HTTPStatus.OK.value


def with_parsed_names(log: DataFrame) -> DataFrame:
    """Parse each reply, adding the parse ``outcome`` and the name as ``extract``."""
    parsed = F.col("_parsed")
    return log.withColumn("_parsed", parse_reply(F.col("reply"))).select(
        *log.columns,
        outcome(parsed).alias("outcome"),
        cast_reply_fields(parsed).alias("extract"),
    )


def repair_names(log: DataFrame) -> DataFrame:
    """Parse successful requests' replies leniently; ``changed`` flags names that differ from strict parsing."""
    replies = (
        with_parsed_names(log.filter(was_answered()))
        .withColumn("entries", parse_embedded_json(F.col("reply")))
        .withColumn("repaired", parse_name_lenient(F.col("entries")))
    )
    is_changed = F.col("repaired") != F.struct(*name_part_columns())
    return replies.select(
        "request_id", *name_part_columns("repaired"), is_changed.alias("changed")
    ).distinct()


def with_page_progress(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Add each page's ``state``, number of ``requests`` and latest usable reply."""
    request_summary = (
        with_parsed_names(log)
        .select(
            *PAGE_KEY,
            "request_id",
            was_answered().alias("answered"),
            _usable_reply().alias("usable"),
        )
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.max("answered").alias("answered"),
            F.max("usable").alias("chosen"),
        )
    )
    state = (
        F.when(F.col("chosen").isNotNull(), "done")
        .when(F.col("answered"), "unparsed")
        .when(F.col("requests").isNotNull(), "failed")
        .otherwise("unasked")
    )
    return (
        deduplicate_pages(pages)
        .join(request_summary, PAGE_KEY, "left")
        .select(
            *pages.columns,
            state.alias("state"),
            F.coalesce("requests", F.lit(0)).alias("requests"),
            "chosen.request_id",
            "chosen.extract",
        )
    )


def select_majority_names(log: DataFrame) -> DataFrame:
    """Return the most frequent name among each page's replies, breaking ties by lowest ``request_id``."""
    vote_counts = (
        with_parsed_names(log.filter(was_answered()))
        .select(*PAGE_KEY, "request_id", "extract")
        .distinct()
        .groupBy(*PAGE_KEY, "extract")
        .agg(
            F.count_if(has_name_part(F.col("extract"))).alias("votes"),
            F.min("request_id").alias("first_request"),
        )
        .filter("votes > 0")
    )
    majority_name = F.min(F.struct(-F.col("votes"), "first_request", "extract"))[
        "extract"
    ]
    return (
        vote_counts.groupBy(*PAGE_KEY)
        .agg(
            majority_name.alias("extract"),
            F.max("votes").alias("winning_votes"),
            F.sum("votes").alias("votes"),
            F.count("*").alias("name_count"),
        )
        .select(*PAGE_KEY, *name_part_columns(), "winning_votes", "votes", "name_count")
    )


def agreement(log: DataFrame) -> DataFrame:
    """For each pair of endpoints, count the pages both answered and those where their latest names match."""
    latest_names = (
        with_parsed_names(log.filter(was_answered()))
        .groupBy(*PAGE_KEY, "endpoint")
        .agg(F.max(_usable_reply())["extract"].alias("extract"))
        .filter(F.col("extract").isNotNull())
    )
    # Each page now has one row per endpoint regardless of its request count, which bounds the self-join.
    pairs = (
        latest_names.alias("a")
        .join(latest_names.alias("b"), PAGE_KEY)
        .filter("a.endpoint < b.endpoint")
    )
    return (
        pairs.groupBy(
            F.col("a.endpoint").alias("endpoint_a"),
            F.col("b.endpoint").alias("endpoint_b"),
        )
        .agg(
            F.count("*").alias("pages_compared"),
            F.count_if(F.col("a.extract") == F.col("b.extract")).alias("pages_agreed"),
        )
        .withColumn("agreement", F.col("pages_agreed") / F.col("pages_compared"))
    )


def _usable_reply() -> Column:
    """Return a struct for a successful, parsed request, or null otherwise. Its ``max`` is the latest request."""
    is_usable = was_answered() & (F.col("outcome") == "parsed")
    return F.when(is_usable, F.struct("requested_at", "request_id", "extract"))
