"""Name matching on a stream of pages that may contain late or duplicate rows."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part
from foliomill.functions.times import utc_date
from foliomill.matching import people
from foliomill.matching.criteria import DEFAULT_CRITERIA, MatchCriteria
from foliomill.matching.name_maps import match_names
from foliomill.session import materialize
from foliomill.sources.tables import StoredTable, read_table, filter_by_keys
from foliomill.streaming.runs import for_each_batch

_POSITION_COLUMNS = ["modification_time", "path", "page_number"]


def maintain_daily_name_maps(
    pages_df: DataFrame,
    checkpoint_dir: str,
    table: str,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Maintain one name map per ``batch_date`` (the UTC date of ``modification_time``) in ``table``, and return it.

    The table stores each name's first occurrence per day, which is enough to recompute a day
    when late data arrives. Days without new rows are not recomputed.
    """

    def upsert_batch(batch_df: DataFrame, _: bool) -> None:
        store = StoredTable(batch_df.sparkSession, table)
        batch_date = utc_date(F.col("modification_time")).alias("batch_date")
        occurrences_df = batch_df.select(
            batch_date,
            F.col("extract").alias("name"),
            F.struct(*_POSITION_COLUMNS).alias("rank"),
        )
        names_df = _first_occurrences(
            occurrences_df.filter(has_name_part(F.col("name")))
        )
        if store.exists():
            names_df = materialize(names_df)
            existing_df = filter_by_keys(
                store.read(), names_df, ["batch_date"], "left_semi"
            )
            names_df = _first_occurrences(
                names_df.union(existing_df.select(names_df.columns))
            )
        matches_df = match_names(
            names_df.withColumn("scope", F.unix_date("batch_date")), criteria
        )
        store.upsert(
            matches_df.select("batch_date", "name", "match", "score", "rank"),
            ["batch_date"],
        )

    for_each_batch(
        pages_df.select(*_POSITION_COLUMNS, "extract"), checkpoint_dir, upsert_batch
    )
    return read_table(pages_df.sparkSession, table)


def link_arriving_pages(
    pages_df: DataFrame,
    register_df: DataFrame,
    checkpoint_dir: str,
    table: str,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Append each page version to ``table`` exactly once, with ``person_id`` and ``score``, and return the table."""
    get_indexed_register = cache(lambda: people.IndexedRegister(register_df, criteria))

    def link_batch(batch_df: DataFrame, maybe_replayed: bool) -> None:
        store = StoredTable(batch_df.sparkSession, table)
        if maybe_replayed and store.exists():
            batch_df = batch_df.join(
                store.read(), _POSITION_COLUMNS, "left_anti"
            ).select(*batch_df.columns)
        batch_df = materialize(batch_df)
        linked_df = people.with_person_ids(
            batch_df,
            get_indexed_register().identify(people.distinct_extracted_names(batch_df)),
        )
        store.append(linked_df.select(*batch_df.columns, "person_id", "score"))

    for_each_batch(
        pages_df.dropDuplicates(_POSITION_COLUMNS), checkpoint_dir, link_batch
    )
    return read_table(pages_df.sparkSession, table)


def _first_occurrences(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy("batch_date", "name").agg(F.min("rank").alias("rank"))
