"""Jobs that group stored pages by person, reconcile their names and link them to a person registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.names import name_part_columns
from foliomill.matching import people
from foliomill.matching.criteria import DEFAULT_THRESHOLD, MatchCriteria
from foliomill.matching.labels import BOTH, OFFERED
from foliomill.matching.name_maps import (
    rank_names_by_first_seen,
    match_names,
    with_matches,
)
from foliomill.operators.pages import PAGE_KEY, deduplicate_pages
from foliomill.operators.sections import index_by_person, sections, sections_by_match
from foliomill.session import materialize
from foliomill.sources.tables import StoredTable, read_table


def read_stored_names(spark: SparkSession, table: str) -> DataFrame:
    """Select each stored page's extracted name with SQL. The table name is a bound parameter, not interpolated."""
    read_table(spark, table)
    query = "SELECT path, page_number, extract.firstname, extract.lastname FROM IDENTIFIER(:pages)"
    return spark.sql(query, args={"pages": table})


def read_stored_sections(
    spark: SparkSession, table: str, pages_per_part: int | None = None
) -> DataFrame:
    """Group each document's pages and texts by extracted name."""
    return sections(read_table(spark, table), pages_per_part=pages_per_part)


def reconcile(
    spark: SparkSession, table: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return every row of the page ``table``, with the preferred spelling of its name as ``match``."""
    pages = read_table(spark, table)
    return with_matches(pages, _build_name_map(pages, threshold))


def build_reconciled_sections(
    spark: SparkSession, table: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group each document's pages by preferred name and concatenate their text."""
    pages = read_table(spark, table)
    return sections_by_match(
        with_matches(deduplicate_pages(pages), _build_name_map(pages, threshold))
    )


def build_person_index(
    spark: SparkSession, table: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Index the whole archive by preferred name."""
    pages = read_table(spark, table)
    return index_by_person(
        with_matches(deduplicate_pages(pages), _build_name_map(pages, threshold))
    )


def extend_name_map(
    pages: DataFrame, table: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the new names in ``pages`` to the name map in ``table``, and return the updated map.

    The first run creates the map as ``generation`` 0. Later names rank after all stored ones, ordered by
    ``modification_time`` if the pages have that column. Existing rows are never updated or rematched.
    """
    map_table = StoredTable(pages.sparkSession, table)
    existing_map = map_table.read() if map_table.exists() else None
    generation = (
        0
        if existing_map is None
        else 1 + (existing_map.agg(F.max("rank.generation")).first()[0] or 0)
    )
    if "modification_time" not in pages.columns:
        pages = pages.withColumn("modification_time", F.lit(None).cast("timestamp"))
    order_columns = ["generation", "modification_time", *PAGE_KEY]
    names = rank_names_by_first_seen(
        pages.withColumn("generation", F.lit(generation)), order_columns
    )
    if existing_map is None:
        new_matches = match_names(names, MatchCriteria(threshold))
    else:
        existing_names = existing_map.select(
            "name", "rank", F.lit(OFFERED).alias("role")
        )
        new_names = names.join(existing_map, "name", "left_anti").withColumn(
            "role", F.lit(BOTH)
        )
        new_matches = match_names(
            existing_names.union(new_names),
            MatchCriteria(threshold),
            last_namesake=False,
        )
    return map_table.upsert(
        new_matches.select("name", "match", "score", "rank"), ["name"]
    )


def link_people(
    pages: DataFrame,
    registry: DataFrame,
    table: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Overwrite ``table`` with the pages and their ``person_id``, and return each distinct name's registry match."""
    links = materialize(
        people.identify(
            people.distinct_extracted_names(pages),
            registry,
            MatchCriteria(threshold),
            count_ties=True,
        )
    )
    linked_pages = people.with_person_ids(pages, links)
    StoredTable(pages.sparkSession, table).replace(
        linked_pages.select(*pages.columns, "person_id")
    )
    return links


def register_people(
    pages: DataFrame, registry_table: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Insert the people in ``pages`` who are missing from the registry, and return them.

    Names that resemble an earlier unregistered name are written to ``<registry_table>_held_back`` and excluded
    from later runs. The remaining names are then inserted atomically, so the job is idempotent: neither a restart
    nor a rerun changes who is registered.
    """
    registry, held_back = (
        StoredTable(pages.sparkSession, f"{registry_table}{suffix}")
        for suffix in ("", "_held_back")
    )
    names = rank_names_by_first_seen(pages)
    if held_back.exists():
        names = names.join(held_back.read(), "name", "left_anti")
    unregistered = materialize(
        people.find_unregistered_names(names, registry.read(), MatchCriteria(threshold))
    )
    new_people = materialize(
        people.with_new_ids(
            unregistered.filter("score IS NULL").select("name", "rank"), registry.read()
        )
    )
    held_back.upsert(
        unregistered.filter("score IS NOT NULL").select("name", "match", "score"),
        ["name"],
    )
    registry.upsert(
        new_people.select("person_id", *name_part_columns("name")), ["person_id"]
    )
    return new_people


def _build_name_map(pages: DataFrame, threshold: float) -> DataFrame:
    return match_names(rank_names_by_first_seen(pages), MatchCriteria(threshold))
