"""Reports that match names against each other and against the person registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.names import has_extract, name_part_columns
from foliomill.matching import evaluation, name_maps
from foliomill.matching.criteria import MatchCriteria, Scorer
from foliomill.operators.pages import PAGE_KEY
from foliomill.plans import reconciliation
from foliomill.queries.inputs import (
    register_dataset_table,
    new_scratch_table_name,
    create_working_copy,
)
from foliomill.sources.datasets import read_dataset, repartition_small_scan

# Minimum score for two names to count as similarly spelled; one shared token alone cannot reach it.
_CLOSE_MATCH_THRESHOLD = 90


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct extracted names with their labels, first occurrences and page counts."""
    names = name_maps.with_labels(
        name_maps.count_pages_per_name(_pages(spark, data_dir))
    )
    return names.select(
        *name_part_columns("name"),
        "label",
        *_first_position_columns(),
        "page_count",
        "label_names"
    )


def name_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted similarity score of each labelled name pair."""
    return evaluation.score_pairs(_read_labelled_pairs(spark, data_dir)).select(
        "pair_id", "score"
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matching precision and recall at every threshold."""
    return evaluation.threshold_sweep(_read_labelled_pairs(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each name with every similar earlier name."""
    return _flatten_pairs(name_maps.find_similar_names(_read_names(spark, data_dir)))


def similar_name_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only closely matching name pairs. Excluding pairs that merely share a token keeps the result small."""
    return _flatten_pairs(
        name_maps.find_similar_names(
            _read_names(spark, data_dir), MatchCriteria(_CLOSE_MATCH_THRESHOLD)
        )
    )


def name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name to its most similar earlier name, or to itself if none matches."""
    return _flatten_name_map(name_maps.match_names(_read_names(spark, data_dir)))


def name_map_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name map with fewer comparisons: close matches are always found, weaker ones usually."""
    return _flatten_name_map(
        name_maps.match_names(
            _read_names(spark, data_dir),
            MatchCriteria(certain_from=_CLOSE_MATCH_THRESHOLD),
        )
    )


def name_map_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name map using edit distance, under which one shared token is not enough to match."""
    return _flatten_name_map(
        name_maps.match_names(
            _read_names(spark, data_dir), MatchCriteria(scorer=Scorer.EDIT_DISTANCE)
        )
    )


def name_map_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name map ignoring case, accents, punctuation and whitespace."""
    return _flatten_name_map(
        name_maps.match_normalized_names(_read_names(spark, data_dir))
    )


def name_map_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name map preferring the more frequent spelling over the earlier one."""
    names = name_maps.rank_names_by_frequency(_pages(spark, data_dir))
    return _flatten_name_map(name_maps.match_names(names, last_namesake=False))


def name_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ambiguous matches that need review: chains, ties and shared labels."""
    ambiguous = name_maps.find_ambiguous_matches(_read_names(spark, data_dir))
    return _flatten_name_map(ambiguous, "chained", "tied", "shared_label")


def name_map_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored name map with the names from the incremental page table, and return it."""
    table = new_scratch_table_name(spark, "name_map")
    reconciliation.extend_name_map(_pages(spark, data_dir), table)
    extended = reconciliation.extend_name_map(
        read_dataset(spark, data_dir, "streamed_pages"), table
    )
    return _flatten_name_map(extended, (F.col("rank.generation") > 0).alias("is_new"))


def name_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name to the root of its match chain."""
    roots = name_maps.resolve_name_roots(
        name_maps.match_names(_read_names(spark, data_dir))
    )
    return roots.select(
        *name_part_columns("name"), *name_part_columns("root", "root_"), "hops"
    )


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings connected by close matches, identifying each cluster by its earliest name."""
    clusters = name_maps.cluster_names(
        _read_names(spark, data_dir), MatchCriteria(_CLOSE_MATCH_THRESHOLD)
    )
    return clusters.select(
        *name_part_columns("name"),
        *name_part_columns("cluster", "cluster_"),
        "cluster_size"
    )


def name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored page with the preferred spelling of its name."""
    matched = reconciliation.reconcile(
        spark, register_dataset_table(spark, data_dir, "page_extracts")
    )
    return matched.select(
        *PAGE_KEY, "content", has_extract(), *name_part_columns(), *_match_columns()
    )


def reconciled_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each document's pages by preferred name and concatenate their text."""
    grouped = reconciliation.build_reconciled_sections(
        spark, register_dataset_table(spark, data_dir, "page_extracts")
    )
    return grouped.select(
        "path", *_match_columns(), "pages", "section_text", "spellings"
    )


def person_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive by person, with their spellings, file and page counts, and top file."""
    index = reconciliation.build_person_index(
        spark, register_dataset_table(spark, data_dir, "page_extracts")
    )
    return index.select(
        *_match_columns(), "spellings", "file_count", "page_count", "top_path"
    )


def match_known_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each name to the most similar registered person, and store the linked pages."""
    registry = read_dataset(spark, data_dir, "known_people")
    links = reconciliation.link_people(
        _pages(spark, data_dir), registry, new_scratch_table_name(spark, "linked_pages")
    )
    return links.select(*name_part_columns("name"), "person_id", "score", "tied_people")


def register_new_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the people with no match in the registry, and return them with their assigned IDs."""
    registry_table = create_working_copy(
        read_dataset(spark, data_dir, "known_people"), "people"
    )
    new_people = reconciliation.register_people(_pages(spark, data_dir), registry_table)
    return new_people.select(
        *name_part_columns("name"), "person_id", *_first_position_columns()
    )


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "page_extracts")


def _read_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_dataset(spark, data_dir, "name_pair_labels"))


def _read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_maps.rank_names_by_first_seen(_pages(spark, data_dir))


def _match_columns() -> list[Column]:
    return name_part_columns("match", "match_")


def _first_position_columns() -> list[Column]:
    return [
        F.col("rank.path").alias("first_path"),
        F.col("rank.page_number").alias("first_page"),
    ]


def _flatten_name_map(matches: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return matches.select(
        *name_part_columns("name"), *_match_columns(), "score", *extra_columns
    )


def _flatten_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *name_part_columns("name"), *name_part_columns("earlier", "earlier_"), "score"
    )
