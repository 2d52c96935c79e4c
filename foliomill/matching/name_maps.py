"""Map each extracted name to a preferred spelling.

Matching each name against all earlier names looks sequential. However, every name remains a candidate whether
or not it was matched, so a match depends only on the names ranked before it and can be computed with a self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foliomill.functions.names import normalized_label, has_name_part, label
from foliomill.functions.text import is_blank
from foliomill.matching.criteria import DEFAULT_CRITERIA, MatchCriteria
from foliomill.matching.labels import LabelSet
from foliomill.matching.search import find_all_matches, best_matches, cluster_labels
from foliomill.operators.graph import find_chain_roots
from foliomill.operators.joins import lookup_join, checkpoint_and_measure
from foliomill.operators.pages import PAGE_KEY
from foliomill.session import materialize


def rank_names_by_first_seen(
    pages: DataFrame, order_by: Sequence[str] = tuple(PAGE_KEY)
) -> DataFrame:
    """Return each distinct extract with a non-null part as ``name``, and its minimum ``order_by`` value as ``rank``."""
    return _named(pages).groupBy("name").agg(F.min(F.struct(*order_by)).alias("rank"))


def count_pages_per_name(pages: DataFrame) -> DataFrame:
    """Like ``rank_names_by_first_seen``, but also return each name's ``page_count``."""
    name_pages = _named(pages).select("name", *PAGE_KEY).distinct()
    return name_pages.groupBy("name").agg(
        F.min(F.struct(*PAGE_KEY)).alias("rank"), F.count("*").alias("page_count")
    )


def rank_names_by_frequency(pages: DataFrame) -> DataFrame:
    """Like ``rank_names_by_first_seen``, but rank by descending page count first."""
    return count_pages_per_name(pages).select(
        "name", F.struct((-F.col("page_count")).alias("rarity"), "rank").alias("rank")
    )


def with_labels(names: DataFrame) -> DataFrame:
    """Add each name's ``label``, and the number of names sharing it as ``label_names``."""
    return _with_label(names).withColumn(
        "label_names", F.count("*").over(_same_label_window())
    )


def match_names(
    names: DataFrame,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
    last_namesake: bool = True,
) -> DataFrame:
    """Add the best-scoring earlier-ranked name as ``match``, and its ``score``, to ``name, rank`` rows.

    An unmatched name maps to itself with a null score. Matches are not followed transitively, and ties go to the
    lowest rank. With ``last_namesake``, a best label shared by several names resolves to the last of them.

    An optional integer ``scope`` column restricts matches to the same scope. Rows whose ``role`` column is
    ``OFFERED`` serve only as match targets and are not returned.
    """
    labels = LabelSet.of(_with_label(names))
    target = (
        F.max_by("name", "id").over(_same_label_window("scope"))
        if last_namesake
        else F.col("name")
    )
    return _with_match_targets(labels, criteria, target).select(
        *names.columns, "match", "score"
    )


def match_normalized_names(
    names: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Like ``match_names`` without ``last_namesake``, but ignore case, accents, punctuation and spacing.

    Any number of names can share a normalized label. Only the first needs a similarity search, because it is
    always the best match for the others.
    """
    normalized = materialize(names.withColumn("label", normalized_label(F.col("name"))))
    first_per_label = normalized.groupBy("label").agg(
        F.min("rank").alias("rank"), F.min_by("name", "rank").alias("name")
    )
    matched = _with_match_targets(LabelSet.of(first_per_label), criteria, F.col("name"))
    matches_by_label = checkpoint_and_measure(
        matched.selectExpr("label", "name AS first", "match", "score")
    )
    is_duplicate = "name != first AND label != ''"
    return lookup_join(normalized, matches_by_label, ["label"]).selectExpr(
        *names.columns,
        f"CASE WHEN {is_duplicate} THEN first WHEN name = first THEN match ELSE name END AS match",
        f"CASE WHEN {is_duplicate} THEN 100D ELSE score END AS score",
    )


def with_matches(pages: DataFrame, name_map: DataFrame) -> DataFrame:
    """Add the ``match`` of each page's ``extract``. It is null for pages without a name."""
    return lookup_join(
        pages,
        checkpoint_and_measure(name_map.selectExpr("name AS extract", "match")),
        ["extract"],
    )


def find_similar_names(
    names: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return every matching pair of a ``name`` and an ``earlier`` name, with its ``score``."""
    pairs = find_all_matches(
        LabelSet.of(_with_label(names)), criteria, carried=["name"]
    )
    return pairs.selectExpr("seeker_name AS name", "offer_name AS earlier", "score")


def find_ambiguous_matches(
    names: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the name map rows that need review, with three flags.

    ``chained``: the match itself maps to another name. ``tied``: another label has the same score.
    ``shared_label``: several names share the best-matching label.
    """
    label_aggregates = {
        "first_rank": F.min("rank"),
        "last": F.max_by("name", "rank"),
        "bearers": F.count("*"),
    }
    non_blank = _with_label(names).filter(~is_blank(F.col("label")))
    with_stats = materialize(
        non_blank.withColumns(
            {
                name: agg.over(_same_label_window())
                for name, agg in label_aggregates.items()
            }
        )
    )

    # Ties are between labels, so only the first name per label is included in the search.
    labels = LabelSet.of(with_stats.filter("rank = first_rank"))
    best = checkpoint_and_measure(best_matches(labels, criteria, flag_ties=True))
    matched = lookup_join(
        best.rows,
        best.select(F.expr("seeker AS offer"), F.expr("true AS moves_on")),
        ["offer"],
    )
    matched = labels.describe(
        matched, "offer", F.expr("last AS match"), F.expr("bearers > 1 AS shared_label")
    )
    first_per_label = labels.describe(matched, "seeker", F.col("name")).selectExpr(
        "name",
        "match",
        "score",
        "moves_on IS NOT NULL AND NOT shared_label AS chained",
        "tied",
        "shared_label",
    )
    # Later names with the same label all map to the last one, which maps to itself and so is never chained.
    duplicates = with_stats.filter("rank > first_rank").selectExpr(
        "name", "last", "100D", "false", "false", "true"
    )
    return first_per_label.filter("chained OR tied OR shared_label").union(duplicates)


def resolve_name_roots(name_map: DataFrame) -> DataFrame:
    """Resolve matches transitively, returning ``name``, ``root`` and the number of ``hops``."""
    return find_chain_roots(
        name_map.selectExpr("name AS node", "match AS target")
    ).withColumnRenamed("node", "name")


def cluster_names(names: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Group names into connected components of the match graph, returning ``name, cluster, cluster_size``.

    Each cluster is identified by its earliest-ranked name.
    """
    members = cluster_labels(LabelSet.of(_with_label(names)), criteria)
    clusters = members.groupBy("group").agg(
        F.min_by("name", "id").alias("cluster"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, checkpoint_and_measure(clusters), ["group"]).select(
        "name", "cluster", "cluster_size"
    )


def _named(pages: DataFrame) -> DataFrame:
    return pages.withColumnRenamed("extract", "name").filter(
        has_name_part(F.col("name"))
    )


def _with_label(names: DataFrame) -> DataFrame:
    return names.withColumn("label", label(F.col("name")))


def _same_label_window(*scope_columns: str) -> WindowSpec:
    """Return a window partitioned by ``scope_columns`` and label.

    Partitions stay small: a label can be split into two name parts only at a space, so few names share one.
    """
    return Window.partitionBy(*scope_columns, "label")


def _with_match_targets(
    labels: LabelSet, criteria: MatchCriteria, target: Column
) -> DataFrame:
    """Return the seekers with their best offer's ``target`` as ``match``, falling back to their own name."""
    best = labels.describe(
        best_matches(labels, criteria), "offer", target.alias("match")
    )
    matched = labels.seekers.join(best.withColumnRenamed("seeker", "id"), "id", "left")
    return matched.withColumn("match", F.coalesce("match", "name"))
