"""Match names against a register of people with ``person_id``, ``firstname`` and ``lastname`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import NAME_PARTS, has_name_part, label
from foliomill.functions.text import is_blank
from foliomill.matching.candidates import precompute_signatures
from foliomill.matching.criteria import DEFAULT_CRITERIA, MatchCriteria
from foliomill.matching.labels import OFFERED, SEEKS, LabelSet, LabelSignatures
from foliomill.matching.name_maps import match_names
from foliomill.matching.search import best_matches, find_best_matches_with_ties
from foliomill.matching.shared_words import find_labels_with_offer
from foliomill.operators.joins import lookup_join, checkpoint_and_measure
from foliomill.operators.running import running_sum
from foliomill.session import materialize


def identify(
    names: DataFrame,
    register: DataFrame,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
    count_ties: bool = False,
) -> DataFrame:
    """Add the best ``score``, and the smallest ``person_id`` with that score, to each distinct ``name``.

    Both are null if there is no match. ``count_ties`` adds ``tied_people``, the number of people with that score.
    """
    return _match_to_register(names, _offers(register), criteria, count_ties)


class IndexedRegister:
    """A static register for repeated searches. It is read and grouped, and its signatures computed, only once."""

    def __init__(self, register: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA):
        self._criteria = criteria
        self._offers = checkpoint_and_measure(_offers(register))
        self._signed = precompute_signatures(self._offers, criteria)

    def identify(self, names: DataFrame) -> DataFrame:
        return _match_to_register(
            names, self._offers.rows, self._criteria, False, self._signed
        )


def _offers(register: DataFrame) -> DataFrame:
    person_name = F.struct(*NAME_PARTS)
    return (
        register.filter(has_name_part(person_name))
        .groupBy(label(person_name).alias("label"))
        .agg(
            F.min("person_id").alias("person_id"),
            F.count("*").alias("people"),
            F.lit(OFFERED).alias("role"),
        )
    )


def _match_to_register(
    names: DataFrame,
    offers: DataFrame,
    criteria: MatchCriteria,
    count_ties: bool,
    signatures: LabelSignatures | None = None,
) -> DataFrame:
    """Match names to the register by exact label, then fuzzy match the rest.

    Only identical labels score 100, so a non-blank name with an exact match needs no similarity search.
    """
    labelled = names.select(
        F.struct("*").alias("row"), label(F.col("name")).alias("label")
    )
    joined = materialize(
        labelled.join(
            offers.filter(~is_blank(F.col("label"))).hint("merge"), "label", "left"
        )
    )
    exact_matches = joined.filter("people IS NOT NULL").selectExpr(
        "row", "person_id", "100D AS score", "people AS ties"
    )
    seekers = joined.filter("people IS NULL").select(
        "row", "label", F.lit(SEEKS).alias("role")
    )
    combined = offers.unionByName(seekers, allowMissingColumns=True)
    labels = LabelSet.of(
        combined.withColumn("rank", F.struct("person_id", "row.name")), signatures
    )
    best = (
        find_best_matches_with_ties(labels, criteria, "people")
        if count_ties
        else best_matches(labels, criteria)
    )
    best = labels.describe(best, "offer", F.col("person_id"))
    fuzzy_results = labels.seekers.selectExpr("id AS seeker", "row").join(
        best, "seeker", "left"
    )
    tie_columns = ["coalesce(ties, 0) AS tied_people"] if count_ties else []
    return fuzzy_results.unionByName(
        exact_matches, allowMissingColumns=True
    ).selectExpr("row.*", "person_id", "score", *tie_columns)


def distinct_extracted_names(pages: DataFrame) -> DataFrame:
    """Return each distinct extract with a non-null part as ``name``."""
    return (
        pages.select(F.col("extract").alias("name"))
        .filter(has_name_part(F.col("name")))
        .distinct()
    )


def with_person_ids(pages: DataFrame, identified: DataFrame) -> DataFrame:
    """Add the ``person_id`` and ``score`` of each page's ``extract``, keeping unmatched pages."""
    return lookup_join(
        pages,
        checkpoint_and_measure(
            identified.select(F.col("name").alias("extract"), "person_id", "score")
        ),
        ["extract"],
    )


def find_unregistered_names(
    names: DataFrame, register: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return ``name, rank`` rows for full names with no register match, with their ``match, score`` among themselves."""
    full_names = names.filter(
        ~is_blank(F.col("name.firstname")) & ~is_blank(F.col("name.lastname"))
    )
    unresolved = _exclude_shared_word_matches(full_names, register, criteria)
    unregistered = (
        identify(unresolved, register, criteria)
        .filter(F.col("person_id").isNull())
        .select("name", "rank")
    )
    return match_names(unregistered, criteria)


def _exclude_shared_word_matches(
    names: DataFrame, register: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Drop names that match the register on a shared word, as they count as registered whatever their best match is.

    This is valid only if every register row has a non-null ``person_id``.
    """
    if (
        not criteria.shared_word_suffices
        or not register.filter("person_id IS NULL").isEmpty()
    ):
        return names
    labelled = materialize(names.withColumn("label", label(F.col("name"))))
    matched_labels = find_labels_with_offer(labelled, _offers(register))
    return labelled.join(matched_labels.hint("merge"), "label", "left_anti").drop(
        "label"
    )


def with_new_ids(names: DataFrame, register: DataFrame) -> DataFrame:
    """Assign each row a sequential ``person_id``, starting after the register's maximum id."""
    ordered = materialize(names.withColumn("place", F.monotonically_increasing_id()))
    max_person_id = register.agg(F.max("person_id")).first()[0] or 0
    numbered = running_sum(
        ordered.withColumn("highest", F.lit(max_person_id)),
        ["highest"],
        "place",
        F.lit(1),
        "number",
    )
    return numbered.select(
        *names.columns, (F.col("highest") + F.col("number")).alias("person_id")
    )
