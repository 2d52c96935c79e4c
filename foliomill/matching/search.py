"""Similarity searches over a label set. Each match has a ``seeker`` (query) id, ``offer`` (target) id and ``score``."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.similarity import SHARED_TOKEN_WEIGHT, uses_partial_ratio
from foliomill.matching import shared_words
from foliomill.matching.candidates import has_dense_candidates, find_candidate_pairs
from foliomill.matching.criteria import MatchCriteria
from foliomill.matching.labels import LabelSet
from foliomill.operators.graph import connected_components
from foliomill.operators.joins import checkpoint_and_measure
from foliomill.session import materialize

_EARLY_THRESHOLDS = (93, 89)
_BEST_OFFER_EXPR = "max_by(offer, struct(score, -offer))"


def find_all_matches(
    labels: LabelSet, criteria: MatchCriteria, carried: Sequence[str] = ()
) -> DataFrame:
    """Return every match once, with each ``carried`` label column as ``seeker_<column>`` and ``offer_<column>``.

    The number of matches on a common word is quadratic in its frequency. The join emits them with all their
    columns, so request columns through ``carried`` rather than joining them on afterwards.
    """
    if not criteria.shared_word_suffices:
        return _described(labels, _score_candidates(labels, criteria), carried)
    length_columns = {
        f"{side}_size": F.length(f"{side}_label") for side in ("seeker", "offer")
    }
    signature_matches = materialize(
        _score_candidates(labels, criteria, **length_columns)
    )
    word_matches = shared_words.find_all_offers(
        labels, carried, without=signature_matches
    ).withColumn("score", F.lit(SHARED_TOKEN_WEIGHT))
    return _described(
        labels, signature_matches.drop(*length_columns), carried
    ).unionByName(word_matches)


def best_matches(
    labels: LabelSet, criteria: MatchCriteria, flag_ties: bool = False
) -> DataFrame:
    """Return each seeker's best match, if any. ``flag_ties`` adds ``tied``, true if another offer scores the same."""
    return _search_by_descending_threshold(
        labels, criteria, partial(_select_best_matches, flag_ties=flag_ties)
    )


def find_best_matches_with_ties(
    labels: LabelSet, criteria: MatchCriteria, weight: str
) -> DataFrame:
    """Like ``best_matches``, but add ``ties``: the sum of the ``weight`` column over all offers with the best score.

    Seekers and offers must be disjoint.
    """
    return _search_by_descending_threshold(
        labels, criteria, partial(_select_best_matches_with_ties, weight=weight)
    )


def cluster_labels(labels: LabelSet, criteria: MatchCriteria) -> DataFrame:
    """Return the label rows, each with its connected component in the match graph as ``group``.

    When candidates are dense, the highest-scoring edges are merged first. The far more numerous
    weaker edges within the resulting groups cannot change the components, so they are never scored.
    """
    for threshold in _EARLY_THRESHOLDS:
        if threshold <= (
            criteria.certain_from or criteria.threshold
        ) or not has_dense_candidates(labels, criteria):
            break
        labels = _merge_linked_groups(labels, MatchCriteria(threshold, criteria.scorer))
    return _merge_linked_groups(labels, criteria).rows


def _merge_linked_groups(labels: LabelSet, criteria: MatchCriteria) -> LabelSet:
    edges = find_all_matches(labels, criteria).selectExpr(
        "seeker AS node", "offer AS other"
    )
    if "group" in labels.rows.columns:
        edges = edges.union(labels.rows.select("id", "group"))
    return labels.with_groups(connected_components(edges))


def _search_by_descending_threshold(
    labels: LabelSet,
    criteria: MatchCriteria,
    search: Callable[[LabelSet, MatchCriteria], DataFrame],
) -> DataFrame:
    """Run ``search``, starting with higher thresholds when candidates are dense.

    Thousands of variants of one name all match each other, but nearly all have a high-scoring match that is
    cheap to find and that later passes cannot improve on. Only unmatched seekers go on to the next pass. Early
    passes never look for matches that the final pass might miss, so they do not change the result.
    """
    early_results = []
    for threshold in _EARLY_THRESHOLDS:
        if threshold <= (
            criteria.certain_from or criteria.threshold
        ) or not has_dense_candidates(labels, criteria):
            break
        matches = checkpoint_and_measure(
            search(labels, MatchCriteria(threshold, criteria.scorer))
        )
        early_results.append(matches.rows)
        labels = labels.without_seekers(matches)
    return reduce(DataFrame.unionByName, early_results, search(labels, criteria))


def _select_best_matches(
    labels: LabelSet, criteria: MatchCriteria, flag_ties: bool
) -> DataFrame:
    matches = _score_candidates(labels, criteria)
    if criteria.shared_word_suffices:
        matches = matches.union(
            _with_shared_word_score(
                shared_words.find_earliest_offers(labels, 2 if flag_ties else 1)
            )
        )
    aggregates = [f"{_BEST_OFFER_EXPR} AS offer", "max(score) AS score"]
    if flag_ties:
        aggregates.append(
            f"{_BEST_OFFER_EXPR} != max_by(offer, struct(score, offer)) AS tied"
        )
    return matches.groupBy("seeker").agg(*map(F.expr, aggregates))


def _select_best_matches_with_ties(
    labels: LabelSet, criteria: MatchCriteria, weight: str
) -> DataFrame:
    matches = _score_candidates(labels, criteria)
    for side in ("seeker", "offer"):
        details = F.expr(
            f"struct({weight} AS weight, words, length(label) AS size) AS {side}_details"
        )
        matches = labels.describe(matches, side, details)
    tie_counts = matches.withColumn("ties", F.col("offer_details.weight"))
    if criteria.shared_word_suffices:
        # Pairs whose score comes from a shared word are counted in per-seeker totals rather than individually.
        is_word_match = F.expr(
            f"score = {SHARED_TOKEN_WEIGHT} AND arrays_overlap(seeker_details.words, offer_details.words)"
        )
        totals = shared_words.sum_offer_weights(labels, weight).withColumn(
            "score", F.lit(SHARED_TOKEN_WEIGHT)
        )
        tie_counts = (
            tie_counts.filter(
                ~(
                    is_word_match
                    & uses_partial_ratio("seeker_details.size", "offer_details.size")
                )
            )
            .unionByName(
                totals.withColumnRenamed("total", "ties"), allowMissingColumns=True
            )
            .unionByName(
                _with_shared_word_score(shared_words.find_earliest_offers(labels)),
                allowMissingColumns=True,
            )
        )
    return (
        tie_counts.groupBy("seeker", "score")
        .agg(F.min("offer").alias("offer"), F.sum("ties").alias("ties"))
        .groupBy("seeker")
        .agg(F.max(F.struct("score", "offer", "ties")).alias("best"))
        .select("seeker", "best.*")
    )


def _score_candidates(
    labels: LabelSet, criteria: MatchCriteria, **derived_columns: Column
) -> DataFrame:
    """Compute exact scores for the signature join's candidates and keep those that reach the threshold.

    ``derived_columns`` are added to the output and may reference ``seeker_label`` and ``offer_label``.
    """
    pairs = find_candidate_pairs(labels, criteria)
    for side in ("seeker", "offer"):
        pairs = labels.describe(pairs, side, F.expr(f"label AS {side}_label"))
    score = criteria.score("seeker_label", "offer_label").alias("score")
    scored = pairs.withColumns(derived_columns).select(
        "seeker", "offer", score, *derived_columns
    )
    return scored.filter(F.col("score") >= criteria.threshold)


def _described(
    labels: LabelSet, matches: DataFrame, carried: Sequence[str]
) -> DataFrame:
    for side in ("seeker", "offer") if carried else ():
        matches = labels.describe(
            matches, side, *(F.col(name).alias(f"{side}_{name}") for name in carried)
        )
    return matches


def _with_shared_word_score(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("seeker", "offer", f"{SHARED_TOKEN_WEIGHT}D AS score")
