"""Match labels that share a word and differ enough in length to be scored by partial ratio.

Each such pair scores at least ``SHARED_TOKEN_WEIGHT``, and exactly that unless the signature join also finds
it. Common words produce very many pairs, so labels are pre-aggregated by word and length before any join.
Pairs are enumerated only when the caller needs them individually.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.similarity import uses_partial_ratio
from foliomill.functions.text import sorted_words
from foliomill.matching.labels import LabelSet
from foliomill.operators.joins import tiled_join
from foliomill.settings import LOOKUP_TILE_ROWS, PAIR_TILE_ROWS

_MAX_WORDS_FOR_SUBSETS = 6


def find_earliest_offers(labels: LabelSet, limit: int = 1) -> DataFrame:
    """Return ``seeker`` and ``offer`` id pairs that include each seeker's ``limit`` earliest offers."""
    # Spark also applies a window group limit before the shuffle, so common words do not cause skew.
    row_number_sql = "row_number() OVER (PARTITION BY scope, word, offer_size ORDER BY offer) AS place"
    earliest_offers = (
        _explode_words(labels.offers, "offer")
        .selectExpr("*", row_number_sql)
        .filter(f"place <= {limit}")
    )
    pairs = _join_uneven_length_classes(
        labels, _explode_words(labels.seekers, "seeker"), earliest_offers
    )
    return pairs.filter("offer < seeker").select("seeker", "offer")


def find_labels_with_offer(seekers: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each distinct ``label`` in ``seekers`` that has a shared-word match with a ``label`` in ``offers``."""
    word = F.explode(F.array_distinct(sorted_words("label"))).alias("word")
    seeker_words = seekers.select("label", word, F.length("label").alias("seeker_size"))
    offer_lengths = offers.select(
        word, F.length("label").alias("offer_size")
    ).distinct()
    joined = tiled_join(
        seeker_words, offer_lengths, ["word"], LOOKUP_TILE_ROWS.of(seekers.sparkSession)
    )
    return (
        joined.filter(uses_partial_ratio("seeker_size", "offer_size"))
        .select("label")
        .distinct()
    )


def find_all_offers(
    labels: LabelSet, carried: Sequence[str] = (), without: DataFrame | None = None
) -> DataFrame:
    """Return every shared-word pair of ``seeker`` and ``offer`` ids once, with both labels' ``carried`` columns.

    ``without`` lists pairs to exclude, as ``seeker, offer, seeker_size, offer_size``. The exclusions and carried
    columns are attached to the labels before the fan-out join, so the resulting pairs are never shuffled.
    """
    return _join_on_shared_words(
        labels, labels.seekers, labels.offers, carried, without
    )


def sum_offer_weights(labels: LabelSet, weight: str) -> DataFrame:
    """Sum the ``weight`` column of each ``seeker``'s offers as ``total``. Seekers and offers must be disjoint.

    Inclusion-exclusion over word subsets counts each offer once, however many words it shares, without
    enumerating pairs. Labels with many words have too many subsets, so their pairs are enumerated instead.
    """
    seekers, offers = labels.seekers, labels.offers
    has_many_words = F.size("words") > _MAX_WORDS_FOR_SUBSETS
    subset_totals = (
        _explode_word_subsets(offers.filter(~has_many_words), "offer")
        .groupBy("scope", "word", "offer_size")
        .agg(F.expr(f"sum(sign * {weight}) AS total"))
    )
    totals = _join_uneven_length_classes(
        labels,
        _explode_word_subsets(seekers.filter(~has_many_words), "seeker"),
        subset_totals,
    ).select("seeker", "total")
    if labels.most_words > _MAX_WORDS_FOR_SUBSETS:
        pairs = _join_on_shared_words(labels, seekers.filter(has_many_words), offers)
        pairs = pairs.union(
            _join_on_shared_words(
                labels, seekers.filter(~has_many_words), offers.filter(has_many_words)
            )
        )
        totals = totals.union(
            labels.describe(pairs, "offer", F.col(weight)).select("seeker", weight)
        )
    return totals.groupBy("seeker").agg(F.sum("total").alias("total"))


def _join_on_shared_words(
    labels: LabelSet,
    seekers: DataFrame,
    offers: DataFrame,
    carried: Sequence[str] = (),
    without: DataFrame | None = None,
) -> DataFrame:
    """Join seekers to offers on scope, word and offer length.

    Eligible offer lengths are looked up first, so the main join never produces pairs of similar length.
    """
    offer_words = _explode_words(offers, "offer", carried)
    offer_lengths = offer_words.select("scope", "word", "offer_size").distinct()
    seeker_words = _join_uneven_length_classes(
        labels, _explode_words(seekers, "seeker", carried), offer_lengths
    )
    # The join emits a pair once per shared word, so deduplicate by keeping only the first shared word.
    pair_filter = (
        "offer < seeker AND NOT arrays_overlap(seeker_words_before, offer_words_before)"
    )
    if without is not None:
        join_keys = ["seeker", "offer_size"]
        excluded_pairs = without.filter(uses_partial_ratio("seeker_size", "offer_size"))
        excluded_offers = excluded_pairs.groupBy(*join_keys).agg(
            F.collect_list("offer").alias("left_out")
        )
        seeker_words = seeker_words.join(
            excluded_offers.hint("merge"), join_keys, "left"
        )
        pair_filter += " AND (left_out IS NULL OR NOT array_contains(left_out, offer))"
    pairs = tiled_join(
        seeker_words,
        offer_words,
        ["scope", "word", "offer_size"],
        PAIR_TILE_ROWS.of(seekers.sparkSession),
        rows_per_key=labels.count,
        tasks=labels.tasks,
    )
    carried_columns = [
        f"{side}_{name}" for side in ("seeker", "offer") for name in carried
    ]
    return pairs.filter(pair_filter).select("seeker", "offer", *carried_columns)


def _join_uneven_length_classes(
    labels: LabelSet, seekers: DataFrame, length_buckets: DataFrame
) -> DataFrame:
    """Join seekers to a lookup table with one or two rows per word and length, keeping only partial-ratio pairs."""
    tile_rows = LOOKUP_TILE_ROWS.of(seekers.sparkSession)
    joined = tiled_join(
        seekers, length_buckets, ["scope", "word"], tile_rows, rows_per_key=labels.count
    )
    return joined.filter(uses_partial_ratio("seeker_size", "offer_size"))


def _explode_words(
    rows: DataFrame, side: str, carried: Sequence[str] = ()
) -> DataFrame:
    side_columns = (
        f"id AS {side}",
        f"length(label) AS {side}_size",
        f"slice(words, 1, _place) AS {side}_words_before",
    )
    carried_columns = [f"{name} AS {side}_{name}" for name in carried]
    exploded = rows.selectExpr("*", "posexplode(words) AS (_place, _word)")
    return exploded.selectExpr(
        "scope", "_word AS word", *side_columns, *carried_columns
    )


def _explode_word_subsets(rows: DataFrame, side: str) -> DataFrame:
    """Return one row per non-empty subset of a label's words, as ``word``, with its inclusion-exclusion ``sign``."""
    return (
        rows.filter("size(words) > 0")
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(words)) - 1)) AS choice"
        )
        .selectExpr(
            "*",
            f"id AS {side}",
            f"length(label) AS {side}_size",
            "concat_ws(' ', filter(words, (word, place) -> bit_get(choice, place) = 1)) AS word",
            "bit_count(choice) % 2 * 2 - 1 AS sign",
        )
    )
