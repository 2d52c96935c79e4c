import random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from foliomill.matching import candidates, name_maps, people
from foliomill.matching.candidates import find_candidate_pairs, meetings
from foliomill.matching.criteria import MatchCriteria, Scorer
from foliomill.matching.evaluation import threshold_sweep
from foliomill.matching.labels import BOTH, OFFERED, LabelSet
from foliomill.matching.search import find_all_matches
from foliomill.matching.shared_words import find_earliest_offers
from foliomill.matching.signatures import LETTERS, Signer
from foliomill.plans import reconciliation
from foliomill.settings import (
    BROADCAST_BYTES,
    DENSE_CANDIDATES,
    LOOKUP_TILE_ROWS,
    PAIR_TILE_ROWS,
)
from foliomill.sources.tables import StoredTable
from tests import spellings
from tests.helpers import (
    NAME,
    PAGES_SCHEMA,
    assert_rows_equal,
    make_df,
    get_executed_plan,
    collect_rows,
    shuffle_bytes_written,
    shuffle_rows_written,
)
from tests.plain import names as plain

NAME_VARIANTS = spellings.make_name_variants(seed=3, count=22, size=8)
REGISTER_SCHEMA = "person_id long, firstname string, lastname string"


def make_ranked_names_df(spark, names):
    return make_df(
        spark,
        [(name, rank) for rank, name in enumerate(names)],
        f"name {NAME}, rank int",
    )


def make_pages_df(spark, names, path="a.pdf"):
    return make_df(
        spark,
        [(path, page_number, "", name) for page_number, name in enumerate(names, 1)],
        PAGES_SCHEMA,
    )


def assert_name_map(result, expected):
    assert_rows_equal(
        result.select("name", "match", "score"),
        [(name, *match_and_score) for name, match_and_score in expected.items()],
    )


def test_reconcile_matches_names_in_stored_table(spark, table):
    expected = [
        (("Nora", "Quill"), ("Nora", "Quill")),
        (("Nora", "Quil"), ("Nora", "Quill")),
        (("Quill", "Nora"), ("Nora", "Quill")),
        (("NORA", "QUILL"), ("NORA", "QUILL")),
        (("Nora", "Featherstone"), ("Nora", "Quill")),
        (("Jon", "Marsh"), ("Jon", "Marsh")),
        (("John", "Marsh"), ("Jon", "Marsh")),
        (("John", "Marshes"), ("John", "Marsh")),
        (("Mara", "Lind"), ("Mara", "Lind")),
        (("Sara", "Lund"), ("Sara", "Lund")),
        (("Mara", "Lund"), ("Mara", "Lind")),
        (("Alexandria", "Whitfield"), ("Alexandria", "Whitfield")),
        (("Alexandrio", "Whatfiald"), ("Alexandria", "Whitfield")),
        (("Edie Rose", "Park"), ("Edie Rose", "Park")),
        (("Edie", "Rose Park"), ("Edie", "Rose Park")),
        (("Ibsen", None), ("Ibsen", None)),
        ((None, None), None),
        (None, None),
    ]
    pages_df = make_pages_df(spark, [name for name, _ in expected])
    StoredTable(spark, table).replace(pages_df.union(pages_df))
    assert_rows_equal(
        reconciliation.reconcile(spark, table).select("extract", "match"), expected * 2
    )


@pytest.mark.parametrize("threshold", [40, 60, 66, 85, 85.5, 90, 96])
def test_find_similar_names_returns_all_similar_pairs(spark, threshold):
    result = name_maps.find_similar_names(
        make_ranked_names_df(spark, NAME_VARIANTS), MatchCriteria(threshold)
    )
    assert_rows_equal(result, plain.find_similar_pairs(NAME_VARIANTS, threshold))


@pytest.mark.usefixtures("as_if_huge")
def test_tiling_preserves_similar_pairs(spark):
    assert_rows_equal(
        name_maps.find_similar_names(make_ranked_names_df(spark, NAME_VARIANTS)),
        plain.find_similar_pairs(NAME_VARIANTS),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_match_names_avoids_broadcast_and_cartesian_joins(spark):
    result = name_maps.match_names(make_ranked_names_df(spark, NAME_VARIANTS))
    assert_name_map(result, plain.name_map(NAME_VARIANTS))
    assert "Broadcast" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


@pytest.fixture
def as_if_dense(configure):
    configure({PAIR_TILE_ROWS.name: 100, DENSE_CANDIDATES.name: 0})


@pytest.mark.usefixtures("as_if_dense")
def test_closest_first_search_preserves_matches(spark):
    assert_name_map(
        name_maps.match_names(make_ranked_names_df(spark, NAME_VARIANTS)),
        plain.name_map(NAME_VARIANTS),
    )


@pytest.mark.usefixtures("as_if_dense")
def test_closest_first_search_preserves_tie_counts(spark):
    test_ties_in_a_register_count_each_person_once(spark, 85)


@pytest.mark.usefixtures("as_if_dense")
def test_closest_first_linking_preserves_clusters(spark):
    clusters = plain.clusters(
        NAME_VARIANTS,
        [pair[:2] for pair in plain.find_similar_pairs(NAME_VARIANTS, 90)],
    )
    expected = [(name, members[0], len(members)) for name, members in clusters.items()]
    assert_rows_equal(
        name_maps.cluster_names(
            make_ranked_names_df(spark, NAME_VARIANTS), MatchCriteria(90)
        ),
        expected,
    )


def test_approximate_name_map_misses_only_low_scoring_matches(spark):
    exact_map = plain.name_map(NAME_VARIANTS)
    result = name_maps.match_names(
        make_ranked_names_df(spark, NAME_VARIANTS), MatchCriteria(certain_from=90)
    )
    for name, match, score in collect_rows(result.select("name", "match", "score")):
        if exact_map[name][1] is None or exact_map[name][1] >= 90:
            assert (match, score) == exact_map[name]
        elif score is not None:
            assert (
                85
                <= score
                == float(plain.weighted_score(plain.label(name), plain.label(match)))
            )


def test_approximate_name_map_is_independent_of_settings_and_unrelated_names(
    spark, configure
):
    def collect_approximate_matches(names):
        matched_df = name_maps.match_names(
            make_ranked_names_df(spark, names), MatchCriteria(certain_from=90)
        )
        return collect_rows(
            matched_df.filter(f"rank < {len(NAME_VARIANTS)}").orderBy("rank")
        )

    rng = random.Random(0)
    expected = collect_approximate_matches(NAME_VARIANTS)
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x9000)]
    assert (
        collect_approximate_matches(
            [
                *NAME_VARIANTS,
                *(("".join(rng.choices(ideographs, k=6)), "") for _ in range(40_000)),
            ]
        )
        == expected
    )
    configure({PAIR_TILE_ROWS.name: 100, DENSE_CANDIDATES.name: 0})
    assert collect_approximate_matches(NAME_VARIANTS) == expected


def test_transitive_matches_share_root_and_cluster(spark):
    jon = ("Jon", "Marsh")
    john = ("John", "Marsh")
    marshes = ("John", "Marshes")
    nora = (None, "Quill")
    name_map_df = make_df(
        spark,
        [(jon, jon), (john, jon), (marshes, john), (nora, nora)],
        f"name {NAME}, match {NAME}",
    )
    assert_rows_equal(
        name_maps.resolve_name_roots(name_map_df),
        [(jon, jon, 0), (john, jon, 1), (marshes, jon, 2), (nora, nora, 0)],
    )
    clusters_df = name_maps.cluster_names(
        make_ranked_names_df(spark, [marshes, nora, jon, john]), MatchCriteria(90)
    )
    assert_rows_equal(
        clusters_df,
        [(marshes, marshes, 3), (jon, marshes, 3), (john, marshes, 3), (nora, nora, 1)],
    )


def test_frequency_ranking_ignores_duplicate_rows(spark):
    rare_name = ("Jon", "Marsh")
    common_name = ("John", "Marsh")
    rows = [("a", 1, "", rare_name)] * 3 + [
        ("b", 1, "", common_name),
        ("b", 2, "", common_name),
        ("b", 3, "", (None, None)),
    ]
    ranked_df = name_maps.rank_names_by_frequency(make_df(spark, rows, PAGES_SCHEMA))
    assert collect_rows(ranked_df.orderBy("rank").select("name.*")) == [
        common_name,
        rare_name,
    ]


def test_match_names_with_edit_distance_scorer(spark):
    result = name_maps.match_names(
        make_ranked_names_df(spark, NAME_VARIANTS),
        MatchCriteria(scorer=Scorer.EDIT_DISTANCE),
    )
    assert_name_map(result, plain.name_map(NAME_VARIANTS, score=plain.edit_score))


def test_match_normalized_names_agrees_with_reference(spark):
    names = [
        *NAME_VARIANTS,
        ("Zoë", "O'Hara"),
        ("ZOE", "O HARA"),
        ("Zoe\u0308", "o’hara"),
        ("ﬁn", "Ⅳ"),
        ("Fin", "IV"),
    ]
    expected = plain.name_map(names, last_namesake=False, labelled=plain.clean_label)
    assert_name_map(
        name_maps.match_normalized_names(make_ranked_names_df(spark, names)), expected
    )


def test_find_ambiguous_matches_agrees_with_reference(spark):
    result = name_maps.find_ambiguous_matches(
        make_ranked_names_df(spark, NAME_VARIANTS)
    )
    flattened_df = result.select(
        "name.*", "match.*", "score", "chained", "tied", "shared_label"
    )
    assert_rows_equal(flattened_df, plain.find_conflicts(NAME_VARIANTS))


@pytest.mark.parametrize("threshold", [55, 85, 90])
def test_ties_in_a_register_count_each_person_once(spark, threshold):
    register_rows = [
        (900 - index, *name)
        for index, name in enumerate(
            [*NAME_VARIANTS[::2], *NAME_VARIANTS[::6], (None, None)]
        )
    ]
    names_df = make_ranked_names_df(spark, NAME_VARIANTS).drop("rank")
    result = people.identify(
        names_df,
        make_df(spark, register_rows, REGISTER_SCHEMA),
        MatchCriteria(threshold),
        count_ties=True,
    )
    assert_rows_equal(
        result,
        [
            (name, *plain.identify(name, register_rows, threshold))
            for name in NAME_VARIANTS
        ],
    )


@pytest.mark.parametrize(
    "criteria",
    [MatchCriteria(), MatchCriteria(72.5), MatchCriteria(scorer=Scorer.EDIT_DISTANCE)],
)
def test_similarity_join_agrees_with_direct_scoring_on_borderline_pairs(
    spark, criteria
):
    rows = [
        (scope, *pair)
        for scope, pair in enumerate(spellings.make_variant_pairs(4, 4500))
    ]
    pairs_df = make_df(spark, rows, "scope int, left string, right string")
    labels = LabelSet.of(
        pairs_df.selectExpr(
            "scope", "stack(2, left, 2 * scope, right, 2 * scope + 1) AS (label, rank)"
        )
    )
    matches_df = labels.describe(
        find_all_matches(labels, criteria), "seeker", F.col("scope")
    ).select("scope", "score")
    scores = collect_rows(pairs_df.select("scope", criteria.score("left", "right")))
    assert_rows_equal(
        matches_df,
        [(scope, score) for scope, score in scores if score >= criteria.threshold],
    )


def test_common_word_does_not_cause_quadratic_candidate_pairs(spark):
    rng = random.Random(5)
    surnames = {
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 16))).title()
        for _ in range(3000)
    }
    rows = [(f"Maria {surname}", surname) for surname in surnames]
    labels = LabelSet.of(make_df(spark, rows, "label string, rank string"))
    assert find_candidate_pairs(labels, MatchCriteria()).count() < 3 * len(surnames)
    assert find_earliest_offers(labels).count() < 6 * len(surnames)


def test_common_word_pairs_are_not_shuffled(spark, configure):
    configure({BROADCAST_BYTES.name: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(6)
    names = [
        ("Maria", "".join(rng.choices(ascii_lowercase, k=length)).title())
        for length in (4, 10) * 70
    ]
    names += [
        ("Maria", "Lind"),
        ("Maria", "Lindenbaum"),
        ("Maria Lind", "Berg"),
        ("Lind", "Maria"),
        ("Maria", "Lin"),
    ]
    result = name_maps.find_similar_names(make_ranked_names_df(spark, names))
    expected = list(plain.find_similar_pairs(names))
    assert_rows_equal(result, expected)
    assert 0 < shuffle_rows_written(result) < len(expected) / 2


def count_random_candidate_pairs(spark, num_labels, words):
    """Count the unfiltered candidate join rows for labels of random words, excluding self-pairs."""
    rng = random.Random(num_labels)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(words))
        for _ in range(num_labels)
    ]
    labels = LabelSet.of(
        make_df(
            spark, [(text.title(), text) for text in texts], "label string, rank string"
        )
    )
    return meetings(labels, MatchCriteria()).filter("guest_id != host_id").count()


def test_unrelated_long_labels_produce_few_candidate_pairs(spark):
    assert count_random_candidate_pairs(spark, 500, words=10) < 0.02 * 500**2


def test_false_candidate_rate_decreases_as_label_count_grows(spark):
    small_input_rate, large_input_rate = (
        count_random_candidate_pairs(spark, num_labels, words=2) / num_labels**2
        for num_labels in (1000, 30_000)
    )
    assert large_input_rate < small_input_rate / 4 and small_input_rate < 0.05


def test_stored_label_is_not_on_probe_side_of_letter_signature_join(spark):
    rows = [("Nora Quil", 0, OFFERED), ("Nora Quill", 1, BOTH)]
    joined_df = meetings(
        LabelSet.of(make_df(spark, rows, "label string, rank int, role int")),
        MatchCriteria(),
    )
    letter_pairs_df = joined_df.filter(f"route = {LETTERS} AND guest_id != host_id")
    assert_rows_equal(
        letter_pairs_df.select("guest_role", "host_role").distinct(), [(BOTH, OFFERED)]
    )


def test_signature_rows_compress_well_and_isolate_scopes(spark):
    rng = random.Random(7)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2))
        for _ in range(300)
    ]
    rows = [
        (text, f"{scope} {text}", scope)
        for scope in (-1, 0, 1)
        for text in [*texts, texts[0][1:], "", None]
    ]
    labels = LabelSet.of(make_df(spark, rows, "label string, rank string, scope int"))
    pairs_df = find_candidate_pairs(labels, MatchCriteria())
    scope_by_id = dict(collect_rows(labels.rows.select("id", "scope")))
    pair_rows = collect_rows(pairs_df)
    assert {
        (scope_by_id[query_id], scope_by_id[candidate_id])
        for query_id, candidate_id in pair_rows
    } == {(-1, -1), (0, 0), (1, 1)}
    assert shuffle_bytes_written(pairs_df) < 12 * shuffle_rows_written(pairs_df)


def test_shortest_label_length_includes_repeated_words(spark):
    rows = [("Li  Li", 0), ("Nora Quill", 1), (" ", 2), (None, 3)]
    assert LabelSet.of(make_df(spark, rows, "label string, rank int")).shortest == len(
        "Li Li"
    )


def test_extend_name_map_with_null_and_duplicate_rows_agrees_with_reference(
    spark, table
):
    existing_names = NAME_VARIANTS[:100]
    new_pages_df = make_pages_df(spark, [None, *NAME_VARIANTS[80:], (None, None)])
    reconciliation.extend_name_map(make_pages_df(spark, existing_names), table)
    expected = plain.name_map(NAME_VARIANTS, last_namesake=False) | plain.name_map(
        existing_names
    )
    assert_name_map(
        reconciliation.extend_name_map(new_pages_df.union(new_pages_df), table),
        expected,
    )
    assert_name_map(
        reconciliation.extend_name_map(new_pages_df.limit(0), table), expected
    )


def test_indexed_register_reuses_signatures(spark, monkeypatch):
    signer_calls = spark.sparkContext.accumulator(0)

    class CountingSigner(Signer):
        def __call__(self, label):
            signer_calls.add(label == "Nora Quill")
            return super().__call__(label)

    monkeypatch.setattr(candidates, "Signer", CountingSigner)
    register = people.IndexedRegister(
        make_df(spark, [(7, "Nora", "Quill")], REGISTER_SCHEMA)
    )
    for name in (("Nora", "Quil"), ("Quill", "Nora")):
        assert_rows_equal(
            register.identify(make_ranked_names_df(spark, [name])).select(
                "name", "person_id"
            ),
            [(name, 7)],
        )
    assert signer_calls.value == 2


@pytest.fixture
def searched(monkeypatch):
    """Record the query labels passed to the fuzzy search of a register."""
    searched_labels = []
    original_best_matches = people.best_matches

    def spy_best_matches(labels, criteria):
        searched_labels.extend(
            text for (text,) in collect_rows(labels.seekers.select("label"))
        )
        return original_best_matches(labels, criteria)

    monkeypatch.setattr(people, "best_matches", spy_best_matches)
    return searched_labels


def test_exact_register_match_skips_fuzzy_search(spark, searched):
    register_rows = [
        (7, "Nora", "Quill"),
        (7, "Nora", "Quill"),
        (5, "Edie Rose", "Park"),
        (4, "Edie", "Rose Park"),
    ]
    register_rows += [(3, "Ibsen", None), (2, "", ""), (1, None, None)]
    names = [
        ("Nora", "Quill"),
        ("Edie Rose", "Park"),
        ("Ibsen", "None"),
        ("Nora", "Quil"),
        ("", ""),
        ("None", None),
    ]
    expected = [(name, *plain.identify(name, register_rows, 85)) for name in names]
    names_df = make_ranked_names_df(spark, names).drop("rank")
    register_df = make_df(spark, register_rows, REGISTER_SCHEMA)
    assert_rows_equal(people.identify(names_df, register_df, count_ties=True), expected)
    assert_rows_equal(
        people.identify(names_df, register_df), [row[:-1] for row in expected]
    )
    assert sorted(searched) == [" ", "None None", "Nora Quil"]


def test_shared_word_match_skips_fuzzy_search(spark, searched):
    names_df = make_ranked_names_df(
        spark, [("Nora", "Featherstone"), ("Nora", "Marsh"), ("Nora", None), None]
    )
    unregistered_df = people.find_unregistered_names(
        names_df, make_df(spark, [(7, "Nora", "Quill")] * 2, REGISTER_SCHEMA)
    )
    assert_rows_equal(unregistered_df.select("name.*"), [("Nora", "Marsh")])
    assert searched == ["Nora Marsh"]


def test_name_is_unregistered_when_best_match_has_null_id(spark):
    name = ("Nora", "Featherstone")
    register_df = make_df(spark, [(7, "Nora", "Quill"), (None, *name)], REGISTER_SCHEMA)
    assert_rows_equal(
        people.find_unregistered_names(
            make_ranked_names_df(spark, [name]), register_df
        ).select("name.*"),
        [name],
    )


@pytest.mark.parametrize("threshold", [85, 86])
def test_find_unregistered_names_returns_exactly_the_unmatched_full_names(
    spark, configure, threshold
):
    configure({LOOKUP_TILE_ROWS.name: 2})
    register_rows = [
        (index, *name) for index, name in enumerate([*NAME_VARIANTS[::5], (None, None)])
    ]
    full_names = [
        name for name in NAME_VARIANTS if all(part and part.strip() for part in name)
    ]
    unregistered_df = people.find_unregistered_names(
        make_ranked_names_df(spark, NAME_VARIANTS),
        make_df(spark, register_rows, REGISTER_SCHEMA),
        MatchCriteria(threshold),
    )
    expected = [
        name
        for name in full_names
        if plain.identify(name, register_rows, threshold)[0] is None
    ]
    assert_rows_equal(unregistered_df.select("name.*"), expected)


def test_handles_empty_input(spark):
    empty_df = make_ranked_names_df(spark, [])
    assert_rows_equal(name_maps.resolve_name_roots(name_maps.match_names(empty_df)), [])
    assert_rows_equal(name_maps.cluster_names(empty_df, MatchCriteria(90)), [])
    sweep_df = threshold_sweep(
        make_df(spark, [], f"left_name {NAME}, right_name {NAME}, same_person boolean")
    )
    assert_rows_equal(
        sweep_df, [(threshold, 0, 0, 0, None, None) for threshold in range(101)]
    )


def test_extend_name_map_preserves_existing_rows(spark, table):
    john = ("John", "Marsh")
    jon = ("Jon", "Marsh")
    marshe = ("Jon", "Marshe")
    reconciliation.extend_name_map(make_pages_df(spark, [john], "z.pdf"), table)
    for _ in range(2):
        extended_df = reconciliation.extend_name_map(
            make_pages_df(spark, [jon, marshe, john], "a.pdf"), table
        )
        expected = [(john, john, 0), (jon, john, 1), (marshe, jon, 1)]
        assert_rows_equal(
            extended_df.select("name", "match", "rank.generation"), expected
        )


def test_register_people_is_idempotent(spark, table):
    StoredTable(spark, table).replace(
        make_df(spark, [(7, "Nora", "Quill")], REGISTER_SCHEMA)
    )
    pages_df = make_pages_df(
        spark,
        [
            ("Nora", "Quil"),
            ("Jon", "Marsh"),
            ("John", "Marsh"),
            ("Ibsen", " "),
            ("Edie", "Park"),
        ],
    )
    assert reconciliation.register_people(pages_df, table).count() == 2
    assert reconciliation.register_people(pages_df, table).count() == 0
    stored_rows = sorted(collect_rows(spark.table(table)))
    assert [person[0] for person in stored_rows] == [7, 8, 9] and stored_rows[0] == (
        7,
        "Nora",
        "Quill",
    )
    assert {person[1:] for person in stored_rows[1:]} == {
        ("Jon", "Marsh"),
        ("Edie", "Park"),
    }


def test_register_people_does_not_insert_skipped_names_on_rerun(spark, table):
    StoredTable(spark, table).replace(make_df(spark, [], REGISTER_SCHEMA))
    chained_pages_df = make_pages_df(
        spark, [("Jon", "Marsh"), ("John", "Marsh"), ("John", "Marshes")]
    )
    assert [
        reconciliation.register_people(chained_pages_df, table, threshold=90).count()
        for _ in range(2)
    ] == [1, 0]
