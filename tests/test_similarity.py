from functools import cache

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.functions.similarity import levenshtein_score, weighted_score
from foliomill.functions.subsequence import lcs_ratios
from foliomill.matching.criteria import MatchCriteria, Scorer
from foliomill.matching.signatures import PartnerLengths, Signer
from foliomill.matching.sketches import Sketch, covering_masks
from tests import spellings
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.plain import names as plain

TEXT_STRATEGY = st.text("abc \0𠮷", min_size=1, max_size=90)
ALL_BITS = 2**64 - 1


@given(TEXT_STRATEGY, TEXT_STRATEGY)
@settings(deadline=None)
def test_reference_lcs_matches_recursive_definition(left, right):
    @cache
    def recursive_lcs_length(a, b):
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + recursive_lcs_length(a[1:], b[1:])
        return max(recursive_lcs_length(a[1:], b), recursive_lcs_length(a, b[1:]))

    assert plain.lcs_length(left, right) == recursive_lcs_length(left, right)


@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=8))
@settings(deadline=None)
def test_batched_lcs_ratios_match_per_pair_reference(pairs):
    full_ratios = lcs_ratios(
        *zip(*pairs, strict=True), [200] * len(pairs), sliding=False
    )
    assert full_ratios.tolist() == [float(plain.ratio(*pair)) for pair in pairs]
    short_long_pairs = [
        (min(pair, key=len), max(pair, key=len) + "a") for pair in pairs
    ]
    partial_ratios = lcs_ratios(
        *zip(*short_long_pairs, strict=True), [200] * len(pairs), sliding=True
    )
    assert partial_ratios.tolist() == [
        float(plain.partial_ratio(*pair)) for pair in short_long_pairs
    ]


def test_weighted_score_matches_known_values(spark):
    cases = [
        ("Nora Quill", "Nora Quil", 1800 / 19),
        ("Nora Quill", "Quill Nora", 95),
        ("Nora Quill", "Nora Featherstone", 85.5),
        ("Nora Quill", "Dr. Nora Quill-Park", 90),
        ("Alexandria Whitfield", "Alexandrio Whatfiald", 85),
        ("Bo Li", "Bo Li " + "x" * 35, 60),
        (" ", " ", 0),
        (None, "Nora", 0),
    ]
    pairs_df = make_df(spark, cases, "left string, right string, expected double")
    assert_rows_equal(
        pairs_df.select("left", "right", weighted_score("left", "right")), cases
    )


def test_scores_match_exact_fraction_reference(spark):
    pairs_df = make_df(
        spark, list(spellings.make_variant_pairs(1, 3000)), "left string, right string"
    )
    scored_df = pairs_df.select(
        "*", weighted_score("left", "right"), levenshtein_score("left", "right")
    )
    for left, right, weighted, levenshtein in collect_rows(scored_df):
        assert (weighted, levenshtein) == (
            float(plain.weighted_score(left, right)),
            float(plain.edit_score(left, right)),
        )


@given(st.sets(st.integers(0, 63), max_size=26), st.sampled_from([16, 64, 512]))
@settings(deadline=None)
def test_masks_cover_any_difference_within_hamming_radius(bit_positions, budget):
    differing_bits = sum(1 << bit for bit in bit_positions)
    assert any(
        not mask & differing_bits for mask in covering_masks(len(bit_positions), budget)
    )


@given(st.sets(st.integers(0, 63), max_size=11), st.sampled_from([16, 64, 512]))
@settings(deadline=None)
def test_nested_masks_cover_any_difference_within_hamming_radius(bit_positions, budget):
    differing_bits = sum(1 << bit for bit in bit_positions)
    assert any(
        not mask & differing_bits
        for mask in covering_masks(len(bit_positions), budget, nested=True)
    )


def test_nested_masks_are_subset_of_larger_radius_masks():
    for radius in range(3, 8):
        assert set(covering_masks(radius, 512, nested=True)) < set(
            covering_masks(radius + 1, 512, nested=True)
        )


@pytest.mark.parametrize("budget", [16, 41, 512])
@pytest.mark.parametrize("threshold", [66, 85, 93, 100])
def test_texts_of_any_lengths_share_signature_at_max_allowed_edits(threshold, budget):
    def get_signatures(text, is_build_side, partners=None):
        return set(
            Signer(MatchCriteria(threshold), is_build_side, budget, partners=partners)(
                text
            )[0].signatures
        )

    rng = random.Random(budget)
    distinct_bit_chars = [chr(0x4E00 + bit) for bit in range(64)]
    for long_length in range(1, 45):
        for short_length in range(1, long_length + 1):
            min_overlap = -(-threshold * (short_length + long_length) // 200)
            if min_overlap > short_length:
                continue
            letters = "".join(
                rng.sample(distinct_bit_chars, short_length + long_length - min_overlap)
            )
            short_text = letters[:short_length]
            long_text = letters[-long_length:]
            assert get_signatures(short_text, False) & get_signatures(long_text, True)
            for query, candidate in (short_text, long_text), (long_text, short_text):
                shared_signatures = get_signatures(
                    query, False, PartnerLengths.ALL
                ) & get_signatures(candidate, True, PartnerLengths.ALL)
                assert shared_signatures or get_signatures(
                    candidate, False, PartnerLengths.NONE
                ) & get_signatures(query, True, PartnerLengths.NONE)


@given(TEXT_STRATEGY, st.characters(), TEXT_STRATEGY)
def test_single_insertion_changes_bounded_number_of_sketch_bits(prefix, char, suffix):
    def count_missing_bits(bits, other_bits):
        return (bits & ~other_bits & ALL_BITS).bit_count()

    short_sketch = Sketch.of(prefix + suffix)
    long_sketch = Sketch.of(prefix + char + suffix)
    assert (
        count_missing_bits(short_sketch.letters, long_sketch.letters) == 0
        and count_missing_bits(long_sketch.letters, short_sketch.letters) <= 1
    )
    assert (
        count_missing_bits(short_sketch.pairs, long_sketch.pairs) <= 1
        and count_missing_bits(long_sketch.pairs, short_sketch.pairs) <= 2
    )
    assert Sketch.of(f"{prefix} {suffix}") == Sketch.of(f"{suffix} {prefix}")


@pytest.mark.parametrize("scorer", Scorer)
def test_matching_labels_share_signature(scorer):
    def get_signatures(criteria, text, is_build_side):
        return {
            signature
            for group in Signer(criteria, is_build_side, 32)(text)
            for signature in group.signatures
        }

    num_checked = 0
    for left, right in spellings.make_variant_pairs(2, 4000):
        score = (
            plain.weighted_score if scorer is Scorer.WEIGHTED else plain.edit_score
        )(left, right)
        if score <= 60 or (score == 85.5 and set(left.split()) & set(right.split())):
            continue
        for threshold in {float(score), min(float(score), 85)}:
            criteria = MatchCriteria(threshold, scorer)
            orderings = (left, right), (right, left)
            assert any(
                get_signatures(criteria, probe_label, False)
                & get_signatures(criteria, build_label, True)
                for probe_label, build_label in orderings
            )
            num_checked += 1
    assert num_checked > 1000


@pytest.mark.parametrize("shared", [0, 1, 2])
def test_long_labels_share_signature_regardless_of_shared_words(shared):
    rng, num_high_scores = random.Random(shared), 0
    for _ in range(300):
        words = [
            "".join(rng.choices(spellings.ALPHABETS[2], k=rng.randint(4, 30)))
            for _ in range(5)
        ]
        variant_words = words[:shared] + [
            word[:2] + "-" + word[3:] for word in words[shared:]
        ]
        left = " ".join(words)
        right = " ".join(rng.sample(variant_words, 5))
        score = float(plain.weighted_score(left, right))
        probe_signer, build_signer = (
            Signer(MatchCriteria(score), is_build_side, 16)
            for is_build_side in (False, True)
        )
        assert set(probe_signer(left)[0].signatures) & set(
            build_signer(right)[0].signatures
        )
        num_high_scores += score > 80
    assert num_high_scores > 250


@pytest.mark.parametrize(
    "arguments", [{"threshold": 0}, {"threshold": 101}, {"certain_from": 80}]
)
def test_invalid_criteria_raise_value_error(arguments):
    with pytest.raises(ValueError, match="threshold"):
        MatchCriteria(**arguments)
