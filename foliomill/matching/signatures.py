"""Blocking signatures for labels: any two matching labels are guaranteed to share at least one.

Each way in which two labels can reach the threshold has its own blocking strategy, called a route. Within a
route, one label (the guest) is approximately contained in the other (the host), and at least one guest signature
equals a host signature. Signatures depend on the whole label, so a common first name does not create a hot bucket.

No route covers labels of very different lengths that only share a word; see ``shared_words``.
"""

from dataclasses import dataclass
from enum import Flag, auto
from functools import cache
from math import ceil
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from foliomill.functions import similarity
from foliomill.matching import pieces
from foliomill.matching.criteria import MatchCriteria, Scorer
from foliomill.matching.sketches import Sketch, covering_masks

LETTERS, WORDS, FRAGMENTS = range(3)

# Keeps floating-point error from tightening a bound.
TOLERANCE = 1e-9

_GRAM_SIZES = (12, 8, 4, 2, 1)
# At this many edits or more, masks would retain too few bits to distinguish labels.
_LONG_LABEL_EDITS = 12


class Signatures(NamedTuple):
    """The signatures of one text for one route. Up to ``spare`` guest characters may be missing from a host."""

    route: int
    sketch: Sketch
    spare: int
    signatures: list[int]


class PartnerLengths(Flag):
    """The relative lengths of the candidates that a text's masks must cover. Both flags include equal lengths."""

    NONE = 0
    SHORTER = auto()
    LONGER = auto()
    ALL = SHORTER | LONGER


@dataclass(frozen=True)
class Signer:
    """Generate guest or host signatures for labels whose words span at least ``shortest`` characters.

    By default, guest masks cover longer texts and host masks cover shorter ones; ``partners`` overrides this.
    """

    criteria: MatchCriteria
    for_host: bool
    mask_budget: int
    shortest: int = 1
    partners: PartnerLengths | None = None

    def __call__(self, label: str) -> list[Signatures]:
        if self.criteria.rules_out_nothing:
            return [Signatures(LETTERS, Sketch.of(label), 0, [0])]
        if self.criteria.scorer is Scorer.EDIT_DISTANCE:
            return [self._by_letters(Sketch.of(label), [label], None)]
        words = sorted(similarity.find_words(label))
        if not words:
            return []
        token_sort_text = " ".join(words)
        token_set_text = " ".join(dict.fromkeys(words))
        sketches = {
            text: Sketch.of(text) for text in {label, token_sort_text, token_set_text}
        }
        signatures = [
            self._by_letters(
                sketch,
                [text for text in sketches if sketches[text] == sketch],
                token_set_text,
            )
            for sketch in set(sketches.values())
        ]
        if self.criteria.reachable_by(similarity.TOKEN_RATIO_WEIGHT):
            signatures.append(self._by_words(token_set_text, sketches[token_set_text]))
        weights = {
            token_sort_text: similarity.SHARED_TOKEN_WEIGHT,
            label: similarity.PARTIAL_RATIO_WEIGHT,
        }
        weights = {
            text: weight
            for text, weight in weights.items()
            if self.criteria.reachable_by(weight)
        }
        if self.for_host:
            original = sketches[label]
            token_sorted = sketches[token_sort_text]
            merged = Sketch(
                original.span,
                original.letters | token_sorted.letters,
                original.pairs | token_sorted.pairs,
            )
            return [*signatures, self._by_all_grams(list(weights), merged)]
        return signatures + [
            self._by_chosen_grams(text, weight, sketches[text])
            for text, weight in weights.items()
        ]

    def _by_letters(
        self, sketch: Sketch, texts: list[str], token_set_text: str | None
    ) -> Signatures:
        """Build signatures for whole-label matches in any word order; ``texts`` holds the orderings to compare.

        Such labels have nearly the same characters, so their sketches differ in only a few bits and are equal
        under one of the masks for their two lengths. Long labels use n-grams from ``pieces`` instead.
        """
        certain_from = (
            self.criteria.certain_from or self.criteria.threshold
        ) - TOLERANCE
        masks, sizes = _masks_and_gram_sizes(self, sketch.span, certain_from)
        grams = [
            gram
            for size in sizes
            for text in texts
            for gram in self._grams(text, size, certain_from, token_set_text)
        ]
        signatures = [
            (sketch.letters & mask) ^ salt for mask, salt in masks
        ] + _hash_texts(grams, LETTERS)
        max_deletions = _max_deletions(
            sketch.span, self.criteria.threshold / similarity.FULL_RATIO_WEIGHT
        )
        return Signatures(LETTERS, sketch, max_deletions, signatures)

    def _grams(
        self, text: str, size: int, threshold: float, token_set_text: str | None
    ) -> list[str]:
        use_token_set = (
            text == token_set_text and threshold <= similarity.TOKEN_RATIO_WEIGHT
        )
        if not self.for_host:
            grams = pieces.guest_grams(text, size)
            return (
                grams + pieces.guest_grams_of_set(text.split(" "), size)
                if use_token_set
                else grams
            )
        grams = pieces.host_grams(text, _max_edits_for_span(len(text), threshold), size)
        if use_token_set:
            edits = _max_edits_for_span(
                len(text),
                threshold
                * similarity.FULL_RATIO_WEIGHT
                / similarity.TOKEN_RATIO_WEIGHT,
            )
            grams += pieces.host_grams_of_set(text.split(" "), edits, size)
        return grams

    def _by_words(self, token_set_text: str, sketch: Sketch) -> Signatures:
        """Build signatures for labels of similar length whose shared words make up nearly all of the guest.

        The signature is the two longest shared words, padded with an empty word if there is only one. A guest
        emits only the pairs it can reach by dropping longer words within its deletion budget.
        """
        max_deletions = _max_deletions(
            len(token_set_text), self.criteria.threshold / similarity.TOKEN_RATIO_WEIGHT
        )
        words = [*sorted(token_set_text.split(" "), key=len, reverse=True), ""]
        pairs, prefix_length = [], -1
        for index, second in enumerate(words):
            first_words = [
                first
                for first in words[:index]
                if self.for_host or prefix_length - len(first) <= max_deletions
            ]
            pairs += [f"{first} {second}" for first in first_words]
            prefix_length += len(second) + 1
        return Signatures(WORDS, sketch, max_deletions, _hash_texts(pairs, WORDS))

    def _by_chosen_grams(self, text: str, weight: float, sketch: Sketch) -> Signatures:
        """Build signatures for a guest that, as is or token-sorted, is an approximate substring of a longer host.

        The guest is split into enough segments that one of them has at most one edit. Deleting the right
        character from that segment yields a contiguous or gapped n-gram of the host.
        """
        edits = _max_window_edits(len(text), self.criteria.threshold, weight)
        width, gram_size = _piece_width_and_gram_size(len(text), edits)
        window_size, grams = gram_size + (edits > 0), []
        for offset in range(0, len(text) - width + 1, width):
            segment = text[offset : offset + width]
            # An n-gram around a space spans two words, so it is far more selective than one within a common word.
            start = max(
                min(segment.find(" ") - window_size // 2, width - window_size), 0
            )
            window = segment[start : start + window_size]
            grams += (
                [window[:skip] + window[skip + 1 :] for skip in range(window_size)]
                if edits
                else [window]
            )
        return Signatures(
            FRAGMENTS, sketch, edits, _hash_texts(grams, FRAGMENTS + (edits > 1))
        )

    def _by_all_grams(self, texts: list[str], sketch: Sketch) -> Signatures:
        """Build host signatures from every n-gram that ``_by_chosen_grams`` could select for a guest."""
        signatures = []
        for gram_size, gapped in _gram_shapes(
            sketch.span, self.shortest, self.criteria.threshold
        ):
            grams = [
                text[start : start + gram_size + gapped]
                for text in texts
                for start in range(len(text) - gram_size + 1)
            ]
            if gapped:
                grams = [
                    window[:gap] + window[gap + 1 :]
                    for window in grams
                    for gap in range(1, gram_size + 1)
                ]
            signatures += _hash_texts(grams, FRAGMENTS + gapped)
        return Signatures(FRAGMENTS, sketch, 0, signatures)


def _max_window_edits(span: int, threshold: float, weight: float) -> int:
    """Return the maximum number of insertions and deletions between a text and a matching window."""
    return int(2 * span * (1 - threshold / weight) + TOLERANCE)


def _piece_width_and_gram_size(span: int, edits: int) -> tuple[int, int]:
    """Return the width of a guest's segments and the largest n-gram size that fits in one."""
    width = span // (edits // 2 + 1)
    return width, next(
        gram_size for gram_size in _GRAM_SIZES if gram_size + (edits > 0) <= width
    )


@cache
def _gram_shapes(size: int, shortest: int, threshold: float) -> set[tuple[int, bool]]:
    """Return the n-gram sizes of all possible guests, each with whether the host's n-gram may have a gap."""
    max_guest_spans = {
        similarity.PARTIAL_RATIO_WEIGHT: int(size / similarity.PARTIAL_LENGTH_RATIO),
        similarity.SHARED_TOKEN_WEIGHT: size,
    }
    return {
        (_piece_width_and_gram_size(guest_span, edits)[1], edits > 1)
        for weight, max_span in max_guest_spans.items()
        if threshold <= weight
        for guest_span in range(shortest, max_span + 1)
        for edits in [_max_window_edits(guest_span, threshold, weight)]
    }


@cache
def _masks_and_gram_sizes(
    signer: Signer, span: int, threshold: float
) -> tuple[list[tuple[int, int]], set[int]]:
    """Return a text's salted masks, plus n-gram sizes for pairs whose longer text is too long for masks."""
    host_spans = (
        [span]
        if signer.for_host
        else _partner_spans(span, PartnerLengths.LONGER, threshold)
    )
    edits = {
        host_span: _max_edits_for_span(host_span, threshold) for host_span in host_spans
    }
    radii = {radius for radius in edits.values() if radius < _LONG_LABEL_EDITS}
    sizes = {
        pieces.gram_size(host_span, radius)
        for host_span, radius in edits.items()
        if radius not in radii
    }
    if signer.criteria.certain_from:
        # A full mask family per host radius is more than the recall guarantee needs, and finds most weaker matches too.
        masks = {
            f"{radius} {mask}": mask
            for radius in radii
            for mask in covering_masks(radius, signer.mask_budget)
        }
    else:
        masks = {str(mask): mask for mask in _required_masks(signer, span, threshold)}
    return [
        (mask, *_hash_texts([name], LETTERS)) for name, mask in masks.items()
    ], sizes


def _required_masks(signer: Signer, span: int, threshold: float) -> set[int]:
    """Return the masks a text needs. A pair's radius depends on its combined length, so both texts share a family."""
    default_partners = (
        PartnerLengths.SHORTER if signer.for_host else PartnerLengths.LONGER
    )
    radii = {
        _max_edits_for_total_span(span + partner_span, threshold)
        for partner_span in _partner_spans(
            span,
            default_partners if signer.partners is None else signer.partners,
            threshold,
        )
        if _max_edits_for_span(max(span, partner_span), threshold) < _LONG_LABEL_EDITS
    }
    return {
        mask
        for radius in radii
        for mask in covering_masks(radius, signer.mask_budget, nested=True)
    }


def _partner_spans(span: int, partners: PartnerLengths, threshold: float) -> range:
    """Return the range of lengths, restricted by ``partners``, that can match a text as a whole."""
    max_length_ratio = 200 / threshold - 1
    min_span = (
        ceil(span / max_length_ratio) if PartnerLengths.SHORTER in partners else span
    )
    max_span = (
        int(span * max_length_ratio) if PartnerLengths.LONGER in partners else span
    )
    return range(min_span, max_span + 1) if partners else range(0)


def _max_edits_for_total_span(total_span: int, threshold: float) -> int:
    """Return the maximum indel distance between matching texts whose combined length is at most ``total_span``."""
    return max(
        length - 2 * ceil(threshold * length / 200)
        for length in (total_span - 1, total_span)
    )


@cache
def _max_edits_for_span(span: int, threshold: float) -> int:
    """Return the maximum indel distance between a text and a match of equal or shorter length."""
    total_spans = np.arange(span + 1, 2 * span + 1)
    min_lcs = np.ceil(threshold * total_spans / 200)
    return int((total_spans - 2 * min_lcs)[min_lcs <= total_spans - span].max())


def _max_deletions(span: int, ratio: float) -> int:
    """Return how many characters can be deleted from a text before its LCS ratio with the result drops below ``ratio``."""
    return int(span * (1 - ratio / (2 - ratio)) + TOLERANCE)


def _hash_texts(texts: list[str], seed: int) -> list[int]:
    return [xxh3_64_intdigest(text, seed) >> 1 for text in set(texts)]
