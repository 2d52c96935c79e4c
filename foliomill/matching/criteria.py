"""Scorer and threshold settings for fuzzy matching."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column

from foliomill.functions.similarity import (
    SHARED_TOKEN_WEIGHT,
    levenshtein_score,
    weighted_score,
)

# Minimum score for two names to count as spelling variants of the same name.
DEFAULT_THRESHOLD = 85

# At or below this score, a label matches text of any length that contains it, so blocking cannot prune any pairs.
_MIN_BLOCKING_THRESHOLD = 60


class Scorer(Enum):
    WEIGHTED = "weighted"
    EDIT_DISTANCE = "edit-distance"


@dataclass(frozen=True)
class MatchCriteria:
    """Match settings: two labels match if their ``scorer`` score is at least ``threshold``.

    By default no match is missed. Setting ``certain_from`` above the threshold trades recall for far
    fewer comparisons: matches scoring below it are usually, but not always, found. Whether a match is found
    depends only on its two labels. At a threshold of 60 or less, all pairs are scored using a tiled join.
    """

    threshold: float = DEFAULT_THRESHOLD
    scorer: Scorer = Scorer.WEIGHTED
    certain_from: float | None = None

    def __post_init__(self):
        if not 0 < self.threshold <= (self.certain_from or self.threshold) <= 100:
            raise ValueError("Expected 0 < threshold <= certain_from <= 100.")

    def reachable_by(self, weight: float) -> bool:
        """Return whether a component of the weighted score with this weight can reach the threshold."""
        return self.scorer is Scorer.WEIGHTED and self.threshold <= weight

    @property
    def shared_word_suffices(self) -> bool:
        return self.reachable_by(SHARED_TOKEN_WEIGHT) and not self.rules_out_nothing

    @property
    def rules_out_nothing(self) -> bool:
        return self.threshold <= _MIN_BLOCKING_THRESHOLD

    def score(self, left: Column | str, right: Column | str) -> Column:
        return (
            weighted_score if self.scorer is Scorer.WEIGHTED else levenshtein_score
        )(left, right)


DEFAULT_CRITERIA = MatchCriteria()
