"""Case-sensitive similarity scores for pairs of labels, from 0 to 100.

Every score is computed with a single division of two integers. Equal fractions therefore produce
identical doubles, so threshold checks and ties are exact.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from foliomill.functions.subsequence import lcs_ratios
from foliomill.functions.text import WHITE_SPACE

# Maximum scores for the full ratio, token sort/set ratio, partial (sliding-window) ratio and partial
# token sort ratio. The last is also the score for sharing a single token.
FULL_RATIO_WEIGHT = 100
TOKEN_RATIO_WEIGHT = 95
PARTIAL_RATIO_WEIGHT = 90
SHARED_TOKEN_WEIGHT = 85.5

# Length ratio thresholds: partial matching applies at or above the first, and loses a third of its weight above the second.
PARTIAL_LENGTH_RATIO = 1.5
EXTREME_LENGTH_RATIO = 8

find_words = re.compile(f"[^{WHITE_SPACE}]+").findall

# (first text, second text, LCS ratio weight, whether to slide the first text over the second)
_Comparison = tuple[str, str, float, bool]


def weighted_score(left: Column | str, right: Column | str) -> Column:
    """Return the maximum of several weighted longest common subsequence (LCS) ratios.

    Labels of similar length are compared by full ratio, token sort ratio and token set ratio. Other labels
    are compared by full ratio and partial ratio, which slides the shorter over the longer; in that case a
    single shared token also counts as a match. A label with no tokens scores 0.
    """
    return _max_comparison_score(_weighted_comparisons, left, right)


def lcs_score(left: Column | str, right: Column | str) -> Column:
    """Return 200 times the LCS length divided by the combined length, or 0 if either label is empty."""
    return _max_comparison_score(
        lambda first, second: [(first, second, FULL_RATIO_WEIGHT, False)], left, right
    )


def levenshtein_score(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein similarity as a percentage of the longer label's length."""
    max_length = F.greatest(F.length(left), F.length(right)).cast("long")
    return F.try_divide(100 * (max_length - F.levenshtein(left, right)), max_length)


def uses_partial_ratio(left_length_col: str, right_length_col: str) -> Column:
    """Return true if labels with the lengths in these columns are compared by partial ratio at full weight."""
    min_length_sql = f"least({left_length_col}, {right_length_col})"
    return F.expr(
        f"greatest({left_length_col}, {right_length_col}) BETWEEN {PARTIAL_LENGTH_RATIO}D * {min_length_sql} AND {EXTREME_LENGTH_RATIO}D * {min_length_sql}"
    )


def _weighted_comparisons(left: str, right: str) -> Iterator[_Comparison]:
    short, long = (left, right) if len(left) <= len(right) else (right, left)
    (short_tokens, short_sorted), (long_tokens, long_sorted) = _sort_tokens(
        short
    ), _sort_tokens(long)
    if not short_tokens or not long_tokens:
        return
    yield short, long, FULL_RATIO_WEIGHT, False
    shared_tokens = {token: None for token in short_tokens if token in long_tokens}
    if len(long) < PARTIAL_LENGTH_RATIO * len(short):
        short_set_text = " ".join(shared_tokens | short_tokens)
        long_set_text = " ".join(shared_tokens | long_tokens)
        for first, second in {
            (short_sorted, long_sorted),
            (short_set_text, long_set_text),
        } - {(short, long)}:
            yield first, second, TOKEN_RATIO_WEIGHT, False
        if shared_tokens:
            yield " ".join(shared_tokens), min(
                short_set_text, long_set_text, key=len
            ), TOKEN_RATIO_WEIGHT, False
        return
    scale_numerator = 2 if len(long) > EXTREME_LENGTH_RATIO * len(short) else 3
    yield short, long, PARTIAL_RATIO_WEIGHT * scale_numerator / 3, True
    if shared_tokens:
        yield min(shared_tokens), min(
            shared_tokens
        ), SHARED_TOKEN_WEIGHT * scale_numerator / 3, False
        return
    for first, second in (short_sorted, long_sorted), (long_sorted, short_sorted):
        if len(first) <= len(second):
            yield first, second, SHARED_TOKEN_WEIGHT * scale_numerator / 3, True


@lru_cache(maxsize=1 << 15)
def _sort_tokens(label: str) -> tuple[dict[str, None], str]:
    """Sort a label's tokens and return them both as an ordered set and as a string that keeps duplicates."""
    tokens = sorted(find_words(label))
    return dict.fromkeys(tokens), " ".join(tokens)


def _max_comparison_score(
    generate_comparisons: Callable[[str, str], Iterable[_Comparison]],
    left: Column | str,
    right: Column | str,
) -> Column:
    """Return each row's highest comparison score. Python collects a batch's comparisons; NumPy scores them in bulk."""

    @F.arrow_udf(DoubleType())
    def score(left_labels: pa.Array, right_labels: pa.Array) -> pa.Array:
        comparisons_by_mode = {False: [], True: []}
        for row, labels in enumerate(
            zip(left_labels.to_pylist(), right_labels.to_pylist(), strict=True)
        ):
            for first, second, weight, sliding in (
                generate_comparisons(*labels) if all(labels) else ()
            ):
                comparisons_by_mode[sliding].append((row, first, second, 2 * weight))
        max_scores = np.zeros(len(left_labels))
        for sliding, comparisons in comparisons_by_mode.items():
            if comparisons:
                rows, *arguments = zip(*comparisons, strict=True)
                np.maximum.at(max_scores, list(rows), lcs_ratios(*arguments, sliding))
        return pa.array(max_scores)

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on the score.
    return score.asNondeterministic()(left, right)
