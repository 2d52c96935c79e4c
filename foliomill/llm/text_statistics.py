"""Document-level statistics that separate prose from low-quality text, transformed to be approximately normal."""

import string

import numpy as np
import pyarrow as pa

from foliomill.llm.arrays import (
    WHITE_SPACE,
    mark_run_starts,
    counts_to_segment_ids,
    sort_segments,
    split_words,
    to_byte_buffer,
)

_PUNCTUATION = ".,;:'\"()-"
# Each byte class yields one statistic: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(code) in chars for chars in _BYTE_CLASSES.values()] for code in range(256)],
    float,
)
_IS_SYMBOL = _BYTE_CLASS_MATRIX[:, -1] > 0

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "words_ending_in_symbols",
    "words_said_twice",
    "repeated_words",
    "commonest_word",
    "byte_entropy",
    "words",
    "word_length",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, in ``STATISTIC_NAMES`` order.

    Ratios get an arcsine square root transform and sizes a log transform. All values are 0 for an empty text.
    """
    data, offsets = to_byte_buffer(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])],
        float,
    )
    n_bytes = np.maximum(np.diff(offsets), 1)[:, None]
    frequencies = histograms / n_bytes
    entropy = -(frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))).sum(
        axis=1
    )

    words = split_words(texts, WHITE_SPACE)
    row_ids = counts_to_segment_ids(np.diff(words.bounds))
    hashes = words.hashes()
    n_words = np.maximum(np.diff(words.bounds), 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts)) / n_words

    consecutive_repeat_ratio = average_over_words(~mark_run_starts(hashes, row_ids))
    sort_segments(hashes, words.bounds)
    is_first = mark_run_starts(hashes, row_ids)
    top_word_repeats = np.zeros(len(texts))
    np.maximum.at(
        top_word_repeats,
        row_ids[is_first],
        np.diff(np.flatnonzero(is_first), append=len(row_ids)) - 1.0,
    )
    trailing_symbol_ratio = average_over_words(
        _IS_SYMBOL[words.data[words.starts + words.lengths - 1]]
    )

    ratios = [
        histograms @ _BYTE_CLASS_MATRIX / n_bytes,
        trailing_symbol_ratio,
        consecutive_repeat_ratio,
        average_over_words(~is_first),
        top_word_repeats / n_words,
    ]
    sizes = [np.diff(words.bounds), average_over_words(words.lengths)]
    return np.column_stack(
        [np.arcsin(np.sqrt(np.column_stack(ratios))), entropy, *np.log1p(sizes)]
    )
