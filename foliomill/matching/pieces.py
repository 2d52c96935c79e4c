"""Pigeonhole n-gram signatures for long labels, which contain too many letters for sketches to be selective.

The longer text (the host) is split into enough segments that at least one contains at most one edit. Deleting
the right character from that segment yields a contiguous or gapped n-gram of the other text (the guest).
"""

from itertools import combinations


def gram_size(text_length: int, max_edits: int) -> int:
    return text_length // (max_edits // 2 + 1) - 1


def host_grams(text: str, max_edits: int, gram_length: int) -> list[str] | None:
    """Return the single-deletion n-grams of each segment, or None if ``text`` is too short.

    Any text within ``max_edits`` insertions and deletions has at least one of them among its ``guest_grams``.
    """
    segment_length = gram_length + 1
    segment_count = max_edits // 2 + 1
    if len(text) < segment_length * segment_count:
        return None
    segments = [
        text[start : start + segment_length]
        for start in range(0, segment_length * segment_count, segment_length)
    ]
    return [
        segment[:gap] + segment[gap + 1 :]
        for segment in segments
        for gap in range(segment_length)
    ]


def guest_grams(text: str, gram_length: int) -> list[str]:
    """Return every n-gram of ``text``, both contiguous and with a one-character gap."""
    windows = [
        text[start : start + gram_length + 1]
        for start in range(len(text) - gram_length + 1)
    ]
    return [
        window[:gap] + window[gap + 1 :]
        for window in windows
        for gap in range(1, gram_length + 1)
    ]


def host_grams_of_set(words: list[str], max_edits: int, gram_length: int) -> list[str]:
    """Return host keys for the token-set comparison, which moves shared words ahead of the other sorted ``words``.

    Labels that share two words join on that word pair. Labels that share one join on n-grams of the remaining
    text, or on the word itself if the remainder is too short.
    """
    grams = _word_pair_keys(words)
    for index, word in enumerate(words):
        grams += host_grams(
            " ".join(words[:index] + words[index + 1 :]), max_edits, gram_length
        ) or [f"{word}\n"]
    return grams


def guest_grams_of_set(words: list[str], gram_length: int) -> list[str]:
    """Return the guest keys for ``host_grams_of_set``, to be used alongside the ``guest_grams`` of all the words."""
    grams = _word_pair_keys(words)
    for index, word in enumerate(words):
        neighbours = (
            words[max(index - gram_length, 0) : index]
            + words[index + 1 : index + 1 + gram_length]
        )
        grams += [f"{word}\n", *guest_grams(" ".join(neighbours), gram_length)]
    return grams


def _word_pair_keys(words: list[str]) -> list[str]:
    return list(map("\n".join, combinations(words, 2)))
