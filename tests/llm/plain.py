"""Sequential, brute-force reference implementations of the operators."""

import re
import string
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STRONG_SECRETS = [
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def find_strong_secrets(text):
    """Return ``(kind, start, end)`` for each strong secret match, sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in _STRONG_SECRETS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_window_fills(lengths, capacity):
    """Return the sorted fill levels of the windows after best-fit decreasing bin packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index for index, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidates:
            fills[max(candidates, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def remove_repeated_lines(rows, min_lines, min_chars):
    """Remove duplicate runs of lines, checking every run length. Return ``(doc_id, text, removed line count)`` rows."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        stripped = [
            (number, line.strip(string.whitespace)) for number, line in enumerate(lines)
        ]
        line_numbers = [number for number, line in stripped if line]
        contents = tuple(line for _, line in stripped if line)
        to_remove = set()
        for start, stop in combinations(range(len(contents) + 1), 2):
            run = contents[start:stop]
            if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                to_remove.update(line_numbers[start:stop] if run in seen else [])
                seen.add(run)
        deduped_text = "\n".join(
            line for number, line in enumerate(lines) if number not in to_remove
        )
        result.append((doc_id, deduped_text if to_remove else text, len(to_remove)))
    return result


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_jaccard_pairs(sets, threshold):
    """Return ``(doc_id, other_id, similarity)`` for each pair in a dict of sets that meets the Jaccard threshold."""
    min_similarity = Fraction(str(threshold))
    return [
        (doc_id, other_id, overlap / (len(a) + len(b) - overlap))
        for (doc_id, a), (other_id, b) in combinations(sorted(sets.items()), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]


def jaccard_components(rows, size, threshold):
    """Cluster near-duplicates into connected components. Return ``(doc_id, n_shingles, component_id)`` rows."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in find_jaccard_pairs(shingle_sets, threshold):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles), min(components[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def find_benchmark_hits(rows, items, window):
    """Match benchmark n-grams in each document. Return ``(doc_id, n_words, matched word positions, item ids)`` rows."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    ngram_sizes = set(map(len, ngram_index))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        result.append((doc_id, len(words), sorted(hit_positions), sorted(item_ids)))
    return result


def without_repeated_passages(rows, min_bytes):
    """Remove duplicate substrings of at least ``min_bytes``. Return ``(doc_id, kept bytes, removed spans)`` rows."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] not in seen:
                seen.add(data[start : start + min_bytes])
            elif spans and start <= spans[-1][1]:
                spans[-1][1] = start + min_bytes
            else:
                spans.append([start, start + min_bytes])
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        result.append(
            (
                doc_id,
                b"".join(
                    data[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
                ),
                spans,
            )
        )
    return result
