"""Reference name similarity scores, computed as exact fractions, and brute-force name matching."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache, lru_cache
from itertools import combinations
from unicodedata import category, normalize


def label(name):
    return f"{name[0]} {name[1]}"


def clean_label(name):
    text = normalize("NFKD", " ".join(part for part in name if part is not None))
    text = "".join(char for char in text if not category(char).startswith("M")).lower()
    return " ".join(
        "".join(
            char if char.isalpha() or char.isdecimal() else " " for char in text
        ).split()
    )


@lru_cache(maxsize=10_000)
def char_position_masks(text):
    return {
        char: sum(1 << index for index, other in enumerate(text) if other == char)
        for char in set(text)
    }


def lcs_length(left, right):
    masks = char_position_masks(left)
    row = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = row & masks.get(char, 0)
        row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def ratio(left, right):
    return Fraction(200 * lcs_length(left, right), len(left) + len(right))


def partial_ratio(left, right):
    return max(
        ratio(shorter, longer[max(end - len(shorter), 0) : end])
        for shorter, longer in ((left, right), (right, left))
        if len(shorter) <= len(longer)
        for end in range(1, len(longer) + len(shorter))
    )


@cache
def weighted_score(left, right):
    left_tokens, right_tokens = (
        sorted(re.findall(r"[^ \t\r\n\f]+", text)) for text in (left, right)
    )
    if not left_tokens or not right_tokens:
        return Fraction(0)
    common_tokens = sorted(set(left_tokens) & set(right_tokens))
    length_ratio = Fraction(max(len(left), len(right)), min(len(left), len(right)))
    if length_ratio < Fraction(3, 2):
        texts = [
            " ".join(common_tokens + sorted(set(tokens) - set(common_tokens)))
            for tokens in ([], left_tokens, right_tokens)
        ]
        token_set_ratio = max(ratio(*pair) for pair in combinations(texts, 2))
        return max(
            ratio(left, right),
            Fraction(95, 100)
            * max(
                ratio(" ".join(left_tokens), " ".join(right_tokens)), token_set_ratio
            ),
        )
    partial_token_ratio = (
        100
        if common_tokens
        else partial_ratio(" ".join(left_tokens), " ".join(right_tokens))
    )
    weight = Fraction(6 if length_ratio > 8 else 9, 10)
    return max(
        ratio(left, right),
        weight * partial_ratio(left, right),
        Fraction(95, 100) * weight * partial_token_ratio,
    )


def edit_score(left, right):
    row = list(range(len(right) + 1))
    for index, left_char in enumerate(left, 1):
        previous_row, row = row, [index]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[column] + (left_char != right_char),
                    previous_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return 100 * (1 - Fraction(row[-1], max(len(left), len(right))))


def get_extracted_name(row):
    """Return the row's extracted ``(firstname, lastname)``, or None if it has no name."""
    name = row["extract"] and (row["extract"]["firstname"], row["extract"]["lastname"])
    return None if name == (None, None) else name


def distinct_names_in_order(rows, order_by=("path", "page_number")):
    sorted_rows = sorted(rows, key=lambda row: [row[column] for column in order_by])
    return [
        name for name in dict.fromkeys(map(get_extracted_name, sorted_rows)) if name
    ]


def find_best_matches(
    name, candidates, score=weighted_score, labelled=label, threshold=85
):
    """Return the best score and the indexes of all candidates with it, or ``(None, [])`` if below the threshold."""
    scores = [score(labelled(name), labelled(candidate)) for candidate in candidates]
    best_score = max(scores, default=0)
    if best_score < threshold:
        return None, []
    return float(best_score), [
        index for index, value in enumerate(scores) if value == best_score
    ]


def name_map(names, last_namesake=True, **match_options):
    """Map each name to ``(target, score)`` by matching it against earlier names."""
    last_by_label = {label(name): name for name in names}
    mapping = {}
    for index, name in enumerate(names):
        score, best_indexes = find_best_matches(name, names[:index], **match_options)
        target = names[best_indexes[0]] if best_indexes else name
        mapping[name] = (
            last_by_label[label(target)] if best_indexes and last_namesake else target,
            score,
        )
    return mapping


def find_conflicts(names):
    mapping = name_map(names)
    label_counts = Counter(map(label, names))
    for index, name in enumerate(names):
        target, score = mapping[name]
        best_labels = {
            label(names[match_index])
            for match_index in find_best_matches(name, names[:index])[1]
        }
        flags = (
            mapping[target][0] != target,
            len(best_labels) > 1,
            label_counts[label(target)] > 1,
        )
        if score and any(flags):
            yield (*name, *target, score, *flags)


def find_similar_pairs(names, threshold=85):
    scored_pairs = (
        (later, earlier, weighted_score(label(later), label(earlier)))
        for earlier, later in combinations(names, 2)
    )
    return [
        (later, earlier, float(score))
        for later, earlier, score in scored_pairs
        if score >= threshold
    ]


def clusters(nodes, edges):
    """Map each node to its connected component, as a list in the order of ``nodes``."""
    components = {node: {node} for node in nodes}
    for node, neighbor in edges:
        if components[node] is not components[neighbor]:
            merged = components[node] | components[neighbor]
            components.update(dict.fromkeys(merged, merged))
    node_index = {node: index for index, node in enumerate(nodes)}
    return {
        node: sorted(component, key=node_index.get)
        for node, component in components.items()
    }


def identify(name, known_people, threshold=85):
    """Match a name to ``(id, firstname, lastname)`` rows and return the smallest best-scoring id, score and tie count."""
    candidates = [person for person in known_people if person[1:] != (None, None)]
    score, best_indexes = find_best_matches(
        name, [person[1:] for person in candidates], threshold=threshold
    )
    return (
        min((candidates[index][0] for index in best_indexes), default=None),
        score,
        len(best_indexes),
    )
