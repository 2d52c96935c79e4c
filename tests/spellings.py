"""Generate synthetic names near the match threshold, covering every kind of variation the similarity score allows."""

import random

ALPHABETS = ("ab", "abcde", "abcdefghijklmnopqrstuvwxyzAEéß𠮷")


def word(rng: random.Random, alphabet: str) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.choice((1, 2, 3, 4, 5, 6, 7, 9, 12, 18)))
    )


def random_phrase(rng: random.Random, alphabet: str) -> str:
    return " ".join(
        word(rng, alphabet) for _ in range(rng.choice((1, 2, 2, 2, 3, 4, 8)))
    )


def variant(rng: random.Random, alphabet: str, text: str) -> str:
    for _ in range(rng.randint(1, 4)):
        position = rng.randint(0, len(text))
        words = text.split(" ")
        text = rng.choice(
            (
                text[:position] + text[position + 1 :],
                text[:position] + rng.choice(alphabet) + text[position:],
                text[:position] + rng.choice(alphabet + " \t") + text[position + 1 :],
                " ".join(rng.sample(words, len(words))),
                " ".join(rng.sample(words, max(len(words) - 1, 1))),
                f"{text} {rng.choice(words)}",
                f"{word(rng, alphabet)} {text}",
                word(rng, alphabet) + text + word(rng, alphabet),
                text + " " * rng.choice((1, 9)),
            )
        )
    return text


def make_variant_pairs(seed: int, count: int):
    """Yield ``count`` pairs of a random label and a randomly edited variant of it."""
    rng = random.Random(seed)
    for alphabet in rng.choices(ALPHABETS, k=count):
        text = variant(rng, alphabet, random_phrase(rng, alphabet))
        yield text or " ", variant(rng, alphabet, text) or " "


def make_name_variants(seed: int, count: int, size: int) -> list[tuple]:
    """Return distinct names in random order: ``count`` base names with up to ``size`` spellings each, plus edge cases."""
    rng = random.Random(seed)
    names = [("", ""), (" ", ""), ("", " "), ("None", None), (None, "None"), ("-", "?")]
    for _ in range(count):
        alphabet = rng.choice(ALPHABETS)
        spellings = [random_phrase(rng, alphabet)]
        for _ in range(size - 1):
            spellings.append(variant(rng, alphabet, rng.choice(spellings)))
        for text in [*spellings, spellings[0]]:
            first, separator, last = rng.choice((text.partition, text.rpartition))(" ")
            names.append((first, last) if separator else (text, None))
    names = list(dict.fromkeys(names))
    return rng.sample(names, len(names))
