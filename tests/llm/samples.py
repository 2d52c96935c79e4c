"""Small test corpora and edge-case rows. All text is synthetic."""

import random

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Null ids, null and blank texts, a duplicate row, and two different texts with the same id.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "one text of this id"),
    (9005, "and another one, with a \x00 and a \U0001f600"),
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc variant owner start end size length digest first count node group component lines numbers lot piece part "
    "rank place hits row rest content check bucket label score threshold statistics kept removed secrets a.b"
).split()


def documents(spark, rows, partitions=3):
    return make_df(spark, rows, DOCS_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    return [
        f"w{rng.randrange(vocabulary):x}{'é' * rng.randrange(2)}" for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, vocabulary: int = 50_000) -> str:
    return " ".join(words(rng, count, vocabulary))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [words(rng, 1), [], [tokens[index], *words(rng, 1)]]
        )
    return " ".join(tokens)


def assign_random_ids(rng: random.Random, texts: list) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with unique random ids."""
    return list(
        zip(rng.sample(range(-5, 2 * len(texts)), len(texts)), texts, strict=True)
    )
