"""Tests for the ML models on synthetic pages and names. Each model is saved and reloaded before prediction."""

import random

import pytest
from pyspark.ml import PipelineModel

from foliomill.learning.name_matcher import predict_matches, train_matcher
from foliomill.learning.nameless_pages import (
    predict_nameless_pages,
    train_nameless_classifier,
)
from foliomill.learning.primary_character import predict_names, train_extractor
from tests.helpers import NAME, PAGES_SCHEMA, assert_rows_equal, make_df, collect_rows

PAIRS_SCHEMA = f"pair_id long, left_name {NAME}, right_name {NAME}, same_person boolean"


@pytest.fixture(scope="module")
def names():
    rng = random.Random(7)
    return [
        tuple("".join(rng.choices("abdeiklmnorstu", k=7)).title() for _ in range(2))
        for _ in range(120)
    ]


@pytest.fixture
def pages(spark, names):
    rows = []
    for index, (first, last) in enumerate(names):
        text = f"A copy went to {' '.join(names[index - 1])}. The tenant called {first} {last} signed."
        rows += [
            (str(index), 1, text, (first, last)),
            (str(index), 2, "The rest is blank.", (None, None)),
        ]
    return make_df(
        spark, [*rows, ("odd", 1, None, names[0]), ("odd", 2, "", None)], PAGES_SCHEMA
    )


def test_matcher_distinguishes_misspellings_from_shared_last_names(
    spark, tmp_path, names
):
    rows = [(name, (name[0][:-1], name[1].upper()), True) for name in names]
    rows += [
        (name, (names[index - 1][0], name[1]), False)
        for index, name in enumerate(names)
    ]
    train_matcher(
        make_df(spark, [(index, *row) for index, row in enumerate(rows)], PAIRS_SCHEMA),
        str(tmp_path / "model"),
    )
    unseen_pairs = [
        (1, ("Theodora", "Quill"), ("Theodor", "QUILL"), None),
        (2, ("Theodora", "Quill"), ("Maximus", "Quill"), None),
        (3, (None, None), ("", "x y " * 60), None),
    ]
    predictions_df = predict_matches(
        make_df(spark, unseen_pairs, PAIRS_SCHEMA),
        PipelineModel.load(str(tmp_path / "model")),
    )
    probabilities = dict(collect_rows(predictions_df.select("pair_id", "probability")))
    assert probabilities[1] > 0.5 > probabilities[2] and 0 <= probabilities[3] <= 1


def test_extractor_finds_unseen_names_from_context(spark, tmp_path, pages):
    train_extractor(pages, str(tmp_path / "model"))
    cases = {
        "A copy went to Bo Lind. The tenant called Zoë\r\nO'Hara signed.": (
            "Zoë",
            "O'Hara",
        ),
        "A copy went to Bo Lind. " * 20_000
        + "The tenant called Ada Byron signed.": ("Ada", "Byron"),
        "The rest is blank.": None,
        "": None,
        None: None,
    }
    unseen_df = make_df(
        spark,
        [("a", number, text, None) for number, text in enumerate(cases)],
        PAGES_SCHEMA,
    )
    predictions_df = predict_names(
        unseen_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert_rows_equal(
        predictions_df,
        [("a", number, name) for number, name in enumerate(cases.values())],
    )


def test_classifier_detects_nameless_pages(spark, tmp_path, pages):
    train_nameless_classifier(pages, str(tmp_path / "model"))
    texts = ["The rest is blank.", "The tenant called Nora Quill signed.", "", None]
    unseen_df = make_df(spark, [(text,) for text in texts], "content string")
    probabilities = dict(
        collect_rows(
            predict_nameless_pages(
                unseen_df, PipelineModel.load(str(tmp_path / "model"))
            )
        )
    )
    assert probabilities[texts[0]] > 0.5 > probabilities[texts[1]] and all(
        0 <= probability <= 1 for probability in probabilities.values()
    )
