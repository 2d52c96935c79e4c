import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foliomill.llm import convolution
from foliomill.llm.quality import score_quality
from foliomill.llm.text_statistics import compute_text_statistics
from foliomill.llm.toxicity import ToxicityFilter
from foliomill.settings import BROADCAST_BYTES
from tests.helpers import assert_rows_equal, make_df, get_executed_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [
    (None, 1),
    (9001, None),
    (9002, 7),
    (9004, 0),
    (9004, 1),
    (77_777, 1),
]
# Made-up words that stand in for toxic terms.
INSULTS = ["grobnik", "grobnikish", "snarfle", "snarfler"]


def make_quality_examples(count):
    """Return synthetic texts and quality labels. Every fourth text is corrupted with one of three kinds of noise."""
    rng = random.Random(0)
    corruptions = [
        lambda word: word.upper() + "!!",
        lambda word: word + " |",
        lambda word: f"{word} " * 9,
    ]
    transforms = [str if i % 4 else rng.choice(corruptions) for i in range(count)]
    texts = [
        " ".join(map(transform, words(rng, rng.randrange(20, 200))))
        for transform in transforms
    ]
    return texts, np.array([transform is str for transform in transforms], np.int64)


def make_toxic_examples(count):
    rng, texts = random.Random(0), []
    labels = np.array([i % 4 == 0 for i in range(count)], np.int64)
    for label in labels:
        tokens = words(rng, rng.randrange(20, 300), vocabulary=2000) + rng.sample(
            INSULTS, 2 * label
        )
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    return texts, labels


def with_english_lang(docs):
    return docs.withColumn("lang", F.when(F.col("doc_id") != 9001, "en"))


def test_quality_scores_match_reference_discriminant_analysis(spark):
    texts, labels = make_quality_examples(300)
    labels[::7] ^= 1
    labels_df = make_df(spark, list(enumerate(labels.tolist()))[:200], LABELS_SCHEMA)
    scores = dict(
        collect_rows(
            score_quality(
                documents(spark, enumerate(texts)),
                labels_df,
                pooling=0.3,
                shrinkage=0.2,
            )
        )
    )

    features = compute_text_statistics(pa.array(texts))
    class_features = [features[:200][labels[:200] == label] for label in (0, 1)]
    covariances = [np.cov(samples.T, bias=True) for samples in class_features]
    pooled = sum(
        len(samples) / 200 * covariance
        for samples, covariance in zip(class_features, covariances, strict=True)
    )
    densities = []
    for samples, covariance in zip(class_features, covariances, strict=True):
        regularized = 0.8 * (0.7 * covariance + 0.3 * pooled) + np.diag(
            0.2 * features[:200].var(axis=0) + 1e-4
        )
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ti,ij,tj->t", centered, np.linalg.inv(regularized), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(regularized))
        )
    assert [scores[doc_id] for doc_id in range(300)] == pytest.approx(
        densities[1] / sum(densities), abs=0.005
    )


def test_quality_on_held_out_and_edge_case_rows_is_independent_of_partitioning(spark):
    texts, labels = make_quality_examples(300)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (9100, "long " * 500_000)]
    labels_df = make_df(
        spark, list(enumerate(labels.tolist()))[:200] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    scores = collect_rows(
        score_quality(with_conflicting_columns(documents(spark, rows)), labels_df)
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] >= 0.5 for doc_id in range(200, 300)] == labels[
        200:
    ].tolist()
    assert dict(scores)[9001] == dict(scores)[9002]
    assert_rows_equal(
        score_quality(documents(spark, rows[::-1], partitions=1), labels_df), scores
    )


def test_quality_handles_missing_classes_and_empty_input(spark):
    docs = documents(spark, [(1, "a"), (2, "b c!")])
    assert_rows_equal(
        score_quality(docs, make_df(spark, [], LABELS_SCHEMA)), [(1, 0.5), (2, 0.5)]
    )
    assert dict(
        collect_rows(score_quality(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA)))
    ) == pytest.approx({1: 2 / 3, 2: 2 / 3})
    assert_rows_equal(
        score_quality(documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)), []
    )


@pytest.fixture(scope="module")
def network():
    texts, labels = make_toxic_examples(100)
    return convolution.train_cnn(convolution.encode(pa.array(texts)), labels)


def test_cnn_gradients_match_finite_differences(network):
    float64_network = convolution.TextCnn(
        *(np.array(values, float) for values in vars(network).values())
    )
    texts, labels = make_toxic_examples(6)
    encoded, labels = convolution.encode(pa.array([*texts, ""])), np.append(
        1 - labels, 1
    )

    def approx_gradient(parameter, index):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            parameter[index] += delta
            losses.append(
                -np.log(abs(1 - labels - float64_network.probability(encoded))).sum()
            )
        return pytest.approx((losses[0] - losses[1]) / 2e-6, rel=1e-3, abs=1e-3)

    dense_grads, buckets, sparse_grads = float64_network.gradients(encoded, labels)
    for parameter, gradient in zip(
        float64_network.dense_parameters(), dense_grads, strict=True
    ):
        index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == approx_gradient(parameter, index)
    bucket = buckets[abs(sparse_grads[:, 1]).argmax()]
    assert sparse_grads[buckets == bucket, 1].sum() == approx_gradient(
        float64_network.embeddings, (bucket, 1)
    )


def test_cnn_score_uses_full_text_and_is_independent_of_batching(network):
    filler = random_text(random.Random(0), 40, vocabulary=2000) + " "
    texts = [
        filler * 10_000 + INSULTS[0],
        "",
        INSULTS[0],
        None,
        filler * 10_000,
        INSULTS[1],
    ]
    batch_scores = network.probability(convolution.encode(pa.array(texts)))
    individual_scores = [
        network.probability(convolution.encode(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-6)
    assert (batch_scores >= 0.3).tolist() == [True, False, True, False, False, True]


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.arange(1200) % 2
    texts = [
        f"{random_text(rng, 3, 5)} {['dog hot', 'hot dog'][label]} {random_text(rng, 3, 5)}"
        for label in labels
    ]
    network = convolution.train_cnn(
        convolution.encode(pa.array(texts[:1000])), labels[:1000], epochs=20
    )
    assert (
        (network.probability(convolution.encode(pa.array(texts[1000:]))) >= 0.5)
        == labels[1000:]
    ).mean() > 0.95


def test_rejects_toxic_texts_and_keeps_edge_case_rows(spark):
    texts, labels = make_toxic_examples(400)
    docs = with_conflicting_columns(
        with_english_lang(
            documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])])
        )
    )
    labels_df = make_df(
        spark,
        list(enumerate(labels.tolist()))[:300] + EDGE_CASE_LABELS[:3],
        LABELS_SCHEMA,
    )
    accepted = ToxicityFilter(labels_df).accepted(docs)
    assert accepted.columns == docs.columns
    assert get_executed_plan(accepted).count(
        "ArrowEvalPython"
    ) == 1 and "hashpartitioning" not in get_executed_plan(accepted)
    assert_rows_equal(
        accepted.select("doc_id", "text"),
        [row for row in enumerate(texts) if not labels[row[0]]] + EDGE_CASE_ROWS,
    )


def test_thresholds_are_calibrated_on_held_out_labels(spark, configure):
    texts, labels = make_toxic_examples(400)
    docs = with_english_lang(documents(spark, enumerate(texts)))
    labels_df = make_df(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    toxicity_filter = ToxicityFilter(labels_df, default_threshold=0, sample_rows=100)
    predictions = toxicity_filter.verdicts(docs).select(
        "doc_id", "rejected", "threshold"
    )
    assert_rows_equal(predictions.drop("threshold"), enumerate(labels == 1))
    expected = collect_rows(predictions)
    configure({BROADCAST_BYTES.name: -1})
    assert_rows_equal(
        toxicity_filter.verdicts(docs).select(predictions.columns), expected
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts, labels = make_toxic_examples(200)
    labels_df = make_df(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    samples = []
    for partitions, sample_bytes in ((1, 1 << 20), (4, 1 << 20), (4, 9000)):
        docs = documents(spark, [*enumerate(texts)] * 2, partitions)
        sample = ToxicityFilter(
            labels_df, sample_rows=30, sample_bytes=sample_bytes
        ).sample(docs, labels_df)
        samples.append(sample["text"].to_pylist())
    assert samples[0] == samples[1] and len(samples[0]) == 30
    assert 5000 < len("".join(samples[2]).encode()) <= 9000 and set(samples[2]) < set(
        samples[0]
    )


def test_selects_best_threshold_per_language_with_enough_examples(spark):
    scores_by_lang = {
        "high": (0.605, 0.9),
        "low": (0.01, 0.125),
        "plain": (0.1, 0.8),
        "rare": (0.7, 0.9),
        None: (0.7, 0.9),
    }
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in scores_by_lang.items()
        for n in range(8 if lang == "rare" else 10)
    ]
    examples = make_df(spark, rows, "lang string, score double, label int")
    thresholds = ToxicityFilter(examples, least_examples=5).thresholds(
        examples.withColumn("weight", F.lit(1 / 3))
    )
    assert_rows_equal(thresholds, [("high", 0.61), ("low", 0.12), ("plain", 0.3)])


def test_rejects_nothing_without_training_examples(spark):
    untrained_filter = ToxicityFilter(make_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(
        untrained_filter.verdicts(with_english_lang(documents(spark, [(1, "a")]))),
        [(1, "a", "en", 0.5, 0.3, False)],
    )
    assert_rows_equal(
        untrained_filter.verdicts(with_english_lang(documents(spark, []))), []
    )
