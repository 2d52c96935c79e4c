"""Score texts for toxicity with a convolutional classifier, and filter them using per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliomill.llm.arrays import make_text_udf
from foliomill.llm.convolution import TextCnn, encode, train_cnn
from foliomill.llm.corpus import text_or_empty
from foliomill.llm.labels import resolve_labels
from foliomill.operators.joins import Measured, lookup_join, checkpoint_and_measure
from foliomill.steps import materialize_step

_THRESHOLD_STEPS = 100
_PREDICTION_COLUMNS = ["score", "threshold", "rejected"]


@dataclass(frozen=True)
class ToxicityFilter:
    """Trains a classifier on ``labels`` (``doc_id, label``) and applies it to ``docs``, which need a ``lang`` column.

    The model is trained on the driver, on a sample of untruncated labelled texts. The sample is capped at
    ``sample_rows`` rows, half per label, and at ``sample_bytes`` bytes; texts over a quarter of that size are
    excluded. One in every ``spare_one_in`` labelled documents is always held out.

    Thresholds are tuned on all labelled documents outside the sample. A language with at least ``least_examples``
    of each label gets the threshold that maximizes F1, with ties going to the one closest to the default.
    All other languages, including null, use ``default_threshold``.

    A score depends only on the text, and null texts are scored as empty strings. Without examples of both labels,
    all texts get the same score and none is rejected. See ``resolve_labels`` for how irregular labels are handled.
    Texts are scored and filtered without a shuffle.
    """

    labels: DataFrame
    default_threshold: float = 0.3
    sample_rows: int = 12_000
    sample_bytes: int = 32 << 20
    spare_one_in: int = 10
    least_examples: int = 20

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``rejected`` to every row, including duplicates."""
        return self._judged(docs.drop(*_PREDICTION_COLUMNS)).select(
            "row.*", *_PREDICTION_COLUMNS
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are not rejected, unchanged."""
        return self._judged(docs).filter(~F.col("rejected")).select("row.*")

    def sample(self, docs: DataFrame, labelled: DataFrame) -> pa.Table:
        """Sample ``doc_id, label, text`` rows by id hash, so that the result does not depend on partitioning."""
        id_hash = F.xxhash64("doc_id")
        eligible = labelled.filter(F.pmod(F.hash("doc_id"), self.spare_one_in) != 0)
        rows_per_label = self.sample_rows // 2
        max_text_bytes = self.sample_bytes // 4
        non_toxic, toxic = (
            eligible.filter(F.col("label") == label)
            .orderBy(id_hash)
            .limit(rows_per_label)
            for label in (0, 1)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
            F.octet_length("text") <= max_text_bytes
        )
        candidates = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        candidates = materialize_step(
            candidates.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        sizes = (
            candidates.rows.select(
                id_hash.alias("lot"), F.octet_length("text").alias("bytes")
            )
            .toArrow()
            .sort_by("lot")
        )
        hashes_within_budget = sizes["lot"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) <= self.sample_bytes
        ]
        sample = candidates.rows.filter(
            id_hash <= int(hashes_within_budget.max(initial=-(2**63)))
        ).toArrow()
        candidates.discard()
        return sample.sort_by("doc_id")

    def thresholds(self, examples: DataFrame) -> DataFrame:
        """Return the best-F1 ``lang, threshold`` for languages with enough ``lang, score, label, weight`` examples."""
        score_bin = F.least(
            F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
        ).alias("step")
        histogram = (
            examples.filter("lang IS NOT NULL")
            .groupBy("lang", score_bin, "label", "weight")
            .count()
        )
        # Decimal sums do not depend on row order, so equally good thresholds tie exactly.
        weighted = histogram.withColumn(
            "mass", F.expr("CAST(count * weight AS decimal(24, 4))")
        )
        threshold_grid = weighted.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        metrics = threshold_grid.groupBy(
            "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
        ).agg(
            F.expr("double(sum(IF(step >= cut, label * mass, 0))) AS caught"),
            F.expr(
                "double(sum(IF(step >= cut, mass, 0)) + sum(label * mass)) AS rejected_plus_toxic"
            ),
            F.expr("least(sum(label * count), sum((1 - label) * count)) AS examples"),
        )
        f1 = F.expr("try_divide(2 * caught, rejected_plus_toxic)")
        sort_order = [
            f1.desc(),
            F.abs(F.col("threshold") - self.default_threshold),
            "threshold",
        ]
        return (
            metrics.filter(F.col("examples") >= self.least_examples)
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy("lang").orderBy(*sort_order)),
            )
            .filter("place = 1")
            .select("lang", "threshold")
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        """Train the model, tune the thresholds, and return each input as a ``row`` struct with its prediction."""
        matched_labels = resolve_labels(self.labels).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        labelled = materialize_step(
            matched_labels, toxic=F.count_if(F.col("label") == 1)
        )
        train_sample = self.sample(docs, labelled.rows)
        train_labels = train_sample["label"].to_numpy().astype(np.int64)
        model = train_cnn(encode(train_sample["text"].combine_chunks()), train_labels)

        # Sampling changes the class balance of both the training and holdout sets. Correct both to the true prior.
        class_counts = np.array(
            [labelled.count - labelled.summary["toxic"], labelled.summary["toxic"]]
        )
        train_counts = np.bincount(train_labels, minlength=2)
        model.output_bias += np.diff(np.log((class_counts + 1) / (train_counts + 1)))
        class_weight = F.lit(
            (class_counts / np.maximum(class_counts - train_counts, 1)).tolist()
        )[F.col("label")]
        train_ids = F.broadcast(
            docs.sparkSession.createDataFrame(train_sample.select(["doc_id"]))
        )
        holdout = checkpoint_and_measure(
            labelled.rows.join(train_ids, "doc_id", "left_anti")
        )
        labelled.discard()

        score = toxicity_score(
            docs.sparkSession, model, F.col("row.text").cast("string")
        ).alias("score")
        rows = docs.select(
            "doc_id", F.col("lang").cast("string"), F.struct("*").alias("row")
        )
        thresholds = checkpoint_and_measure(
            self.thresholds(
                _score_labeled_examples(rows, score, holdout).withColumn(
                    "weight", class_weight
                )
            )
        )
        return (
            lookup_join(rows, thresholds, ["lang"])
            .select(
                "row",
                score,
                F.coalesce("threshold", F.lit(self.default_threshold)).alias(
                    "threshold"
                ),
            )
            .withColumn(
                "rejected",
                F.expr("score >= threshold") & F.lit(bool(model.output.any())),
            )
        )


def _score_labeled_examples(
    rows: DataFrame, score: Column, labels: Measured
) -> DataFrame:
    """Score the labelled rows. Join first if ``labels`` is small; otherwise score first to avoid shuffling texts."""
    if labels.is_small:
        return rows.join(labels.join_side(), "doc_id").select("lang", score, "label")
    return rows.select("doc_id", "lang", score).join(labels.join_side(), "doc_id")


def toxicity_score(spark: SparkSession, model: TextCnn, text: Column) -> Column:
    """Return the probability of label 1. The model is broadcast and takes 17 MB regardless of the training data."""
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        lambda texts: pa.array(broadcast_model.value.probability(encode(texts))),
        "double",
    )(text)
