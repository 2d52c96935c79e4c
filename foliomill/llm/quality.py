"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over the features from ``compute_text_statistics``. Fitting needs only sums and sums of
products, which Spark aggregates over all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.arrays import make_text_udf
from foliomill.llm.corpus import text_or_empty
from foliomill.llm.labels import resolve_labels
from foliomill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from foliomill.steps import materialize_step

# Features are quantized to integer multiples of this step, so that their sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-14
_ROWS_PER_SUM = 1 << 16
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassGaussian:
    """One class's mean, covariance Cholesky factor, and log prior minus the factor's log determinant."""

    mean: np.ndarray
    factor: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted log density up to a constant. Mahalanobis distances use forward substitution."""
        whitened = (features - self.mean).T.copy()
        for axis in range(len(whitened)):
            whitened[axis] /= self.factor[axis, axis]
            whitened[axis + 1 :] -= self.factor[axis + 1 :, axis, None] * whitened[axis]
        return self.log_weight - 0.5 * sum(whitened**2)


@dataclass(frozen=True)
class QualityModel:
    poor: ClassGaussian
    good: ClassGaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a column produced by ``quality_features``."""

        def predict_batch(values: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(_to_feature_matrix(values) * _QUANTIZATION_STEP)
            )

        return F.arrow_udf(predict_batch, "double")(features)


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> DataFrame:
    """Fit on the documents in ``labels`` (``doc_id, label``), and return ``doc_id, score`` for every row.

    A score depends only on the text; null texts are scored as empty. Duplicate rows each count in the fit, and rows
    with a null id are scored but not trained on. See ``resolve_labels`` for invalid or conflicting labels and
    ``fit_quality_model`` for the hyperparameters.
    """
    features_df = materialize_step(
        docs.select("doc_id", quality_features(text_or_empty()).alias("statistics"))
    ).rows
    model = fit_quality_model(
        features_df.join(resolve_labels(labels), "doc_id"), pooling, shrinkage
    )
    return features_df.select("doc_id", model.score(F.col("statistics")).alias("score"))


def quality_features(text: Column) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        quantized = np.rint(compute_text_statistics(texts) / _QUANTIZATION_STEP).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTIC_NAMES), quantized.ravel()
        )

    return make_text_udf(extract_features, "array<int>")(text)


def fit_quality_model(
    examples: DataFrame, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit one Gaussian per class on all ``statistics, label`` rows.

    Each covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall variances by
    ``shrinkage``. If either class has no examples, every text gets the smoothed prior of label 1 (0.5 with no data).
    """
    dim = len(STATISTIC_NAMES) + 1
    partial_moments = examples.select("statistics", "label").mapInArrow(
        _compute_moments, "label int, cell long, total long"
    )
    moments = np.zeros((2, dim * dim))
    for label, cell, total in (
        partial_moments.groupBy("label", "cell")
        .agg(F.sum(F.col("total").cast("decimal(28)")))
        .collect()
    ):
        moments[label, cell] = total
    scale = np.array([1, *[_QUANTIZATION_STEP] * len(STATISTIC_NAMES)])
    moments = moments.reshape(2, dim, dim) * np.outer(scale, scale)

    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel(
            *(
                ClassGaussian(np.zeros(dim - 1), np.eye(dim - 1), weight)
                for weight in log_priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    overall_variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
    gaussians = []
    for mean, class_cov, log_prior in zip(means, covariances, log_priors, strict=True):
        blended_cov = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        )
        factor = np.linalg.cholesky(
            blended_cov + np.diag(shrinkage * overall_variances + _MIN_VARIANCE)
        )
        gaussians.append(
            ClassGaussian(mean, factor, log_prior - np.log(np.diag(factor)).sum())
        )
    return QualityModel(*gaussians)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial Gram matrices per class. A leading column of ones makes them include the count and feature sums."""
    for batch in batches:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        labels = batch["label"].to_numpy()
        for label in (0, 1):
            class_features = features[labels == label]
            for start in range(0, len(class_features), _ROWS_PER_SUM):
                chunk = class_features[start : start + _ROWS_PER_SUM]
                totals = (chunk.T @ chunk).ravel()
                cells = np.arange(len(totals))
                yield pa.record_batch(
                    {
                        "label": np.full(len(cells), label, np.int32),
                        "cell": cells,
                        "total": totals,
                    }
                )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return (
        features.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES)).astype(np.int64)
    )
