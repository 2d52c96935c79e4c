"""Shared tokenisation, training and scoring helpers for the Spark ML models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.text import collapse_whitespace
from foliomill.session import materialize

# Regex fragments for word characters and for an initial letter that is not lowercase.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}'\-"
CAPITAL_LETTER_PATTERN = r"[\p{Lu}\p{Lt}\p{Lo}]"


def is_held_out_file(path: Column) -> Column:
    """Return true for about 3/16 of files. Splitting by file avoids leakage between similar pages of one file."""
    return F.sha2(path, 256) < "3"


def space_separate_tokens(text: Column) -> Column:
    """Tokenise text into words and punctuation marks, separated by single spaces."""
    return collapse_whitespace(
        F.regexp_replace(text, rf"[^{WORD_CHARACTERS} \n]", " $0 ")
    )


def fit_logistic_regression(
    training_df: DataFrame, model_path: str, buckets: int, penalty: float
) -> PipelineModel:
    """Fit a logistic regression on ``clues, label`` rows, aggregating duplicates into one weighted row.

    The features in ``clues`` are hashed but not standardised, so regularisation suppresses rare ones.
    """
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=buckets, binary=True
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, maxIter=30
    )
    return fit(
        Pipeline(stages=[hashing_tf, classifier]),
        training_df.groupBy("clues", "label").count(),
        model_path,
    )


def fit(estimator: Pipeline, training_df: DataFrame, model_path: str) -> PipelineModel:
    """Train on all rows and save the model for ``PipelineModel.load``. ``model_path`` must not already exist.

    Rows are first partitioned and sorted by a hash of their values to make training reproducible.
    """
    row_hash = F.xxhash64(*training_df.columns)
    training_df = materialize(
        training_df.repartition(row_hash).sortWithinPartitions(row_hash)
    )
    if training_df.isEmpty():
        raise ValueError("There are no labelled rows to learn from.")
    estimator.fit(training_df).save(model_path)
    # Reload to drop the training summary. It references the session, which Spark 4.1 cannot serialise once it has observed metrics.
    return PipelineModel.load(model_path)


def with_probability(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` of the positive class, or 0 if that class was absent from the training data."""
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return model.transform(features_df).select(
        *features_df.columns, probability.alias("probability")
    )
