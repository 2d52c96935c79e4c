"""Predict which pages will yield no name, so that the LLM call can be skipped for them."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part
from foliomill.learning.training import (
    CAPITAL_LETTER_PATTERN,
    fit_logistic_regression,
    space_separate_tokens,
    with_probability,
)

# Word shape features: capitalised words become "X", lowercase words "x" and numbers "9".
_WORD_SHAPES = {
    rf" {CAPITAL_LETTER_PATTERN}[^ ]*": " X",
    r" \p{Ll}[^ ]*": " x",
    r" \p{N}[^ ]*": " 9",
}
_TRIGRAM_PATTERN = r" (?=([^ ]++ [^ ]++ [^ ]++))"


def train_nameless_classifier(pages: DataFrame, model_path: str) -> PipelineModel:
    """Train a classifier on pages with non-null ``content`` and ``extract`` and save it to ``model_path``."""
    labelled_df = pages.filter(
        F.col("content").isNotNull() & F.col("extract").isNotNull()
    )
    is_nameless = (~has_name_part(F.col("extract"))).cast("double")
    training_df = _with_features(labelled_df).select(
        "clues", is_nameless.alias("label")
    )
    return fit_logistic_regression(
        training_df, model_path, buckets=1 << 14, penalty=0.003
    )


def predict_nameless_pages(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` that a page yields no name, based only on its content."""
    return with_probability(_with_features(pages), model).drop("clues")


def _with_features(pages: DataFrame) -> DataFrame:
    """Add a ``clues`` feature column of unigrams and word shape trigrams. Shapes generalise to unseen names."""
    text = shapes = F.col("_text")
    for pattern, shape in _WORD_SHAPES.items():
        shapes = F.regexp_replace(shapes, pattern, shape)
    padded_text = F.concat_ws(
        " ", F.lit(" ^ ^"), space_separate_tokens(F.col("content")), F.lit("$")
    )
    features = F.array_union(
        F.split(text, " "), F.regexp_extract_all(shapes, F.lit(_TRIGRAM_PATTERN))
    )
    return pages.withColumn("_text", padded_text).select(
        *pages.columns, features.alias("clues")
    )
