"""Binary classifier that predicts whether ``left_name`` and ``right_name`` refer to the same person."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import normalized_label
from foliomill.functions.similarity import lcs_score
from foliomill.learning.training import fit, with_probability

# Metrics for two words x and y: Levenshtein similarity; the same after truncating to the shorter word, which
# is high for initials and abbreviations; and the length difference if one is a prefix of the other (else -1).
_SIMILARITY_SQL = "1 - try_divide(levenshtein(x, y), greatest(length(x), length(y)))"
_PREFIX_SIMILARITY_SQL = "1 - try_divide(levenshtein(left(x, length(y)), left(y, length(x))), least(length(x), length(y)))"
_PREFIX_LENGTH_DIFF_SQL = (
    "IF(startswith(x, y) OR startswith(y, x), abs(length(x) - length(y)), -1)"
)


def train_matcher(pairs: DataFrame, model_path: str) -> PipelineModel:
    """Train a random forest on pairs with a ``same_person`` label and save it to ``model_path``."""
    labelled_df = _with_features(pairs.filter(F.col("same_person").isNotNull()))
    training_df = labelled_df.select(
        "pair_id", "features", F.col("same_person").cast("double").alias("label")
    )
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=1
    )
    return fit(Pipeline(stages=[classifier]), training_df, model_path)


def predict_matches(pairs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the match ``probability`` and a boolean ``predicted`` column to each pair."""
    scored_df = with_probability(_with_features(pairs), model).drop("features")
    return scored_df.withColumn("predicted", F.col("probability") >= 0.5)


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` vector of name similarity and word alignment metrics, symmetric in the two names."""
    a, b = (normalized_label(F.col(name)) for name in ("left_name", "right_name"))
    normalized_df = pairs.select(
        F.struct("*").alias("pair"), a.alias("a"), b.alias("b")
    )
    tokenized_df = normalized_df.selectExpr(
        "*", "split(a, ' ') AS a_words", "split(b, ' ') AS b_words"
    )
    token_sorted_names = [
        F.concat_ws(" ", F.sort_array(words_col))
        for words_col in ("a_words", "b_words")
    ]
    scored_df = tokenized_df.withColumns(
        {"whole": lcs_score("a", "b"), "in_order": lcs_score(*token_sorted_names)}
    )
    full_name_features = """array(
        whole, in_order, levenshtein(a, b), abs(length(a) - length(b)), least(length(a), length(b)),
        least(size(a_words), size(b_words)), greatest(size(a_words), size(b_words))
    )"""
    first_last_features = [
        _first_and_last_word_sql(metric)
        for metric in (_SIMILARITY_SQL, _PREFIX_SIMILARITY_SQL, _PREFIX_LENGTH_DIFF_SQL)
    ]
    alignment_features = [
        _word_alignment_sql(metric)
        for metric in (_SIMILARITY_SQL, _PREFIX_SIMILARITY_SQL)
    ]
    features = F.expr(
        f"transform(concat({', '.join([full_name_features, *first_last_features, *alignment_features])}), feature -> coalesce(feature, 0D))"
    )
    return scored_df.select("pair.*", array_to_vector(features).alias("features"))


def _first_and_last_word_sql(metric_sql: str) -> str:
    """Build SQL that applies a metric to the two names' first words and to their last words."""
    word_arrays = ", ".join(
        f"array(element_at({words_col}, 1), element_at({words_col}, -1))"
        for words_col in ("a_words", "b_words")
    )
    return f"zip_with({word_arrays}, (x, y) -> {metric_sql})"


def _word_alignment_sql(similarity_sql: str) -> str:
    """Build SQL that scores each word's best match in the other name and returns the second-highest and lowest scores."""
    a_to_b, b_to_a = (
        f"sort_array(transform({source_col}, x -> array_max(transform({target_col}, y -> {similarity_sql}))), false)"
        for source_col, target_col in (("a_words", "b_words"), ("b_words", "a_words"))
    )
    return f"array(least(get({a_to_b}, 1), get({b_to_a}, 1)), greatest(array_min({a_to_b}), array_min({b_to_a})))"
