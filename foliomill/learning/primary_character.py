"""Extract a page's primary character without an LLM, using a classifier trained on stored extractions.

Candidates are all spans of up to three capitalised words, with every possible first/last name split.
The classifier scores each candidate on its tokens and context, and the highest-scoring one is selected.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.learning.training import (
    CAPITAL_LETTER_PATTERN,
    WORD_CHARACTERS,
    fit_logistic_regression,
    space_separate_tokens,
    with_probability,
)
from foliomill.operators.pages import PAGE_KEY

# A six-token context window around each capitalised token. The lookahead allows windows to overlap.
_TOKEN_COLUMNS = ("earlier", "before", "word1", "word2", "word3", "word4")
_CONTEXT_WINDOW_PATTERN = (
    rf" (?=([^ ]++ [^ ]++ {CAPITAL_LETTER_PATTERN}[^ ]*+(?: [^ ]++){{3}}))"
)

# For each window, count how often its capitalised word and the next two occur on the page, capped at 3.
# Sorting makes equal words adjacent. The single-element arrays stop Spark from repeating the sort for each word.
_MENTIONS_SQL = """transform(
    transform(
        array(sort_array(transform(windows, (tokens, place) -> struct(tokens[2] AS word, place AS place)))),
        words -> sort_array(transform(words, (own, at) -> struct(
            own.place AS place,
            least(size(filter(slice(words, greatest(at - 1, 1), 5), near -> near.word = own.word)), 3) AS times
        ))).times
    ),
    times -> transform(times, (own, place) -> slice(times, place + 1, 3))
)[0]"""

# Candidate first/last name splits starting at ``word1``.
_NAME_SPLITS_SQL = """stack(5,
    'F',   word1,                 NULL,                  1, word1, word2, word2_capital, word1_mentions,
    'L',   NULL,                  word1,                 1, word1, word2, word2_capital, word1_mentions,
    'FL',  word1,                 word2,                 2, word2, word3, word3_capital, word2_mentions,
    'FFL', word1 || ' ' || word2, word3,                 3, word3, word4, word4_capital, word3_mentions,
    'FLL', word1,                 word2 || ' ' || word3, 3, word3, word4, word4_capital, word3_mentions
) AS (division, firstname, lastname, size, closing, after, after_capital, closing_mentions)"""

_FEATURE_EXPRESSIONS = (
    "division",
    "word1, firstname IS NULL",
    "closing, lastname IS NULL",
    "right(closing, 2), lastname IS NULL",
    "division, IF(size = 3, word2, '')",
    "division, word2_capital",
    "before",
    "earlier, before",
    "after",
    "size, before_capital, after_capital",
    "size, word1_mentions, closing_mentions",
)
_MIN_PROBABILITY = 0.05


def train_extractor(pages: DataFrame, model_path: str) -> PipelineModel:
    """Train the classifier using each page's ``extract`` as ground truth and save it to ``model_path``."""
    candidates_df = _generate_candidates(pages.filter("extract IS NOT NULL"))
    training_df = candidates_df.selectExpr("clues", "double(name <=> extract) AS label")
    return fit_logistic_regression(
        training_df, model_path, buckets=1 << 16, penalty=1e-5
    )


def predict_names(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict ``extract`` for each ``path`` and ``page_number``, or null if no candidate meets the threshold."""
    scored_df = with_probability(_generate_candidates(pages), model)
    eligible_candidate = F.when(
        F.col("probability") >= _MIN_PROBABILITY, F.struct("probability", "name")
    )
    return scored_df.groupBy(*PAGE_KEY).agg(
        F.max(eligible_candidate)["name"].alias("extract")
    )


def _generate_candidates(pages: DataFrame) -> DataFrame:
    """Return one row per candidate ``name``, with features in ``clues``. Pages without candidates get a null name."""
    padded_text = F.concat(
        F.lit(" ^ ^ "), space_separate_tokens(F.col("content")), F.lit(" $ $ $")
    )
    windows_df = (
        pages.withColumn("text", padded_text)
        .withColumn(
            "windows",
            F.transform(
                F.regexp_extract_all("text", F.lit(_CONTEXT_WINDOW_PATTERN)),
                lambda window: F.split(window, " "),
            ),
        )
        .selectExpr(
            *pages.columns,
            f"inline_outer(arrays_zip(windows, {_MENTIONS_SQL})) AS (tokens, mentions)",
        )
        .selectExpr(
            "*",
            *[
                f"tokens[{index}] AS {token}"
                for index, token in enumerate(_TOKEN_COLUMNS)
            ],
        )
        .withColumns(
            {
                f"{token}_capital": F.col(token).rlike(f"^{CAPITAL_LETTER_PATTERN}")
                for token in _TOKEN_COLUMNS[1:]
            }
        )
        .withColumn("unbroken", F.col("word2").rlike(f"^[{WORD_CHARACTERS}]"))
        .selectExpr(
            "*",
            "get(mentions, 0) AS word1_mentions",
            "IF(word2_capital, get(mentions, 1), 0) AS word2_mentions",
            "IF(word3_capital, get(mentions, 1 + int(word2_capital)), 0) AS word3_mentions",
        )
    )
    name_sql = "IF(word1 IS NULL, NULL, struct(firstname, lastname))"
    features_sql = ", ".join(
        f"hash({index}, {expression})"
        for index, expression in enumerate(_FEATURE_EXPRESSIONS)
    )
    return (
        windows_df.selectExpr("*", _NAME_SPLITS_SQL)
        .filter(
            "size = 1 OR (size = 2 AND word2_capital) OR (size = 3 AND word3_capital AND unbroken)"
        )
        .selectExpr(
            *pages.columns, f"{name_sql} AS name", f"array({features_sql}) AS clues"
        )
    )
