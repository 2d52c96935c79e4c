"""Measure OCR accuracy, using each page's text layer as ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.text import collapse_whitespace
from foliomill.operators.documents import PageReader, select_pages, read_text_layers
from foliomill.operators.pages import PAGE_KEY

_FIRST_WORD_CODE_POINT = 0x10000


def compute_error_rates(
    documents: DataFrame,
    ocr_reader: PageReader,
    reference_reader: PageReader = read_text_layers,
) -> DataFrame:
    """Return character and word error rates per ``path``, with counts of ``pages``, ``characters`` and ``words``.

    Pages that ``reference_reader`` marks as needing OCR have no ground truth and are excluded. An error is an
    insertion, deletion or substitution after collapsing whitespace to single spaces. A page that could not be
    recognised counts as empty. The rates are null if the file has no text.
    """
    reference_df = (
        select_pages(reference_reader(documents))
        .filter(~F.col("needs_ocr"))
        .selectExpr(*PAGE_KEY, "content AS expected")
    )
    ocr_df = select_pages(ocr_reader(documents)).selectExpr(
        *PAGE_KEY, "content AS found"
    )
    normalized_cols = {
        name: collapse_whitespace(F.coalesce(name, F.lit("")))
        for name in ("expected", "found")
    }
    joined_df = reference_df.join(ocr_df.hint("merge"), PAGE_KEY, "left").withColumns(
        normalized_cols
    )
    expected_words, found_words = (
        F.array_remove(F.split(name, " "), "") for name in normalized_cols
    )
    char_count = F.sum(F.length("expected"))
    word_count = F.sum(F.size(expected_words))
    return joined_df.groupBy("path").agg(
        F.count("*").alias("pages"),
        char_count.alias("characters"),
        word_count.alias("words"),
        F.try_divide(F.sum(F.levenshtein("expected", "found")), char_count).alias(
            "character_error_rate"
        ),
        F.try_divide(
            F.sum(_word_edit_distance(expected_words, found_words)), word_count
        ).alias("word_error_rate"),
    )


def _word_edit_distance(left: Column, right: Column) -> Column:
    """Compute the Levenshtein distance between two word arrays by encoding each distinct word as one character."""

    def encode_words(words: Column, vocabulary: Column) -> Column:
        code_points = F.transform(
            words,
            lambda word: F.array_position(vocabulary, word) + _FIRST_WORD_CODE_POINT,
        )
        hex_codes = F.transform(code_points, lambda code: F.lpad(F.hex(code), 8, "0"))
        return F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-32")

    vocabularies = F.array(F.array_union(left, right))
    return F.transform(
        vocabularies,
        lambda vocab: F.levenshtein(
            encode_words(left, vocab), encode_words(right, vocab)
        ),
    )[0]
