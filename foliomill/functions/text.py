"""Whitespace and Unicode handling."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Shared definition of whitespace: space, tab, carriage return, line feed and form feed.
WHITE_SPACE = " \t\r\n\f"


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    # The pattern skips single spaces, which are by far the most common case.
    return F.trim(
        F.regexp_replace(text, f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " ")
    )


def sorted_words(text: Column | str) -> Column:
    """Split text on whitespace and sort the words by code point, keeping duplicates."""
    return F.sort_array(F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0))


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply a Unicode normalisation form. ASCII text is already normalised, so it stays in the JVM."""

    @F.arrow_udf(StringType())
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [item and unicodedata.normalize(form, item) for item in texts.to_pylist()],
            pa.string(),
        )

    return F.coalesce(
        normalize(F.when(F.octet_length(text) > F.length(text), text)), text
    )


def fold_text(text: Column) -> Column:
    """Normalise text to lowercase alphanumeric words with accents removed."""
    unaccented = F.lower(
        F.regexp_replace(normalize_unicode(text, "NFKD"), r"\p{M}+", "")
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))
