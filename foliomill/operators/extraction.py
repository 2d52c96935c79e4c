"""Structured extraction: build a prompt, call the model and parse its reply against a schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from foliomill.backends.endpoints import Endpoint
from foliomill.functions.names import NAME, name_part_columns
from foliomill.functions.prompts import (
    ALL_PEOPLE_PROMPT,
    PRIMARY_CHARACTER_PROMPT,
    prompt,
)
from foliomill.functions.replies import (
    has_invalid_field,
    parse_reply,
    cast_reply_fields,
)
from foliomill.operators.inference import with_replies

_PEOPLE_SCHEMA = StructType().add("people", ArrayType(NAME))


def with_extract(
    pages: DataFrame,
    model: Endpoint,
    instruction: str = PRIMARY_CHARACTER_PROMPT,
    schema: StructType | str = NAME,
    context_col: str = "content",
    invalid: str | None = None,
) -> DataFrame:
    """Add an ``extract`` struct column matching ``schema``; by default, the page's primary character.

    The struct is null if the reply is missing or blank, and has null fields if the reply is malformed.
    ``extract_status`` is ``ok`` if the model replied, and otherwise gives the reason; see ``with_replies``.
    If ``invalid`` is set, a column with that name flags replies with a value that could not be cast to its type.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = F.col("parsed")
    wrapped_df = pages.drop("extract", "extract_status").select(
        F.struct("*").alias("page")
    )
    replies_df = with_replies(
        wrapped_df, prompt(F.col("page")[context_col], instruction), model
    )
    extracted_df = replies_df.withColumn(
        "parsed", parse_reply(F.col("reply"), schema)
    ).withColumn("extract", cast_reply_fields(parsed, schema))
    flag_cols = (
        [has_invalid_field(parsed, F.col("extract"), schema).alias(invalid)]
        if invalid
        else []
    )
    return extracted_df.select(
        "page.*", "extract", F.col("status").alias("extract_status"), *flag_cols
    )


def extract_person_mentions(
    pages: DataFrame, model: Endpoint, instruction: str = ALL_PEOPLE_PROMPT
) -> DataFrame:
    """Return one row per name in the ``people`` array of each page's reply, numbered from 1."""
    return (
        with_extract(pages, model, instruction, _PEOPLE_SCHEMA)
        .select(
            "path",
            "page_number",
            F.posexplode("extract.people").alias("index", "person"),
        )
        .select(
            "path",
            "page_number",
            (F.col("index") + 1).alias("mention_number"),
            *name_part_columns("person")
        )
    )
