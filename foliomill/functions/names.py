"""Column expressions for person names: structs with nullable ``firstname`` and ``lastname`` fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foliomill.functions.text import fold_text

NAME_PARTS = ("firstname", "lastname")
NAME = StructType([StructField(part, StringType()) for part in NAME_PARTS])


def has_name_part(name: Column) -> Column:
    """Return true if the name has at least one non-null part. An empty string counts as non-null."""
    return name["firstname"].isNotNull() | name["lastname"].isNotNull()


def name_part_columns(column: str = "extract", prefix: str = "") -> list[Column]:
    """Flatten a name struct into one column per part."""
    return [F.col(f"{column}.{part}").alias(prefix + part) for part in NAME_PARTS]


def has_extract() -> Column:
    """Distinguish a null ``extract`` (no response) from one with two null fields (a response with no name)."""
    return F.col("extract").isNotNull().alias("has_extract")


def label(name: Column) -> Column:
    """Build the string used for name matching: both parts joined by a space, with nulls written as ``None``."""
    return F.concat_ws(
        " ", *[F.coalesce(name[part], F.lit("None")) for part in NAME_PARTS]
    )


def normalized_label(name: Column) -> Column:
    """Build a label that ignores case, accents, punctuation, spacing and null parts."""
    return fold_text(F.concat_ws(" ", *[name[part] for part in NAME_PARTS]))
