"""A second inference pass that extracts one typed record from each person's section of a document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.backends.endpoints import Endpoint
from foliomill.functions.names import has_name_part
from foliomill.operators.extraction import with_extract
from foliomill.operators.pages import deduplicate_pages
from foliomill.operators.sections import sections
from foliomill.sources.tables import StoredTable, read_table

_SECTION_KEY = ["path", "name"]
_PAGES_PER_PART = 100


def store_section_records(
    spark: SparkSession,
    page_table: str,
    table: str,
    model: Endpoint,
    instruction: str,
    schema: str,
    aggregations: Sequence[Column],
    chunk_chars: int,
) -> DataFrame:
    """Overwrite ``table`` with one record per ``path`` and ``name`` in ``page_table``, and return it.

    Each section's full text is sent to the model in chunks; see ``chunk_text``. Every field of the reply ``schema``
    must be an array. The arrays are exploded, so ``aggregations`` see each field as a column of all the section's
    values, with null for those that do not fit their type. Each record also has a ``page_count``, a count of
    ``invalid_values``, and a count of ``unanswered_pieces``: chunks that the model rejected or returned no array for.

    Long sections are processed in parts of 100 pages, so no single row or task has to hold an entire section.
    """
    field_names = StructType.fromDDL(schema).names
    pages = deduplicate_pages(
        read_table(spark, page_table).filter(has_name_part(F.col("extract")))
    )
    parts = sections(
        pages.withColumnRenamed("extract", "name"), _SECTION_KEY, _PAGES_PER_PART
    )
    chunks = parts.select(
        *_SECTION_KEY,
        F.size("pages").alias("pages"),
        F.posexplode(chunk_text(F.array_join("contents", "\n"), chunk_chars)).alias(
            "piece", "content"
        ),
    )
    extracted = with_extract(
        chunks.withColumn("content", F.nullif("content", F.lit(""))),
        model,
        instruction,
        schema,
    )

    field_arrays = [
        F.coalesce(F.col("extract")[name], F.array()).alias(name)
        for name in field_names
    ]
    all_fields_null = F.array_min(
        F.array(*(F.col("extract")[name].isNull() for name in field_names))
    )
    metrics = {
        "page_count": F.when(F.col("piece") == 0, F.col("pages")).otherwise(0),
        "invalid_values": sum(
            F.size(F.filter(values, lambda value: value.isNull()))
            for values in field_arrays
        ),
        "unanswered_pieces": (F.col("content").isNotNull() & all_fields_null).cast(
            "int"
        ),
    }
    exploded = extracted.select(
        *_SECTION_KEY,
        *(metric.alias(name) for name, metric in metrics.items()),
        F.posexplode_outer(F.arrays_zip(*field_arrays)).alias("_place", "_values"),
    ).select("*", "_values.*")
    is_first_chunk_row = F.coalesce("_place", F.lit(0)) == 0
    totals = [
        F.sum(F.when(is_first_chunk_row, F.col(name))).alias(name) for name in metrics
    ]
    return StoredTable(spark, table).replace(
        exploded.groupBy(*_SECTION_KEY).agg(totals[0], *aggregations, *totals[1:])
    )


def chunk_text(text: Column, chunk_chars: int) -> Column:
    """Split text at line breaks into chunks of up to ``chunk_chars`` code points; a longer line is its own chunk."""
    return F.regexp_extract_all(
        F.concat(text, F.lit("\n")), F.lit(rf"(?s)(.{{0,{chunk_chars}}}|[^\n]*+)\n")
    )
