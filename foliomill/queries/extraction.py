"""Reports on prompts, model replies and the fields extracted from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.backends.stand_ins import (
    extract_all_dates_and_amounts,
    extract_all_people,
    extract_date_and_amount,
    stand_in,
)
from foliomill.functions.names import has_extract, name_part_columns
from foliomill.functions.prompts import (
    ALL_DATES_AND_AMOUNTS_PROMPT,
    DATE_AND_AMOUNT_PROMPT,
    prompt,
)
from foliomill.operators import reply_log, sizing
from foliomill.operators.extraction import extract_person_mentions, with_extract
from foliomill.operators.pages import PAGE_KEY, deduplicate_pages
from foliomill.plans.records import store_section_records
from foliomill.plans.replies import rebuild_pages, store_replies
from foliomill.plans.upkeep import retry_nameless_pages
from foliomill.queries.inputs import (
    register_dataset_table,
    new_scratch_table_name,
    create_working_copy,
)
from foliomill.sources.datasets import read_dataset, repartition_small_scan

MAX_PROMPT_CHARS = 2000
_CHUNK_CHARS = 2000


def extraction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's prompt: the instruction followed by the full page text."""
    return read_dataset(spark, data_dir, "page_texts").select(
        *PAGE_KEY, prompt(F.col("content")).alias("prompt")
    )


def prompt_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prompt sizes per folder, for budgeting an inference run."""
    return sizing.summarize_prompt_sizes(read_dataset(spark, data_dir, "page_texts"))


def model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one reply per page, using an endpoint that rejects long prompts."""
    endpoint = stand_in(max_prompt_chars=MAX_PROMPT_CHARS)
    replies = store_replies(
        read_dataset(spark, data_dir, "page_texts"),
        new_scratch_table_name(spark, "replies"),
        endpoint,
    )
    return replies.select(*PAGE_KEY, "status", "reply")


def page_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's primary character."""
    extracted = with_extract(
        repartition_small_scan(read_dataset(spark, data_dir, "page_texts")), stand_in()
    )
    return extracted.select(*PAGE_KEY, has_extract(), *name_part_columns())


def page_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's date and amount as typed columns, flagging values that do not match the schema."""
    pages = deduplicate_pages(read_dataset(spark, data_dir, "page_texts"))
    schema = "doc_date date, amount decimal(12,2)"
    extracted = with_extract(
        pages,
        stand_in(extract_date_and_amount),
        DATE_AND_AMOUNT_PROMPT,
        schema,
        invalid="invalid",
    )
    return extracted.select(*PAGE_KEY, "extract.*", "invalid")


def section_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and total amount for each person's section of each document."""
    aggregations = [
        F.min("doc_date").alias("earliest_date"),
        F.max("doc_date").alias("latest_date"),
        F.sum("amount").alias("total_amount"),
    ]
    tables = register_dataset_table(
        spark, data_dir, "page_extracts"
    ), new_scratch_table_name(spark, "records")
    model = stand_in(extract_all_dates_and_amounts)
    schema = "doc_date array<date>, amount array<decimal(12,2)>"
    records = store_section_records(
        spark,
        *tables,
        model,
        ALL_DATES_AND_AMOUNTS_PROMPT,
        schema,
        aggregations,
        _CHUNK_CHARS,
    )
    return records.select(
        "path",
        *name_part_columns("name"),
        "page_count",
        "earliest_date",
        "latest_date",
        "total_amount",
        "invalid_values",
    )


def page_person_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every person introduced on each page."""
    return extract_person_mentions(
        deduplicate_pages(read_dataset(spark, data_dir, "page_texts")),
        stand_in(extract_all_people),
    )


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply into an outcome and a name."""
    parsed = reply_log.with_parsed_names(
        repartition_small_scan(read_dataset(spark, data_dir, "model_replies"))
    )
    return parsed.select("request_id", "outcome", *name_part_columns())


def repair_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover names from code-fenced, prefixed, list-valued or incorrectly cased replies."""
    return reply_log.repair_names(
        repartition_small_scan(read_dataset(spark, data_dir, "model_replies"))
    )


def reply_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each page's name by majority vote over its replies."""
    return reply_log.select_majority_names(
        read_dataset(spark, data_dir, "model_replies")
    )


def endpoint_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of endpoints returns the same name for the same page."""
    return reply_log.agreement(read_dataset(spark, data_dir, "model_replies"))


def rebuild_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the page table from the reply log, and return each page's processing state."""
    texts = read_dataset(spark, data_dir, "page_texts")
    log = read_dataset(spark, data_dir, "model_replies")
    table = new_scratch_table_name(spark, "pages")
    progress = rebuild_pages(texts, log, table, f"{table}_pending")
    return progress.select(
        *PAGE_KEY, "state", "requests", "request_id", *name_part_columns()
    )


def retry_failed_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry extraction for pages without a name, and return the updated page table."""
    table = create_working_copy(
        deduplicate_pages(read_dataset(spark, data_dir, "page_extracts")), "pages"
    )
    return retry_nameless_pages(spark, table, stand_in()).select(
        *PAGE_KEY, *name_part_columns(), "action"
    )
