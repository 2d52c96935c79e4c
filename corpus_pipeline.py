"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the Parquet datasets ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve the columns of ``docs``. See each operator for edge-case
handling; in particular, null and empty texts pass the filters and are packed as a single EOS token.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.decontamination import remove_contaminated
from foliomill.llm.jaccard import JaccardJoin
from foliomill.llm.line_dedup import remove_repeated_lines
from foliomill.llm.packing import tokenize_and_split, pack_pieces
from foliomill.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    toxicity_training_labels,
)
from foliomill.llm.tokenizing import Vocabulary
from foliomill.llm.toxicity import ToxicityFilter
from foliomill.session import build_session
from foliomill.shipping import ship_package
from foliomill.sources.datasets import read_dataset, repartition_small_scan
from foliomill.steps import materialize_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return ToxicityFilter(toxicity_training_labels(spark, sf_dir)).accepted(
        _repartition_docs(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, update ``n_chars``, and drop documents left blank by the removal."""
    nested_df = _repartition_docs(docs).select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    is_changed = F.col("n_lines_removed") > 0
    deduped_df = remove_repeated_lines(nested_df).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, text_length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(
        _repartition_docs(docs), shingle_words=5, threshold=0.8
    ).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(
        _repartition_docs(docs), read_dataset(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, ``sequence_id`` and ``offset`` in the sequence."""
    chunks_df = tokenize_and_split(
        _repartition_docs(docs),
        Vocabulary(spark, TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_dataset(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        result = materialize_step(stage(spark, docs, sf_dir))
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs


def _repartition_docs(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return repartition_small_scan(docs)


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
