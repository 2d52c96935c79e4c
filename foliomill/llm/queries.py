"""Queries that apply each operator to the ``documents`` Parquet dataset, as functions of ``(spark, data_dir)``.

Indexes and caches are built from scratch in the session's shared directory.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.credentials import CREDENTIAL_RULES, with_secrets
from foliomill.llm.decontamination import with_benchmark_hits
from foliomill.llm.exact_dedup import DigestIndex
from foliomill.llm.jaccard import JaccardJoin
from foliomill.llm.line_dedup import remove_repeated_lines
from foliomill.llm.packing import tokenize_and_split, pack_pieces
from foliomill.llm.quality import score_quality
from foliomill.llm.suffix_dedup import remove_repeated_passages
from foliomill.llm.token_counts import TokenCountCache
from foliomill.llm.tokenizing import Vocabulary
from foliomill.llm.toxicity import ToxicityFilter
from foliomill.session import new_folder_path
from foliomill.sources.datasets import read_dataset, repartition_small_scan

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB statement from ``sql/`` that returns the same rows as the query ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of strong findings, all ``spans``, and the number of linked findings."""
    strong_kinds = [rule.kind for rule in CREDENTIAL_RULES if rule.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in strong_kinds),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        _count(
            F.filter("secrets", lambda secret: F.size(secret["linked_to"]) > 0)
        ).alias("n_linked"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    dedup_results = DigestIndex(
        spark, new_folder_path(spark, "digest-index")
    ).deduplicate(_read_documents(spark, data_dir))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir),
        Vocabulary(spark, TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without the runs of lines that occur earlier, and the number of lines removed."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines_removed"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, at 0.85 Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    ).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    is_held_out = _fold_index(3) == 1
    scored = score_quality(
        _read_documents(spark, data_dir),
        _read_labels(spark, data_dir, "quality").filter(~is_held_out),
    )
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", _prediction_column(0.5)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    cache = TokenCountCache(spark, new_folder_path(spark, "token-counts"))
    counts = cache.count_tokens(
        _read_documents(spark, data_dir), Vocabulary(spark, TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a digest of the item ids."""
    return with_benchmark_hits(
        _read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        _count(F.col("hit_words")).alias("n_hit"),
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in 100-byte substrings that occur earlier, and a digest of the rest."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        _count(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on three quarters of the labels, and apply its language's threshold."""
    is_held_out = _fold_index(4) == 2
    scored = ToxicityFilter(toxicity_training_labels(spark, data_dir)).verdicts(
        _read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _prediction_column(0.3),
        "threshold",
        "rejected",
    )


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity labels that are not held out for evaluation."""
    return _read_labels(spark, data_dir, "toxic").filter(_fold_index(4) != 2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_dataset(spark, data_dir, "documents"))


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_dataset(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
