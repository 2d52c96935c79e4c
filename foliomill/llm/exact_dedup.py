"""Exact deduplication against a persistent digest index. Uses only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    skew_join_groups,
    key_columns,
    text_or_empty,
)
from foliomill.llm.digest_tables import DigestTable
from foliomill.steps import materialize_step

_WHITESPACE = " \t\n\x0b\x0c\r"


def content_digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` with whitespace removed."""
    for character in _WHITESPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))


class DigestIndex(DigestTable):
    """Maps the digest of every text seen so far to the key of its canonical (retained) document."""

    def __init__(self, spark: SparkSession, base_dir: str, buckets: int | None = None):
        super().__init__(spark, base_dir, "doc long, variant long", buckets)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Flag duplicates in ``docs`` and add unseen digests to the index.

        Returns ``doc_id, keep_id, group_size, kept, digest`` for every document. Comparison ignores whitespace,
        so null, empty and blank texts form one group. A digest already in the index keeps its existing canonical
        document. Otherwise the text with the most code points is retained, with ties broken by smallest id.
        ``group_size`` counts equal texts within ``docs``. Rows with the same id and text are counted and returned once.

        Idempotent: rerunning on the same documents gives the same result and adds nothing, so retries are safe.
        """
        text = text_or_empty()
        hashed_docs = docs.select(
            *key_columns(),
            content_digest(text).alias("digest"),
            F.length(text).alias("length")
        )
        members = materialize_step(hashed_docs.distinct())
        best_candidate = F.min(
            F.struct((-F.col("length")).alias("shortness"), *DOC_KEY_COLUMNS)
        )
        grouped = members.rows.groupBy("digest").agg(
            best_candidate.alias("best"), F.count("*").alias("group_size")
        )
        groups = materialize_step(
            grouped.select("digest", "best.doc", "best.variant", "group_size"),
            largest=F.max("group_size"),
        )

        self.append(self.missing(groups.rows).select("digest", *DOC_KEY_COLUMNS))
        indexed_groups = self.joined(groups.rows.select("digest", "group_size"))
        canonical_docs = materialize_step(
            indexed_groups.select(
                "digest", "group_size", F.struct(*DOC_KEY_COLUMNS).alias("keeper")
            )
        )
        groups.discard()

        return skew_join_groups(
            members.rows, canonical_docs.rows, ["digest"], groups.summary["largest"]
        ).select(
            key_to_doc_id(F.col("doc")).alias("doc_id"),
            key_to_doc_id(F.col("keeper.doc")).alias("keep_id"),
            "group_size",
            (F.struct(*DOC_KEY_COLUMNS) == F.col("keeper")).alias("kept"),
            "digest",
        )
