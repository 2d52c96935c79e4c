"""Count tokens using a persistent cache, so that each distinct text is encoded only once across runs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.arrays import make_text_udf
from foliomill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    skew_join_groups,
    key_columns,
    select_key_and_text,
    text_or_empty,
)
from foliomill.llm.digest_tables import DigestTable
from foliomill.llm.tokenizing import Vocabulary
from foliomill.steps import materialize_step


class TokenCountCache(DigestTable):
    """Token counts keyed by a digest of the normalised text and tokenizer version. Tokenizers may share a cache."""

    def __init__(self, spark: SparkSession, cache_dir: str, buckets: int | None = None):
        super().__init__(spark, cache_dir, "n_tokens long", buckets)

    def count_tokens(
        self, docs: DataFrame, vocabulary: Vocabulary, num_passes: int = 2
    ) -> DataFrame:
        """Return ``doc_id, n_bytes, n_tokens`` for every row, including duplicates. Both counts are 0 for null text.

        For each cache miss, one representative document is encoded and its count is appended to the cache.
        Misses are processed in ``num_passes`` passes. Each pass rescans the texts but shuffles only its own subset,
        and its results persist if a later pass fails. A small set of misses is broadcast instead, and with no
        misses the texts are scanned only once.
        """
        text = text_or_empty()
        digest = F.unhex(
            F.sha2(
                F.concat(
                    F.lit(vocabulary.version), F.sha2(vocabulary.normalised(text), 256)
                ),
                256,
            )
        )
        doc_digests = materialize_step(
            docs.select(
                *key_columns(),
                digest.alias("digest"),
                F.octet_length(text).cast("long").alias("n_bytes")
            )
        )
        grouped = doc_digests.rows.groupBy("digest").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), F.count("*").alias("rows")
        )
        distinct_digests = materialize_step(grouped, largest=F.max("rows"))

        misses = materialize_step(
            self.missing(distinct_digests.rows).select("digest", "first.*")
        )
        token_count_udf = make_text_udf(
            lambda texts: pa.array(np.diff(vocabulary.encode(texts)[1])), "long"
        )
        for pass_index in range(num_passes if misses.count else 0):
            in_pass = F.pmod("variant", num_passes) == pass_index
            uncached_texts = (
                select_key_and_text(docs)
                .filter(in_pass)
                .join(misses.rows.filter(in_pass), DOC_KEY_COLUMNS)
            )
            new_counts = materialize_step(
                uncached_texts.select(
                    "digest", token_count_udf("text").alias("n_tokens")
                )
            )
            self.append(new_counts.rows.distinct())
            new_counts.discard()
        digest_counts = materialize_step(
            self.joined(distinct_digests.rows.select("digest"))
        )
        misses.discard()
        distinct_digests.discard()

        doc_counts = skew_join_groups(
            doc_digests.rows,
            digest_counts.rows,
            ["digest"],
            distinct_digests.summary["largest"],
        )
        return doc_counts.select(
            key_to_doc_id(F.col("doc")).alias("doc_id"), "n_bytes", "n_tokens"
        )
