"""Operators for base64-encoded page images: ``path`` and ``page(page_number, page_encoded_img)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.backends.recognizers import Recognizer
from foliomill.functions.images import (
    JPEG_END,
    JPEG_START,
    from_base64,
    jpeg_size,
    to_base64,
    unwrap_base64,
)
from foliomill.operators.documents import OK, recognize_page
from foliomill.operators.flat_map import flat_map


def encode_pictures(pages: DataFrame) -> DataFrame:
    """Base64-encode each page's ``payload`` into the storage schema."""
    encoded = to_base64(F.col("payload")).alias("page_encoded_img")
    return pages.select("path", F.struct("page_number", encoded).alias("page"))


def decode_pictures(pictures: DataFrame) -> DataFrame:
    """Decode images to ``path``, ``page_number``, ``status`` (ok, missing or bad_base64) and ``payload``."""
    base64_text = F.col("text")
    decoded = pictures.withColumn(
        "text", unwrap_base64(F.col("page.page_encoded_img"))
    ).withColumn("payload", F.when(base64_text != "", from_base64(base64_text)))
    status = (
        F.when(F.col("payload").isNotNull(), OK)
        .when(base64_text != "", "bad_base64")
        .otherwise("missing")
    )
    return decoded.select("path", "page.page_number", status.alias("status"), "payload")


def inspect_jpegs(decoded: DataFrame) -> DataFrame:
    """Add byte count, hash and dimensions to decoded images, keeping ``payload`` only for complete JPEGs.

    Other decoded payloads get the status ``not_jpeg`` or ``truncated``.
    """
    payload = F.col("payload")
    has_start_marker = F.startswith(payload, F.lit(JPEG_START))
    has_end_marker = F.endswith(payload, F.lit(JPEG_END))
    with_size = decoded.withColumn(
        "size", jpeg_size(F.when(has_start_marker & has_end_marker, payload))
    )
    status = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(~has_start_marker, "not_jpeg")
        .when(F.col("size").isNull(), "truncated")
        .otherwise(OK)
    )
    return with_size.select(
        "path",
        "page_number",
        status.alias("status"),
        F.length(payload).cast("long").alias("byte_count"),
        F.sha2(payload, 256).alias("sha256"),
        "size.width",
        "size.height",
        F.when(F.col("size").isNotNull(), payload).alias("payload"),
    )


def recognize_pictures(pictures: DataFrame, recognizer: Recognizer) -> DataFrame:
    """Run OCR on each stored image, returning the raw text as ``content``, or an error ``status`` and ``reason``."""

    def recognize(status: str, payload: bytes | None) -> list[dict]:
        return [
            recognize_page(recognizer, payload) if status == OK else {"status": status}
        ]

    output_schema = "status string, reason string, content string"
    return flat_map(
        decode_pictures(pictures), ["status", "payload"], recognize, output_schema
    )
