"""Base64 encoding and JPEG header parsing for page images."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from foliomill.functions.text import WHITE_SPACE

JPEG_START = b"\xff\xd8"
JPEG_END = b"\xff\xd9"

# JPEG markers: start-of-frame (SOF), standalone (no length field), and those that end the headers (EOI, SOS).
_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = frozenset(range(0xD0, 0xD9)) | {0x01}
_TERMINAL_MARKERS = frozenset({0xD9, 0xDA})


def to_base64(content: Column) -> Column:
    """Encode as standard single-line base64. By default Spark wraps lines at 76 characters."""
    return F.regexp_replace(F.base64(content), "\r\n", "")


def unwrap_base64(text: Column) -> Column:
    """Remove the whitespace from line-wrapped base64 text."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def from_base64(text: Column) -> Column:
    """Decode standard, padded, single-line base64.

    Return null for any other input, which Spark would otherwise decode leniently or fail on.
    """
    is_valid = (F.octet_length(text) % 4 == 0) & text.rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.when(is_valid, F.unbase64(text))


def parse_frame_size(jpeg: bytes) -> tuple[int, int] | None:
    """Return the width and height from a JPEG's frame header, or None if it is missing or truncated.

    Parses segment by segment instead of searching, because an embedded thumbnail has its own frame header.
    """
    pos = len(JPEG_START)
    while (
        pos + 9 <= len(jpeg)
        and jpeg[pos] == 0xFF
        and jpeg[pos + 1] not in _TERMINAL_MARKERS
    ):
        marker = jpeg[pos + 1]
        if marker in _FRAME_MARKERS:
            return int.from_bytes(jpeg[pos + 7 : pos + 9]), int.from_bytes(
                jpeg[pos + 5 : pos + 7]
            )
        if marker == 0xFF:
            pos += 1
        elif marker in _STANDALONE_MARKERS:
            pos += 2
        else:
            pos += 2 + int.from_bytes(jpeg[pos + 2 : pos + 4])
    return None


@F.arrow_udf(StructType().add("width", IntegerType()).add("height", IntegerType()))
def jpeg_size(pictures: pa.Array) -> pa.Array:
    """Return the pixel dimensions of each JPEG, or null if it has no frame header."""
    sizes = [parse_frame_size(jpeg) if jpeg else None for jpeg in pictures.to_pylist()]
    return pa.array(sizes, pa.struct({"width": pa.int32(), "height": pa.int32()}))
