"""Encode text columns as token ids, exactly matching the output of the underlying tokenizer library."""

import hashlib
import json
import os
from collections.abc import Callable
from functools import partial
from importlib.metadata import version
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    span_hashes,
    to_byte_buffer,
)
from foliomill.session import hadoop_path

# Returns the token ids of all texts as a flat array, and each text's start offset followed by the final end offset.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Normalizers that never cross word boundaries, and first-stage pre-tokenizers that discard whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

_TEXTS_PER_CALL = 2048
_encoder_cache: dict[str, Encoder] = {}


class Vocabulary:
    """A ``tokenizers`` (.json) or SentencePiece (.model) file, read once and broadcast to the executors.

    A relative ``path`` is resolved against ``base_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, spark: SparkSession, path: str, base_dir: str | None = None):
        location = (
            path
            if "://" in path
            else os.path.join(base_dir or os.environ.get("TOKENIZER_DIR", ""), path)
        )
        content = _read_file_bytes(spark, location)
        self._library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        self._content = spark.sparkContext.broadcast(content)
        self.version = hashlib.sha256(
            content + version(self._library).encode()
        ).hexdigest()
        self.goes_by_word = (
            self._library == "tokenizers"
            and _encodes_words_independently(json.loads(content))
        )

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so cannot change the token ids."""
        if not self.goes_by_word:
            return text
        return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a flat array and offsets. Workers reuse their encoder across tasks."""
        if self.version not in _encoder_cache:
            _encoder_cache.clear()
            encoder = partial(
                _encode_texts, _load_tokenizer(self._library, self._content.value)
            )
            _encoder_cache[self.version] = (
                WordCachingEncoder(encoder) if self.goes_by_word else encoder
            )
        return _encoder_cache[self.version](texts.fill_null(""))


class WordCachingEncoder:
    """An encoder that caches token ids per word and calls ``encode`` only for cache misses.

    The cache is direct-mapped and keyed by a 128-bit hash, so a new word evicts any entry in its slot. It is cleared
    when the buffer of ``room`` token ids is full, which keeps memory fixed at about 160 MB by default.
    """

    def __init__(self, encode: Encoder, slots: int = 1 << 22, room: int = 1 << 24):
        self._encode = encode
        self._slots = np.zeros(
            slots, [("hash", "u8"), ("check", "u8"), ("start", "u4"), ("count", "u4")]
        )
        self._ids = np.empty(room, np.uint32)
        self._used = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, starts, counts = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        bounds = counts_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return (
            ids[concat_ranges(starts[word_indices], counts[word_indices])],
            counts_to_offsets(counts[word_indices])[bounds],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer, and the start offset and token count of each distinct word within it."""
        data, offsets = to_byte_buffer(words)
        hashes, check_hashes = (
            span_hashes(data, offsets[:-1], np.diff(offsets), seed) for seed in range(2)
        )
        slot_indices = (hashes % np.uint64(len(self._slots))).astype(np.int64)
        entries = self._slots.take(slot_indices)
        is_miss = (entries["hash"] != hashes) | (entries["check"] != check_hashes)
        new_ids, new_offsets = self._encode(words.filter(is_miss))
        entries["hash"], entries["check"] = hashes, check_hashes
        entries["start"][is_miss], entries["count"][is_miss] = self._used + new_offsets[
            :-1
        ], np.diff(new_offsets)
        if self._used + len(new_ids) <= len(self._ids):
            id_buffer = self._ids
            id_buffer[self._used : self._used + len(new_ids)] = new_ids
            self._used += len(new_ids)
            self._slots[slot_indices[is_miss]] = entries[is_miss]
        else:
            id_buffer = np.concatenate([self._ids[: self._used], new_ids])
            self._slots[:], self._used = 0, 0
        return (
            id_buffer,
            entries["start"].astype(np.int64),
            entries["count"].astype(np.int64),
        )


def _read_file_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = hadoop_path(
        spark, location if "://" in location else f"file://{os.path.abspath(location)}"
    )
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding a text is equivalent to encoding each word separately and concatenating the ids."""
    normalizer = config.get("normalizer") or {"normalizers": []}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


def _load_tokenizer(
    library: str, content: bytes
) -> Callable[[list[str]], list[list[int]]]:
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        return partial(
            SentencePieceProcessor(model_proto=content).encode, num_threads=1
        )

    from tokenizers import Tokenizer

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_texts(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    strings = [
        value.decode(errors="replace")
        for value in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
    batch_starts = range(0, len(strings), _TEXTS_PER_CALL)
    id_lists = [
        ids
        for start in batch_starts
        for ids in encode(strings[start : start + _TEXTS_PER_CALL])
    ]
    offsets = counts_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets
