import os
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foliomill.llm.best_fit import plan_best_fit
from foliomill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from foliomill.llm.token_counts import TokenCountCache
from foliomill.llm.tokenizing import Vocabulary, WordCachingEncoder
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
BY_PIECE = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\u0301\x00'sİΣe7.",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\U0001f600",
]


def load_reference_encoder(file_name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    if file_name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return lambda text: encode(text).ids


def make_edge_case_rows(count):
    rng = random.Random(count)
    return [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12))))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, BY_WORD)


def test_word_level_encoding_matches_reference_tokenizer(vocabulary):
    encode = load_reference_encoder(BY_WORD)
    small_cache_encoder = WordCachingEncoder(vocabulary.encode, slots=7, room=20)

    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            max_size=4,
        )
    )
    @settings(deadline=None, max_examples=400)
    def assert_matches_reference(texts):
        for encoder in (vocabulary.encode, small_cache_encoder):
            ids, offsets = encoder(pa.array(texts, pa.string()))
            assert [
                ids[start:end].tolist()
                for start, end in zip(offsets[:-1], offsets[1:], strict=True)
            ] == [*map(encode, texts)]

    assert vocabulary.goes_by_word
    assert_matches_reference()


def test_shared_cache_isolates_counts_per_tokenizer(spark, tmp_path):
    rows = [
        *make_edge_case_rows(300),
        *EDGE_CASE_ROWS,
        (9100, random_text(random.Random(0), 200_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cache = TokenCountCache(spark, str(tmp_path))
    for file_name in (BY_WORD, BY_BYTE, BY_PIECE):
        encode = load_reference_encoder(file_name)
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        ]
        assert_rows_equal(
            cache.count_tokens(docs_df, Vocabulary(spark, file_name)), expected
        )


def test_only_distinct_cache_misses_are_encoded(
    spark, tmp_path, vocabulary, as_if_huge
):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def encode(self, texts):
            encoded_count.add(len(texts))
            return super().encode(texts)

    def count_tokens(rows):
        return TokenCountCache(spark, str(tmp_path)).count_tokens(
            documents(spark, rows), CountingVocabulary(spark, BY_WORD)
        )

    assert_rows_equal(count_tokens([]), [])
    rows = [(doc_id, "one" + " " * doc_id + "\ntwo") for doc_id in range(40)]
    assert_rows_equal(
        count_tokens(rows), [(doc_id, 7 + doc_id, 2) for doc_id in range(40)]
    )
    assert encoded_count.value == 1
    assert_rows_equal(
        count_tokens([(50, " one two"), (51, "three"), (52, "three")]),
        [(50, 8, 2), (51, 5, 1), (52, 5, 1)],
    )
    assert (
        encoded_count.value == TokenCountCache(spark, str(tmp_path)).read().count() == 2
    )


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), min_size=1)
        )
    )
)
@settings(deadline=None, max_examples=400)
def test_packing_plan_matches_sequential_best_fit(case):
    capacity = case[0]
    lengths = np.sort(case[1])[::-1]
    length_counts = {length: case[1].count(length) for length in case[1]}
    windows, offsets = plan_best_fit(length_counts, capacity).place(
        np.arange(len(lengths))
    )
    assert sorted(np.bincount(windows, lengths)) == plain.best_fit_window_fills(
        lengths, capacity
    )
    for window in set(windows):
        assert offsets[windows == window].tolist() == [
            0,
            *np.cumsum(lengths[windows == window])[:-1],
        ]


def test_packed_sequences_round_trip_all_documents(spark, vocabulary):
    rng = random.Random(1)
    encode = load_reference_encoder(BY_WORD)
    capacity = 32
    texts = [random_text(rng, rng.randrange(20)) for _ in range(200)] + [
        "one copy"
    ] * 100
    texts += [None, "", "a " * 31, "a " * 32, random_text(rng, 20_000)]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        vocabulary,
        capacity,
        end_id=1,
    )
    sequences = collect_rows(
        assemble_sequences(
            pack_pieces(pieces_df, capacity, pieces_per_task=7), capacity, pad_id=9
        )
    )

    assert sorted(sequence_id for sequence_id, *_ in sequences) == list(
        range(len(sequences))
    )
    actual = []
    for _, n_tokens, data, placements in sequences:
        ids = np.frombuffer(data, "<u4").tolist()
        assert ids[n_tokens:] == [9] * (capacity - n_tokens)
        actual += [
            (doc_id, start, ids[offset : offset + length])
            for offset, length, doc_id, start in placements
        ]
    encoded_docs = [[*encode(text or ""), 1] for text in texts]
    expected = [
        (doc_id, start, ids[start : start + capacity])
        for doc_id, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), capacity)
    ]
    assert sorted(actual) == expected
    assert sorted(row[1] for row in sequences) == plain.best_fit_window_fills(
        [len(ids) for *_, ids in expected], capacity
    )


def test_packing_does_not_depend_on_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id * id % 50 AS length", "id AS rank"
    )
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 64, 9),
        collect_rows(pack_pieces(pieces_df.coalesce(1), 64, 9)),
    )


def test_packing_handles_edge_cases_and_rejects_invalid_lengths(spark, vocabulary):
    for rows in (EDGE_CASE_ROWS, []):
        packed_df = pack_pieces(
            tokenize_and_split(documents(spark, rows), vocabulary, 64, 1), 64
        )
        assert_rows_equal(
            packed_df.select("doc_id", "start"), [(doc_id, 0) for doc_id, _ in rows]
        )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                [(1, 0, 65), (2, 0, None), (3, 0, 64)],
                "doc_id long, start long, length long",
            ),
            64,
        )
