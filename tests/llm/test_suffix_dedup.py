import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm.arrays import to_byte_buffer
from foliomill.llm.minimizers import split_into_segments
from foliomill.llm.suffix_arrays import (
    longest_previous_factors,
    previous_smaller,
    build_suffix_matrix,
)
from foliomill.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import assert_rows_equal
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    assign_random_ids,
    random_text,
    with_conflicting_columns,
)


def cut(spark, rows, *options):
    return remove_repeated_passages(documents(spark, rows), *options).drop("text")


@given(st.lists(st.integers(0, 30)))
def test_previous_smaller(values):
    expected = [
        max((i for i in range(end) if values[i] < value), default=-1)
        for end, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@given(st.text("ab\0é", min_size=1))
def test_longest_previous_factors(text):
    data = text.encode()
    suffix_matrix = build_suffix_matrix(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), 1
    )
    expected = [
        max(
            (
                len(os.path.commonprefix([data[start:], data[prev_start:]]))
                for prev_start in range(start)
            ),
            default=0,
        )
        for start in range(len(data))
    ]
    assert (
        longest_previous_factors(
            suffix_matrix, np.arange(len(data)), len(data)
        ).tolist()
        == expected
    )


@given(st.lists(st.text("ab", max_size=60)), st.integers(1, 12), st.integers(0, 12))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_a_fingerprint(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    fingerprints = {}
    covered = []
    segments = split_into_segments(
        *to_byte_buffer(pa.array(texts, pa.string())), window, ngram_size
    )
    for row, segment_start, num_windows, fingerprint in zip(*segments, strict=True):
        for start in range(segment_start, segment_start + num_windows):
            covered.append((row, start))
            assert (
                fingerprints.setdefault(texts[row][start : start + window], fingerprint)
                == fingerprint
            )
    assert covered == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize("segments_per_bucket", [5000, 3])
def test_removed_passages_match_brute_force_reference(
    spark, configure, segments_per_bucket
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = random.Random(segments_per_bucket)
    base = random_text(rng, 300)
    passage = random_text(rng, 60)
    line = random_text(rng, 10)
    texts = [apply_random_edits(rng, base, rng.randrange(8)) for _ in range(30)] + [
        base
    ] * 30
    texts += [
        f"{random_text(rng, 30)} {shared} {random_text(rng, 30)}"
        for shared in [passage, line] * 30
    ]
    texts += ["q" * size for size in (99, 100, 101, 500)] + [
        "r" * 101,
        "xyz" * 60,
        "é" * 70 + "è",
        "é" * 50 + "ê",
    ]
    texts += [f"{repeated} and {repeated}" for repeated in (random_text(rng, 40),)] + [
        base[:60],
        base[60:120],
        None,
    ]
    rows = assign_random_ids(rng, texts)
    assert_rows_equal(
        cut(spark, rows, 100, segments_per_bucket),
        plain.without_repeated_passages(rows, 100),
    )


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_handles_short_windows_over_binary_alphabet(spark, as_if_huge, min_bytes):
    rng = random.Random(min_bytes)
    rows = assign_random_ids(
        rng, ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    )
    assert_rows_equal(
        cut(spark, rows, min_bytes, 20),
        plain.without_repeated_passages(rows, min_bytes),
    )


def test_handles_long_texts(spark):
    half = random_text(random.Random(0), 400_000).encode()
    rows = [(1, (half + half).decode()), (2, "z" * 5_000_000)]
    assert_rows_equal(
        cut(spark, rows),
        [(1, half, [(len(half), 2 * len(half))]), (2, b"z", [(1, 5_000_000)])],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    text = random_text(random.Random(0), 40)
    docs = with_conflicting_columns(
        documents(
            spark, EDGE_CASE_ROWS + [(doc_id, text) for doc_id in (1, 1, None, 2, 2)]
        )
    )
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    unchanged_rows = [
        (doc_id, (doc_text or "").encode(), [])
        for doc_id, doc_text in [*EDGE_CASE_ROWS, (1, text), (1, text)]
    ]
    emptied_rows = [(doc_id, b"", [(0, len(text.encode()))]) for doc_id in (None, 2, 2)]
    assert_rows_equal(
        result.select("doc_id", "kept", "removed"), unchanged_rows + emptied_rows
    )
    assert_rows_equal(cut(spark, []), [])
