import random

import numpy as np
import pyarrow as pa
import pytest

from foliomill.llm import wu_manber
from foliomill.llm.arrays import NON_ALPHANUMERIC, split_words
from foliomill.llm.decontamination import with_benchmark_hits, remove_contaminated
from tests.helpers import assert_rows_equal, make_df, get_executed_plan
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
HIT_COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids"]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(10, 1 << 20), (4, 1 << 20), (10, 1200)]
)
def test_hits_match_brute_force_search(spark, window, block_bytes):
    rng = random.Random(window)
    items = [
        (item_id, random_text(rng, rng.randrange(4, 25), vocabulary=2))
        for item_id in range(30)
    ]
    items += [
        (100, "Needle"),
        (101, "two, WORDS"),
        (101, "É_b"),
        (None, "no id"),
        (7, None),
        (8, "?!"),
    ]
    items += [(102, items[0][1])]
    texts = [random_text(rng, rng.randrange(400), vocabulary=2) for _ in range(40)]
    texts += [
        f"{random_text(rng, 125)} {text.upper()}; {text}-{random_text(rng, 3)}"
        for _, text in items
        if text
    ]
    texts += ["needles", "two", "words", "é b", random_text(rng, 300_000) + " needle"]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "needle"),
        (50_000, "needle"),
        (50_000, "needle"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = with_benchmark_hits(
        docs, make_df(spark, items + items[:3], ITEMS_SCHEMA), window, block_bytes
    )
    assert_rows_equal(
        result.select(*HIT_COLUMNS), plain.find_benchmark_hits(rows, items, window)
    )


def test_search_skips_most_words_in_uncontaminated_text(monkeypatch):
    rng = random.Random(0)
    hash_counts = []
    original_span_hashes = wu_manber.span_hashes
    item, text = (
        split_words(pa.array([random_text(rng, count)]), NON_ALPHANUMERIC)
        for count in (500, 50_000)
    )
    matcher = wu_manber.WuManberMatcher(item, np.arange(491), 10)

    def span_hashes_spy(data, starts, lengths):
        hash_counts.append(len(starts))
        return original_span_hashes(data, starts, lengths)

    monkeypatch.setattr(wu_manber, "span_hashes", span_hashes_spy)
    assert not any(len(starts) for starts, _ in matcher.search(text))
    assert sum(hash_counts) < 25_000


def test_filter_evaluates_udf_once_without_shuffle(spark):
    docs = with_conflicting_columns(
        make_df(spark, [*EDGE_CASE_ROWS, (1, "a needle")], DOCS_SCHEMA)
    )
    clean_df = remove_contaminated(docs, make_df(spark, [(1, "needle")], ITEMS_SCHEMA))
    assert get_executed_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(clean_df)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        with_benchmark_hits(
            documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ),
        [],
    )
    assert_rows_equal(
        with_benchmark_hits(
            documents(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
        ),
        [(1, "a b", 2, [], [])],
    )
