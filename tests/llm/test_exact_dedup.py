from hashlib import sha256

import pytest

from foliomill.llm.exact_dedup import DigestIndex
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.samples import documents, with_conflicting_columns


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "the index's folder")


def verdicts(index, rows):
    return index.deduplicate(
        with_conflicting_columns(documents(index.spark, rows))
    ).drop("digest")


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, folder):
    rows = [(1, "ab"), (3, "a\tb"), (2, "a b"), (4, "AB"), (5, "a\xa0b")]
    rows += [(6, "é\x0b\x0c\r\n" * 400_000), (7, "é" * 400_000)]
    result = DigestIndex(spark, folder).deduplicate(documents(spark, rows))
    expected_groups = {
        1: (2, 3),
        2: (2, 3),
        3: (2, 3),
        4: (4, 1),
        5: (5, 1),
        6: (6, 2),
        7: (6, 2),
    }
    digests = {
        doc_id: sha256(b"".join(text.encode().split())).digest()
        for doc_id, text in rows
    }
    assert_rows_equal(
        result,
        [
            (doc_id, *group, group[0] == doc_id, digests[doc_id])
            for doc_id, group in expected_groups.items()
        ],
    )


def test_deduplicates_later_batches_against_reopened_index(spark, folder):
    first_batch = [(5, "old"), (6, "other")]
    second_batch = [(1, "o l d"), (2, "new"), (3, "new")]
    index = DigestIndex(spark, folder, buckets=3)
    first_result = verdicts(index, first_batch)
    spark.sql(f"DROP TABLE {index.name}")

    reopened = DigestIndex(spark, folder, buckets=7)
    assert reopened.buckets == 3
    for _ in range(2):
        assert_rows_equal(
            verdicts(reopened, second_batch),
            [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)],
        )
        assert reopened.read().count() == 3
    assert_rows_equal(first_result, [(5, 5, 1, True), (6, 6, 1, True)])


def test_anti_join_shuffles_only_incoming_digests(spark, folder):
    index = DigestIndex(spark, folder, buckets=3)
    verdicts(index, [(1, "a"), (2, "b")])
    plan = get_executed_plan(
        index.missing(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_skewed_duplicate_group(spark, folder, as_if_huge):
    rows = [(doc_id, "same" if doc_id % 3 else str(doc_id)) for doc_id in range(90)]
    expected = [(n, 1, 60, n == 1) if n % 3 else (n, n, 1, True) for n in range(90)]
    assert_rows_equal(verdicts(DigestIndex(spark, folder), rows), expected)


def test_handles_edge_case_rows_and_empty_input(spark, folder):
    index = DigestIndex(spark, folder)
    assert_rows_equal(verdicts(index, []), [])
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
        (None, "lone"),
    ]
    expected_blank = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    assert_rows_equal(
        verdicts(index, rows),
        [*expected_blank, (4, 4, 2, True), (None, 4, 2, False), (None, None, 1, True)],
    )
