"""Tests for request log reports, using a small log of synthetic replies."""

import pytest

from foliomill.operators.reply_log import agreement, select_majority_names
from foliomill.plans.replies import rebuild_pages
from tests.helpers import assert_rows_equal, make_df

ADA = "{'firstname': 'Ada'}"
BO = "{'firstname': 'Bo'}"
LOG_SCHEMA = "request_id long, page_number int, endpoint string, requested_at timestamp, status_code int, reply string"


@pytest.fixture
def log(spark):
    requests = [
        (4, 1, "large", 5, 200, ADA),
        (4, 1, "large", 5, 200, ADA),
        (3, 1, "large", 5, 200, BO),
        (1, 1, "small", 9, 500, ADA),
        (2, 1, "small", 4, 200, "{}"),
        (5, 2, "large", 1, 200, BO),
        (6, 2, "small", 2, 200, BO),
        (7, 2, "small", 3, 200, "Sorry."),
        (8, 3, "large", 1, 200, None),
        (9, 4, "large", 1, 429, "{}"),
        (10, 99, "other", 1, 200, "{}"),
    ]
    return make_df(
        spark, [("a", *request) for request in requests], f"path string, {LOG_SCHEMA}"
    )


def test_majority_vote_breaks_ties_by_earliest_request(log):
    assert_rows_equal(
        select_majority_names(log),
        [("a", 1, "Bo", None, 1, 2, 2), ("a", 2, "Bo", None, 2, 2, 1)],
    )


def test_agreement_compares_latest_parsed_reply_per_endpoint(log):
    assert_rows_equal(agreement(log), [("large", "small", 2, 1, 0.5)])


def test_rebuild_pages_writes_pages_and_pending_tables(spark, table, log):
    rows = [("a", page_number, str(page_number)) for page_number in (1, 1, 2, 3, 4, 5)]
    texts_df = make_df(spark, rows, "path string, page_number int, content string")
    progress_df = rebuild_pages(texts_df, log, table, f"{table}_pending")
    assert_rows_equal(
        progress_df.select("requests", "request_id"),
        [(4, 4), (3, 6), (1, None), (1, None), (0, None)],
    )
    pages_df = spark.table(table).select("content", "extract.firstname")
    assert_rows_equal(
        pages_df, [("1", "Ada"), ("2", "Bo"), ("3", None), ("4", None), ("5", None)]
    )
    assert_rows_equal(
        spark.table(f"{table}_pending"),
        [("a", 3, "unparsed"), ("a", 4, "failed"), ("a", 5, "unasked")],
    )
