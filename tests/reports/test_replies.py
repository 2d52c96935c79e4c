from collections import Counter, defaultdict
from itertools import combinations

import pytest

from foliomill.backends.stand_ins import stand_in
from foliomill.queries import extraction, scans, streams
from foliomill.settings import MODEL_URL
from tests.helpers import assert_rows_equal, load_dataset
from tests.plain import replies

NULL_NAME = (None, None)


@pytest.fixture(scope="module")
def requests(data_dir):
    """Return deduplicated requests in chronological order, each with its page key, parsed name and outcome."""
    parsed_requests = []
    for row in {
        row["request_id"]: row for row in load_dataset(data_dir, "model_replies")
    }.values():
        outcome, *name = (
            replies.parse(row["reply"])
            if row["status_code"] == 200
            else ("failed", *NULL_NAME)
        )
        parsed_requests.append(
            {
                **row,
                "page": (row["path"], row["page_number"]),
                "outcome": outcome,
                "name": tuple(name),
            }
        )
    return sorted(
        parsed_requests, key=lambda row: (row["requested_at"], row["request_id"])
    )


def group_by_page(requests):
    grouped = defaultdict(list)
    for request in requests:
        grouped[request["page"]].append(request)
    return grouped


def test_hosted_model_extraction_requires_url_and_reports_endpoint_name(
    spark, data_dir, configure, monkeypatch
):
    with pytest.raises(ValueError, match=MODEL_URL.name):
        scans.hosted_model_extraction(spark, data_dir)
    configure({MODEL_URL.name: "https://models.example/chat"})
    monkeypatch.setattr(scans, "chat_endpoint", lambda *_: stand_in())
    texts = {
        (row["path"], row["page_number"]): row["content"]
        for row in load_dataset(data_dir, "page_texts")
    }
    expected = [
        (
            *page,
            "stand-in",
            *(("skipped", "blank") if text is None else ("ok", "parsed")),
            *name,
        )
        for page, text in texts.items()
        for name in [replies.extract_introduced_name(text or "")]
    ]
    assert_rows_equal(scans.hosted_model_extraction(spark, data_dir), expected)


def test_parse_replies(spark, data_dir):
    expected = [
        (row["request_id"], *replies.parse(row["reply"]))
        for row in load_dataset(data_dir, "model_replies")
    ]
    assert_rows_equal(extraction.parse_replies(spark, data_dir), expected)


def test_repair_replies(spark, data_dir, requests):
    repaired = [
        (row, replies.repair(row["reply"]))
        for row in requests
        if row["outcome"] != "failed"
    ]
    expected = [
        (row["request_id"], *name, name != row["name"]) for row, name in repaired
    ]
    assert_rows_equal(extraction.repair_replies(spark, data_dir), expected)


def test_rebuild_from_replies(spark, data_dir, requests):
    requests_by_page = group_by_page(requests)
    expected = []
    for page in {
        (row["path"], row["page_number"])
        for row in load_dataset(data_dir, "page_texts")
    }:
        parsed_replies = [
            (row["request_id"], *row["name"])
            for row in requests_by_page[page]
            if row["outcome"] == "parsed"
        ]
        if parsed_replies:
            expected.append(
                (*page, "done", len(requests_by_page[page]), *parsed_replies[-1])
            )
        elif any(row["outcome"] != "failed" for row in requests_by_page[page]):
            expected.append(
                (*page, "unparsed", len(requests_by_page[page]), None, *NULL_NAME)
            )
        else:
            expected.append(
                (
                    *page,
                    "failed" if requests_by_page[page] else "unasked",
                    len(requests_by_page[page]),
                    None,
                    *NULL_NAME,
                )
            )
    assert_rows_equal(extraction.rebuild_from_replies(spark, data_dir), expected)


def test_reply_consensus(spark, data_dir, requests):
    votes = sorted(
        (row for row in requests if row["name"] != NULL_NAME),
        key=lambda row: row["request_id"],
    )
    expected = []
    for page, rows in group_by_page(votes).items():
        vote_counts = Counter(row["name"] for row in rows)
        [(name, count)] = vote_counts.most_common(1)
        expected.append((*page, *name, count, len(rows), len(vote_counts)))
    assert_rows_equal(extraction.reply_consensus(spark, data_dir), expected)


def test_endpoint_agreement(spark, data_dir, requests):
    matches_by_pair = defaultdict(list)
    for rows in group_by_page(
        row for row in requests if row["outcome"] == "parsed"
    ).values():
        name_by_endpoint = {row["endpoint"]: row["name"] for row in rows}
        for first, second in combinations(sorted(name_by_endpoint), 2):
            matches_by_pair[first, second].append(
                name_by_endpoint[first] == name_by_endpoint[second]
            )
    expected = [
        (*pair, len(matches), sum(matches), sum(matches) / len(matches))
        for pair, matches in matches_by_pair.items()
    ]
    assert_rows_equal(extraction.endpoint_agreement(spark, data_dir), expected)


def test_stream_reply_health(spark, data_dir, requests):
    hourly_counts = defaultdict(Counter)
    for row in requests:
        category = {"parsed": "nameless" if row["name"] == NULL_NAME else "named"}.get(
            row["outcome"], row["outcome"]
        )
        hourly_counts[row["endpoint"], row["requested_at"].replace(minute=0, second=0)][
            category
        ] += 1
    categories = ("failed", "blank", "corrupt", "nameless", "named")
    expected = [
        (*key, counts.total(), *[counts[category] for category in categories])
        for key, counts in hourly_counts.items()
    ]
    assert_rows_equal(streams.stream_reply_health(spark, data_dir), expected)
