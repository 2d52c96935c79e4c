import random

from foliomill.llm.credentials import with_secrets
from tests.helpers import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUpForTheTest/0123456789+MadeUpForOne"
FAKE_HEX_SECRET = "0123456789abcdef" * 2


def collect_findings(spark, texts, **options):
    """Return a list of ``(kind, matched text, linked_to)`` findings for each text."""
    secrets_by_id = dict(
        collect_rows(
            with_secrets(documents(spark, enumerate(texts)), **options).select(
                "doc_id", "secrets"
            )
        )
    )
    return [
        [
            (kind, text[start:end], linked_to)
            for start, end, kind, _, linked_to in secrets_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_strong_spans_match_reference_scan(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "\U0001f600",
        "é",
        "abc",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        FAKE_HEX_SECRET,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        "token=token:abcdefgh",
        "\u017fecret=abcdefgh",
        FAKE_HEX_SECRET[:23],
        FAKE_HEX_SECRET[:24],
        FAKE_ACCESS_KEY_ID[:19],
        f"token = '{FAKE_HEX_SECRET}'",
    ]
    strong_secrets_expr = "filter(secrets, s -> s.kind IN ('assign', 'access', 'hex'))"
    result = with_secrets(documents(spark, enumerate(texts)))
    assert_rows_equal(
        result.selectExpr(
            "doc_id", f"transform({strong_secrets_expr}, s -> (s.kind, s.start, s.end))"
        ),
        enumerate(map(plain.find_strong_secrets, texts)),
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = [
        f'\U0001f600 my_Token" = "{FAKE_HEX_SECRET}"',
        "password=12345",
        "password=12345 apikey:123456",
    ]
    assert collect_findings(spark, texts) == [
        [("assign", f'Token" = "{FAKE_HEX_SECRET}', ()), ("hex", FAKE_HEX_SECRET, ())],
        [],
        [("assign", "apikey:123456", ())],
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    unpaired_texts = [
        FAKE_SECRET_KEY,
        "user: alice",
        "pin=4711",
        "see https://example.org/x",
        "user: alice at https://example.org",
    ]
    assert collect_findings(spark, unpaired_texts) == [[]] * len(unpaired_texts)
    paired_texts = [
        f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}",
        "Server=db.example;Uid=sam;Pwd=hunter2",
        "x://bo:s3cr@db.example:54/",
    ]
    assert collect_findings(spark, paired_texts) == [
        [
            ("access", FAKE_ACCESS_KEY_ID, ("key",)),
            ("key", FAKE_SECRET_KEY, ("access",)),
        ],
        [
            ("host", "db.example", ("pass",)),
            ("user", "sam", ("pass",)),
            ("pass", "hunter2", ("host", "user")),
        ],
        [("url_pass", "s3cr", ("url",)), ("url", "db.example:54", ("url_pass",))],
    ]


def test_links_only_matches_within_same_scope_and_max_distance(spark):
    gaps = ["\n", " " * 50, " " * 51, "\n \r\n", "\n[other]\n"]
    texts = [
        f"{'.' * offset}{FAKE_ACCESS_KEY_ID}{gap}{FAKE_SECRET_KEY}"
        for gap in gaps
        for offset in (0, 29, 30, 31)
    ]
    is_linked = [
        len(findings) == 2 for findings in collect_findings(spark, texts, reach=50)
    ]
    assert is_linked == [True] * 8 + [False] * 12


def test_handles_long_text_with_many_credentials(spark):
    (findings,) = collect_findings(
        spark, [f"user=alice token={FAKE_HEX_SECRET} " * 20_000]
    )
    assert len(findings) == 60_000
    assert set(findings) == {
        ("user", "alice", ("assign", "hex")),
        ("assign", f"token={FAKE_HEX_SECRET}", ("user",)),
        ("hex", FAKE_HEX_SECRET, ("user",)),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, FAKE_HEX_SECRET),
                (1, FAKE_HEX_SECRET),
                (None, FAKE_HEX_SECRET),
                (9005, FAKE_HEX_SECRET),
            ],
        )
    )
    result = with_secrets(docs)
    assert result.columns == docs.columns
    expected = [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, 1),
        (1, 1),
        (None, 1),
        (9005, 1),
    ]
    assert_rows_equal(result.selectExpr("doc_id", "size(secrets)"), expected)
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
    assert_rows_equal(with_secrets(documents(spark, [])), [])
