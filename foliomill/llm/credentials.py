"""Detect secrets in text and link the components of multi-part credentials.

A usable credential combines an access identifier, a secret and an endpoint. Strong rules match components that
are distinctive enough to report on their own. Weak rules match common strings, such as a user name, a URL or 40
base64 characters, which are reported only near a complementary component. Uses only built-in Spark functions.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.llm.corpus import DOC_KEY_COLUMNS, attach_results, select_key_and_text
from foliomill.steps import materialize_step


class CredentialRule(NamedTuple):
    """A detection rule for one kind of credential component.

    The value is the pattern's first capture group, which must end where the match ends. The reported span covers
    that value, or the entire match if ``whole_match`` is set. Matches whose value is shorter than ``shortest``
    are dropped. As a prefilter, only texts containing one of the ``cues`` substrings are searched.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    cues: tuple[str, ...] = ("",)
    shortest: int = 1
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START_PATTERN = r"(?i)(?<![a-z0-9])"
_ASSIGNMENT_MARKERS = (":", "=")
# Every link involves an identifier or an endpoint, and those always contain one of these substrings.
_LINKABLE_MARKERS = (*_ASSIGNMENT_MARKERS, "AKIA")

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_MARKERS,
        shortest=6,
        whole_match=True,
    ),
    CredentialRule("access", "identifier", True, r"(AKIA[A-Z0-9]{16,})", ("AKIA",)),
    CredentialRule("hex", "secret", True, r"([0-9a-f]{24,})"),
    CredentialRule(
        "key",
        "secret",
        False,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?=.{0,39}[a-z])(?=.{0,39}[A-Z])(.{40})",
        _LINKABLE_MARKERS,
    ),
    CredentialRule(
        "pass",
        "secret",
        False,
        rf"""{_NAME_START_PATTERN}(?:pwd|pw|pass|passphrase|pin){_ASSIGNMENT_PATTERN}([^\s"',;&]{{4,}})""",
        _ASSIGNMENT_MARKERS,
    ),
    CredentialRule(
        "url_pass",
        "secret",
        False,
        r"://[^\s/:@]{1,128}:([^\s/@]{3,256})(?=@)",
        ("://",),
    ),
    CredentialRule(
        "user",
        "identifier",
        False,
        rf"{_NAME_START_PATTERN}(?:user(?:_?name|_?id)?|uid|login|account|client_?id){_ASSIGNMENT_PATTERN}([\w.@+-]{{3,}})",
        _ASSIGNMENT_MARKERS,
    ),
    CredentialRule(
        "url",
        "endpoint",
        False,
        r"://(?:[^\s/@]{1,400}@)?([\w.-]*\w(?::\d{1,5})?)",
        ("://",),
    ),
    CredentialRule(
        "host",
        "endpoint",
        False,
        rf"{_NAME_START_PATTERN}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]{{3,}}+(?::\d{{1,5}})?)(?!://)",
        _ASSIGNMENT_MARKERS,
    ),
)

# A scope ends at a blank line or a [section] header.
_SCOPE_END_RULE = CredentialRule(
    "scope_end", "", False, r"(\n[ \t\r]*)(?=\n|\[[\w .-]{1,64}\])", _LINKABLE_MARKERS
)


def with_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add a ``secrets`` array of ``start, end, kind, role, linked_to``, sorted by start, then CREDENTIAL_RULES order.

    Offsets are zero-based code point positions with an exclusive end. Matches of the same kind are leftmost and
    non-overlapping. A secret is linked in both directions to the identifiers and endpoints in the same scope within
    ``reach`` code points; ``linked_to`` lists the linked kinds. Weak matches are reported only if they are linked.

    All input rows are returned, including duplicates. Null and empty texts get an empty array.
    """
    candidates = materialize_step(_locate_candidates(select_key_and_text(docs))).rows
    reported = _linked(candidates, reach).filter(
        _lookup_rule_field("strong") | (F.size("linked_to") > 0)
    )
    finding_struct = F.struct(
        "start",
        "end",
        _lookup_rule_field("kind").alias("kind"),
        _lookup_rule_field("role").alias("role"),
        "linked_to",
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "part", finding_struct.alias("secret")))
    )
    findings = reported.groupBy(*DOC_KEY_COLUMNS).agg(
        sorted_findings["secret"].alias("secrets")
    )
    return attach_results(
        docs,
        findings,
        lambda result: {"secrets": F.coalesce(result["secrets"], F.array())},
    )


def _lookup_rule_field(field: str) -> Column:
    """Look up ``field`` on the CREDENTIAL_RULES entry indexed by the ``part`` column."""
    return F.lit([getattr(rule, field) for rule in CREDENTIAL_RULES])[F.col("part")]


def _find_rule_matches(rule_index: int, rule: CredentialRule) -> Column:
    """Return an array with each match's span length and end offset relative to the end of the previous match.

    Spark does not expose match offsets, so they are derived by summing the lengths of the gaps and matches.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(rule_index).alias("part"),
            index.alias("index"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match" if rule.whole_match else "value"]).alias("length"),
            (F.length(segment["value"]) >= rule.shortest).alias("long_enough"),
        ),
    )
    passes_prefilter = reduce(or_, (text.contains(marker) for marker in rule.cues))
    return F.when(passes_prefilter & text.rlike(rule.pattern), matches).otherwise(
        F.array()
    )


def _locate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate match: document key, ``scope``, ``part`` (the rule index), ``start`` and ``end``."""
    matches = F.concat(
        *(
            _find_rule_matches(rule_index, rule)
            for rule_index, rule in enumerate((*CREDENTIAL_RULES, _SCOPE_END_RULE))
        )
    )
    is_scope_end = F.col("part") == len(CREDENTIAL_RULES)
    return (
        texts.select(*DOC_KEY_COLUMNS, F.inline(matches))
        .distinct()
        .repartition(*DOC_KEY_COLUMNS)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*DOC_KEY_COLUMNS, "part").orderBy("index")
            ),
        )
        .filter("long_enough")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(is_scope_end).over(
                Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
            ),
        )
        .filter(~is_scope_end)
        .select(*DOC_KEY_COLUMNS, "scope", "part", "start", "end")
    )


def _linked(candidates: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to`` using an interval self-join, binned by offset so that each join key has few candidates."""
    bin_width = max(reach, 1)

    def explode_bins(margin: int) -> Column:
        return F.explode(
            F.expr(
                f"sequence((start - {margin}) DIV {bin_width}, (end + {margin}) DIV {bin_width})"
            )
        ).alias("bin")

    is_secret = _lookup_rule_field("role") == "secret"
    left_df = candidates.select(
        "*", explode_bins(reach), (~is_secret).alias("secret")
    ).alias("own")
    right_df = candidates.select(
        "*",
        explode_bins(0),
        is_secret.alias("secret"),
        _lookup_rule_field("kind").alias("kind"),
    ).alias("other")
    key_conditions = [
        F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in (*DOC_KEY_COLUMNS, "scope", "bin", "secret")
    ]
    range_condition = F.expr(
        f"other.start <= own.end + {reach} AND own.start <= other.end + {reach}"
    )
    return (
        left_df.join(right_df, [*key_conditions, range_condition], "left")
        .groupBy(
            *(f"own.{name}" for name in (*DOC_KEY_COLUMNS, "part", "start", "end"))
        )
        .agg(F.sort_array(F.collect_set("other.kind")).alias("linked_to"))
    )
