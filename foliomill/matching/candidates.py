"""Generate candidate label pairs for scoring with a single equi-join on their signatures."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from foliomill.functions.similarity import PARTIAL_LENGTH_RATIO
from foliomill.matching.criteria import MatchCriteria
from foliomill.matching.labels import BOTH, OFFERED, LabelSet, LabelSignatures
from foliomill.matching.signatures import (
    LETTERS,
    TOLERANCE,
    WORDS,
    PartnerLengths,
    Signer,
)
from foliomill.operators.joins import Measured, tiled_join
from foliomill.settings import DENSE_CANDIDATES, PAIR_TILE_ROWS
from foliomill.steps import materialize_step

_FEWEST_MASKS, _MOST_MASKS = 16, 512
_APPROXIMATE_MASK_COUNT = 64
_SAMPLE_LABEL_COUNT = 2000
_SIGNATURES_TYPE = pa.list_(
    pa.struct(
        {
            "route": pa.int8(),
            "sketch": pa.struct(
                {"span": pa.int32(), "letters": pa.int64(), "pairs": pa.int64()}
            ),
            "spare": pa.int32(),
            "signatures": pa.list_(pa.int64()),
        }
    )
)


def precompute_signatures(labels: Measured, criteria: MatchCriteria) -> LabelSignatures:
    """Materialize the signatures of each distinct ``label`` in the ``OFFERED`` role, for reuse across joins."""
    signers = _build_signers(criteria, labels.count, shortest=1)
    offers = labels.rows.select("label", F.lit(OFFERED).alias("role"))
    signature_columns = {
        _get_join_side(signer): _compute_signatures(F.col("label"), signer, [OFFERED])
        for signer in signers
    }
    return LabelSignatures(
        materialize_step(offers.withColumns(signature_columns)).rows, signers
    )


def meetings(labels: LabelSet, criteria: MatchCriteria) -> DataFrame:
    """Join the guest (probe) side to the host (index) side, returning one row per shared signature."""
    precomputed = (
        labels.signed
        if labels.signed and labels.signed.signers[0].criteria == criteria
        else None
    )
    signers = (
        precomputed.signers
        if precomputed
        else _build_signers(criteria, labels.count, labels.shortest)
    )

    def build_join_sides(rows: DataFrame) -> list[DataFrame]:
        return [
            _explode_signatures(rows, signer, labels.roles, precomputed)
            for signer in signers
        ]

    return tiled_join(
        *build_join_sides(labels.rows),
        on=["key"],
        tile_rows=PAIR_TILE_ROWS.of(labels.rows.sparkSession),
        rows_per_key=labels.count,
        tasks=labels.tasks,
        probe=lambda fraction: build_join_sides(labels.rows.sample(fraction, seed=0)),
    )


def find_candidate_pairs(labels: LabelSet, criteria: MatchCriteria) -> DataFrame:
    """Return distinct ``seeker`` and ``offer`` id pairs, including every match covered by a signature route."""
    pair_filter = (
        F.expr("guest_id > host_id")
        if criteria.rules_out_nothing
        else _passes_prefilter(criteria.threshold)
    )
    pairs = meetings(labels, criteria).where(pair_filter)
    if "group" in labels.rows.columns:
        pairs = pairs.where("guest_group != host_group")
    if OFFERED in labels.roles:
        pairs = pairs.where(
            f"IF(guest_id > host_id, guest_role, host_role) != {OFFERED}"
        )
    return pairs.selectExpr(
        "greatest(guest_id, host_id) AS seeker", "least(guest_id, host_id) AS offer"
    ).distinct()


def has_dense_candidates(labels: LabelSet, criteria: MatchCriteria) -> bool:
    """Estimate from a sample whether scoring all candidates would cost more than generating them."""
    spark = labels.rows.sparkSession
    if labels.count <= PAIR_TILE_ROWS.of(spark):
        return False
    fraction = min(_SAMPLE_LABEL_COUNT / labels.count, 1.0)
    sample = labels.with_rows(labels.rows.sample(fraction, seed=0), fraction)
    estimated_pairs = find_candidate_pairs(sample, criteria).count() / fraction**2
    return estimated_pairs > DENSE_CANDIDATES.of(spark) * labels.count


def _build_signers(
    criteria: MatchCriteria, label_count: int, shortest: int
) -> list[Signer]:
    """Build the guest and host signers with a mask budget suited to the label count.

    The cost of masks is linear in the label count, while their savings are quadratic. False positives fall
    slightly faster than the mask count grows, so the exponent balances the two. With ``certain_from``, the mask
    count determines which matches below that score are found, so it must not depend on the input size.
    """
    mask_budget = min(max(int(label_count**0.45 / 3), _FEWEST_MASKS), _MOST_MASKS)
    mask_budget = _APPROXIMATE_MASK_COUNT if criteria.certain_from else mask_budget
    return [
        Signer(criteria, for_host, mask_budget, shortest) for for_host in (False, True)
    ]


def _get_join_side(signer: Signer) -> str:
    return "host" if signer.for_host else "guest"


def _specialize_signer_for_role(signer: Signer, role: int, roles: list[int]) -> Signer:
    """Set the partner lengths that the signer covers for ``role``.

    Masks are symmetric, so an ``OFFERED`` label covers all lengths on the host side and none on the guest side.
    """
    if OFFERED not in roles or (role == BOTH and signer.for_host):
        return signer
    return replace(
        signer,
        partners=(
            PartnerLengths.ALL
            if signer.for_host == (role == OFFERED)
            else PartnerLengths.NONE
        ),
    )


def _compute_signatures(label: Column, signer: Signer, roles: list[int]) -> Column:
    signers_by_role = {
        role: _specialize_signer_for_role(signer, role, roles) for role in roles
    }

    @F.arrow_udf(from_arrow_type(_SIGNATURES_TYPE))
    def signatures_udf(texts: pa.Array, row_roles: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), row_roles.to_pylist(), strict=True)
        return pa.array(
            [
                None if text is None else signers_by_role[role](text)
                for text, role in rows
            ],
            _SIGNATURES_TYPE,
        )

    return signatures_udf(label, F.col("role"))


def _explode_signatures(
    rows: DataFrame,
    signer: Signer,
    roles: list[int],
    precomputed: LabelSignatures | None,
) -> DataFrame:
    """Explode labels into one narrow row per signature.

    The join key includes the scope and the host's role, and the guest side emits keys only for roles it can match.
    This avoids comparing a large register with itself.
    """
    side = _get_join_side(signer)
    signatures = _compute_signatures(F.col("label"), signer, roles)
    if precomputed:
        rows = rows.join(
            precomputed.rows.select("label", "role", side).hint("merge"),
            ["label", "role"],
            "left",
        )
        signatures = F.coalesce(
            side,
            _compute_signatures(
                F.when(F.col(side).isNull(), F.col("label")), signer, roles
            ),
        )
    matchable_roles = f"explode(filter(array({', '.join(map(str, roles))}), other -> other != role OR role = {BOTH}))"
    host_role, extra_columns = (
        ("role", []) if signer.for_host else (matchable_roles, ["route", "spare"])
    )
    carried = [name for name in ("id", "role", "group") if name in rows.columns]
    # Rows compress better with the high-entropy columns adjacent and the repetitive ones after them.
    prefixed_columns = [
        f"{name} AS {side}_{name}"
        for name in ("letters", "pairs", *carried, "size", "span")
    ]
    return (
        rows.select(
            *carried, "scope", F.expr("length(label) AS size"), F.inline(signatures)
        )
        .selectExpr("*", "sketch.*", f"{host_role} AS wanted_role")
        .selectExpr("*", "explode(signatures) AS signature")
        .selectExpr(
            f"{_join_key_sql(signer.criteria)} AS key",
            *prefixed_columns,
            *extra_columns,
        )
    )


def _join_key_sql(criteria: MatchCriteria) -> str:
    """Return the SQL expression for the hashed join key.

    Hashes do not compress, so keys with the same scope and role differ in only 32 bits. A collision just adds
    a false positive that scoring rejects. With ``certain_from``, a collision could surface a low-scoring match
    that would otherwise be missed, so the full 64-bit hash is used.
    """
    if criteria.certain_from:
        return "xxhash64(signature, scope, wanted_role)"
    return "shiftleft(xxhash64(signature), 32) ^ xxhash64(scope, wanted_role)"


def _passes_prefilter(threshold: float) -> Column:
    """Return a cheap predicate on sketches and lengths that rejects nearly all false positives."""

    def count_missing_bits(sketch_field: str, side: str, other_side: str) -> str:
        return f"bit_count({side}_{sketch_field} & ~{other_side}_{sketch_field})"

    # Each side's missing letters and missing bigrams give upper bounds on the longest common subsequence (LCS).
    lcs_bounds = [
        bound
        for side, other_side in (("guest", "host"), ("host", "guest"))
        for bound in (
            f"3 * ({side}_span - {count_missing_bits('letters', side, other_side)})",
            f"2 * {side}_span + {other_side}_span - {count_missing_bits('pairs', side, other_side)}",
        )
    ]
    may_be_similar = f"least({', '.join(lcs_bounds)}) >= {3 * (threshold - TOLERANCE) / 200}D * (guest_span + host_span)"
    may_be_contained = (
        f"{count_missing_bits('pairs', 'guest', 'host')} <= 2 * spare + 2"
    )
    has_similar_length = f"greatest(guest_size, host_size) < {PARTIAL_LENGTH_RATIO}D * least(guest_size, host_size)"
    route_filter = f"IF(route = {LETTERS}, {may_be_similar}, {may_be_contained} AND ({has_similar_length}) = (route = {WORDS}))"
    return F.expr(
        f"{count_missing_bits('letters', 'guest', 'host')} <= spare AND guest_id != host_id AND {route_filter}"
    )
