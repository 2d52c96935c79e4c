"""Input labels for a similarity join."""

from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.text import sorted_words
from foliomill.matching.signatures import Signer
from foliomill.operators.joins import Measured, lookup_join, checkpoint_and_measure
from foliomill.session import materialize, task_count

# A label's role in the join: a match target (offer), both a target and a query, or a query (seeker).
OFFERED, BOTH, SEEKS = range(3)

_LABELS_PER_TASK = 20_000


@dataclass(frozen=True)
class LabelSignatures:
    """Precomputed signatures as ``label, role, guest, host`` rows, with the two signers that generated them."""

    rows: DataFrame
    signers: list[Signer]


@dataclass(frozen=True)
class LabelSet:
    """Checkpointed rows with a ``label``, an integer ``scope``, a ``role`` and an ``id``.

    Ids increase with rank, so searches only need to compare integers: a seeker (query) can match offers
    (targets) in the same scope that have a lower id, and ties go to the lowest id. ``most_words`` is an upper
    bound on the distinct words per label, and ``shortest`` is a lower bound on the length of a label's
    space-joined words. Signatures already in ``signed`` are not recomputed.
    """

    table: Measured
    roles: list[int]
    shortest: int
    most_words: int
    signed: LabelSignatures | None = None

    @classmethod
    def of(cls, df: DataFrame, signatures: LabelSignatures | None = None) -> "LabelSet":
        """Assign ids to rows that have a ``label`` and a unique ``rank``, and optionally a ``scope`` and ``role``.

        ``OFFERED`` labels are ordered first and ``SEEKS`` labels last.
        """
        defaults = {"scope": 0, "role": BOTH}
        df = df.withColumns(
            {name: F.lit(defaults[name]) for name in defaults if name not in df.columns}
        )
        with_ids = (
            df.repartitionByRange(
                df.sparkSession.sparkContext.defaultParallelism, "role", "rank"
            )
            .sortWithinPartitions("role", "rank")
            .withColumns(
                {
                    "id": F.monotonically_increasing_id(),
                    "words": F.array_distinct(sorted_words("label")),
                }
            )
        )
        joined_length = F.nullifzero(F.length(F.concat_ws(" ", sorted_words("label"))))
        aggregates = [
            F.expr("collect_set(role) AS roles"),
            F.coalesce(F.min(joined_length), F.lit(1)).alias("shortest"),
            F.expr("coalesce(max(size(words)), 0) AS most_words"),
        ]
        table = checkpoint_and_measure(with_ids, *aggregates)
        stats = table.summary
        return cls(
            table,
            sorted(stats["roles"]) or [BOTH],
            stats["shortest"],
            stats["most_words"],
            signatures,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows, with their ``id`` and their distinct, sorted ``words``."""
        return self.table.rows

    @property
    def seekers(self) -> DataFrame:
        return self.rows.filter(f"role != {OFFERED}")

    @property
    def offers(self) -> DataFrame:
        return self.rows.filter(f"role != {SEEKS}")

    @property
    def count(self) -> int:
        return self.table.count

    @property
    def tasks(self) -> int:
        """The number of tasks to use for a join on these labels' signatures."""
        return task_count(self.rows.sparkSession, self.count, _LABELS_PER_TASK)

    def with_rows(self, rows: DataFrame, fraction: float = 1.0) -> "LabelSet":
        """Return a copy with updated rows, or a sampled ``fraction`` of them. The existing bounds remain valid."""
        return replace(
            self,
            table=replace(self.table, rows=rows, count=ceil(fraction * self.count)),
        )

    def without_seekers(self, matches: Measured) -> "LabelSet":
        """Return a copy in which each ``seeker`` in ``matches`` becomes offer-only, or is dropped if seeker-only."""
        matched_ids = matches.select(F.expr("seeker AS id"), F.expr("true AS done"))
        flagged = lookup_join(self.rows, matched_ids, ["id"], rows_per_key=1)
        role = F.expr(f"IF(done, {OFFERED}, role)")
        rows = (
            flagged.filter(f"done IS NULL OR role != {SEEKS}")
            .withColumn("role", role)
            .drop("done")
        )
        return replace(
            self.with_rows(materialize(rows)), roles=sorted({OFFERED, *self.roles})
        )

    def with_groups(self, components: DataFrame) -> "LabelSet":
        """Return a copy with a ``group`` taken from ``node, component`` rows. Searches skip pairs within a group."""
        rows = self.rows.join(components.withColumnRenamed("node", "id"), "id", "left")
        return self.with_rows(
            materialize(
                rows.withColumn("group", F.coalesce("component", "id")).drop(
                    "component"
                )
            )
        )

    def describe(self, rows: DataFrame, id_column: str, *columns: Column) -> DataFrame:
        """Add ``columns`` from the label table to ``rows``, joining on the label id in ``id_column``."""
        if not self.table.is_small:
            # Materialize so that hot-key detection does not recompute the upstream join.
            rows = materialize(rows)
        return lookup_join(
            rows, self.table.select(F.expr(f"id AS {id_column}"), *columns), [id_column]
        )
