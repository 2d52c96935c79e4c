"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with
the same prefix and size form a group. Groups are joined on prefix shingles and filtered by size, position and
parity bits; only then are they expanded into member pairs, which are verified against the full sets.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_to_doc_id,
    skew_join_groups,
    select_one_row_per_key,
)
from foliomill.llm.shingles import PARITY_WORDS, summarize_shingle_sets
from foliomill.operators.graph import connected_components
from foliomill.operators.joins import tiled_join
from foliomill.settings import LOOKUP_TILE_ROWS, PAIR_TILE_ROWS, Setting
from foliomill.steps import MaterializedStep, materialize_step

# Per posting, a pivot round costs about as much as joining this many candidate pairs.
_MAX_PAIRS_PER_POSTING = 512
_PIVOT_CLASSES = 4


class JaccardJoin:
    """Find documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with too few words is a single shingle.
    Null, empty and blank texts have no shingles and match nothing, not even each other. Shingles are compared
    by 64-bit hash, and the threshold is inclusive. Identical sets are deduplicated up front.

    The constructor eagerly reads ``docs`` and materializes the sets and prefixes that the methods use.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._described = summarize_shingle_sets(docs, shingle_words, self._threshold)
        set_aggs = [
            F.first(name).alias(name) for name in ("size", "parity", "shingles")
        ]
        sets = self._described.rows.filter("digest IS NOT NULL").groupBy("digest")
        sets = sets.agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
            *set_aggs,
        )
        sets = sets.filter("copies > 1 OR size(shingles) > 0")
        self._sets = materialize_step(
            sets.withColumn("node", F.monotonically_increasing_id()),
            largest=F.max("copies"),
        )
        self._members = self._prefixes()

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as ``doc_id, other_id, similarity``.

        A set is identified by its first document; ``membership`` maps documents to their sets.
        """
        members = _with_group_key(self._members.rows.withColumn("component", F.lit(0)))
        groups = _aggregate_groups(members)
        postings = self._postings(groups.rows, "all_set", "any_set")
        pairs = self._group_pairs(postings, postings, F.lit(True))
        is_canonical_pair = F.expr("a.group != b.group OR a.node < b.node")
        return self._verified(
            self._member_pairs(pairs, members, is_canonical_pair)
        ).select(
            key_to_doc_id(F.least("a.first", "b.first")["doc"]).alias("doc_id"),
            key_to_doc_id(F.greatest("a.first", "b.first")["doc"]).alias("other_id"),
            "similarity",
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id, set_id`` for every row, where ``set_id`` is the first document with the same shingles."""
        return self._led_by(self._sets.rows).select(
            _doc_id_column("doc", "doc_id"), _doc_id_column("first.doc", "set_id")
        )

    def components(
        self, max_pairs_per_posting: int = _MAX_PAIRS_PER_POSTING
    ) -> DataFrame:
        """Return each row's ``doc_id, n_shingles`` and ``component_id``, the first document in its connected component.

        Pairs that are already connected are not compared; see ``_connect`` for ``max_pairs_per_posting``.
        """
        return self._led_by(self._leaders(max_pairs_per_posting)).select(
            _doc_id_column("doc", "doc_id"),
            F.col("size").alias("n_shingles"),
            _doc_id_column("first.doc", "component_id"),
        )

    def deduplicated(
        self, max_pairs_per_posting: int = _MAX_PAIRS_PER_POSTING
    ) -> DataFrame:
        """Return the first document of each component, with all its columns. Duplicate rows are collapsed to one."""
        assigned = self._led_by(self._leaders(max_pairs_per_posting))
        return select_one_row_per_key(
            self._docs,
            materialize_step(
                assigned.filter(F.struct(*DOC_KEY_COLUMNS) == F.col("first")).select(
                    *DOC_KEY_COLUMNS
                )
            ).rows,
        )

    def _led_by(self, representatives: DataFrame) -> DataFrame:
        """Return each row's key, ``size`` and the ``first`` key of its representative, defaulting to its own key."""
        doc_rows = self._described.rows.select(*DOC_KEY_COLUMNS, "size", "digest")
        non_blank = doc_rows.filter("digest IS NOT NULL")
        max_group_size = self._sets.summary["largest"]
        joined = skew_join_groups(
            non_blank,
            representatives.select("digest", "first"),
            ["digest"],
            max_group_size,
            "left",
        )
        all_rows = joined.unionByName(
            doc_rows.filter("digest IS NULL"), allowMissingColumns=True
        )
        return all_rows.withColumn(
            "first", F.coalesce("first", F.struct(*DOC_KEY_COLUMNS))
        )

    def _leaders(self, max_pairs_per_posting: int) -> DataFrame:
        """Map each set's ``digest`` to the ``first`` document of its component."""
        sets = _with_component(
            self._sets.rows.select("node", "digest", "first"),
            self._connect(max_pairs_per_posting),
        )
        representatives = sets.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("sets")
        )
        representatives = materialize_step(representatives, largest=F.max("sets"))
        return skew_join_groups(
            sets.drop("first"),
            representatives.rows,
            ["component"],
            representatives.summary["largest"],
        )

    def _connect(self, max_pairs_per_posting: int) -> DataFrame:
        """Compute ``node, component`` for linked sets without enumerating all pairs in a near-duplicate cluster.

        Each set is first compared with one pivot per prefix shingle, which connects most clusters. This repeats with
        new pivots while the candidate pairs a round eliminates and those it leaves both exceed
        ``max_pairs_per_posting`` per posting. All remaining cross-component pairs are then joined, so the number of
        rounds never affects the result.
        """
        members = _with_group_key(self._members.rows.withColumn("component", F.lit(0)))
        edges = self._stored_links(
            self._pivot_pairs(
                self._postings(_aggregate_groups(members).rows), members, 0
            )
        ).rows
        prev_num_pairs = float("inf")
        for iteration in count(1):
            components = connected_components(edges)
            members = _with_group_key(_with_component(self._members.rows, components))
            groups = _aggregate_groups(members)
            cross_shingles = _find_cross_component_shingles(self._postings(groups.rows))
            if not cross_shingles.count:
                return components
            max_group_size = cross_shingles.summary["largest"]
            num_pairs = cross_shingles.summary["meetings"]
            postings = skew_join_groups(
                self._postings(groups.rows),
                cross_shingles.rows,
                ["shingle"],
                max_group_size,
            )
            postings = postings.filter(
                self._suffices(F.col("remaining"), "size + smallest")
            )
            if (
                min(num_pairs, prev_num_pairs - num_pairs)
                <= max_pairs_per_posting * cross_shingles.summary["postings"]
            ):
                break
            edges = edges.union(
                self._stored_links(self._pivot_pairs(postings, members, iteration)).rows
            )
            prev_num_pairs = num_pairs

        # Give each shingle's largest component its own join key (``lane``), which only other components probe.
        postings = postings.join(
            groups.rows.select("leader", "all_set", "any_set"), "leader"
        )
        index_postings = postings.withColumn("lane", F.expr("component = main"))
        probe_postings = postings.withColumn(
            "lane",
            F.expr("explode(IF(component = main, array(false), array(false, true)))"),
        )
        pairs = self._group_pairs(
            index_postings, probe_postings, F.expr("a.component != b.component"), "lane"
        )
        final_edges = self._stored_links(
            self._member_pairs(pairs, members, F.lit(True))
        )
        return (
            connected_components(edges.union(final_edges.rows))
            if final_edges.count
            else components
        )

    def _prefixes(self) -> MaterializedStep:
        """Materialize ``node, size, parity, prefix`` for sets whose prefix has a shingle shared with another set.

        Shingles unique to one set sort first and are omitted from ``prefix``, since they cannot match in the join.
        """
        shingles = self._sets.rows.select(
            "node", F.explode("shingles").alias("shingle")
        )
        shared_shingles = materialize_step(
            shingles.groupBy("shingle").count().filter("count > 1"),
            largest=F.max("count"),
        )
        sorted_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "shingle"))
        )["shingle"]
        ordered = skew_join_groups(
            shingles,
            shared_shingles.rows,
            ["shingle"],
            shared_shingles.summary["largest"],
        )
        ordered = (
            ordered.repartition("node")
            .groupBy("node")
            .agg(sorted_by_frequency.alias("shared"))
        )
        prefix_length = (F.size("shared") - self._least_overlap() + 1).cast("int")
        prefixes = materialize_step(
            ordered.join(self._sets.rows.select("node", "size", "parity"), "node")
            .filter(prefix_length > 0)
            .select(
                "node",
                "size",
                "parity",
                F.slice("shared", 1, prefix_length).alias("prefix"),
            )
        )
        shared_shingles.discard()
        return prefixes

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with any similar set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    def _postings(self, groups: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per group and prefix ``shingle``, with the shingle count ``remaining`` from that position.

        At the first shingle two similar sets share, the smaller set always has enough remaining to be ``indexed``.
        """
        num_shared = (F.size("prefix") + self._least_overlap() - 1).alias("shared")
        columns = ["group", "leader", "component", "members", "size", *extra_columns]
        exploded = groups.select(*columns, num_shared, "prefix").select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        remaining = F.expr("shared - place")
        is_indexed = self._suffices(remaining, "2 * size").alias("indexed")
        return exploded.select(
            "shingle", *columns, "shared", remaining.alias("remaining"), is_indexed
        )

    def _suffices(
        self, overlap: Column, size_sum_expr: str = "a.size + b.size"
    ) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets whose sizes add up to ``size_sum_expr``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= F.expr(size_sum_expr) * numerator

    def _may_differ_in(self, diff_bits_template: str) -> Column:
        """Check whether ``a`` and ``b`` can still be similar, given that each differing bit is an unshared shingle."""
        diff_count_expr = " + ".join(
            f"bit_count({diff_bits_template.format(word)})"
            for word in range(PARITY_WORDS)
        )
        return self._suffices(F.expr(f"(a.size + b.size - ({diff_count_expr})) DIV 2"))

    def _pivot_pairs(
        self, postings: DataFrame, members: DataFrame, iteration: int
    ) -> DataFrame:
        """Pair members with one pivot set per prefix shingle.

        The first iteration picks the set with the lowest fraction of unique shingles. Later iterations pick
        pseudo-randomly, with a different hash ordering for each of several shingle classes.
        """
        random_priority = F.xxhash64(
            "leader", F.lit(iteration), F.pmod("shingle", _PIVOT_CLASSES)
        )
        priority = (
            random_priority
            if iteration
            else F.struct(F.expr("1 - shared / size AS own"), "leader")
        )
        pivot = F.min_by(
            F.struct("leader", "component", "size", "remaining"),
            F.when(F.col("indexed"), priority),
        )
        pivots = postings.groupBy("shingle").agg(
            pivot.alias("b"), F.sum("members").alias("sets")
        )
        pivots = materialize_step(
            pivots.filter("sets > 1 AND b IS NOT NULL"), largest=F.max("sets")
        )
        probes = postings.select(
            "shingle", F.struct("group", "component", "size", "remaining").alias("a")
        )
        pairs = (
            skew_join_groups(
                probes, pivots.rows, ["shingle"], pivots.summary["largest"]
            )
            .filter(self._suffices(F.least("a.remaining", "b.remaining")))
            .filter(F.expr("a.component != b.component") | F.lit(iteration == 0))
            .select("a.group", F.col("b.leader").alias("other"))
        )
        expanded = self._join(
            pairs.distinct(), members.select("group", "node"), "group", PAIR_TILE_ROWS
        )
        return expanded.filter("node != other").select("node", "other")

    def _group_pairs(
        self,
        index_postings: DataFrame,
        probe_postings: DataFrame,
        condition: Column,
        *extra_keys: str,
    ) -> DataFrame:
        """Return ``group, other_group`` pairs that share a prefix shingle and pass all filters, smaller set first."""
        join_key = F.xxhash64("shingle", *extra_keys).alias("key")
        posting = F.struct(
            "size", "group", "component", "remaining", "all_set", "any_set"
        )
        a = index_postings.filter("indexed").select(
            join_key, "leader", posting.alias("a")
        )
        b = probe_postings.select(
            join_key, F.col("leader").alias("other_leader"), posting.alias("b")
        )
        return (
            self._join(a, b, "key", PAIR_TILE_ROWS)
            .filter("a.size < b.size OR a.size = b.size AND a.group <= b.group")
            .filter(condition & self._suffices(F.least("a.remaining", "b.remaining")))
            .filter(
                self._may_differ_in(
                    "a.all_set[{0}] & ~b.any_set[{0}] | b.all_set[{0}] & ~a.any_set[{0}]"
                )
            )
            .select("a.group", F.col("b.group").alias("other_group"))
            .distinct()
        )

    def _member_pairs(
        self, pairs: DataFrame, members: DataFrame, condition: Column
    ) -> DataFrame:
        """Expand group pairs into the ``node, other`` member pairs that pass ``condition`` and the parity filter."""
        members = members.select(
            "group", "node", F.struct("group", "node", "size", "parity")
        )
        for column_names in (("group", "node", "a"), ("other_group", "other", "b")):
            pairs = self._join(
                pairs, members.toDF(*column_names), column_names[0], PAIR_TILE_ROWS
            )
        return pairs.filter(
            condition & self._may_differ_in("a.parity[{0}] ^ b.parity[{0}]")
        ).select("node", "other")

    def _join(
        self, left: DataFrame, right: DataFrame, on: str, tile_setting: Setting
    ) -> DataFrame:
        """Join, splitting hot keys into tiles. The member count bounds the rows per key on either side."""
        tile_rows = tile_setting.of(left.sparkSession)
        if self._members.count <= tile_rows:
            return left.join(right, on)
        return tiled_join(materialize_step(left).rows, right, [on], tile_rows)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Join each ``node, other`` pair to its full sets ``a`` and ``b``, and keep pairs that meet the threshold."""
        sets = self._sets.rows.select("node", F.struct("first", "size", "shingles"))
        pairs = self._join(pairs, sets.toDF("other", "b"), "other", PAIR_TILE_ROWS)
        pairs = self._join(pairs, sets.toDF("node", "a"), "node", LOOKUP_TILE_ROWS)
        overlap = F.size(F.array_intersect("a.shingles", "b.shingles")).cast("long")
        similarity = overlap / (F.col("a.size") + F.col("b.size") - overlap)
        return pairs.filter(self._suffices(overlap)).withColumn(
            "similarity", similarity
        )

    def _stored_links(self, pairs: DataFrame) -> MaterializedStep:
        return materialize_step(self._verified(pairs).select("node", "other"))


def _doc_id_column(key_column: str, alias: str) -> Column:
    return key_to_doc_id(F.col(key_column)).alias(alias)


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _with_group_key(members: DataFrame) -> DataFrame:
    return members.withColumn("group", F.xxhash64("size", "prefix", "component"))


def _aggregate_groups(members: DataFrame) -> MaterializedStep:
    """Aggregate members into groups, with the bitwise AND and OR of their parity bits."""
    parity_aggs = [
        F.array(
            *(agg_func(F.col("parity")[word]) for word in range(PARITY_WORDS))
        ).alias(name)
        for agg_func, name in ((F.bit_and, "all_set"), (F.bit_or, "any_set"))
    ]
    groups = members.groupBy("group", "size", "prefix", "component")
    return materialize_step(
        groups.agg(
            F.min("node").alias("leader"), F.count("*").alias("members"), *parity_aggs
        )
    )


def _find_cross_component_shingles(postings: DataFrame) -> MaterializedStep:
    """Find prefix shingles that span components, each with its ``main`` component and ``smallest`` indexed size."""
    by_component = postings.groupBy("shingle", "component").agg(
        F.expr("double(sum(members)) AS sets"),
        F.expr("sum(IF(indexed, members, 0)) AS indexed"),
        F.expr("min(IF(indexed, size, NULL)) AS smallest"),
    )
    shingle_stats = by_component.groupBy("shingle").agg(
        F.max(F.struct("sets", "component"))["component"].alias("main"),
        F.min("smallest").alias("smallest"),
        F.sum("sets").alias("sets"),
        F.expr("sum(indexed) * sum(sets) - sum(indexed * sets) AS meetings"),
        F.expr("count(*) > 1 AND sum(indexed) > 0 AS contested"),
    )
    return materialize_step(
        shingle_stats.filter("contested"),
        largest=F.max("sets"),
        postings=F.sum("sets"),
        meetings=F.sum("meetings"),
    )
