"""Tests for operators that handle skewed keys, large groups and long chains."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from foliomill.operators.graph import find_chain_roots, connected_components
from foliomill.operators.joins import lookup_join, checkpoint_and_measure, tiled_join
from foliomill.operators.running import BLOCK_SIZE, running_max, running_sum
from tests.helpers import assert_rows_equal, make_df, get_executed_plan, collect_rows
from tests.plain.names import clusters

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_lookup_join_broadcasts_small_table(spark):
    joined_df = lookup_join(
        spark.range(10), checkpoint_and_measure(spark.range(3)), ["id"]
    )
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_salts_hot_key_for_large_table(spark, configure):
    configure(NO_COALESCE_CONF)
    rows = [("hot", number) for number in range(400)] + [
        ("cold", 0),
        ("unknown", 0),
        (None, 0),
        (None, 0),
    ]
    value_by_key = {"hot": 1, "cold": 2, "unused": 3}
    lookup_table = checkpoint_and_measure(
        make_df(spark, value_by_key.items(), "key string, value int")
    )
    joined_df = lookup_join(
        make_df(spark, rows, "key string, number int"), lookup_table, ["key"]
    )
    assert_rows_equal(
        joined_df, [(key, number, value_by_key.get(key)) for key, number in rows]
    )
    partition_counts = collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    assert max(count for _, count in partition_counts) < 200


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_salting_preserves_column_pruning(spark, tmp_path):
    spark.range(50).selectExpr(
        "0L AS id", "id AS number", "'text' AS content"
    ).write.parquet(str(tmp_path / "rows"))
    joined_df = lookup_join(
        spark.read.parquet(str(tmp_path / "rows")),
        checkpoint_and_measure(spark.range(3)),
        ["id"],
    )
    plan = get_executed_plan(joined_df.select("number"))
    assert "_left_part" in plan and "content" not in plan


def test_tiled_join_emits_each_pair_exactly_once(spark):
    left_rows = [(number % 7 // 5, number % 20) for number in range(40)]
    right_rows = [(number % 3, number) for number in range(30)]
    joined_df = tiled_join(
        make_df(spark, left_rows, "key int, a int"),
        make_df(spark, right_rows, "key int, b int"),
        ["key"],
        4,
    )
    assert_rows_equal(
        joined_df,
        [
            (left_key, a, b)
            for left_key, a in left_rows
            for right_key, b in right_rows
            if left_key == right_key
        ],
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-BLOCK_SIZE, 40 * BLOCK_SIZE), 90))
    values = [rng.randint(0, 99) for _ in positions]
    rows = [
        (group, *row)
        for group in ("a", None)
        for row in zip(positions, values, strict=True)
    ]
    source_df = make_df(spark, rows, "group string, place int, value int")
    for running_fn, expected_totals in (
        (running_sum, list(accumulate(values))),
        (running_max, list(accumulate(values, max))),
    ):
        result_df = running_fn(source_df, ["group"], "place", F.col("value"), "total")
        assert_rows_equal(
            result_df,
            [
                (*row, total)
                for row, total in zip(rows, expected_totals * 2, strict=True)
            ],
        )


def test_find_chain_roots_resolves_long_chains(spark):
    edges_df = spark.range(700).selectExpr(
        "id AS node", "greatest(id - 1, 0) AS target"
    )
    assert_rows_equal(
        find_chain_roots(edges_df), [(node, 0, node) for node in range(700)]
    )


def test_find_chain_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_chain_roots(make_df(spark, [(1, 2), (2, 1)], "node int, target int"))


def test_connected_components_span_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(2)
    path_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges = (
        path_edges
        + star_edges
        + [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)] * 2
    )
    component_by_node = dict(
        collect_rows(
            connected_components(make_df(spark, edges, "node long, other long"))
        )
    )
    expected = clusters(sorted({node for edge in edges for node in edge}), edges)
    assert component_by_node.keys() == expected.keys()
    assert all(
        component_by_node[node] in members
        and component_by_node[node] == component_by_node[members[0]]
        for node, members in expected.items()
    )
