"""Root finding and connected components over edge tables. Each iteration is materialized to truncate lineage."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.operators.joins import Measured, lookup_join, checkpoint_and_measure
from foliomill.steps import materialize_step

_JUMPS_PER_STEP = 8
_MAX_BUFFERED_BATCHES = 200
_EDGES_PER_TASK = 500_000


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node`` to ``target`` edges to a root, a node that is its own target; return ``node, root, hops``.

    Uses pointer jumping, so the number of iterations is logarithmic in the length of the longest chain.
    Every target must also appear as a node, and a cycle raises ``ValueError``.
    """
    is_root = F.col("node") == F.col("target")
    progress_metrics = [
        F.count_if(~F.col("done")).alias("open"),
        F.max("hops").alias("longest"),
    ]
    initial_df = edges.select(
        "node", "target", (~is_root).cast("long").alias("hops"), is_root.alias("done")
    )
    state = _checkpoint_iteration(initial_df, *progress_metrics)
    while state.summary["open"]:
        if state.summary["longest"] > state.count:
            raise ValueError("The links hold a cycle.")
        next_hops = state.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "done").alias("next"),
        )
        active_df = state.rows.filter(~F.col("done"))
        for _ in range(_JUMPS_PER_STEP if state.is_small else 1):
            active_df = lookup_join(
                active_df, next_hops, ["target"], "inner"
            ).selectExpr("node", "next.target", "hops + next.hops AS hops", "next.done")
        state = _checkpoint_iteration(
            state.rows.filter("done").unionByName(active_df).hint("rebalance"),
            *progress_metrics,
        )
    return state.rows.select(
        "node", F.col("target").alias("root"), F.col("hops").cast("int")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an integer ``node, other`` edge table with a representative of its ``component``.

    Each iteration gives every node a pseudo-random hash and merges it into the lowest-hash node reachable
    within any single partition. The edges between merged nodes form the next, much smaller graph
    (randomised contraction; Bögeholz, Brand and Todor, 2020). Edges are never partitioned by one endpoint, so
    a high-degree node is spread over all tasks, and the iteration count is at worst logarithmic in the node count.
    """
    graph = _checkpoint_iteration(edges.select("node", "other"))
    mappings: list[Measured] = []
    while graph.count or not mappings:
        hash_exprs = [
            f"xxhash64({endpoint}, {len(mappings)}) AS {endpoint}_lot"
            for endpoint in ("node", "other")
        ]
        # Larger partitions let each task contract the graph further.
        coalesced_df = graph.rows.coalesce(graph.count // _EDGES_PER_TASK + 1)
        local_df = coalesced_df.selectExpr("*", *hash_exprs).mapInArrow(
            _local_components, "node long, component long, lot long"
        )
        mappings.append(
            _checkpoint_iteration(
                local_df.groupBy("node").agg(
                    F.min_by("component", "lot").alias("component")
                )
            )
        )
        contracted_df = graph.rows
        for _ in range(2):
            contracted_df = lookup_join(
                contracted_df, mappings[-1], ["node"]
            ).selectExpr("other AS node", "component AS other")
        graph = _checkpoint_iteration(contracted_df.filter("node != other").distinct())

    components_df = mappings.pop().rows
    for mapping in reversed(mappings):
        final_labels = _checkpoint_iteration(
            components_df.selectExpr("node AS component", "component AS final")
        )
        joined_df = lookup_join(mapping.rows, final_labels, ["component"])
        components_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components_df


def _checkpoint_iteration(df: DataFrame, *metrics: Column) -> Measured:
    """Materialize and measure one iteration's result.

    A plain checkpoint would inherit its plan's size estimate, which each join squares until planning takes hours.
    """
    return checkpoint_and_measure(
        df, *metrics, keep=lambda observed_df: materialize_step(observed_df).rows
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node of its local component, buffering a bounded number of batches."""
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(buffered)
        endpoints, hashes = (
            np.concatenate([edges[f"node{suffix}"], edges[f"other{suffix}"]])
            for suffix in ("", "_lot")
        )
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices])
        nodes = nodes[hash_order]
        hashes = hashes[first_indices][hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[root], "lot": hashes[root]}
        )
