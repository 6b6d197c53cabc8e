"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reelwise.functions.arrays import factorize, to_record_batch, find_component_roots
from reelwise.limits import Limits
from reelwise.operators.partitioning import join_lookup
from reelwise.sources.folders import materialize, release


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest random priority among itself and its neighbours."""

    def with_priority(node_column: str):
        return struct(
            xxhash64(lit(iteration), node_column).alias("priority"),
            col(node_column).alias("id"),
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(with_priority("a"), with_priority("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(
        min_by("lower.id", "lower.priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    relabelled = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    without_self_loops = relabelled.where(col("new_a") != col("new_b"))
    return without_self_loops.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()


def _find_local_roots(batches):
    """Map each node to the smallest node in its component. The graph must fit in a single task."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = factorize(
            np.r_[edges["a"].to_numpy(), edges["b"].to_numpy()]
        )
        yield to_record_batch(
            node=nodes,
            leader=nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))],
        )


def _propagate_leaders(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's own leader, if it has one."""
    joined = nodes.join(leaders.toDF("leader", "next_leader"), "leader", "left")
    return joined.select("node", coalesce("next_leader", "leader").alias("leader"))


def compute_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return materialized ``(node, root)`` rows for non-isolated nodes; the root is the component's smallest node.

    ``edge_list`` has two id columns. Each iteration merges every node into its leader, shrinking the
    graph by a constant factor, so even a long chain takes a logarithmic number of iterations. Once at
    most ``links_per_task`` edges remain, they are processed in a single task.
    """
    typed_edges = edge_list.toDF("a", "b").select(
        col("a").cast("bigint"), col("b").cast("bigint")
    )
    edges = materialize(typed_edges.where(col("a") != col("b")))
    leader_mappings: list[DataFrame] = []
    while edges.count() > Limits.of(edge_list.sparkSession).links_per_task:
        leader_mappings.append(
            materialize(_select_leaders(edges, len(leader_mappings)))
        )
        edges, previous_edges = (
            materialize(_contract_edges(edges, leader_mappings[-1])),
            edges,
        )
        release(previous_edges)
    members = local_roots = materialize(
        edges.coalesce(1).mapInArrow(_find_local_roots, "node bigint, leader bigint")
    )
    release(edges)
    if not leader_mappings:
        return members.toDF("node", "root")

    # Mappings from later iterations are smaller, so join them first.
    for mapping in reversed(leader_mappings):
        members = _propagate_leaders(mapping, members)
    members = materialize(members)
    leader_roots = materialize(
        members.groupBy("leader").agg(F.min("node").alias("root"))
    )
    roots = materialize(members.join(leader_roots, "leader").select("node", "root"))
    release(*leader_mappings, local_roots, members, leader_roots)
    return roots


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)``, where ``group_id`` is the smallest node in the component.

    ``nodes`` has one id column and ``edges`` has two.
    """
    with_roots = nodes.toDF("node").join(compute_component_roots(edges), "node", "left")
    members = materialize(
        with_roots.select("node", coalesce("root", "node").alias("group_id"))
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(members, sizes, "group_id").select(
        "node", "group_id", "group_size"
    )
