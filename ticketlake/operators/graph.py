"""Graph algorithms implemented as joins and aggregations over edge tables with BIGINT node IDs.

Intermediate results are materialized to shared storage, so losing an executor recomputes one step rather
than the whole run. Each is deleted once the next has been written. Skew from high-degree nodes is handled
with map-side aggregation and salted joins.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.joins import lookup_by_roles, lookup_join, salted_join
from ticketlake.operators.skew import find_hot_keys
from ticketlake.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

_ITERATIONS_PER_PLAN = 4


def connected_components(edges: DataFrame, edges_per_chunk: int = 1 << 20) -> DataFrame:
    """Return the ``component`` (smallest node ID) and ``component_size`` of each node in the edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), accelerated by contracting locally within
    each task: every node merges into the lowest-hash node it is connected to in any single chunk of edges.
    Each step shrinks the graph by at least a constant factor, even for long chains.
    """
    mappings: list[DataFrame] = []
    to_delete: list[DataFrame] = []
    for step in itertools.count():
        edges, metrics = materialize_with_metrics(
            edges.hint("rebalance"), "count(*) AS edges"
        )
        delete_materialized(*to_delete)
        to_delete = [edges]
        if mappings and not metrics["edges"]:
            break
        candidates = _find_local_representatives(edges, step, edges_per_chunk).groupBy(
            "node"
        )
        leaders = materialize(
            candidates.agg(
                F.expr(f"min_by(leader, xxhash64({step}, leader)) AS leader")
            )
        )
        mappings.append(leaders)
        labeled_edges = lookup_by_roles(
            edges, {"a": "a", "b": "b"}, leaders, "node", spread_by=["a", "b"]
        )
        endpoint_exprs = [
            "least(a_leader, b_leader) AS a",
            "greatest(a_leader, b_leader) AS b",
        ]
        edges = labeled_edges.selectExpr(*endpoint_exprs).filter("a != b").distinct()

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        with_roots = lookup_join(
            mapping, labels.toDF("leader", "root"), ["leader"], ["node"]
        )
        labels = with_roots.selectExpr("node", "coalesce(root, leader) AS leader")
    if len(mappings) > 1:
        labels = materialize(labels)
        to_delete = to_delete + mappings
    delete_materialized(*to_delete)
    components = labels.groupBy("leader").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS component_size")
    )
    return lookup_join(labels, components, ["leader"], ["node"]).drop("leader")


def _find_local_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within each bounded chunk of edges."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        a, b, a_hash, b_hash = (column.to_numpy() for column in chunk.columns)
        _, first_indices, inverse = np.unique(
            np.concatenate([a_hash, b_hash]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        parent = np.arange(len(first_indices))
        left, right = np.split(inverse, 2)
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        return pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_chunk:
                yield contract_chunk(pa.Table.from_batches(chunk))
                chunk, num_rows = [], 0
        if chunk:
            yield contract_chunk(pa.Table.from_batches(chunk))

    # xxhash64 is a bijection on a single BIGINT, so node hashes cannot collide.
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    )
    return hashed.mapInArrow(contract_partition, "node long, leader long")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edges ``(source, target, weight)``.

    Scores start uniform. Dangling nodes (those without outgoing edges) distribute their score across all
    nodes through a virtual node, which receives a copy of their incoming score and links to every node.
    This reduces an iteration to one join and one aggregation, with no total to collect in between.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, DOUBLE(weight), target, 0D) AS (node, weight)"
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.expr("sum(weight) AS outgoing")),
        "count(*) AS nodes",
        "count_if(outgoing = 0) AS sinks",
        "coalesce(try_subtract(min(node), 1), max(node) + 1, 0) AS unused_id",
    )
    virtual_node = f"{metrics['unused_id']}L"
    uniform_score = f"{1 / max(metrics['nodes'], 1)}D"
    base_score = f"IF(node = {virtual_node}, {metrics['sinks']}, 1) * {uniform_score}"

    edge_transitions = lookup_by_roles(
        edges,
        {"source": "source", "target": "target"},
        nodes,
        "node",
        ["source", "target"],
    ).selectExpr(
        "source",
        f"explode(IF(target_outgoing = 0, array(target, {virtual_node}), array(target))) AS node",
        "weight / source_outgoing AS share",
    )
    all_nodes = nodes.select("node").union(
        edges.sparkSession.range(1).selectExpr(virtual_node)
    )
    transitions = materialize(
        edge_transitions.union(all_nodes.selectExpr(virtual_node, "node", base_score))
    )

    is_hot = find_hot_keys(transitions, ["source"])
    scores = all_nodes.selectExpr("node", f"{base_score} AS score")
    updated_score = F.expr(
        f"{1 - damping}D * {base_score} + {damping}D * sum(share * score) AS score"
    )
    checkpoint = scores
    for iteration in range(1, iterations + 1):
        # A sort-merge join reuses the existing partitioning of the scores and a single shuffle of the transitions.
        source_scores = scores.toDF("source", "score").hint("merge")
        contributions = salted_join(
            transitions, source_scores, ["source"], ["node"], is_hot, "inner"
        )
        scores = contributions.groupBy("node").agg(updated_score)
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
            delete_materialized(checkpoint)
            checkpoint = scores
    return scores.filter(f"node != {virtual_node}")


def modularity_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return the ``strength`` and ``community`` of each node in the undirected edges ``(a, b, weight)``.

    Runs the local-moving phase of the Louvain method with synchronous updates: in each iteration, every node
    joins the neighbouring community with the highest modularity gain. In the first iteration, nodes only move
    towards higher-strength nodes, which prevents pairs from swapping communities. Stops when modularity improves
    by less than ``tolerance`` and returns the best assignment. Each community is identified by its smallest
    node ID. The result is deterministic for integer weights.
    """
    symmetric_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    )
    labels, totals = materialize_with_metrics(
        symmetric_edges.groupBy("node").agg(
            F.expr("sum(weight) AS strength"), F.expr("node AS community")
        ),
        "coalesce(sum(strength), 1) AS strength",
    )
    # Add zero-weight self-loops so that each node's current community is always a candidate.
    adjacency = materialize(
        lookup_join(
            symmetric_edges, labels.drop("community"), ["node"], ["neighbour"]
        ).unionByName(
            labels.selectExpr("node", "node AS neighbour", "0 AS weight", "strength")
        )
    )
    gain = f"weight - strength * DOUBLE(community_strength - IF(is_own, strength, 0)) / {totals['strength']}"
    best_move = F.expr(f"min(struct(-({gain}), community, community_strength)) AS best")
    can_move = "best.community_strength > strength OR best.community_strength = strength AND best.community < node"
    exact_sums = (
        "sum(IF(is_own, weight, 0)) AS inner",
        "sum(IF(is_own, CAST(strength AS DECIMAL(18)) * community_strength, 0)) AS expected",
    )
    best_labels = labels
    best_modularity = -1.0
    checkpoints = []
    for iteration in itertools.count():
        strengths = labels.groupBy("community").agg(
            F.expr("sum(strength) AS community_strength")
        )
        community_weights = (
            lookup_join(
                adjacency,
                labels.selectExpr("node AS neighbour", "community"),
                ["neighbour"],
                ["node"],
            )
            .groupBy("node", "strength", "community")
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("any(node = neighbour) AS is_own"),
            )
        )
        candidates = lookup_join(
            community_weights, strengths, ["community"], ["node"], key_source=labels
        )
        moves, metrics = materialize_with_metrics(
            candidates.groupBy("node", "strength").agg(
                best_move, *map(F.expr, exact_sums)
            ),
            "coalesce(sum(inner), 0) AS inner",
            "coalesce(DOUBLE(sum(expected)), 0) AS expected",
        )
        modularity = (
            metrics["inner"] - metrics["expected"] / totals["strength"]
        ) / totals["strength"]
        if modularity < best_modularity + tolerance:
            break
        delete_materialized(*checkpoints[:-1])
        best_labels = labels
        best_modularity = modularity
        checkpoints = [*checkpoints[-1:], moves]
        next_community = (
            "best.community" if iteration else f"IF({can_move}, best.community, node)"
        )
        labels = moves.selectExpr("node", "strength", f"{next_community} AS community")
    labels = labels if modularity > best_modularity else best_labels
    min_ids = labels.groupBy("community").agg(F.expr("min(node) AS smallest"))
    return lookup_join(labels, min_ids, ["community"], ["node"]).selectExpr(
        "node", "strength", "smallest AS community"
    )
