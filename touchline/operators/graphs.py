"""Iterative graph algorithms over edge lists with columns ``src`` and ``dst``.

Adjacency lists are never collected, and high-degree nodes are salted across tasks.
Iterations are checkpointed to the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr

from touchline.operators.skew import compute_salt, with_group_total
from touchline.session import checkpoint, checkpoint_and_measure

STEPS_PER_CHECKPOINT = 5
EDGES_PER_SHARD = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots and isolated nodes are omitted.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Path lengths shrink geometrically, and iteration continues until convergence.
    """
    oriented_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS root"
    )
    links = checkpoint(oriented_edges.distinct())
    while True:
        links, metrics = checkpoint_and_measure(
            _small_star(_large_star(links)), moved=count_if("moved")
        )
        links = links.drop("moved")
        if not metrics["moved"]:
            return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and all its neighbours."""
    bidirectional_links = links.selectExpr(
        "stack(2, node, root, root, node) AS (hub, node)"
    )
    return (
        with_group_total(bidirectional_links, ["hub"], ["node"], F.min, col("node"))
        .filter("node > hub")
        .selectExpr(
            "node", "least(hub, group_total) AS root", "group_total < hub AS moved"
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour, replacing the existing links."""
    return (
        with_group_total(links, ["node"], ["root", "moved"], F.min, col("root"))
        .groupBy(
            expr("IF(root = group_total, node, root) AS node"),
            col("group_total").alias("least"),
        )
        .agg(expr("max(moved OR root <> group_total) AS moved"))
        .withColumnRenamed("least", "root")
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Run exactly ``iterations`` PageRank steps and return ``node``, ``score`` and degrees ``n_in`` and ``n_out``.

    Duplicate edges add weight. In each step, rank not propagated along an edge is redistributed
    uniformly, so scores sum to 1. That amount is a global sum, but need not be computed per step:
    by linearity, a score is a weighted sum of ``flow[k]``, the rank reaching the node over exactly ``k``
    edges when every node starts at 1. A single final aggregation gives the coefficients.
    """
    weighted_edges = checkpoint(
        edges.groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    n_shards = ceil(count("*") / edges_per_shard).alias("n_shards")
    nodes, metrics = checkpoint_and_measure(
        weighted_edges.selectExpr(
            "stack(2, src, 0L, weight, dst, weight, 0L) AS (node, n_in, n_out)"
        )
        .groupBy("node")
        .agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"), n_shards),
        sharded=count_if(col("n_shards") > 1),
    )
    # A high-degree node's edges are sharded, and its flow is replicated to each shard.
    # Without such nodes, the join reuses the previous step's partitioning.
    join_keys = ["node", "shard"] if metrics["sharded"] else ["node"]
    edge_shard = compute_salt(["dst"], col("n_shards")).alias("shard")
    out_edges = weighted_edges.withColumnRenamed("src", "node").join(nodes, "node")
    # Self-loops with a null share carry each node's flow history into the next step.
    transitions = checkpoint(
        out_edges.select(
            "node", edge_shard, "dst", expr("weight / n_out AS share")
        ).union(nodes.selectExpr("node", "0 AS shard", "node AS dst", "NULL AS share"))
    )

    inflow_sql = f"coalesce(sum({damping!r}D * share * element_at(flow, -1)), 0)"
    step_aggs = (
        expr(
            f"array_append(first(flow) FILTER (WHERE share IS NULL), {inflow_sql}) AS flow"
        ),
        expr("first(n_shards) FILTER (WHERE share IS NULL) AS n_shards"),
    )
    flows = nodes.selectExpr("node", "array(1D) AS flow", "n_shards")
    for step in range(1, iterations + 1):
        replicated_flows = flows.selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS shard"
        )
        flows = (
            transitions.join(replicated_flows, join_keys)
            .groupBy(expr("dst AS node"))
            .agg(*step_aggs)
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
            flows = checkpoint(flows)

    totals = flows.selectExpr(
        *(f"coalesce(sum(flow[{k}]), 1)" for k in range(iterations + 1))
    ).first()
    weights: list[float] = []
    for _ in totals:
        propagated_rank = sum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - propagated_rank) / totals[0])
    score_sql = " + ".join(
        f"{weight!r}D * flow[{k}]" for k, weight in enumerate(weights)
    )
    return flows.join(nodes, "node").selectExpr(
        "node", f"{score_sql} AS score", "n_in", "n_out"
    )
