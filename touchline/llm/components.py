"""Connected components over an edge list of integer node ids.

Nodes are hashed into size-bounded partitions, and contraction and shortcutting steps alternate, following
Park et al., "Partition Aware Connected Component Computation in Distributed Systems" (2016). Both steps
attach a node to the smallest connected node in its own partition, and only that node links across
partitions. This limits skew: even the root of a component containing a third of all nodes has just one
edge from each other partition.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from touchline.llm.batches import find_run_starts
from touchline.operators.skew import compute_salt
from touchline.session import checkpoint_and_measure

EDGES_PER_PARTITION = 500_000

_EDGE_SCHEMA = "part long, id long, other long"


def find_connected_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return ``id`` and ``root`` (the smallest reachable id) for each non-root node in the (``id``, ``other``) edges.

    Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    edges, metrics = checkpoint_and_measure(
        edges.filter("id <> other").select("id", "other"), n=count("*")
    )
    n_partitions = max(1, math.ceil(metrics["n"] / edges_per_partition))
    edges = edges.withColumn("part", compute_salt(["id", "other"], n_partitions))
    while True:
        edges, metrics = checkpoint_and_measure(
            edges.groupBy("part")
            .applyInArrow(
                lambda group: _contract_edges(group, n_partitions), _EDGE_SCHEMA
            )
            .groupBy("part")
            .applyInArrow(
                lambda group: _shortcut_edges(group, n_partitions),
                f"{_EDGE_SCHEMA}, root long, open boolean",
            ),
            n_open=count_if("open"),
        )
        if not metrics["n_open"]:
            return edges.filter("id <> root").select("id", "root")
        edges = edges.filter("id <> other").select("part", "id", "other")


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between zero-based node indices."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents


def _contract_edges(edges: pa.Table, n_partitions: int) -> pa.Table:
    """Contract each local component to a shallow tree and emit every new edge to both endpoints' partitions."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["id"].to_numpy(), edges["other"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
    local_roots = _min_by_key(nodes, roots, _assign_partitions(nodes, n_partitions))
    children = nodes[nodes != roots]
    parents = np.where(local_roots == nodes, roots, local_roots)[nodes != roots]
    ids = np.concatenate([children, parents])
    return pa.table(
        {
            "part": _assign_partitions(ids, n_partitions),
            "id": ids,
            "other": np.concatenate([parents, children]),
        }
    )


def _shortcut_edges(edges: pa.Table, n_partitions: int) -> pa.Table:
    """Reattach each node's larger neighbours closer to the root. A row is ``open`` if its tree has not converged."""
    local_nodes = np.unique(edges["id"].to_numpy())
    nodes, neighbours = (
        np.concatenate([edges[column].to_numpy(), local_nodes])
        for column in ("id", "other")
    )
    partitions = _assign_partitions(neighbours, n_partitions)
    roots = _min_by_key(neighbours, nodes)
    local_roots = _min_by_key(neighbours, nodes, partitions)
    parents = np.where(
        (local_roots == neighbours) & (neighbours > nodes), roots, local_roots
    )
    # A node with multiple smaller neighbours emits a self-loop to signal that it has not converged.
    has_multiple_parents = (neighbours == nodes) & np.isin(
        nodes, nodes[(neighbours < nodes) & (neighbours > roots)]
    )
    parents[has_multiple_parents] = nodes[has_multiple_parents]
    is_unconverged = has_multiple_parents | (parents != nodes)
    rows = pa.table(
        {
            "part": partitions,
            "id": neighbours,
            "other": parents,
            "root": roots,
            "open": is_unconverged,
        }
    )
    return rows.filter(has_multiple_parents | (neighbours > nodes))


def _assign_partitions(nodes: np.ndarray, n_partitions: int) -> np.ndarray:
    return (
        (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    ).astype(np.int64) % n_partitions


def _min_by_key(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For each row, return the minimum value among the rows with the same keys."""
    order = np.lexsort((values, *keys))
    starts = find_run_starts(*(key[order] for key in keys))
    group_min = np.empty_like(values)
    group_min[order] = np.repeat(
        values[order[starts]], np.diff(starts, append=len(values))
    )
    return group_min
