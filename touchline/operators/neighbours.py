"""Exact k-nearest-neighbour search over low-dimensional vectors, without an all-pairs comparison.

A k-d tree partitions the points into cells of roughly equal size. Each point first searches its own
cell to get an upper bound on the distance to its true neighbours, then searches only the cells within
that radius. Spark co-groups queries and candidates; NumPy computes distances within each tile of a cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
)

from touchline.operators.rows import top_n_per_key
from touchline.operators.skew import assign_join_tiles
from touchline.session import checkpoint

CELL_ROWS = 1024
# These limit the number of cells and the size of the sample used to choose their boundaries.
MAX_DEPTH = 16
SAMPLE_PER_CELL = 16


class CellTree(NamedTuple):
    """A complete k-d tree: node ``i`` splits ``axes[i]`` at ``cuts[i]`` into children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> CellTree:
        axes = np.zeros(2**depth, int)
        cuts = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                cuts[node] = np.median(points[:, axes[node]])
            right_mask = points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(axes, cuts)

    def within(self, vectors: pa.Array, radii: pa.Array) -> pa.Array:
        """Return each vector's own cell, followed by all other cells closer than its radius."""
        points = _to_matrix(vectors)
        sq_radii = radii.to_numpy() ** 2
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        sq_offsets = np.zeros_like(points)
        for _ in range(len(self.axes).bit_length() - 1):
            offset = points[point_idx, self.axes[node]] - self.cuts[node]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(node)), self.axes[node]] = offset**2
            crosses_split = far_sq_offsets.sum(axis=1) < sq_radii[point_idx]
            near_child = 2 * node + (offset > 0)
            point_idx = np.r_[point_idx, point_idx[crosses_split]]
            node = np.r_[near_child, near_child[crosses_split] ^ 1]
            sq_offsets = np.vstack([sq_offsets, far_sq_offsets[crosses_split]])
        list_offsets = np.r_[0, np.bincount(point_idx, minlength=len(points)).cumsum()]
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()),
            node[np.argsort(point_idx, kind="stable")],
        )


def nearest_neighbours(
    points: DataFrame, k: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with a different ``label``.

    Returns ``id``, ``other_id``, ``distance`` and ``rank``. ``points`` must have a unique bigint ``id``,
    a non-null ``label`` and a ``vector`` of finite doubles. It is read several times, so materialize it first.
    """
    # For duplicate vectors, keeping k per label and 2k overall leaves enough candidates whichever label
    # is excluded. Only one per label is queried, and its duplicates reuse the result.
    pruned = top_n_per_key(
        points.select("id", "label", "vector"), ["vector", "label"], ["id"], k
    )
    pruned = checkpoint(pruned.withColumnRenamed("rank", "copy"))
    find_cells_udf = arrow_udf(
        _fit_cell_partitioner(pruned, cell_rows), "array<bigint>"
    )
    partitioned = checkpoint(
        pruned.withColumn("cell", find_cells_udf("vector", lit(0.0))[0])
    )
    queries = partitioned.filter("copy = 1")
    candidates = checkpoint(top_n_per_key(partitioned, ["vector"], ["id"], 2 * k))

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_n_per_key(matches, ["id"], ["distance", "other_id"], k)

    same_cell_matches = checkpoint(
        select_top_k(
            _search_cells(
                queries.withColumn("radius", lit(math.inf)), candidates, k, cell_rows
            )
        )
    )
    radii = same_cell_matches.filter(col("rank") == k).select(
        "id", col("distance").alias("radius")
    )
    cross_cell_queries = (
        queries.join(radii, "id", "left")
        .fillna({"radius": math.inf})
        .withColumn(
            "cell",
            explode(array_remove(find_cells_udf("vector", "radius"), col("cell"))),
        )
    )
    neighbours = select_top_k(
        same_cell_matches.drop("rank").unionByName(
            _search_cells(cross_cell_queries, candidates, k, cell_rows)
        )
    )
    points_with_neighbours = points.join(
        neighbours.join(partitioned, "id").drop("id"), ["label", "vector"]
    )
    return points_with_neighbours.select("id", "other_id", "distance", "rank")


def _fit_cell_partitioner(
    points: DataFrame, cell_rows: int
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Fit a k-d tree to a bounded sample and return its lookup function. Sampling affects only load balancing."""
    n_points, n_dims = points.agg(count("*"), F.max(size("vector"))).first()
    depth = min(MAX_DEPTH, math.ceil(math.log2(max(n_points / cell_rows, 1))))
    sample_size = SAMPLE_PER_CELL * 2**depth
    sample = (
        points.select("vector")
        .sample(min(1.0, sample_size / max(n_points, 1)), seed=0)
        .distinct()
        .toArrow()["vector"]
    )
    tree = CellTree.from_sample(
        sample.combine_chunks().flatten().to_numpy().reshape(-1, n_dims or 1), depth
    )

    def find_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        return tree.within(vectors, radii)

    return find_cells


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Return up to ``k`` candidates within each query's radius from every tile of its cell."""
    tagged_rows = queries.selectExpr("cell", "true AS is_query").union(
        candidates.selectExpr("cell", "false AS is_query")
    )
    shard_counts = tagged_rows.groupBy("cell").agg(
        ceil(count_if(col("is_query")) / (2 * cell_rows)).alias("query_shards"),
        ceil(count_if(~col("is_query")) / (2 * cell_rows)).alias("candidate_shards"),
    )
    # Safe to broadcast: one row per cell, so at most 2 ** MAX_DEPTH rows.
    shard_counts = broadcast(
        shard_counts.filter("query_shards > 0 AND candidate_shards > 0")
    )
    shard_cols = col("query_shards"), col("candidate_shards")
    tiled_queries, tiled_candidates = assign_join_tiles(
        queries.join(shard_counts, "cell"),
        candidates.join(shard_counts, "cell"),
        ["id"],
        *shard_cols,
    )

    def group_by_tile(df: DataFrame, prefix: str) -> GroupedData:
        return df.toDF(*(prefix + name for name in df.columns)).groupBy(
            f"{prefix}cell", f"{prefix}tile"
        )

    tiles = group_by_tile(tiled_queries, "our_").cogroup(
        group_by_tile(tiled_candidates, "their_")
    )
    return tiles.applyInArrow(
        lambda left, right: _nearest_in_tile(left, right, k),
        "id bigint, other_id bigint, distance double",
    )


def _nearest_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {"id": pa.int64(), "other_id": pa.int64(), "distance": pa.float64()}
    )
    if not (len(queries) and len(candidates)):
        return schema.empty_table()
    query_coords = _to_matrix(queries["our_vector"].combine_chunks()).T
    candidate_coords = _to_matrix(candidates["their_vector"].combine_chunks()).T
    sq_distances = sum(
        np.subtract.outer(a, b) ** 2 for a, b in zip(query_coords, candidate_coords)
    )

    labels = pa.concat_arrays(
        [*queries["our_label"].chunks, *candidates["their_label"].chunks]
    )
    label_codes = labels.dictionary_encode().indices.to_numpy()
    sq_distances[
        np.equal.outer(label_codes[: len(queries)], label_codes[len(queries) :])
    ] = np.inf

    nearest = np.argpartition(sq_distances, min(k, len(candidates)) - 1, axis=1)[:, :k]
    distances = np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1))
    rows, cols = np.nonzero(distances < queries["our_radius"].to_numpy()[:, None])
    query_ids = queries["our_id"].to_numpy()
    candidate_ids = candidates["their_id"].to_numpy()
    return pa.table(
        [query_ids[rows], candidate_ids[nearest[rows, cols]], distances[rows, cols]],
        schema=schema,
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
