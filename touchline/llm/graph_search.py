"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
The index is a regular DataFrame with one row per node, which can be saved and searched later.
Each query block is run against every shard, and the per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, size

from touchline.llm.batches import (
    build_list_array,
    unpack_list_array,
    counts_to_offsets,
    concat_ranges,
)
from touchline.llm.pruned_graph import SEARCH_BATCH_SIZE, PrunedGraph
from touchline.llm.vectors import cosines, is_valid_vector, rescale_vectors, units
from touchline.operators.skew import compute_salt
from touchline.session import checkpoint, checkpoint_and_measure

SHARD_SIZE = 16_384
QUERY_BLOCK_SIZE = 16_384
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
ALPHA = 1.2
MAX_TASKS = 200_000

INDEX_SCHEMA = "shard long, dimension int, node int, ids array<long>, vector array<double>, edges array<int>, is_entry boolean"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_size: int = SHARD_SIZE,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM,
    alpha: float = ALPHA,
) -> DataFrame:
    """Build a sharded graph index over ``embeddings`` (``vec_id``, ``embedding``), ignoring other columns.

    Rows with a null id are skipped, as are vectors that are null, empty, zero, or contain a null or
    non-finite component. Duplicate ids are resolved by keeping the maximum vector. Identical vectors
    within a shard share a node, and a separate graph is built for each vector dimension.
    """
    if degree < 2:
        raise ValueError("A node needs at least two edges")
    vectors_df, n_vectors = _select_valid_vectors(embeddings)
    # Shard size scales with the table up to ``shard_size``, so smaller tables are also indexed in parallel.
    n_shards = max(
        1, math.ceil(n_vectors / shard_size), math.ceil(math.sqrt(n_vectors) / 20)
    )
    shards = _repartition_and_group(
        vectors_df, "shard", compute_salt(["id"], n_shards), n_shards
    )
    return checkpoint(
        shards.applyInArrow(
            lambda rows: _build_shard(rows, degree, beam_width, alpha), INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM,
    block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Queries are filtered and deduplicated as in ``build_index``. Results exclude the query's own id and
    vectors of a different dimension, and have fewer than ``k`` rows if there are too few candidates. Scores
    are double-precision cosine similarities of the original vectors, with ties broken by ascending id.
    """
    queries_df, n_queries = _select_valid_vectors(queries)
    n_blocks = max(1, math.ceil(n_queries / block_size))
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    nodes_df = index.withColumn("block", expr(f"explode(sequence(0L, {n_blocks - 1}))"))
    queries_df = queries_df.withColumn("block", compute_salt(["id"], n_blocks))
    queries_df = queries_df.withColumn(
        "shard", expr(f"explode(sequence(0L, {n_shards - 1}))")
    )
    tile_id = col("block") * n_shards + col("shard")
    candidates_df = (
        _repartition_and_group(nodes_df, "tile", tile_id, n_shards * n_blocks)
        .cogroup(
            _repartition_and_group(queries_df, "tile", tile_id, n_shards * n_blocks)
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, max(beam_width, k + 1)),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _select_valid_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and their count."""
    vectors_df, metrics = checkpoint_and_measure(
        embeddings.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector")),
        n=count("*"),
    )
    vectors_df = vectors_df.select(
        "id", col("vector").cast("array<double>"), size("vector").alias("dimension")
    )
    return vectors_df, metrics["n"]


def _repartition_and_group(
    df: DataFrame, group_col: str, group_expr: Column, n_groups: int
) -> GroupedData:
    """Group with an explicit partition count, so AQE does not coalesce these small but compute-heavy partitions."""
    keys = (group_col, "dimension")
    return (
        df.withColumn(group_col, group_expr)
        .repartition(min(4 * n_groups, MAX_TASKS), *keys)
        .groupBy(*keys)
    )


def _build_shard(
    rows: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    rows = rows.sort_by("id")
    vectors = rescale_vectors(rows["vector"].combine_chunks())
    _, unique_indices, row_to_node = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    graph = PrunedGraph.build(units(vectors[unique_indices]), degree, beam_width, alpha)
    nodes = np.arange(len(unique_indices), dtype=np.int32)
    edges = graph.edges[:-1]
    is_edge = edges != graph.no_node
    ids = rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            **{
                name: rows[name].take(unique_indices)
                for name in ("shard", "dimension", "vector")
            },
            "node": nodes,
            "ids": build_list_array(counts_to_offsets(np.bincount(row_to_node)), ids),
            "edges": build_list_array(
                counts_to_offsets(is_edge.sum(axis=1)), edges[is_edge]
            ),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not (nodes.num_rows and queries.num_rows):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = rescale_vectors(nodes["vector"].combine_chunks())
    graph = _load_graph(nodes, vectors)
    id_offsets, ids = unpack_list_array(nodes["ids"].combine_chunks())
    # Duplicate vectors tie on score, so only a node's k smallest ids are needed, plus one to allow for the query's own.
    candidate_counts = np.minimum(np.diff(id_offsets), k + 1)
    results = []
    for batch in queries.to_batches(SEARCH_BATCH_SIZE):
        query_vectors = rescale_vectors(batch["vector"])
        beams, _ = graph.search(units(query_vectors), beam_width)
        for query_id, query_vector, beam in zip(
            batch["id"].to_numpy(), query_vectors, beams
        ):
            beam = beam[beam != graph.no_node]
            candidate_ids = ids[concat_ranges(id_offsets[beam], candidate_counts[beam])]
            scores = np.repeat(
                cosines(vectors[beam], query_vector), candidate_counts[beam]
            )
            order = np.lexsort((candidate_ids, -scores))
            top_k = order[candidate_ids[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _load_graph(nodes: pa.Table, vectors: np.ndarray) -> PrunedGraph:
    offsets, neighbours = unpack_list_array(nodes["edges"].combine_chunks())
    degrees = np.diff(offsets)
    edges = np.full((len(vectors), max(1, degrees.max())), len(vectors), np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = neighbours
    return PrunedGraph(
        units(vectors), edges, np.flatnonzero(nodes["is_entry"].to_numpy())
    )
