import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, lit, size

from tests.llm import plain
from touchline.llm.graph_search import build_index, search
from touchline.llm.jobs import nearest_embeddings
from touchline.llm.pruned_graph import PrunedGraph
from touchline.llm.vectors import units


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def validate_and_compute_recall(rows, vectors, query_ids):
    """Validate scores and ranks, then return recall@5 against the exact nearest neighbors."""
    similarities = plain.compute_cosine_matrix(vectors)
    n_hits = 0
    np.fill_diagonal(similarities, -2)
    for query_id in query_ids:
        neighbors = sorted(row[1:] for row in rows if row.query_id == query_id)
        ranks, ids, scores = map(list, zip(*neighbors))
        assert ranks == [1, 2, 3, 4, 5] and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[query_id, ids], abs=1e-12)
        n_hits += len(set(ids) & set(np.argsort(-similarities[query_id])[:5]))
    assert len(rows) == 5 * len(query_ids)
    return n_hits / len(rows)


def test_job_finds_nearest_neighbors(spark, corpus_dir):
    vectors = (
        pq.read_table(f"{corpus_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, corpus_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.98
    )


def test_persisted_sharded_index_recall_with_near_duplicate_cluster(spark, tmp_path):
    vectors = np.random.default_rng(0).standard_normal((3000, 32))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    build_index(df, shard_size=1000, degree=16).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert index.agg(
        countDistinct("shard"), F.sum(size("ids")), F.max(size("edges"))
    ).first() == (3, 3000, 16)
    rows = search(
        index, df.filter("vec_id % 20 = 0"), 5, beam_width=64, block_size=60
    ).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 3000, 20)) >= 0.95


def test_pruning_prefers_diverse_edges_over_closer_redundant_edges():
    angles = np.radians([0, 10, 11, 12, -40])
    points = units(np.column_stack([np.cos(angles), np.sin(angles)]))
    graph = PrunedGraph(points, np.full((5, 3), 5, np.int32), np.array([0]))
    graph._prune(np.array([0]), np.array([[3, 2, 1, 4]]), degree=3, alpha=1.2)
    assert graph.edges[0].tolist() == [1, 4, graph.no_node]
    graph._prune(np.array([0]), np.array([[3, 2, 1, 4]]), degree=3, alpha=8)
    assert graph.edges[0].tolist() == [1, 4, 3]


def test_search_handles_ties_duplicates_mixed_dimensions_and_invalid_vectors(spark):
    duplicate_vector = [1.0] * 8
    other_vector = [1.0] * 4 + [0.0] * 4
    rows = [
        *((vec_id, duplicate_vector) for vec_id in (9, 8, 7, 6, 5, 4, 4, None)),
        (3, [1e300] * 8),
        (10, other_vector),
        (20, [1.0, 0.0]),
        (21, [0.0, 1e-300]),
        (30, [5.0]),
        *enumerate(plain.EDGE_CASE_VECTORS, 40),
    ]
    df = embeddings(spark, rows).withColumns(
        {"score": lit("mine"), "shard": lit("mine"), "id": lit("mine")}
    )
    neighbors = {}
    for row in sorted(search(build_index(df, shard_size=6), df, 3).collect()):
        neighbors.setdefault(row.query_id, []).append(row.vec_id)
    assert neighbors.keys() == {3, 4, 5, 6, 7, 8, 9, 10, 20, 21}
    assert (neighbors[3], neighbors[20], neighbors[21]) == ([4, 5, 6], [21], [20])
    assert [vec_id for vec_id in neighbors[4] + neighbors[10] if vec_id != 3][:2] == [
        5,
        6,
    ]
    assert search(build_index(df.limit(0)), df, 3).isEmpty()
