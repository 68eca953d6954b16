from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from touchline.llm import embedding_dedup
from touchline.llm.batches import list_array_to_matrix
from touchline.llm.embedding_dedup import cluster_embeddings
from touchline.llm.jobs import group_documents, group_embeddings
from touchline.llm.minhash_dedup import drop_near_duplicates, text_groups
from touchline.llm.shingles import shingle_set, sketch
from touchline.llm.statements import DOCUMENT_GROUPS_SQL, EMBEDDING_GROUPS_SQL


def by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:4]) for row in rows}


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def test_jobs_match_reference_sql(spark, corpus_dir):
    for job, query, table_name in [
        (group_documents, DOCUMENT_GROUPS_SQL, "documents"),
        (group_embeddings, EMBEDDING_GROUPS_SQL, "embeddings"),
    ]:
        assert sorted(map(tuple, job(spark, corpus_dir).collect())) == plain.run_sql(
            query, corpus_dir, table_name
        )


def test_minhash_sketches_count_shingles_and_estimate_jaccard_similarity():
    sizes, _, _ = sketch(pa.array(plain.EDGE_CASE_TEXTS), 5, 64)
    expected = [len(plain.build_shingles(text)) for text in plain.EDGE_CASE_TEXTS]
    assert (
        sizes.to_pylist()
        == [
            len(shingle_set((text or "").encode(), 5)) for text in plain.EDGE_CASE_TEXTS
        ]
        == expected
    )
    # Each pair of texts has a Jaccard similarity of exactly 0.75.
    texts = [
        " ".join(plain.generate_words(seed, n_words))
        for seed in range(2000)
        for n_words in (104, 79)
    ]
    signatures = list_array_to_matrix(sketch(pa.array(texts), 5, 64)[2])
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx(
        (48, 12**0.5), abs=0.25
    )


@pytest.mark.parametrize("block_size", [4, 256])
def test_text_clusters_with_outliers_chains_and_boilerplate_match_brute_force(
    shuffling_spark, block_size
):
    base = plain.generate_words(1, 200)
    boilerplate = plain.generate_words(2, 100)
    long_doc = plain.generate_words(3, 900)
    texts = [
        *(plain.apply_random_edits(base, seed, 1 + seed % 9) for seed in range(90)),
        *(
            boilerplate + plain.generate_words(100 + seed, 8 + seed)
            for seed in range(50)
        ),
        *(long_doc[start : start + 100] for start in range(0, 400, 10)),
        # Outlier pairs that are far from the main cluster but share most of their posting lists with it.
        *(
            plain.apply_random_edits(
                plain.apply_random_edits(base, 500 + seed // 2, 7), seed, 2
            )
            for seed in range(20)
        ),
        *(plain.generate_words(4, n_words) for n_words in (104, 79)),
        *(plain.generate_words(5, n_words) for n_words in (104, 78)),
        *[plain.apply_random_edits(base, 0, 1)] * 5,
    ]
    texts_by_id = {i * 37 % 211: " ".join(words) for i, words in enumerate(texts)}
    expected = plain.cluster_texts(texts_by_id)
    assert 30 < sum(is_kept for _, _, is_kept in expected.values()) < 120
    assert (
        by_id(
            text_groups(
                plain.documents(shuffling_spark, texts_by_id.items()),
                block_size=block_size,
            )
        )
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_dedup_handles_edge_case_texts_duplicate_rows_and_column_conflicts(
    request, session
):
    spark = request.getfixturevalue(session)
    texts = dict(
        enumerate(
            [
                *plain.EDGE_CASE_TEXTS,
                *plain.EDGE_CASE_TEXTS,
                "A  B\tc",
                "a b C",
                "a b",
                "É",
                "é",
                "word " * 5,
            ]
        )
    )
    rows = [*texts.items(), (4, "a"), (15, "a"), (None, "a"), (None, "b")]
    docs = plain.documents(spark, rows).select(
        lit(1).alias("kept"), "*", lit(2).alias("id"), lit(3).alias("a.b")
    )
    clusters = text_groups(docs)
    expected = plain.cluster_texts(texts)
    assert by_id(clusters.filter("doc_id IS NOT NULL")) == expected
    assert [row[:4] for row in clusters.filter("doc_id IS NULL").collect()] == [
        (None, 1, None, True)
    ] * 2
    deduplicated = [
        (doc_id, texts[doc_id]) for doc_id in texts if expected[doc_id][2]
    ] + rows[-2:]
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        (1, *row, 2, 3) for row in deduplicated
    )


def test_empty_input_produces_no_clusters(spark):
    assert drop_near_duplicates(plain.documents(spark, [])).isEmpty()
    assert cluster_embeddings(embeddings(spark, []), within="label").isEmpty()


def test_embedding_clusters_with_duplicates_and_chains_match_brute_force(
    shuffling_spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((900, 32))
    vectors[:300] = vectors[0] + rng.uniform(0.02, 0.16, (300, 1)) * vectors[300:600]
    vectors[600:640] = vectors[5]
    angles = np.linspace(0, 2, 20)[:, None]
    vectors[700:720] = np.cos(angles) * vectors[700] + np.sin(angles) * vectors[701]
    labels = np.where(np.arange(900) < 700, np.arange(900) % 4 == 0, 2)
    adjacency = (
        (plain.compute_cosine_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    roots = plain.find_component_roots(range(900), np.argwhere(adjacency).tolist())
    df = embeddings(
        shuffling_spark, list(zip(range(900), vectors.tolist(), labels.tolist()))
    )
    actual = by_id(cluster_embeddings(df, within="label", block_size=32))
    assert {vec_id: row[1:] for vec_id, row in actual.items()} == {
        n: (roots[n], roots[n] == n) for n in roots
    }
    degrees = np.array([actual[vec_id][0] for vec_id in range(900)])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.999 * adjacency.sum() > 10_000


def test_dense_cluster_is_counted_without_pairwise_tile_comparisons(spark, monkeypatch):
    vectors = np.random.default_rng(2).standard_normal((6000, 32))
    tiled_ids = []
    original_propose = embedding_dedup.propose
    vectors[::3] = vectors[0] + 0.002 * vectors[::3]

    def propose_spy(tiled_df, *args):
        tiled_ids.extend(
            row.id
            for row in tiled_df.filter("low_block = high_block").select("id").collect()
        )
        return original_propose(tiled_df, *args)

    monkeypatch.setattr(embedding_dedup, "propose", propose_spy)
    df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    )
    actual = by_id(cluster_embeddings(df, block_size=16))
    assert actual == {
        n: (0, n, True) if n % 3 else (1999, 0, n == 0) for n in range(6000)
    }
    assert sum(vec_id % 3 == 0 for vec_id in tiled_ids) < 100


@pytest.mark.parametrize(("threshold", "common_part"), [(0.98, 0), (0.98, 2), (0.9, 0)])
def test_matches_pairs_just_above_cosine_threshold_but_not_below(
    spark, threshold, common_part
):
    directions = np.random.default_rng(1).standard_normal((1500, 64, 2)) + [
        common_part,
        0,
    ]
    bases, r_factors = np.linalg.qr(directions)
    bases *= np.sign(r_factors[:, :1, :1])
    cosines = threshold + np.where(np.arange(1500) < 1000, 1e-6, -1e-6)[:, None]
    rotated = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    vectors = np.vstack([bases[:, :, 0], rotated]).tolist()
    df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    )
    clusters = cluster_embeddings(df, threshold)
    duplicates = {
        vec_id: row[1] for vec_id, row in by_id(clusters).items() if not row[2]
    }
    assert (
        duplicates.items() <= {(1500 + vec_id, vec_id) for vec_id in range(1000)}
        and len(duplicates) >= 990
    )


def test_clustering_handles_invalid_vectors_null_labels_mixed_dimensions_and_duplicate_ids(
    spark,
):
    ones = [1.0] * 8
    rows = [
        (1, ones, 1),
        (1, ones, 1),
        (2, [1e300] * 8, 1),
        (3, ones, 2),
        (4, ones, None),
        (5, ones, None),
    ]
    rows += [(6, [1.0, 1.0], 1), (7, [2.0, 2.1], 1), (None, ones, 1)]
    rows += [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(plain.EDGE_CASE_VECTORS * 2, 10)
    ]
    df = embeddings(spark, rows).withColumns(
        {"id": lit("mine"), "scope": lit("mine"), "kept": lit("mine")}
    )
    matched = {1: (1, 1, True), 2: (1, 1, False), 6: (1, 6, True), 7: (1, 6, False)}
    assert (
        by_id(cluster_embeddings(df, within="label"))
        == {row[0]: (0, row[0], True) for row in rows} | matched
    )
