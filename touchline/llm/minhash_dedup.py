"""Near-duplicate text clustering using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is added to one posting list (bucket) per coordinate and value of its signature.
Two sets are a candidate pair if they collide in at least ``min_matches`` buckets, and are joined by an
edge if their exact Jaccard similarity meets the threshold. Collisions are counted as in Li, Lu and Lu,
"Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008):

- *Prefix filtering.* With buckets sorted by ascending size, a candidate pair must share one of the first
  ``n_coordinates - min_matches + 1`` buckets of each set. Only those buckets are merged.
- *Skipping.* Larger buckets, such as those caused by boilerplate, are never scanned. They are only probed
  for the pairs produced by the merge, and a pair is pruned as soon as it cannot reach the threshold.

A large near-duplicate cluster has oversized buckets even in its prefix. Each block of such a bucket is
first self-joined together with the bucket's most typical member (the anchor), which connects the cluster
in linear time. Only members outside the anchor's component are then compared with the rest of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from touchline.llm.batches import (
    unpack_list_array,
    map_column,
    map_groups,
    list_array_to_matrix,
)
from touchline.llm.components import find_connected_components
from touchline.llm.frames import quoted
from touchline.llm.shingles import shingle_set, sketch
from touchline.llm.tiles import (
    BLOCK_SIZE,
    TILE_KEYS,
    PairFilter,
    propose,
    tile_posting_lists,
)
from touchline.operators.joins import prepare_join_side, sparse_join
from touchline.operators.skew import compute_salt, with_group_total
from touchline.session import checkpoint

# To bound tile memory, a long text counts as one block member per this many shingles.
SHINGLES_PER_MEMBER = 1024
PROBE_BATCH_SIZE = 16

# A bucket is keyed by its coordinate and its leader, the smallest id in the bucket.
_BUCKET_KEYS = ("coordinate", "leader")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The defaults miss about 1 in 70,000 pairs at exactly the threshold."""

    threshold: float = 0.75
    shingle_words: int = 5
    n_coordinates: int = 64
    min_matches: int = 33

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and 1 <= self.min_matches <= self.n_coordinates
        ):
            raise ValueError(f"Impossible settings: {self}")


def text_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per ``doc_id``.

    Documents are connected if the Jaccard similarity of their full ``text`` shingles meets the threshold,
    and ``component_id`` is the smallest id in the connected component. Null, empty and blank texts never
    match. The ``n_rows`` rows sharing an id count as one document, with one text chosen deterministically.
    A text with a null id is kept and has a null component. Other columns are ignored, and empty input
    produces an empty result.
    """
    texts_df = documents.select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("version"),
        "text",
    )
    sketches_df = _compute_sketches(texts_df, config)
    valid_df = sketches_df.filter("id IS NOT NULL AND n_shingles > 0")
    exact_matches_df = with_group_total(
        valid_df.select("id", "digest"), ["digest"], ["id"], F.min, col("id")
    )
    representative = F.min(struct("id", "signature")).alias("first")
    candidates_df = _find_candidates(
        valid_df.groupBy("digest").agg(representative).select("first.*"),
        valid_df,
        config,
    )
    joined_df = sparse_join(
        texts_df,
        prepare_join_side(candidates_df.selectExpr("id", "version AS wanted"), 24),
        "id",
    )
    candidate_texts_df = checkpoint(
        joined_df.filter("version = wanted").dropDuplicates(["id"]).select("id", "text")
    )
    edges_df = _find_near_duplicate_edges(
        candidates_df, candidate_texts_df, config, block_size
    ).union(exact_matches_df.select("id", "group_total"))
    return sketches_df.join(
        prepare_join_side(find_connected_components(edges_df), 24).rows, "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all columns. Rows are deduplicated on id and text."""
    duplicates_df = text_groups(documents, config).filter(
        "doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)"
    )
    duplicate_ids = prepare_join_side(duplicates_df.select("doc_id", "kept"), 24)
    deduplicated_df = sparse_join(documents, duplicate_ids, "doc_id", "anti")
    retained_duplicate_ids = prepare_join_side(
        duplicate_ids.rows.filter("kept").select("doc_id"), 16
    )
    if retained_duplicate_ids.n_rows:
        deduplicated_df = deduplicated_df.union(
            sparse_join(documents, retained_duplicate_ids, "doc_id").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated_df.select(*map(quoted, documents.columns))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches_df = map_column(
        texts,
        col("text"),
        lambda batch: sketch(batch, config.shingle_words, config.n_coordinates),
        "n_shingles long, digest binary, signature array<long>",
        drop=["text"],
    )
    return checkpoint(
        sketches_df.groupBy("id", when(isnull("id"), col("version")))
        .agg(
            F.max(struct("version", "n_shingles", "digest", "signature")).alias("one"),
            count("*").alias("n_rows"),
        )
        .select("id", "one.*", "n_rows")
    )


def _find_candidates(
    signatures: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the shingle sets that are in enough shared buckets to be part of a candidate pair.

    ``leaders`` identifies a set's bucket for each coordinate, and ``in_prefix`` flags the buckets to merge.
    ``typicality`` is the total size of the set's shared buckets.
    """
    postings_df = signatures.select(
        "id", posexplode("signature").alias("coordinate", "value")
    )
    buckets_df = postings_df.groupBy("coordinate", "value").agg(
        count("*").alias("length"), F.min("id").alias("leader")
    )
    # There are too many shared buckets to broadcast. Checkpoint them so AQE can split the skewed ones.
    candidates_df = (
        postings_df.join(
            checkpoint(buckets_df.filter("length > 1")), ["coordinate", "value"]
        )
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("length", *_BUCKET_KEYS))).alias("lists"),
            F.sum("length").alias("typicality"),
        )
        .filter(size("lists") >= config.min_matches)
        .select(
            "id",
            "typicality",
            map_from_arrays("lists.coordinate", "lists.leader").alias("leader_of"),
            # The set's singleton buckets are the smallest, so they account for the rest of its prefix.
            F.slice(
                "lists.coordinate", 1, size("lists") - config.min_matches + 1
            ).alias("prefix"),
        )
    )
    coordinates = lit(list(range(config.n_coordinates)))
    return checkpoint(
        candidates_df.join(sketches.select("id", "version", "n_shingles"), "id").select(
            "id",
            "version",
            "n_shingles",
            "typicality",
            transform(
                coordinates,
                lambda coord: coalesce(try_element_at("leader_of", coord), "id"),
            ).alias("leaders"),
            transform(coordinates, lambda coord: array_contains("prefix", coord)).alias(
                "in_prefix"
            ),
        )
    )


def _find_near_duplicate_edges(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return verified edges (``id``, ``other``) that give the same components as verifying every candidate pair."""
    weight = least(ceil(col("n_shingles") / SHINGLES_PER_MEMBER), lit(block_size))
    postings_df = _build_prefix_postings(candidates.withColumn("root", col("id")))
    oversized_buckets = prepare_join_side(
        postings_df.groupBy(*_BUCKET_KEYS)
        .agg(
            ceil(F.sum(weight) / block_size).alias("n_blocks"),
            F.max(struct("typicality", "id"))["id"].alias("anchor"),
        )
        .filter("n_blocks > 1"),
        40,
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block_ids = when(col("id") == col("anchor"), sequence(lit(0), n_blocks - 1))
    block_ids = block_ids.otherwise(
        array(compute_salt(["id", *_BUCKET_KEYS], n_blocks))
    )
    salted_df = postings_df.join(
        oversized_buckets.rows, list(_BUCKET_KEYS), "left"
    ).withColumn("block", explode(block_ids))
    edges_df = _find_tile_edges(
        salted_df.withColumns({name: col("block") for name in TILE_KEYS}),
        texts,
        None,
        config,
    )
    if not oversized_buckets.n_rows:
        return edges_df

    roots_df = prepare_join_side(find_connected_components(edges_df), 24).rows
    with_roots_df = candidates.join(roots_df, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    anchors_df = oversized_buckets.rows.withColumnRenamed("anchor", "id").join(
        roots_df, "id", "left"
    )
    anchor_roots_df = prepare_join_side(
        anchors_df.select(*_BUCKET_KEYS, coalesce("root", "id").alias("crowd")), 32
    ).rows
    members_df = _build_prefix_postings(with_roots_df).join(
        anchor_roots_df, list(_BUCKET_KEYS)
    )
    tiles_df = tile_posting_lists(
        members_df,
        _BUCKET_KEYS,
        block_size,
        weight,
        is_settled=col("root") == col("crowd"),
    )
    return _find_tile_edges(tiles_df, texts, roots_df, config).union(roots_df)


def _build_prefix_postings(candidates: DataFrame) -> DataFrame:
    postings_df = candidates.select("*", posexplode("leaders").alias(*_BUCKET_KEYS))
    return postings_df.filter(col("in_prefix")[col("coordinate")])


def _find_tile_edges(
    tiles: DataFrame,
    texts: DataFrame,
    roots: DataFrame | None,
    config: SimilarityConfig,
) -> DataFrame:
    """Find candidate pairs by counting collisions in each tile, then join their texts and verify them."""
    members_df = tiles.select(
        *_BUCKET_KEYS,
        *TILE_KEYS,
        "block",
        "id",
        "root",
        "n_shingles",
        "leaders",
        "in_prefix",
    )
    candidates_df = propose(
        members_df, _BUCKET_KEYS, lambda batch: _make_collision_filter(batch, config)
    )
    with_roots_df = (
        texts.withColumn("root", col("id"))
        if roots is None
        else texts.join(roots, "id", "left")
    )
    return map_groups(
        candidates_df.join(
            with_roots_df.selectExpr(
                "id", "coalesce(root, id) AS root", "CAST(text AS binary) AS text"
            ),
            "id",
        ),
        [*_BUCKET_KEYS, *TILE_KEYS],
        ["id"],
        lambda batch, tile_offsets: _verify_candidates(batch, tile_offsets, config),
        "id long, other long",
    )


def _make_collision_filter(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> PairFilter:
    leaders = list_array_to_matrix(batch["leaders"])
    in_prefix = list_array_to_matrix(batch["in_prefix"])
    roots, sizes, bucket_coordinates = (
        batch[name].to_numpy() for name in ("root", "n_shingles", "coordinate")
    )
    min_sizes = np.floor(sizes * config.threshold)
    coordinates = np.arange(config.n_coordinates)
    max_mismatches = config.n_coordinates - config.min_matches

    def filter_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        passes_size_filter = (sizes[left] >= min_sizes[right]) & (
            sizes[right] >= min_sizes[left]
        )
        is_candidate = passes_size_filter & (roots[left] != roots[right])
        left = left[is_candidate]
        right = right[is_candidate]
        mismatches = 0
        for start in range(0, config.n_coordinates, PROBE_BATCH_SIZE):
            probe_slice = slice(start, start + PROBE_BATCH_SIZE)
            is_collision = leaders[left, probe_slice] == leaders[right, probe_slice]
            mismatches = mismatches + (~is_collision).sum(axis=1)
            # To avoid duplicates, emit a pair only from its shared prefix bucket with the lowest coordinate.
            is_prefix_collision = (
                is_collision
                & in_prefix[left, probe_slice]
                & in_prefix[right, probe_slice]
            )
            has_earlier_collision = (
                is_prefix_collision
                & (coordinates[probe_slice] < bucket_coordinates[left, None])
            ).any(axis=1)
            is_candidate = (mismatches <= max_mismatches) & ~has_earlier_collision
            left = left[is_candidate]
            right = right[is_candidate]
            mismatches = mismatches[is_candidate]
        return left, right

    return filter_pairs


def _verify_candidates(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    edges = [
        edge
        for start, end in pairwise(tile_offsets)
        for edge in _find_spanning_edges(batch[start:end], config)
    ]
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["id", "other"]
    )


def _find_spanning_edges(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a tile's pairs whose exact Jaccard similarity meets the threshold, skipping those already connected."""
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()
    ids = tile["id"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    texts = tile["text"]
    offsets, candidate_ids = unpack_list_array(tile["partners"])
    candidate_indices = np.searchsorted(ids, candidate_ids)
    get_shingles = cache(
        lambda index: shingle_set(texts[index].as_py(), config.shingle_words)
    )
    for left, (start, end) in enumerate(pairwise(offsets)):
        for right in candidate_indices[start:end][
            roots[candidate_indices[start:end]] != roots[left]
        ].tolist():
            if roots[right] != roots[left]:
                intersection_size = len(get_shingles(left) & get_shingles(right))
                if intersection_size * denominator >= numerator * (
                    len(get_shingles(left))
                    + len(get_shingles(right))
                    - intersection_size
                ):
                    roots[roots == roots[right]] = roots[left]
                    yield ids[left], ids[right]
