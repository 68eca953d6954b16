"""Cluster near-duplicate embeddings using a pivot-permutation index.

*Pivots* are a sample of the vectors, and a vector's *signature* is its nearest pivots in order. Similar
vectors have nearly the same signature. Each vector is added to one posting list per pair of its top
few pivots. Two vectors in a list are candidates if their signatures share enough pivots, and are linked
if their exact cosine similarity meets the threshold. Using sqrt(n) pivots for n rows keeps the mean
posting list length constant as the table grows.

A pivot's *core* is the set of vectors within half the threshold angle of it. By the triangle inequality
they are all linked to each other, so their links are counted without pairwise comparison. A large cluster
of near-duplicates has a pivot at its centre, and the vectors inside that core are processed in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.batches import (
    unpack_list_array,
    map_column,
    map_groups,
    list_array_to_matrix,
    matrix_to_list_array,
    broadcast_value,
    find_run_starts,
)
from touchline.llm.components import find_connected_components, find_component_roots
from touchline.llm.frames import bounded_sample
from touchline.llm.pivots import (
    N_SIGNATURE_PIVOTS,
    N_TRIALS,
    MAX_VALUES_PER_BATCH,
    PivotModel,
)
from touchline.llm.tiles import (
    BLOCK_SIZE,
    TILE_KEYS,
    PairFilter,
    propose,
    tile_posting_lists,
)
from touchline.llm.vectors import cosines, is_valid_vector, rescale_vectors, units
from touchline.operators.joins import prepare_join_side
from touchline.operators.skew import with_group_total
from touchline.session import checkpoint, checkpoint_and_measure

COSINE_THRESHOLD = 0.98
MIN_PIVOTS = 128
# Maximum number of elements in the pivot matrix, which is collected to the driver and broadcast.
MAX_PIVOT_VALUES = 1 << 22
# Safety margin on the core's cosine cutoff, so that rounding errors cannot link a pair below the threshold.
ROUNDING_TOLERANCE = 1e-9

_BUCKET_KEYS = ("scope", "pivot_pair")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest reachable id) and a ``kept`` flag for each ``vec_id``.

    Two ``embedding`` vectors of the same dimension are linked if the index selects them as candidates and
    their cosine similarity is at least ``threshold``. If ``within`` names a column, they must also have the
    same non-null value in it. The index is fitted on a bounded sample for about 99.9% recall at exactly the
    threshold, and higher recall above it. Identical vectors are always linked and are compared only once.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Rows with the same id are deduplicated by taking the maximum vector. A vector with a null id is kept and
    has a null ``component_id``. Other columns are ignored, and empty input yields an empty result.
    """
    vectors = _deduplicate_by_id(embeddings, within)
    valid_vectors = vectors.filter(
        col("id").isNotNull() & col("scope").isNotNull() & is_valid_vector("vector")
    )
    canonical_ids = with_group_total(
        valid_vectors.select("id", "digest"), ["digest"], ["id"], F.min, col("id")
    )
    canonical_ids = checkpoint(
        canonical_ids.select("id", col("group_total").alias("other"))
    )
    unique_vectors, metrics = checkpoint_and_measure(
        valid_vectors.groupBy("digest").agg(
            F.min("id").alias("id"),
            count("*").alias("n_copies"),
            *(first(c).alias(c) for c in ("scope", "vector")),
        ),
        n=count("*"),
        dimension=F.max(size("vector")),
    )
    model = _fit_pivots(
        unique_vectors, metrics["n"], metrics["dimension"] or 1, threshold
    )
    signatures = _assign_pivots(unique_vectors, model, threshold)
    tiles = _build_tiles(_build_postings(signatures, model.n_posted), block_size)
    candidates = propose(
        tiles,
        _BUCKET_KEYS,
        partial(
            _make_shared_pivot_filter,
            n_posted=model.n_posted,
            min_shared=model.min_shared,
        ),
    )
    edges = checkpoint(
        map_groups(
            candidates.join(unique_vectors.select("id", "n_copies", "vector"), "id"),
            [*_BUCKET_KEYS, *TILE_KEYS],
            ["id"],
            lambda rows, tile_offsets: _verify_candidates(
                rows, tile_offsets, threshold
            ),
            "id long, other long, n_links long",
        ).union(_build_core_edges(signatures))
    )

    duplicate_degrees = unique_vectors.filter("n_copies > 1").selectExpr(
        "id", "n_copies - 1 AS n_links"
    )
    degrees = (
        edges.select("id", "n_links")
        .union(duplicate_degrees)
        .groupBy(col("id").alias("other"))
    )
    link_counts = canonical_ids.join(
        prepare_join_side(degrees.agg(F.sum("n_links").alias("n_links")), 24).rows,
        "other",
    )
    roots = prepare_join_side(
        find_connected_components(edges.select("id", "other").union(canonical_ids)), 24
    ).rows
    return (
        vectors.select("id")
        .join(link_counts, "id", "left")
        .join(roots, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def _deduplicate_by_id(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Deduplicate by ``id``, returning each ``vector``, its comparison ``scope`` and a ``digest`` of the two."""
    blocking_key = col(within) if within else lit(0)
    scope = when(blocking_key.isNotNull(), xxhash64(blocking_key, size("embedding")))
    row = struct(col("embedding").alias("vector"), scope.alias("scope"))
    return checkpoint(
        embeddings.groupBy(
            col("vec_id").cast("long").alias("id"),
            when(isnull("vec_id"), xxhash64(row)),
        )
        .agg(F.max(row).alias("row"))
        .select("id", "row.*")
        .withColumn(
            "digest", array(xxhash64("scope", "vector"), xxhash64("vector", "scope"))
        )
    )


def _fit_pivots(
    unique_vectors: DataFrame, n_vectors: int, dimension: int, threshold: float
) -> PivotModel:
    n_pivots = max(
        N_SIGNATURE_PIVOTS,
        min(max(MIN_PIVOTS, math.isqrt(n_vectors)), MAX_PIVOT_VALUES // dimension),
    )
    sample_table = bounded_sample(
        unique_vectors.select("id", "vector"), "id", n_vectors, n_pivots + N_TRIALS
    ).toArrow()
    sample = np.zeros((sample_table.num_rows, dimension), np.float32)
    for rows, values in _group_by_dimension(sample_table["vector"].combine_chunks()):
        sample[rows, : values.shape[1]] = units(values)
    return PivotModel.fit(sample, n_pivots, threshold)


def _assign_pivots(
    unique_vectors: DataFrame, model: PivotModel, threshold: float
) -> DataFrame:
    """Replace each vector with the indices of its nearest ``pivots`` and of its ``core`` (null if it is in none)."""
    get_model = broadcast_value(unique_vectors.sparkSession, model)
    core_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE

    def compute_signatures(vectors: pa.ListArray) -> list[pa.Array]:
        nearest = np.empty((len(vectors), N_SIGNATURE_PIVOTS), np.int32)
        is_outside_core = np.empty(len(vectors), bool)
        for rows, values in _group_by_dimension(vectors):
            nearest[rows] = get_model().describe(units(values))
            centres = get_model().points[nearest[rows, 0]].astype(np.float64)
            padded = np.pad(values, [(0, 0), (0, centres.shape[1] - values.shape[1])])
            is_outside_core[rows] = cosines(padded, centres) < core_cosine
        return [
            matrix_to_list_array(nearest),
            pa.array(nearest[:, 0], mask=is_outside_core),
        ]

    schema = "pivots array<int>, core int"
    return checkpoint(
        map_column(
            unique_vectors,
            col("vector"),
            compute_signatures,
            schema,
            drop=["vector", "digest"],
        )
    )


def _build_core_edges(signatures: DataFrame) -> DataFrame:
    """Build the equivalent of ``_verify_candidates`` output for pairs within each core, without comparing them."""
    members = signatures.filter("core IS NOT NULL")
    cores = members.groupBy("scope", "core").agg(
        F.min("id").alias("other"), F.sum("n_copies").alias("size")
    )
    with_core_size = members.join(prepare_join_side(cores, 32).rows, ["scope", "core"])
    return with_core_size.selectExpr("id", "other", "size - n_copies AS n_links")


def _build_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Split posting lists into tiles, skipping pairs within a list's largest core if it exceeds ``block_size``."""
    large_cores = (
        postings.filter("core IS NOT NULL")
        .groupBy(*_BUCKET_KEYS, "core")
        .count()
        .filter(col("count") > block_size)
    )
    dominant_cores = large_cores.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("count", "core"))["core"].alias("crowd")
    )
    joined = postings.join(
        prepare_join_side(dominant_cores, 32).rows, list(_BUCKET_KEYS), "left"
    )
    return tile_posting_lists(
        joined,
        _BUCKET_KEYS,
        block_size,
        weight=lit(1),
        is_settled=expr("(core = crowd) IS TRUE"),
    )


def _build_postings(signatures: DataFrame, n_posted: int) -> DataFrame:
    top_pivots = col("posted")
    pairs = [
        shiftleft(top_pivots[a].cast("long"), 32) + top_pivots[b]
        for a, b in combinations(range(n_posted), 2)
    ]
    with_top_pivots = signatures.withColumn(
        "posted", sort_array(F.slice("pivots", 1, n_posted))
    )
    return with_top_pivots.select(
        "id", "scope", "pivots", "core", explode(array(*pairs)).alias("pivot_pair")
    )


def _make_shared_pivot_filter(
    rows: pa.RecordBatch, n_posted: int, min_shared: int
) -> PairFilter:
    pivots = list_array_to_matrix(rows["pivots"])
    second_pivot = rows["pivot_pair"].to_numpy() & 0xFFFFFFFF
    cores = rows["core"].fill_null(-1).to_numpy()

    def is_shared(left: np.ndarray, right: np.ndarray, n_nearest: int) -> np.ndarray:
        return (pivots[left, :n_nearest, None] == pivots[right, None, :n_nearest]).any(
            axis=2
        )

    def filter_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        needs_comparison = (cores[left] != cores[right]) | (cores[left] < 0)
        left = left[needs_comparison]
        right = right[needs_comparison]
        # Deduplicate across posting lists: emit a pair only from the list of its two lowest-numbered shared pivots.
        is_in_prefix = pivots[left, :n_posted] <= second_pivot[left, None]
        is_canonical_list = (is_shared(left, right, n_posted) & is_in_prefix).sum(
            axis=1
        ) == 2
        left = left[is_canonical_list]
        right = right[is_canonical_list]
        is_candidate = (
            is_shared(left, right, N_SIGNATURE_PIVOTS).sum(axis=1) >= min_shared
        )
        return left[is_candidate], right[is_candidate]

    return filter_pairs


def _verify_candidates(
    rows: pa.RecordBatch, tile_offsets: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact cosine similarity.

    Yields each linked vector's link count and smallest reachable id within its tile.
    """
    ids = rows["id"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    offsets, candidate_ids = unpack_list_array(rows["partners"])
    unique_ids, id_indices = np.unique(ids, return_inverse=True)
    tile_bases = np.repeat(
        np.arange(len(tile_offsets) - 1), np.diff(tile_offsets)
    ) * len(unique_ids)
    left = np.repeat(np.arange(len(ids)), np.diff(offsets))
    right = np.searchsorted(
        tile_bases + id_indices,
        tile_bases[left] + np.searchsorted(unique_ids, candidate_ids),
    )
    is_match = np.zeros(len(left), bool)
    for start, end in pairwise([*find_run_starts(rows["scope"].to_numpy()), len(ids)]):
        values = rescale_vectors(rows["vector"][start:end])
        batch_size = max(1, MAX_VALUES_PER_BATCH // values.shape[1])
        for batch_start in range(offsets[start], offsets[end], batch_size):
            pairs = slice(batch_start, min(batch_start + batch_size, offsets[end]))
            is_match[pairs] = (
                cosines(values[left[pairs] - start], values[right[pairs] - start])
                >= threshold
            )
    left, right = left[is_match], right[is_match]
    n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
        right, n_copies[left], len(ids)
    )
    columns = [
        ids,
        ids[find_component_roots(len(ids), left, right)],
        n_links.astype(np.int64),
    ]
    yield pa.record_batch(columns, names=["id", "other", "n_links"]).filter(n_links > 0)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding the row indices and rescaled values of each group."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, rescale_vectors(vectors.take(rows))
