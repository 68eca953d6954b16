"""Candidate pair generation over posting lists, using bounded-size tiles instead of one row per pair.

A *posting* assigns an ``id`` to the posting list identified by its integer key columns. Large lists
are split into *blocks*, and a *tile* compares a block with itself or with another block. Each tile
emits its candidates as one row per member with an array of partners, so the large payload needed
to verify them (a text or a vector) is fetched once per tile rather than once per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from touchline.llm.batches import (
    compute_chunk_offsets,
    build_list_array,
    map_groups,
    counts_to_offsets,
    concat_ranges,
)
from touchline.operators.joins import prepare_join_side
from touchline.operators.skew import compute_salt

BLOCK_SIZE = 256
MAX_PAIRS_PER_BATCH = 1 << 15
TILE_KEYS = ("low_block", "high_block")

PairFilter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def tile_posting_lists(
    postings: DataFrame,
    keys: Sequence[str],
    block_size: int,
    weight: Column,
    is_settled: Column,
) -> DataFrame:
    """Replicate postings across tiles so that each pair in a posting list is compared in exactly one tile.

    The total ``weight`` of each block is roughly ``block_size``. Pairs in which both members satisfy
    ``is_settled`` need no comparison and are skipped, so a mostly settled list takes linear time.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_size)

    block_counts = (
        postings.groupBy(*keys)
        .agg(
            count_blocks(~is_settled).alias("n_open"),
            count_blocks(is_settled).alias("n_settled"),
        )
        .filter("n_open > 1 OR n_settled > 0")
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    block = col("block")
    other_block = col("met")
    assigned_block = when(
        is_settled, n_open + compute_salt(["id"], n_settled)
    ).otherwise(compute_salt(["id"], n_open))
    n_tiles = when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        postings.join(prepare_join_side(block_counts, 48).rows, list(keys), "left")
        .fillna({"n_open": 1, "n_settled": 0})
        .filter(n_open > 0)
        .withColumn("block", assigned_block)
        .withColumn("met", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_block": least(block, other_block),
                "high_block": greatest(block, other_block),
            }
        )
        .drop("n_open", "n_settled", "met")
    )


def propose(
    tiled: DataFrame,
    keys: Sequence[str],
    pair_filter: Callable[[pa.RecordBatch], PairFilter],
) -> DataFrame:
    """Return one row per tile and member of a candidate pair, with the ``partners`` that sort after it in the tile.

    ``pair_filter`` receives a batch of postings and returns a function that filters pairs of row
    indices into that batch down to the candidates, preserving their order.
    """
    tile_keys = [*keys, *TILE_KEYS]

    def generate_candidates(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        filter_pairs = pair_filter(batch)
        left, right = map(
            np.concatenate,
            zip(
                *(
                    filter_pairs(*pairs)
                    for pairs in _iter_pair_batches(batch, tile_offsets)
                )
            ),
        )
        n_partners = np.bincount(left, minlength=batch.num_rows)
        is_candidate = n_partners > 0
        is_candidate[right] = True
        partners = build_list_array(
            counts_to_offsets(n_partners), batch["id"].to_numpy()[right]
        )
        yield batch.select([*tile_keys, "id"]).append_column(
            "partners", partners
        ).filter(is_candidate)

    dtypes = dict(tiled.dtypes)
    schema = (
        ", ".join(f"{name} {dtypes[name]}" for name in tile_keys)
        + ", id long, partners array<long>"
    )
    return map_groups(tiled, tile_keys, ["block", "id"], generate_candidates, schema)


def _iter_pair_batches(
    batch: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare in these tiles, in bounded-size batches."""
    tile_sizes = np.diff(tile_offsets)
    tile_ends = np.repeat(tile_offsets[1:], tile_sizes)
    block, low_block, high_block = (
        batch[name].to_numpy() for name in ("block", *TILE_KEYS)
    )
    high_starts = np.repeat(
        tile_offsets[:-1] + np.add.reduceat(block == low_block, tile_offsets[:-1]),
        tile_sizes,
    )
    indices = np.arange(batch.num_rows)
    first_partner = np.where(
        low_block == high_block,
        indices + 1,
        np.where(block == low_block, high_starts, tile_ends),
    )
    n_pairs = tile_ends - first_partner
    for start, end in pairwise(compute_chunk_offsets(n_pairs, MAX_PAIRS_PER_BATCH)):
        yield np.repeat(indices[start:end], n_pairs[start:end]), concat_ranges(
            first_partner[start:end], n_pairs[start:end]
        )
