"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed.
When shards are added, a row either keeps its shard or moves to a new one, and only the fraction
of rows needed to fill the new shards is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from touchline.llm.frames import add_row_index

# The multiplier of the published algorithm's linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, using vectorized jumps until every key has passed the last shard."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * np.uint64(JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def compute_shard_id(key: str, n_shards: int) -> Column:
    """Return the zero-based shard id for the column ``key``. Keys are hashed as strings, and null is a valid key."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(_hash_key(key))


def assign_shards(
    df: DataFrame, key: str, n_shards: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, which gives each shard a deterministic pseudorandom order. All rows
    are kept: rows with equal keys, including null, get consecutive slots ordered by the tie-breaker
    columns in ``ties``. No task has to hold a whole shard or all rows for a key. An empty input
    returns an empty result.
    """
    sharded = df.withColumn("shard", compute_shard_id(key, n_shards))
    return add_row_index(
        sharded, "slot", [_hash_key(key), *map(col, [key, *ties])], within=["shard"]
    )


def find_rows_to_move(
    df: DataFrame, key: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with their ``shard`` and ``new_shard``."""
    with_shards = df.withColumns(
        {
            "shard": compute_shard_id(key, n_shards),
            "new_shard": compute_shard_id(key, new_n_shards),
        }
    )
    return with_shards.filter("shard <> new_shard")


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _hash_key(key: str) -> Column:
    return xxhash64(col(key).cast("string"))
