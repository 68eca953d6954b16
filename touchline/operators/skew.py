"""Mitigate data skew by distributing hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one is an aggregate, and it never splits a window. These operators use
salting instead. Salts are hashes of the data, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

GROUP_SALTS = 1024
JOIN_SALTS = 16


def compute_salt(columns: Sequence[str], n_salts: Column | int) -> Column:
    """Hash ``columns`` to a deterministic salt in ``[0, n_salts)``."""
    return pmod(xxhash64(*columns), lit(n_salts))


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    aggregate: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``group_total``: the ``aggregate`` (min, max or sum) of ``value`` over all rows with the same keys.

    Each salted shard is aggregated separately, then the partial results are merged using only each
    shard's first row by ``row_key``. Rows with the same ``keys`` and ``row_key`` must be exact duplicates.
    """
    shard_window = Window.partitionBy(*keys, "_salt")
    total = col("group_total")
    is_representative = col("_is_delegate")
    merge_window = Window.partitionBy(*keys, when(~is_representative, col("_salt")))
    is_first = row_number().over(shard_window.orderBy(*row_key)) == 1
    return (
        df.withColumn("_salt", compute_salt(row_key, GROUP_SALTS))
        .withColumns(
            {
                "group_total": aggregate(value).over(shard_window),
                "_is_delegate": is_first,
            }
        )
        .withColumn(
            "group_total", when(is_representative, aggregate(total).over(merge_window))
        )
        .withColumn("group_total", F.max(total).over(shard_window))
        .drop("_salt", "_is_delegate")
    )


def salted_join(
    df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a much smaller ``dim_df`` that is unique on ``keys``, replicating it once per salt.

    Both sides are reshuffled, so AQE can split any remaining skewed partitions.
    """
    replicated_df = dim_df.selectExpr(
        "*", f"explode(sequence(0L, {JOIN_SALTS - 1})) AS _salt"
    )
    return (
        df.withColumn("_salt", compute_salt(row_key, JOIN_SALTS))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def assign_join_tiles(
    left: DataFrame,
    right: DataFrame,
    row_key: Sequence[str],
    left_shards: Column,
    right_shards: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` join key to both sides so that each left-right row pair in a group shares exactly one tile.

    Shard counts must be constant within a group. A skewed group is split into ``left_shards *
    right_shards`` tiles, while a group with one shard on each side is not replicated.
    """

    def replicate_to_tiles(
        df: DataFrame, own_shards: Column, other_shards: Column, *tile_cols: str
    ) -> DataFrame:
        return (
            df.withColumn("_own", compute_salt(row_key, own_shards))
            .withColumn(
                "_other", explode(sequence(lit(0), other_shards.cast("bigint") - 1))
            )
            .withColumn("tile", array(*tile_cols))
            .drop("_own", "_other")
        )

    return (
        replicate_to_tiles(left, left_shards, right_shards, "_own", "_other"),
        replicate_to_tiles(right, right_shards, left_shards, "_other", "_own"),
    )
