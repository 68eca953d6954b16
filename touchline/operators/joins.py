"""Many-to-one lookups, and joins that broadcast based on measured size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    count,
    first,
    getbit,
    isnotnull,
    isnull,
    lit,
    raise_error,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from touchline.operators.rows import unique_column_name
from touchline.session import checkpoint_and_measure

BROADCAST_SETTING = "spark.touchline.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 16 << 20

# Each Bloom filter block has four 64-bit words. A key sets one bit in every word of its block.
FILTER_WORDS = 4
KEYS_PER_BLOCK = 16
MAX_FILTER_BLOCKS = MAX_BROADCAST_BYTES // (8 + 8 * FILTER_WORDS)


class JoinSide(NamedTuple):
    rows: DataFrame
    n_rows: int
    is_broadcast: bool


def prepare_join_side(df: DataFrame, row_bytes: Column | int) -> JoinSide:
    """Checkpoint and measure one side of a join, adding a broadcast hint if it is within the size threshold.

    A larger side is shuffled. Because it is read back from storage, both sides of that join come
    directly from a shuffle, which lets adaptive query execution (AQE) split skewed partitions.
    """
    saved_df, metrics = checkpoint_and_measure(
        df, n_rows=count("*"), n_bytes=F.sum(lit(row_bytes))
    )
    can_broadcast = (metrics["n_bytes"] or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    return JoinSide(
        broadcast(saved_df) if can_broadcast else saved_df,
        metrics["n_rows"],
        can_broadcast,
    )


def sparse_join(
    df: DataFrame,
    side: JoinSide,
    key: str,
    how: Literal["inner", "left", "anti"] = "inner",
) -> DataFrame:
    """Join large rows to a ``side`` that is unique on ``key``, shuffling only the rows that may match.

    If ``side`` is too large to broadcast, ``df`` is prefiltered with a bounded-size Bloom filter. Its
    false positive rate is about 1 in 250 and rises beyond 6 million keys, but the join result is
    always exact. The join key is the first output column, as in any join by column name.
    """
    match_col = unique_column_name(df, "_has_partner")

    def apply_join(left_df: DataFrame) -> DataFrame:
        if how != "anti":
            return left_df.join(side.rows, key, how)
        # Catalyst would push an anti join below the Bloom filter and shuffle every row, so use a left join.
        return (
            left_df.join(side.rows.select(key, lit(True).alias(match_col)), key, "left")
            .filter(isnull(match_col))
            .drop(match_col)
        )

    if side.is_broadcast:
        return apply_join(df)
    candidate_df, unmatched_df = _split_by_bloom_filter(df, side, key)
    return (
        apply_join(candidate_df)
        if how == "inner"
        else apply_join(candidate_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    )


def _split_by_bloom_filter(
    df: DataFrame, side: JoinSide, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``side`` and rows whose key is definitely absent."""
    common_type = df.select(key).union(side.rows.select(key)).schema[0].dataType
    key_hash = xxhash64(col(key).cast(common_type))
    n_blocks = min(side.n_rows // KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    block_id = when(
        isnotnull(key), shiftrightunsigned(key_hash, 6 * FILTER_WORDS) % n_blocks
    )
    block_col, *word_cols = (
        unique_column_name(df, f"_filter_{i}") for i in range(1 + FILTER_WORDS)
    )
    bits = {
        word: shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(word_cols)
    }
    one = lit(1).cast("long")
    bloom_filter = side.rows.groupBy(block_id.alias(block_col)).agg(
        *(
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in bits.items()
        )
    )
    probed_df = df.join(broadcast(bloom_filter), block_id == col(block_col), "left")
    may_match = reduce(
        and_, (getbit(word, bit) == 1 for word, bit in bits.items())
    ).eqNullSafe(True)
    return probed_df.filter(may_match).drop(block_col, *word_cols), probed_df.filter(
        ~may_match
    ).drop(block_col, *word_cols)


def lookup(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    dim_key: str,
    value: str,
    alias: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``value`` from ``dim_df`` as column ``alias``, matching ``key`` to ``dim_key`` within ``scope``.

    Null or unmatched keys yield null. The row count never changes: a duplicate key in ``dim_df``
    fails the job. ``dim_df`` may grow with the data, so the decision to broadcast it is left
    to Spark.
    """
    duplicate_error = raise_error(
        concat(lit(f"Lookup key {dim_key} is not unique: "), col(key).cast("string"))
    )
    lookup_df = (
        dim_df.select(*scope, col(dim_key).alias(key), col(value).alias(alias))
        .filter(col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(when(count("*") > 1, duplicate_error).otherwise(first(alias)).alias(alias))
    )
    return df.join(lookup_df, [*scope, key], "left").select(df["*"], alias)
