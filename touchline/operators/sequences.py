"""Skew-resistant lag and running aggregates over ordered rows.

A standard window sends all rows of a key to one task, and one league may hold a third of the archive.
These operators partition each key's rows into *blocks*, such as days, process each block separately,
and then combine the blocks using only their boundary rows. ``block`` must be non-null and
non-decreasing along ``order``, which must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    rint,
    signum,
    struct,
    when,
)

from touchline.operators.rows import Order


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``value_cols`` from the key's preceding row, or null for its first row."""
    value_struct = struct(*value_cols)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    is_boundary = col("previous").isNull() | col("_is_last")
    # Each block's first and last rows share one partition per key (null block); other rows stay in their block.
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col("_block"))
    ).orderBy(*order)
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "previous": lag(value_struct).over(block_window),
                "_is_last": lead("_block").over(block_window).isNull(),
            }
        )
        .withColumn(
            "previous", coalesce("previous", lag(value_struct).over(boundary_window))
        )
        .drop("_block", "_is_last")
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Order, block: Column, value: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` through the current row, and ``total``, the sum per key."""
    return _with_running_aggregate(
        df,
        keys,
        order,
        block,
        value,
        F.sum,
        lambda current, preceding: coalesce(current + preceding, current, preceding),
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order: Order, block: Column, value: Column
) -> DataFrame:
    """Add ``running``, the maximum ``value`` through the current row, and ``total``, the maximum per key."""
    return _with_running_aggregate(df, keys, order, block, value, F.max, greatest)


def cumulative_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact distribution of a numeric column, with one row per key and distinct value.

    ``n`` counts rows equal to the value, ``running`` those less than or equal to it, and ``total``
    all non-null values. Nulls get their own row but are excluded from ``running`` and ``total``.
    """
    value_expr = col(value)
    # Log-scale bucketing keeps the block count small over the whole range of doubles.
    block = coalesce(
        signum(value_expr) * rint(log1p(F.abs(value_expr)) * 64), lit(float("-inf"))
    )
    counts = df.groupBy(*keys, value).agg(count("*").alias("n"))
    return running_sum(
        counts, keys, [value], block, when(value_expr.isNotNull(), col("n"))
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_partition = Window.partitionBy(*keys, "_block")
    block_window = block_partition.orderBy(*order)
    is_last = col("_is_last")
    block_agg = col("running")
    # Each block's last row holds its aggregate. These rows share one partition per key (null block).
    boundary_window = Window.partitionBy(*keys, when(~is_last, col("_block"))).orderBy(
        *order
    )
    preceding_agg = aggregate(block_agg).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = aggregate(block_agg).over(
        boundary_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "running": aggregate(value).over(
                    block_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_is_last": lead("_block").over(block_window).isNull(),
            }
        )
        .withColumns(
            {"_earlier": when(is_last, preceding_agg), "total": when(is_last, total)}
        )
        .withColumns(
            {
                "running": combine(block_agg, F.max("_earlier").over(block_partition)),
                "total": F.max("total").over(block_partition),
            }
        )
        .drop("_block", "_is_last", "_earlier")
    )
