"""Exact set similarity self-join, using prefix filtering to avoid an all-pairs comparison.

With tokens sorted by ascending frequency, two similar sets share a token in their prefixes (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Items are therefore bucketed
by each prefix token. The same principle applies to the second and later shared tokens, so oversized
buckets are repeatedly split by the next token for as long as that reduces comparisons. Buckets that
remain oversized are true clusters of near-duplicates and are distributed across tasks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.operators.skew import salted_join, assign_join_tiles
from touchline.session import checkpoint

# A bucket is split if each member would be compared with more items than this.
BUCKET_SPLIT_THRESHOLD = 64
# Number of rows from each side of a bucket that one task compares.
TILE_ROWS = 1024

_BUCKET_KEYS = ["parent", "bucket"]


def find_similar_pairs(
    items: DataFrame,
    threshold: float,
    split_threshold: int = BUCKET_SPLIT_THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``item_a``, ``item_b`` and ``similarity`` for all pairs with Jaccard similarity >= ``threshold``.

    ``items`` must have a unique ``item`` and an array of distinct ``tokens``. It is read twice, so materialize it first.
    """
    ratio = Fraction(str(threshold))
    members = _assign_buckets(_sort_tokens_by_frequency(items), ratio, split_threshold)
    probes, indexed = assign_join_tiles(
        members,
        members.filter("indexed"),
        ["item"],
        ceil(col("n_members") / tile_rows),
        ceil(col("n_indexed") / tile_rows),
    )
    size_a = F.size("a.tokens")
    size_b = F.size("b.tokens")
    n_shared = F.size(array_intersect("a.tokens", "b.tokens"))

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * (ratio.numerator + ratio.denominator)
            >= (size_a + size_b) * ratio.numerator
        )

    is_ordered = (size_a > size_b) | (
        (size_a == size_b) & (col("a.item") > col("b.item"))
    )
    max_overlap = col("a.depth") + least(size_a - col("a.used"), size_b - col("b.used"))
    return (
        probes.alias("a")
        .join(indexed.alias("b"), ["bucket", "tile"])
        .filter(is_ordered & meets_threshold(max_overlap) & meets_threshold(n_shared))
        .select(
            least("a.item", "b.item").alias("item_a"),
            greatest("a.item", "b.item").alias("item_b"),
            (n_shared / (size_a + size_b - n_shared)).alias("similarity"),
        )
        .distinct()
    )


def _sort_tokens_by_frequency(items: DataFrame) -> DataFrame:
    occurrences = items.select("item", explode("tokens").alias("token"))
    return (
        salted_join(
            occurrences,
            occurrences.groupBy("token").count(),
            ["token"],
            row_key=["item"],
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens")
        )
    )


def _assign_buckets(
    items: DataFrame, ratio: Fraction, split_threshold: int
) -> DataFrame:
    """Bucket items so that every similar pair shares a bucket in which its smaller set is ``indexed``."""
    is_oversized = col("n_indexed") > split_threshold
    n_comparisons = col("n_members").cast("double") * col("n_indexed")
    members = _extend_prefixes(
        checkpoint(items).selectExpr("item", "tokens", "0L AS bucket", "0 AS used"),
        ratio,
        depth=1,
    )
    sizes = checkpoint(_bucket_sizes(members))
    finalized: list[DataFrame] = []
    while not sizes.filter(is_oversized).isEmpty():
        depth = len(finalized) + 1
        child_members = checkpoint(
            _extend_prefixes(
                members.join(sizes.filter(is_oversized), _BUCKET_KEYS, "semi"),
                ratio,
                depth + 1,
            )
        )
        child_sizes = _bucket_sizes(child_members)
        split_costs = child_sizes.groupBy(col("parent").alias("bucket")).agg(
            F.sum(n_comparisons).alias("work_if_split")
        )
        should_split = is_oversized & (
            coalesce("work_if_split", lit(0.0)) < n_comparisons
        )
        split_decisions = checkpoint(
            sizes.join(split_costs, "bucket", "left").select(
                *_BUCKET_KEYS, should_split.alias("split")
            )
        )

        # Sets small enough to need no further shared token can only be matched in the current bucket.
        should_retain = ~col("split") | (_min_overlap(ratio) <= depth)
        retained_members = (
            members.join(split_decisions, _BUCKET_KEYS)
            .filter(should_retain)
            .drop("split")
        )
        finalized.append(
            retained_members.join(
                checkpoint(_bucket_sizes(retained_members)), _BUCKET_KEYS
            )
        )
        members = child_members
        sizes = checkpoint(
            child_sizes.join(
                split_decisions.filter("split").selectExpr("bucket AS parent"),
                "parent",
                "semi",
            )
        )
    return checkpoint(
        reduce(DataFrame.unionByName, finalized, members.join(sizes, _BUCKET_KEYS))
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return ``ceil(size(tokens) * ratio)`` using exact integer arithmetic."""
    return expr(
        f"int((size(tokens) * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator})"
    )


def _extend_prefixes(members: DataFrame, ratio: Fraction, depth: int) -> DataFrame:
    """Explode each member into one row per token that could be the ``depth``-th it shares with a similar set.

    The smaller set of a pair can have fewer unmatched tokens, so its ``indexed`` prefix is shorter.
    """
    size, position = F.size("tokens"), col("used")
    probe_prefix_len = least(size, size - _min_overlap(ratio) + depth)
    index_prefix_len = size - _min_overlap(2 * ratio / (1 + ratio)) + depth
    return members.withColumn(
        "used",
        explode(
            when(position < probe_prefix_len, sequence(position + 1, probe_prefix_len))
        ),
    ).select(
        "item",
        "tokens",
        "used",
        lit(depth).alias("depth"),
        (position <= index_prefix_len).alias("indexed"),
        col("bucket").alias("parent"),
        xxhash64("bucket", element_at("tokens", position)).alias("bucket"),
    )


def _bucket_sizes(members: DataFrame) -> DataFrame:
    """Return the sizes of the buckets that can produce a candidate pair."""
    sizes = members.groupBy("parent", "bucket").agg(
        count("*").alias("n_members"), count_if("indexed").alias("n_indexed")
    )
    return sizes.filter("n_members > 1 AND n_indexed > 0")
