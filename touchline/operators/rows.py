"""Select, deduplicate and number rows using an explicit ordering.

``scope`` lists the partition columns an operator works within, such as a run ID. It may be empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    posexplode_outer,
    row_number,
    struct,
)

from touchline.session import checkpoint

Order = Sequence[Column | str]


def unique_column_name(df: DataFrame, candidate_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate_name in existing_names:
        candidate_name = f"_{candidate_name}"
    return candidate_name


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    decode a document twice. It never does so across a generator, so a single-row one is used here.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def explode_once(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode a computed array into one row per element with its zero-based position, dropping the array.

    ``posexplode_outer`` stops Catalyst from inferring a non-empty filter that would recompute the array.
    """
    exploded = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded.filter(f"{position_col} IS NOT NULL")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    *,
    keep_ties: bool = False,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their one-based rank in column ``name``.

    Spark applies the group limit before the shuffle, so hot keys add no extra cost.
    """
    rank = (F.rank() if keep_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn(name, rank).filter(col(name) <= limit)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    scope: Sequence[str] = (),
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` with all its columns. Null keys form one group."""
    rank_col = unique_column_name(df, "_rank")
    return top_n_per_key(
        df, [*scope, *keys], order, 1, keep_ties=keep_ties, name=rank_col
    ).drop(rank_col)


def evaluate_until_accepted(
    candidates: DataFrame,
    keys: Sequence[str],
    order: Order,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each key, return the output of ``evaluate`` for the first candidate that produces any rows.

    ``evaluate`` is expensive, so each key's candidates are tried in growing batches until one
    produces rows or none remain. Keys must be non-null, ``order`` must be unique within a key,
    and ``evaluate`` must preserve the key and order columns.
    """
    pending = checkpoint(candidates)
    results = []
    n_evaluated = 0
    max_rank = 2
    while True:
        ranked = checkpoint(
            top_n_per_key(pending, keys, order, max_rank + 1, name="_turn")
        )
        results.append(
            checkpoint(
                evaluate(
                    ranked.filter(col("_turn").between(n_evaluated + 1, max_rank)).drop(
                        "_turn"
                    )
                )
            )
        )
        unresolved = ranked.filter(col("_turn") > max_rank).join(
            results[-1], list(keys), "anti"
        )
        if unresolved.isEmpty():
            return keep_first(union_all(results), keys, order, keep_ties=True)
        pending = pending.join(unresolved, list(keys), "semi")
        n_evaluated = max_rank
        max_rank = 8 * max_rank


def greedy_match_pairs(
    pairs: DataFrame,
    left_key: str,
    right_key: str,
    cost_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build a one-to-one matching by repeatedly selecting the lowest-cost pair whose keys are both unmatched.

    Each iteration selects all pairs that rank first for both their left and right keys.
    """
    left_window, right_window = (
        Window.partitionBy(*scope, key) for key in (left_key, right_key)
    )
    left_rank, right_rank = (
        row_number().over(window.orderBy(cost_col, left_key, right_key))
        for window in (left_window, right_window)
    )
    has_matched_key = F.max("_taken").over(right_window) | F.max("_taken").over(
        left_window
    )
    matches = []
    while True:
        flagged = pairs.withColumn(
            "_taken", (left_rank == 1) & (right_rank == 1)
        ).withColumn("_lost", has_matched_key)
        flagged = checkpoint(flagged.filter("_taken OR NOT _lost"))
        matches.append(flagged.filter("_taken").drop("_taken", "_lost"))
        pairs = flagged.filter("NOT _taken").drop("_taken", "_lost")
        if pairs.isEmpty():
            return union_all(matches)


def with_occurrence_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    scope: Sequence[str] = (),
    name: str = "occurrence",
) -> DataFrame:
    """Add the number of preceding rows with the same key. ``scope`` should bound group size, e.g. to one document."""
    return df.withColumn(
        name, row_number().over(Window.partitionBy(*scope, *keys).orderBy(*order)) - 1
    )


def renumber_rows(
    df: DataFrame, order: Order, scope: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each scope, e.g. after a filter."""
    return with_occurrence_index(df, (), order, scope, name)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which Spark's rollups and cubes need to produce a grand total for empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
