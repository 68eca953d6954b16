"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from touchline.operators.joins import prepare_join_side
from touchline.operators.rows import unique_column_name
from touchline.session import checkpoint


def add_row_index(
    df: DataFrame, name: str, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with a consecutive, zero-based row index per ``within`` group, ordered by ``order_by``.

    Works like ``row_number`` without sending each group to a single task. Rows are range-partitioned,
    and offsets are computed from one count per partition and group. Tied rows may span partitions and
    get consecutive indices in an unspecified order. The ``within`` columns must not be null.
    """
    partition_col, row_id_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("_part", "_place", "_shift")
    )
    partitioned_df = checkpoint(
        df.withColumn(partition_col, spark_partition_id())
        .repartitionByRange(*within, *order_by, partition_col)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {
                partition_col: spark_partition_id(),
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    preceding_row_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(partition_col)
    ) - col("_rows")
    offsets_df = (
        partitioned_df.groupBy(*within, partition_col)
        .agg(count("*").alias("_rows"), F.min(row_id_col).alias("_first"))
        .select(
            *within,
            partition_col,
            (preceding_row_count - col("_first")).alias(offset_col),
        )
    )
    joined_df = partitioned_df.join(
        prepare_join_side(offsets_df, 32).rows, [*within, partition_col]
    )
    passthrough_cols = [
        quoted(column) for column in df.columns if column.lower() != name.lower()
    ]
    return joined_df.select(
        *passthrough_cols, (col(row_id_col) + col(offset_col)).alias(name)
    )


def bounded_sample(df: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the smallest hashes of the unique ``key``, out of ``n_rows`` in total.

    Rows are prefiltered by hash. Otherwise, every task would send ``limit`` rows to the final task.
    """
    hash_fraction = shiftrightunsigned(xxhash64(key), 1) / 2.0**63
    return (
        df.filter(hash_fraction * n_rows <= 2 * limit + 100)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )


def quoted(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
