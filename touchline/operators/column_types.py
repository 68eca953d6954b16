"""Infer the type of a scraped column (integer, decimal or text) from its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from touchline.functions.cells import get_type_name, infer_type_rank


def infer_types(
    cells: DataFrame, column_keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return ``inferred_type``, ``n_cells`` and ``n_null`` for each column identified by ``column_keys``.

    A column takes the widest type among its cells, so inference needs only one partial aggregation.
    """
    return (
        cells.withColumn("_width", infer_type_rank(col(value_col)))
        .groupBy(*column_keys)
        .agg(
            get_type_name(F.max("_width")).alias("inferred_type"),
            count("*").alias("n_cells"),
            count_if(col("_width").isNull()).alias("n_null"),
        )
    )
