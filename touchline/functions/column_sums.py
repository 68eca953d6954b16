"""Per-column aggregates for a table nested in a single row, computed without exploding its cells."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from touchline.functions.cells import DECIMAL_SYNTAX, NULL_TOKENS
from touchline.functions.irregular_markup import CELL_SEPARATOR

SUM_FIELDS = (
    "cells",
    "texts",
    "numbers",
    "decimal_places",
    "zeros",
    "negatives",
    "magnitude",
    "squares",
    "pairs",
    "products",
)

_DECIMAL_RE = re.compile(DECIMAL_SYNTAX)


def compute_column_sums(lines: Column, paired_index: Column) -> Column:
    """Return a struct of ``SUM_FIELDS`` per column. Requires one or more lines with equal column counts.

    ``magnitude`` is the sum of absolute values and ``squares`` the sum of squared deviations from the mean.
    ``pairs`` counts the rows where both this column and the column at ``paired_index`` are numeric, and
    ``products`` sums the cross-products of their deviations over those rows. ``paired_index`` may be null.
    """
    fields = ", ".join(f"{name}: double" for name in SUM_FIELDS)
    return arrow_udf(_sum_tables, f"array<struct<{fields}>>")(lines, paired_index)


def _sum_tables(tables: pa.Array, partners: pa.Array) -> pa.Array:
    rows = pc.split_pattern(tables.flatten(), CELL_SEPARATOR)
    cells = rows.flatten().dictionary_encode()
    parsed_cells = np.array(
        [_parse_cell(cell) for cell in cells.dictionary.to_pylist()]
    ).T.copy()
    row_counts = tables.value_lengths().to_numpy()
    codes_by_table = np.split(
        cells.indices.to_numpy(), rows.offsets.to_numpy()[np.cumsum(row_counts)[:-1]]
    )
    with np.errstate(all="ignore"):
        sums = [
            _sum_table(
                *parsed_cells.take(codes.reshape(n_rows, -1), axis=1), paired_index
            )
            for codes, n_rows, paired_index in zip(
                codes_by_table, row_counts, partners.to_pylist()
            )
        ]
    offsets = np.cumsum(
        [0, *(table_sums.shape[1] for table_sums in sums)], dtype=np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(np.hstack(sums)), SUM_FIELDS)
    )


def _parse_cell(cell: str) -> tuple[float, float, float]:
    """Return a non-null flag, the numeric value or NaN, and the character count after a number's decimal point."""
    if _DECIMAL_RE.fullmatch(normalized := cell.replace(",", "")):
        return 1.0, float(normalized), len(cell.partition(".")[2])
    return float(cell not in NULL_TOKENS), np.nan, 0.0


def _sum_table(
    has_text: np.ndarray,
    values: np.ndarray,
    decimals: np.ndarray,
    paired_index: int | None,
) -> np.ndarray:
    paired_values = np.nan if paired_index is None else values[:, [paired_index]]
    is_numeric = ~np.isnan(values)
    is_paired = is_numeric & ~np.isnan(paired_values)
    terms = (
        np.ones_like(values),
        has_text,
        is_numeric,
        decimals,
        values == 0,
        values < 0,
        np.where(is_numeric, abs(values), 0),
        _center_columns(values, is_numeric) ** 2,
        is_paired,
        _center_columns(values, is_paired) * _center_columns(paired_values, is_paired),
    )
    return np.array(terms).sum(axis=1)


def _center_columns(values: np.ndarray | float, mask: np.ndarray) -> np.ndarray:
    """Mean-center the values selected by ``mask``. Subtracting the maximum first makes a constant column exactly 0."""
    shifted = np.where(mask, values - np.where(mask, values, -np.inf).max(axis=0), 0)
    return np.where(mask, shifted - shifted.sum(axis=0) / mask.sum(axis=0), 0)
