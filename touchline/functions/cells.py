"""Parse scraped text into nulls and numbers. Cells that do not match the requested type become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    replace,
    transform,
    when,
)

from touchline.functions.arrays import bind

# Cell values that are treated as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept "1d", "NaN" and padded digits, so numbers are validated against these patterns.
INTEGER_SYNTAX = r"[+-]?[0-9]++"
DECIMAL_SYNTAX = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = rf"\A{INTEGER_SYNTAX}\z"
DECIMAL_PATTERN = rf"\A{DECIMAL_SYNTAX}\z"

# From narrowest to widest; each type can hold the values of those before it.
TYPE_WIDENING_ORDER = ("bigint", "double", "string")


def as_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is one of ``NULL_TOKENS``."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def normalize_numeric_text(cell: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Strip thousands separators from a numeric cell; return null if it is not numeric."""
    normalized = replace(cell, lit(","))
    return when(normalized.rlike(pattern), normalized)


def as_integer(cell: Column) -> Column:
    """Parse the cell as a 64-bit integer: ``1,234`` becomes 1234, while ``1.0`` and ``3*`` become null."""
    return normalize_numeric_text(cell, INTEGER_PATTERN).try_cast("bigint")


def as_decimal(cell: Column) -> Column:
    """Parse the cell as a double: ``+0.4`` becomes 0.4, while ``25-123`` and ``1d`` become null."""
    return normalize_numeric_text(cell).try_cast("double")


def parse_numbers_at(cells: Column, indexes: Column, data_type: str) -> Column:
    """Parse the cells at ``indexes`` like ``as_integer`` or ``as_decimal``. Cells must not contain newlines.

    A single regex match validates all of them. Parsing falls back to per-cell validation only if a
    cell is neither empty nor numeric.
    """
    syntax, parser = {
        "bigint": (INTEGER_SYNTAX, as_integer),
        "double": (DECIMAL_SYNTAX, as_decimal),
    }[data_type]

    def normalize_cell(index: Column) -> Column:
        return when(
            octet_length(get(cells, index)) > 0, replace(get(cells, index), lit(","))
        )

    def cast_values(values: Column) -> Column:
        all_numeric = concat(array_join(values, "\n"), lit("\n")).rlike(
            rf"\A(?:{syntax}\n)*+\z"
        )
        return when(all_numeric, values.try_cast(f"array<{data_type}>")).otherwise(
            transform(values, parser)
        )

    return bind(transform(indexes, normalize_cell), cast_values)


def infer_type_rank(cell: Column) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type that fits the cell; null for a missing value."""
    return (
        when(as_integer(cell).isNotNull(), 0)
        .when(normalize_numeric_text(cell).isNotNull(), 1)
        .when(as_text(cell).isNotNull(), 2)
    )


def get_type_name(type_rank: Column) -> Column:
    """Return the type name for a column's highest ``type_rank``. All-null columns default to double."""
    return coalesce(get(lit(list(TYPE_WIDENING_ORDER)), type_rank), lit("double"))
