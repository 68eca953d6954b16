"""Extract HTML tables from pages and explode them into rows.

A *table frame* has one row per HTML table, with ``header`` and ``rows`` as arrays of lines (see
``functions.markup``). Tables are exploded as late as possible, so per-table operations need no
shuffle and row order is preserved by the array.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, isnull, lit, transform, when

from touchline.functions import markup
from touchline.operators.rows import explode_once


def with_html_tables(
    pages: DataFrame, html_col: str = "body", wanted: Column | None = None
) -> DataFrame:
    """Add ``tables``: each page's visible tables that contain text, in order, including commented-out ones.

    Row and column spans are expanded, footers follow the body, and body rows are padded to the
    table width. ``tables`` is null if a page's spans are too large to expand. If ``wanted``
    lists table indexes, all other tables are replaced with null, preserving positions.
    """
    return (
        pages.withColumn("_compact", markup.compact_html(col(html_col)))
        .withColumn(
            "_irregular", when(~markup.is_regular(col("_compact")), col(html_col))
        )
        .withColumn(
            "_irregular_tables", markup.parse_irregular_tables(col("_irregular"))
        )
        .withColumn("_wanted", lit(wanted).cast("array<int>"))
        .withColumn("tables", _build_tables_expr())
        .drop("_compact", "_irregular", "_irregular_tables", "_wanted")
    )


@cache
def _build_tables_expr() -> Column:
    """Build the ``tables`` expression. Cached because constructing it takes thousands of JVM calls."""

    def is_selected(index: Column) -> Column:
        return isnull("_wanted") | array_contains("_wanted", index)

    regular = when(
        col("_irregular").isNull(),
        markup.parse_regular_tables(col("_compact"), is_selected),
    )
    tables = regular.otherwise(col("_irregular_tables"))
    return transform(
        tables, lambda table, index: when(is_selected(index), markup.pad_table(table))
    )


def html_tables(pages: DataFrame, html_col: str = "body") -> DataFrame:
    """Parse pages into a table frame with a zero-based ``table_idx``, dropping the HTML column."""
    return explode_tables(with_html_tables(pages, html_col).drop(html_col))


def explode_tables(pages: DataFrame) -> DataFrame:
    """Explode ``tables`` into one row per table, with ``table_idx`` and the table's fields."""
    return explode_once(pages, "tables", "table_idx", "_table").selectExpr(
        "* EXCEPT (_table)", "_table.*"
    )


def select_table(pages: DataFrame, index: int | str) -> DataFrame:
    """Select one table per ``with_html_tables`` row as a table frame. ``index`` is an integer or a column name.

    Pages without that table are kept, with ``problem`` set to ``missing_table`` or ``too_large``.
    """
    table_sql = f"get(tables, {index})"
    return pages.selectExpr(
        "* EXCEPT (tables)",
        f"{table_sql}.header AS header",
        f"{table_sql}.`rows` AS `rows`",
        f"CASE WHEN tables IS NULL THEN 'too_large' WHEN {table_sql} IS NULL THEN 'missing_table' END AS problem",
    )


def explode_table_rows(tables: DataFrame) -> DataFrame:
    """Explode a table frame into one row per table row, with a zero-based ``row_idx`` and a ``cells`` array."""
    lines = explode_once(tables.drop("header"), "rows", "row_idx", "cells")
    return lines.withColumn("cells", markup.split_cells("cells"))


def html_table_rows(pages: DataFrame, html_col: str = "body") -> DataFrame:
    """Extract all table rows from each page, in order. Pages without tables produce no rows."""
    return explode_table_rows(html_tables(pages, html_col))
