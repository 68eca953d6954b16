"""Shared formats and helpers for decoded data from the three sources.

A *sheet* is a single row holding one document's data for one table: the document's columns,
``table_name``, the ``rows`` array, and a ``problem`` that is null if and only if there are rows.

A *packed row* is one table row in a schema shared by all fifteen tables, so that one query plan can
process them together: ``table_name``, ``doc_id``, the run's scope columns, ``row_no``, ``name``, the
layout's other fields in the arrays ``texts``, ``integers`` and ``decimals``, and ``extras`` for
the values of columns that are not defined in the layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    concat,
    desc,
    expr,
    lit,
    try_element_at,
    when,
)

from touchline.functions.arrays import typed_lit
from touchline.functions.json_text import is_valid_json
from touchline.operators.rows import explode_once, evaluate_until_accepted
from touchline.sources.archive import (
    RUN_ORDER,
    SCOPE_COLUMNS,
    SEASON_KEYS,
    current,
    decode_current_documents,
    filter_deliveries,
)
from touchline.tables.layouts import DECIMAL, INTEGER, TEXT, Layout

ROW_KEY = ("table_name", "doc_id", *SCOPE_COLUMNS, "row_no")
ARRAY_COLUMN_BY_TYPE = {TEXT: "texts", INTEGER: "integers", DECIMAL: "decimals"}
EXTRAS_TYPE = "array<struct<position: int, label: string, value: string>>"
PACKED_SCHEMA = (
    "table_name string, doc_id bigint, run_id bigint, league string, season int, snapshot date, row_no int, "
    f"name string, texts array<string>, integers array<bigint>, decimals array<double>, extras {EXTRAS_TYPE}"
)


def build_feed_sheets(decoded_df: DataFrame, table_name: str) -> DataFrame:
    """Add the ``table_name`` and ``problem`` columns to feeds whose ``rows`` are already decoded."""
    return decoded_df.withColumns(
        {"table_name": lit(table_name), "problem": _classify_feed_error()}
    )


@cache
def _classify_feed_error() -> Column:
    return (
        when(array_size("rows") > 0, None)
        .when(is_valid_json(col("body")), "bad_shape")
        .otherwise("bad_json")
    )


def filter_valid_sheets(sheets_df: DataFrame) -> DataFrame:
    """Return the sheets that contain rows."""
    return sheets_df.filter("problem IS NULL")


def latest_sheets(
    deliveries: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
    counts: Column | str = "problem IS NULL",
    earliest: bool = False,
) -> DataFrame:
    """Return the latest (or ``earliest``) sheet matching the ``counts`` predicate per league, season and ``keys``.

    ``deliveries`` must come from a single source, and ``decode`` must return one sheet per delivery.
    Runs are ranked before decoding, and a run is decoded only if no higher-ranked run in its group matched.
    """

    def decode_and_filter(documents_df: DataFrame) -> DataFrame:
        return decode_current_documents(
            filter_deliveries(deliveries, documents_df, "doc_id"), decode
        ).filter(counts)

    order_by = [asc(name) if earliest else desc(name) for name in RUN_ORDER]
    return evaluate_until_accepted(
        current(deliveries).select("doc_id", *SCOPE_COLUMNS, *keys),
        [*SEASON_KEYS, *keys],
        order_by,
        decode_and_filter,
    )


def rejected(sheets_df: DataFrame) -> DataFrame:
    """Return the documents that produced no rows for a table, with the rejection reason."""
    return sheets_df.filter("problem IS NOT NULL").select(
        "table_name", "doc_id", *SCOPE_COLUMNS, "problem"
    )


def matches_layouts(*layouts: Layout) -> Column:
    """Return a predicate that checks whether a sheet or packed row belongs to one of the layouts' tables."""
    return col("table_name").isin([layout.table_name for layout in layouts])


def field_sql(layout: Layout, field_name: str, struct_name: str = "") -> str:
    """Return the SQL expression that reads a layout field from a packed row, or from ``struct_name`` if given."""
    prefix = f"{struct_name}." if struct_name else ""
    if field_name == layout.name_field:
        return f"{prefix}name"
    field_def = layout.fields[layout.names.index(field_name)]
    return f"get({prefix}{ARRAY_COLUMN_BY_TYPE[field_def.data_type]}, {layout.fields_of(field_def.data_type).index(field_def)})"


def field(layout: Layout, field_name: str) -> Column:
    """Extract a layout field from a packed row, returning null for rows of other tables."""
    return expr(
        f"IF(table_name = '{layout.table_name}', {field_sql(layout, field_name)}, NULL)"
    )


def unpack_table(
    packed_df: DataFrame,
    layout: Layout,
    field_names: Iterable[str] | None = None,
    keep: Sequence[str] = SCOPE_COLUMNS,
) -> DataFrame:
    """Unpack one table's rows into the ``keep`` columns followed by its layout fields (or only ``field_names``)."""
    field_exprs = (
        f"{field_sql(layout, name)} AS `{name}`" for name in field_names or layout.names
    )
    return packed_df.filter(matches_layouts(layout)).selectExpr(*keep, *field_exprs)


def statistic_values() -> Column:
    """Return a packed row's numeric fields as one array of doubles."""
    return concat(col("integers").cast("array<double>"), "decimals")


def statistic_names(layouts: Sequence[Layout]) -> Column:
    """Return the field names corresponding to ``statistic_values`` for a row from one of the layouts' tables."""
    names_by_table = typed_lit(
        {layout.table_name: layout.statistics for layout in layouts},
        "map<string, array<string>>",
    )
    return try_element_at(names_by_table, "table_name")


def statistics(packed_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Unpivot each packed row's numeric fields into rows of ``stat`` (the field name) and ``value``, keeping nulls."""
    stats_df = packed_df.select(
        *ROW_KEY,
        "name",
        statistic_names(layouts).alias("stats"),
        statistic_values().alias("numbers"),
    )
    return explode_once(stats_df, "numbers", "at", "value").selectExpr(
        *ROW_KEY, "name", "stats[at] AS stat", "value"
    )
