"""Extract the two club tables and eleven player tables from the statistics pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    exists,
    explode_outer,
    expr,
    first,
    get,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline.functions.arrays import typed_lit, deduplicate_by_key
from touchline.functions.cells import as_decimal, as_integer, as_text, parse_numbers_at
from touchline.functions.markup import CELL_SEPARATOR, cell_at, split_cells
from touchline.operators import labels
from touchline.operators.html_tables import (
    explode_tables,
    select_table,
    with_html_tables,
)
from touchline.operators.rows import with_columns_computed_once, with_occurrence_index
from touchline.sources.archive import decode_current_documents, read_deliveries
from touchline.tables.layouts import PLAYER_STANDARD, PageLayout, integer, text
from touchline.tables.sheets import (
    ARRAY_COLUMN_BY_TYPE,
    ROW_KEY,
    latest_sheets,
    unpack_table,
)

# The standard player table before deduplication, plus the columns that distinguish rows with the same name.
PLAYER_CLUB_STINTS = replace(
    PLAYER_STANDARD,
    table_name="spells",
    fields=(*PLAYER_STANDARD.fields, text("Squad"), integer("Born")),
    dropped=(),
    required=(*PLAYER_STANDARD.required, *PLAYER_STANDARD.dropped),
    one_row_per_name=False,
)

# Page sheet schema, excluding the document columns. The ``_at`` columns hold each field's cell index within a line.
SHEET_SCHEMA = (
    "table_name string, problem string, rows array<string>, name_at int, "
    "texts_at array<int>, integers_at array<int>, decimals_at array<int>, "
    "extras_at array<struct<position: int, label: string>>"
)

_RULES_TYPE = """map<string, array<struct<
    table_name: string, table_idx: int, required: array<string>, dropped: array<string>,
    other_spellings: map<string, string>, positional: array<string>, one_row_per_name: boolean,
    kept: array<string>, texts: int, integers: int, decimals: int>>>"""


def _layout_to_rule(layout: PageLayout) -> dict:
    """Convert a layout to a rule dict. ``kept`` lists its labels in packed order: name, texts, integers, decimals."""
    fields_by_array = {
        array_name: layout.fields_of(data_type)
        for data_type, array_name in ARRAY_COLUMN_BY_TYPE.items()
    }
    name_field = layout.fields[layout.names.index(layout.name_field)]
    return {
        "table_name": layout.table_name,
        "table_idx": layout.table_idx,
        "required": layout.required,
        "dropped": layout.dropped,
        "other_spellings": layout.other_spellings,
        "positional": (
            [item.label for item in layout.fields] if layout.by_position else None
        ),
        "one_row_per_name": layout.one_row_per_name,
        "kept": [
            name_field.label,
            *(item.label for fields in fields_by_array.values() for item in fields),
        ],
        **{array_name: len(fields) for array_name, fields in fields_by_array.items()},
    }


def select_page_tables(
    pages: DataFrame, layouts: Sequence[PageLayout], numbered: bool = False
) -> DataFrame:
    """Return a table frame with one row per page and matching layout, with the layout in the ``rule`` column.

    Each page is parsed once, however many layouts match it. An unmatched page yields one row with a
    null rule. An optional ``label_repairs`` column supplies corrected labels by table and position.
    If ``numbered``, each line's row index in the source table is appended as an extra cell.
    """
    rules_by_page: dict[str, list[dict]] = {}
    for layout in layouts:
        rules_by_page.setdefault(layout.page, []).append(_layout_to_rule(layout))
    page_rules = try_element_at(typed_lit(rules_by_page, _RULES_TYPE), "page")
    indexes_by_page = {
        page: [rule["table_idx"] for rule in rules]
        for page, rules in rules_by_page.items()
    }
    table_indexes = try_element_at(
        typed_lit(indexes_by_page, "map<string, array<int>>"), "page"
    )
    pages_with_rules = with_html_tables(pages, wanted=table_indexes).withColumn(
        "rule", explode_outer(page_rules)
    )
    tables = labels.flatten_header(select_table(pages_with_rules, "rule.table_idx"))
    if numbered:
        tables = tables.withColumn(
            "rows",
            transform("rows", lambda line, idx: concat_ws(CELL_SEPARATOR, line, idx)),
        )
    if "label_repairs" in pages.columns:
        tables = labels.rename_at(tables, "label_repairs[rule.table_name]")
    return labels.drop_header_rows(tables, where="rule.positional IS NULL")


def validate_page_tables(
    pages: DataFrame, layouts: Sequence[PageLayout], numbered: bool = False
) -> DataFrame:
    """Validate each table from ``select_page_tables`` against its rule and put ``columns`` in packed order."""
    return (
        select_page_tables(pages, layouts, numbered)
        .transform(labels.require_labels, "rule.required")
        .transform(labels.drop_labels, "rule.dropped")
        .transform(labels.suffix_duplicates)
        .transform(labels.rename_mapped, "rule.other_spellings")
        .transform(labels.rename_positional, "rule.positional")
        .transform(labels.keep_columns, "rule.kept")
    )


def filter_pages_for_layouts(
    pages: DataFrame, layouts: Sequence[PageLayout]
) -> DataFrame:
    """Filter ``pages`` to the page types used by ``layouts``."""
    return pages.filter(col("page").isin(sorted({layout.page for layout in layouts})))


def page_sheets(
    pages: DataFrame, layouts: Sequence[PageLayout], numbered: bool = False
) -> DataFrame:
    """Parse ``pages`` into sheets for the given layouts. Other page types are filtered out before parsing.

    A run has one current page of each type, so players are deduplicated within the sheet,
    which avoids a shuffle.
    """
    tables = validate_page_tables(
        filter_pages_for_layouts(pages, layouts), layouts, numbered
    )
    document_columns = [name for name in pages.columns if name != "body"]
    sheets = with_columns_computed_once(tables, {"sheet": sheet()}).selectExpr(
        *document_columns, "sheet.*"
    )
    return (
        sheets.withColumns(_projected_sheet_columns())
        if all(layout.is_excerpt for layout in layouts)
        else sheets
    )


@cache
def _projected_sheet_columns() -> dict[str, Column]:
    """Build the column expressions that prune a sheet's lines to the layout's cells, in packed order."""
    index_columns, offset = {}, lit(1)
    for array_name in ARRAY_COLUMN_BY_TYPE.values():
        index_columns[f"{array_name}_at"] = transform(
            f"{array_name}_at", lambda _, idx: offset + idx
        )
        offset += size(f"{array_name}_at")
    source_indexes = concat(array("name_at"), *index_columns)

    def project_line(line: Column) -> Column:
        return array_join(
            transform(source_indexes, lambda idx: cell_at(line, idx)),
            CELL_SEPARATOR,
            "",
        )

    empty_extras = F.slice("extras_at", 1, 0)
    return {
        "rows": transform("rows", project_line),
        "name_at": lit(0),
        **index_columns,
        "extras_at": empty_extras,
    }


@cache
def sheet() -> Column:
    """Build the sheet struct from a row of ``validate_page_tables``."""

    def extract_name(line: Column) -> Column:
        return as_text(cell_at(line, expr("columns[0].position")))

    rows = when(
        col("rule.one_row_per_name"), deduplicate_by_key(col("rows"), extract_name)
    ).otherwise(col("rows"))
    return struct(
        "rule.table_name",
        expr("coalesce(problem, IF(size(`rows`) = 0, 'no_rows', NULL)) AS problem"),
        when(col("problem").isNull(), rows).alias("rows"),
        expr("columns[0].position AS name_at"),
        expr("slice(columns.position, 2, rule.texts) AS texts_at"),
        expr("slice(columns.position, 2 + rule.texts, rule.integers) AS integers_at"),
        expr(
            "slice(columns.position, 2 + rule.texts + rule.integers, rule.decimals) AS decimals_at"
        ),
        col("other_columns").alias("extras_at"),
    )


def lookup_published_name(layouts: Sequence[PageLayout], label_column: str) -> Column:
    """Look up the published column name by ``table_name`` and the label in ``label_column``; null if unmapped."""
    names_by_table = {
        layout.table_name: {item.label: item.name for item in layout.fields}
        for layout in layouts
    }
    return try_element_at(
        try_element_at(
            typed_lit(names_by_table, "map<string, map<string, string>>"), "table_name"
        ),
        label_column,
    )


def build_current_page_sheets(
    deliveries: DataFrame, layouts: Sequence[PageLayout], numbered: bool = False
) -> DataFrame:
    """Build sheets from the current pages in ``deliveries``."""
    return decode_current_documents(
        deliveries,
        partial(page_sheets, layouts=layouts, numbered=numbered),
        "table_name",
    )


def read_page_sheets(
    spark: SparkSession, data_dir: str, *layouts: PageLayout
) -> DataFrame:
    """Read the archive's current pages as sheets for the given layouts."""
    return build_current_page_sheets(read_deliveries(spark, data_dir, "pages"), layouts)


def read_latest_page_sheets(
    spark: SparkSession, data_dir: str, *layouts: PageLayout, **options
) -> DataFrame:
    """Read the archive's pages and return ``latest_sheets`` for each of the given player layouts."""
    pages = filter_pages_for_layouts(read_deliveries(spark, data_dir, "pages"), layouts)
    return latest_sheets(
        pages, partial(page_sheets, layouts=layouts), ["page"], **options
    )


def read_page_tables(
    spark: SparkSession, data_dir: str, *select_exprs: str
) -> DataFrame:
    """Read the archive's current pages as a table frame.

    If given, ``select_exprs`` (named SQL expressions over ``table``) select which fields to keep.
    """
    tables_expr = expr(
        f"transform(tables, table -> struct({', '.join(select_exprs)}))"
        if select_exprs
        else "tables"
    )
    pages = read_deliveries(spark, data_dir, "pages")
    return explode_tables(
        decode_current_documents(
            pages,
            lambda usable_pages: with_html_tables(usable_pages).withColumn(
                "tables", tables_expr
            ),
        )
    )


def has_named_statistic() -> Column:
    """Check whether a sheet has a row with a non-null name and at least one numeric value."""

    def has_name_and_number(line: Column) -> Column:
        has_integer = exists(
            "integers_at", lambda idx: as_integer(cell_at(line, idx)).isNotNull()
        )
        has_decimal = exists(
            "decimals_at", lambda idx: as_decimal(cell_at(line, idx)).isNotNull()
        )
        return as_text(cell_at(line, col("name_at"))).isNotNull() & (
            has_integer | has_decimal
        )

    return exists("rows", has_name_and_number)


def pack_page_sheets(sheets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode page sheets into packed rows, passing through the ``keep`` columns."""
    return (
        sheets.selectExpr("*", "posexplode(`rows`) AS (row_no, line)")
        .withColumn("cells", split_cells("line"))
        .select(*ROW_KEY, *keep, *_packed_value_columns())
    )


@cache
def _packed_value_columns() -> tuple[Column, ...]:
    def with_cell_value(column: Column) -> Column:
        return column.withField("value", as_text(get("cells", column["position"])))

    return (
        as_text(cell_at(col("line"), col("name_at"))).alias("name"),
        transform("texts_at", lambda idx: as_text(get("cells", idx))).alias("texts"),
        parse_numbers_at(col("cells"), col("integers_at"), "bigint").alias("integers"),
        parse_numbers_at(col("cells"), col("decimals_at"), "double").alias("decimals"),
        transform("extras_at", with_cell_value).alias("extras"),
    )


def read_packed_pages(
    spark: SparkSession, data_dir: str, *layouts: PageLayout
) -> DataFrame:
    """Read packed rows for the given layouts across all runs, keeping the source spelling of names."""
    return pack_page_sheets(read_page_sheets(spark, data_dir, *layouts))


def extract_page_table(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Extract a layout's columns from the current pages in any set of deliveries, e.g. one read from a directory tree."""
    return unpack_table(
        pack_page_sheets(build_current_page_sheets(pages, [layout])), layout
    )


def spells(packed_rows: DataFrame) -> DataFrame:
    """Unpack the ``PLAYER_CLUB_STINTS`` rows and add ``occurrence`` and ``kind`` columns.

    The first row for a name in a run is classified as ``kept``. A later row is a ``transfer`` if its
    birth year and nation match the first row, and a ``namesake`` otherwise.
    """
    stints = with_occurrence_index(
        unpack_table(packed_rows, PLAYER_CLUB_STINTS, keep=ROW_KEY),
        ["Player"],
        ["row_no"],
        scope=["run_id"],
    )
    identity = struct("Born", "Nation")
    first_identity = first(identity).over(
        Window.partitionBy("run_id", "Player").orderBy("row_no")
    )
    kind = (
        when(col("occurrence") == 0, "kept")
        .when(identity == first_identity, "transfer")
        .otherwise("namesake")
    )
    return stints.withColumn("kind", kind)
