"""Jobs that extract raw document content before any layout is applied. Useful for debugging source changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    posexplode,
    size,
)

from touchline.functions.markup import split_cells
from touchline.operators import html_tables as html
from touchline.operators import labels
from touchline.operators.column_types import infer_types
from touchline.operators.json_tables import explode_record_fields
from touchline.sources.archive import decode_current_for_season, read_deliveries
from touchline.tables.layouts import PLAYER_LAYOUTS
from touchline.tables.pages import (
    PLAYER_CLUB_STINTS,
    read_packed_pages,
    read_page_tables,
    spells,
)
from touchline.tables.season import season_sheets


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of every table row in the current pages, indexed by table and row position."""
    rows = html.explode_table_rows(read_page_tables(spark, data_dir))
    return rows.select("doc_id", "run_id", "page", "table_idx", "row_idx", "cells")


def table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table column's group, label and unique label (``X``, ``X1``, ``X2`` for duplicates)."""
    tables = labels.flatten_header(
        read_page_tables(spark, data_dir, "table.header AS header")
    )
    group_labels = coalesce(split_cells(expr("try_element_at(header, -2)")), array())
    headers = tables.withColumns(
        {
            "group_label": F.slice(group_labels, 1, size("columns")),
            "label": col("columns.label"),
            "occurrence": labels.label_occurrences(),
        }
    )
    zipped = arrays_zip("group_label", "label", "occurrence", "columns")
    return (
        labels.suffix_duplicates(headers)
        .select("doc_id", "page", "table_idx", inline(zipped))
        .selectExpr(
            "doc_id",
            "page",
            "table_idx",
            "columns.position AS col_idx",
            "group_label",
            "label",
            "occurrence",
            "columns.label AS unique_label",
        )
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each table column holds integers, decimals or text, ignoring repeated header rows."""
    tables = labels.flatten_header(read_page_tables(spark, data_dir))
    rows = html.explode_table_rows(labels.drop_header_rows(tables))
    cells = rows.select(
        "doc_id", "table_idx", posexplode("cells").alias("col_idx", "value")
    )
    return infer_types(cells, ["doc_id", "table_idx", "col_idx"])


def select_season(
    spark: SparkSession, data_dir: str, league: str = "EPL", season: int = 2021
) -> DataFrame:
    """Unpivot the season feed for one league and season to (record, field, value), inferring fields from the data."""
    feeds = decode_current_for_season(
        read_deliveries(spark, data_dir, "season"), league, season, season_sheets
    )
    return explode_record_fields(feeds, "rows").select(
        "run_id", "snapshot", "record_idx", "field", "value"
    )


def player_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main page's player rows, labelling those that deduplication drops as transfers or namesakes."""
    return spells(read_packed_pages(spark, data_dir, PLAYER_CLUB_STINTS)).select(
        "run_id",
        "row_no",
        "Player",
        "Nation",
        "Squad",
        "Born",
        "Min",
        "Goals",
        "Assists",
        "xG",
        "occurrence",
        "kind",
    )


def passthrough_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of columns added or renamed upstream that the player layouts neither declare nor drop."""
    return (
        read_packed_pages(spark, data_dir, *PLAYER_LAYOUTS)
        .select("run_id", "table_name", "name", inline("extras"))
        .selectExpr(
            "run_id",
            "table_name",
            "name AS Player",
            "position AS col_idx",
            "label",
            "value",
        )
    )
