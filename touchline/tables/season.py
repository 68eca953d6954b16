"""Build the season player table from the season feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    datediff,
    map_keys,
    struct,
    transform,
    try_element_at,
)

from touchline.functions.arrays import typed_lit, deduplicate_by_key
from touchline.functions.cells import as_decimal, as_integer
from touchline.functions.json_text import decode_records
from touchline.operators.rows import with_columns_computed_once, explode_once
from touchline.operators.sequences import with_previous
from touchline.sources.archive import (
    RUN_ORDER,
    SCOPE_COLUMNS,
    SEASON_KEYS,
    decode_current_documents,
    read_deliveries,
)
from touchline.tables.layouts import SEASON_PLAYERS, TEXT
from touchline.tables.sheets import ROW_KEY, build_feed_sheets


def season_sheets(feeds: DataFrame) -> DataFrame:
    """Decode each feed into one sheet whose rows are the records, as maps from key to raw value text."""
    return build_feed_sheets(
        with_columns_computed_once(feeds, {"rows": _records()}),
        SEASON_PLAYERS.table_name,
    )


@cache
def _records() -> Column:
    return decode_records(col("body"))


def read_season_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's current season feeds and decode them into sheets."""
    return decode_current_documents(
        read_deliveries(spark, data_dir, "season"), season_sheets
    )


def deduplicate_records_by_id(sheets_df: DataFrame) -> DataFrame:
    """Keep only the first record for each non-empty id within each sheet."""
    unique_records = deduplicate_by_key(col("rows"), lambda record: record["id"])
    return sheets_df.withColumn(
        "rows", F.filter(unique_records, lambda record: record["id"] != "")
    )


def explode_season_sheets(sheets_df: DataFrame) -> DataFrame:
    """Explode sheets into one row per record, with ``row_no`` in feed order and a column per layout field."""
    field_exprs = (
        f"record['{field.label}'] AS `{field.name}`" for field in SEASON_PLAYERS.fields
    )
    return explode_once(sheets_df, "rows", "row_no", "record").selectExpr(
        "*", *field_exprs
    )


def season_total_columns() -> dict[str, Column]:
    """Return expressions that parse the main season-to-date totals from a season row's string columns."""
    return {
        "minutes": as_integer(col("time")),
        "goals": as_integer(col("goals")),
        "assists": as_integer(col("assists")),
        "xg": as_decimal(col("xG")),
    }


def pair_with_previous_record(
    sheets_df: DataFrame, additional_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Pair each player's season record with the ``previous`` one and add the ``days`` between them.

    Both records include the season totals and ``additional_columns``. A player's first record
    produces no output row.
    """
    value_columns = {**season_total_columns(), **(additional_columns or {})}
    records_df = explode_season_sheets(deduplicate_records_by_id(sheets_df)).select(
        *SCOPE_COLUMNS,
        "id",
        "player_name",
        *(column.alias(name) for name, column in value_columns.items()),
    )
    paired_df = with_previous(
        records_df,
        [*SEASON_KEYS, "id"],
        RUN_ORDER,
        col("snapshot"),
        ["snapshot", *value_columns],
    )
    return paired_df.filter("previous IS NOT NULL").withColumn(
        "days", datediff("snapshot", "previous.snapshot")
    )


def pack_season_sheets(sheets_df: DataFrame) -> DataFrame:
    """Convert season sheets to packed rows. Keys that are not in the layout are stored in ``extras``."""
    known_keys = typed_lit(
        [field.label for field in SEASON_PLAYERS.fields], "array<string>"
    )

    def build_extra_struct(key: Column) -> Column:
        position = array_position(map_keys("record"), key).cast("int") - 1
        return struct(
            position.alias("position"),
            key.alias("label"),
            try_element_at("record", key).alias("value"),
        )

    return explode_season_sheets(sheets_df).select(
        *ROW_KEY,
        col("player_name").alias("name"),
        array(*(field.name for field in SEASON_PLAYERS.fields_of(TEXT))).alias("texts"),
        array().cast("array<bigint>").alias("integers"),
        array().cast("array<double>").alias("decimals"),
        transform(
            array_except(map_keys("record"), known_keys), build_extra_struct
        ).alias("extras"),
    )
