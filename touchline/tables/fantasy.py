"""Build the fantasy player table from the fantasy feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct, transform, when

from touchline.functions.arrays import deduplicate_by_key, has_duplicates, lookup_by_key
from touchline.functions.json_text import decode_json
from touchline.functions.measures import scale_price
from touchline.functions.names import full_name
from touchline.operators.rows import with_columns_computed_once, explode_once
from touchline.sources.archive import decode_current_documents, read_deliveries
from touchline.tables.layouts import FANTASY_PLAYERS
from touchline.tables.sheets import (
    ARRAY_COLUMN_BY_TYPE,
    EXTRAS_TYPE,
    ROW_KEY,
    build_feed_sheets,
)

POSITIONS = ("GKP", "DEF", "MID", "FWD")

# Names and types of the fields read from each player element. Prices are in tenths.
ELEMENT_FIELDS = {
    "id": "bigint",
    "element_type": "bigint",
    "first_name": "string",
    "second_name": "string",
    "photo": "string",
    "team": "bigint",
    "web_name": "string",
    "points_per_game": "string",
    "now_cost": "bigint",
    "clean_sheets": "bigint",
}
_FEED_TYPE = """struct<
    elements: array<struct<{element_fields}>>,
    teams: array<struct<id: bigint, name: string>>,
    element_types: array<struct<id: bigint, plural_name_short: string>>>"""


def fantasy_sheets(feeds: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Parse each feed into one sheet. Its rows are structs of the table's fields, the exact
    ``cost_tenths`` and any additional integer fields listed in ``counts``.

    Each feed embeds its own club and position lookup arrays, so neither lookup needs a join. A feed
    is flagged ``bad_json`` if it cannot be parsed, and ``bad_shape`` if an array is missing, a lookup
    ID is duplicated or a required field is null for every player.
    """
    feed_expr, players_expr = _build_decode_exprs(tuple(counts))
    decoded = with_columns_computed_once(
        with_columns_computed_once(feeds, {"_feed": feed_expr}), {"rows": players_expr}
    ).drop("_feed")
    return build_feed_sheets(decoded, FANTASY_PLAYERS.table_name)


@cache
def _build_decode_exprs(counts: tuple[str, ...]) -> tuple[Column, Column]:
    """Build the expressions that parse the body into ``_feed`` and extract its players."""
    fields = {**ELEMENT_FIELDS, **dict.fromkeys(counts, "bigint")}
    feed_schema = _FEED_TYPE.format(
        element_fields=", ".join(
            f"{name}: {data_type}" for name, data_type in fields.items()
        )
    )
    feed = col("_feed")
    elements = feed["elements"]
    teams = feed["teams"]
    positions = feed["element_types"]

    def build_player_struct(element: Column) -> Column:
        position = lookup_by_key(
            positions["id"], positions["plural_name_short"], element["element_type"]
        )
        return struct(
            *(element[name].alias(name) for name in fields if name != "now_cost"),
            scale_price(element["now_cost"]).alias("now_cost"),
            element["now_cost"].alias("cost_tenths"),
            full_name(element["first_name"], element["second_name"]).alias("player"),
            position.alias("position"),
            lookup_by_key(teams["id"], teams["name"], element["team"]).alias(
                "team_name"
            ),
        )

    has_required_fields = expr(
        " AND ".join(
            f"array_max(_feed.elements.{name}) IS NOT NULL" for name in ELEMENT_FIELDS
        )
    )
    has_valid_lookups = (
        teams.isNotNull()
        & positions.isNotNull()
        & ~has_duplicates(teams["id"])
        & ~has_duplicates(positions["id"])
    )
    return decode_json(col("body"), feed_schema), when(
        has_required_fields & has_valid_lookups,
        transform(elements, build_player_struct),
    )


def read_fantasy_sheets(
    spark: SparkSession, data_dir: str, counts: Sequence[str] = ()
) -> DataFrame:
    """Read the archive's current fantasy feeds as sheets."""
    return decode_current_documents(
        read_deliveries(spark, data_dir, "fantasy"),
        partial(fantasy_sheets, counts=counts),
    )


def deduplicate_by_id(sheets: DataFrame) -> DataFrame:
    """Deduplicate each sheet's rows by ID, keeping the first occurrence and dropping null IDs."""
    deduplicated_rows = deduplicate_by_key(col("rows"), lambda row: row["id"])
    return sheets.withColumn(
        "rows", F.filter(deduplicated_rows, lambda row: row["id"].isNotNull())
    )


def explode_fantasy_rows(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into one row per player, with ``row_no`` in feed order."""
    return (
        explode_once(sheets, "rows", "row_no", "_row")
        .select("*", "_row.*")
        .drop("_row")
    )


def pack_fantasy(sheets: DataFrame) -> DataFrame:
    """Convert fantasy sheets to packed rows, with one array column per data type."""
    array_columns = (
        array(*(item.name for item in FANTASY_PLAYERS.fields_of(data_type))).alias(
            array_name
        )
        for data_type, array_name in ARRAY_COLUMN_BY_TYPE.items()
    )
    extras = array().cast(EXTRAS_TYPE).alias("extras")
    return explode_fantasy_rows(sheets).select(
        *ROW_KEY, col("player").alias("name"), *array_columns, extras
    )
