"""Derived player tables: cross-source profiles, wide and long formats, and season totals across clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    map_from_entries,
    sort_array,
    struct,
)

from touchline.functions.measures import per90
from touchline.sinks.tables import Store, as_store
from touchline.sources.archive import SCOPE_COLUMNS
from touchline.tables.layouts import PLAYER_LAYOUTS
from touchline.tables.pages import PLAYER_CLUB_STINTS, read_packed_pages
from touchline.tables.profiles import read_profiles
from touchline.tables.sheets import field_sql, statistics, unpack_table

# The main columns of the wide table: at least one from each player table.
HEADLINE_COLUMNS = (
    "Pos",
    "Min",
    "Goals",
    "FoulsCommitted",
    "MinsPercentage",
    "Interceptions",
    "ShotsTotal",
    "ChancesCreated",
    "PassesAttempted",
    "Crosses",
    "Touches",
    "Saves",
    "PostShotxG",
)


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fantasy player's price with their page and season-feed statistics, joined on aligned names."""
    return read_profiles(spark, data_dir)


def player_wide_stats(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Write all eleven player tables to ``player_wide_stats``, one row per run and name, and return its main columns.

    A single aggregation avoids ten full outer joins.
    """
    packed_row = struct("texts", "integers", "decimals")
    by_table = map_from_entries(collect_list(struct("table_name", packed_row)))
    column_exprs = (
        f"{field_sql(layout, name, layout.table_name)} AS {name}"
        for layout in PLAYER_LAYOUTS
        for name in layout.names
        if name != layout.name_field
    )
    wide_stats = (
        read_packed_pages(spark, data_dir, *PLAYER_LAYOUTS)
        .filter("name IS NOT NULL")
        .groupBy("run_id", col("name").alias("Player"))
        .agg(by_table.alias("by_table"))
        .selectExpr(
            "*",
            *(
                f"by_table['{layout.table_name}'] AS {layout.table_name}"
                for layout in PLAYER_LAYOUTS
            ),
        )
        .selectExpr("run_id", "Player", "size(by_table) AS n_tables", *column_exprs)
    )
    return (
        as_store(spark, target)
        .overwrite(wide_stats, "player_wide_stats")
        .select("run_id", "Player", "n_tables", *HEADLINE_COLUMNS)
    )


def player_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot player statistics to long format with a fixed schema, dropping null names and values."""
    rows = read_packed_pages(spark, data_dir, *PLAYER_LAYOUTS).filter(
        "name IS NOT NULL"
    )
    return (
        statistics(rows, PLAYER_LAYOUTS)
        .filter("value IS NOT NULL")
        .selectExpr(*SCOPE_COLUMNS, "table_name", "name AS Player", "stat", "value")
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's club stints, keeping namesakes separate. The main table keeps only the first stint."""
    layout = PLAYER_CLUB_STINTS.only(
        "Born", "Nation", "Squad", "Min", "Goals", "Assists", "xG"
    )
    return (
        unpack_table(read_packed_pages(spark, data_dir, layout), layout)
        .filter("Player IS NOT NULL")
        .groupBy("run_id", "Player", "Born", "Nation")
        .agg(
            count("*").alias("n_spells"),
            sort_array(collect_set("Squad")).alias("squads"),
            F.sum("Min").alias("minutes"),
            F.sum("Goals").alias("goals"),
            F.sum("Assists").alias("assists"),
            F.sum("xG").alias("xg"),
        )
        .withColumn("goals90", per90(col("goals"), col("minutes")))
    )
