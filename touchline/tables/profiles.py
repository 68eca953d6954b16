"""Player profiles combining fantasy price, page statistics and season-feed statistics in one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, first, struct, when

from touchline.functions.cells import as_decimal, as_integer
from touchline.session import checkpoint
from touchline.sources.archive import SCOPE_COLUMNS, filter_deliveries, read_deliveries
from touchline.tables.aliases import alias_table, align, player_rows, read_overrides
from touchline.tables.layouts import FANTASY_PLAYERS, PLAYER_STANDARD, SEASON_PLAYERS
from touchline.tables.sheets import field

PAGE_TOTALS = PLAYER_STANDARD.only("Min", "Goals", "Assists", "xG")
_FANTASY_FIELDS = ("id", "player", "position", "team_name", "now_cost")


def build_profiles(players: DataFrame, overrides: DataFrame) -> DataFrame:
    """Enrich each fantasy row with page and season statistics, matched on run and alias-resolved name.

    ``players`` must be materialized player rows that include ``PAGE_TOTALS``. Names shared by multiple
    fantasy rows are left unmatched, and season statistics are null if multiple season rows match.
    """
    source = col("source")
    fantasy_struct = struct(
        *(field(FANTASY_PLAYERS, name).alias(name) for name in _FANTASY_FIELDS)
    )
    page_struct = struct(
        col("name").alias("page_name"),
        field(PAGE_TOTALS, "Min").alias("page_minutes"),
        field(PAGE_TOTALS, "Goals").alias("page_goals"),
        field(PAGE_TOTALS, "Assists").alias("page_assists"),
        field(PAGE_TOTALS, "xG").alias("page_xg"),
    )
    feed_struct = struct(
        col("name").alias("feed_name"),
        field(SEASON_PLAYERS, "team_title").alias("feed_team"),
        as_integer(field(SEASON_PLAYERS, "time")).alias("feed_minutes"),
        as_integer(field(SEASON_PLAYERS, "goals")).alias("feed_goals"),
        as_integer(field(SEASON_PLAYERS, "assists")).alias("feed_assists"),
        as_decimal(field(SEASON_PLAYERS, "xG")).alias("feed_xg"),
    )
    source_rows = players.filter(source.isNotNull()).select(
        *SCOPE_COLUMNS,
        "table_name",
        "source",
        "name",
        when(source == "fantasy", fantasy_struct).alias("fantasy"),
        when(source == "pages", page_struct).alias("page"),
        when(source == "season", feed_struct).alias("feed"),
    )
    name_window = Window.partitionBy("run_id", "name")

    def get_unique_match(struct_column: str) -> Column:
        is_unique = (count("fantasy").over(name_window) == 1) & (
            count(struct_column).over(name_window) == 1
        )
        return when(
            col("name").isNotNull() & is_unique,
            first(struct_column, ignorenulls=True).over(name_window),
        )

    return (
        align(source_rows, alias_table(players, overrides))
        .withColumns(
            {"page": get_unique_match("page"), "feed": get_unique_match("feed")}
        )
        .filter(source == "fantasy")
        .select(*SCOPE_COLUMNS, "fantasy.*", "page.*", "feed.*")
    )


def read_profiles(
    spark: SparkSession, data_dir: str, runs: DataFrame | None = None
) -> DataFrame:
    """Read player profiles for ``runs`` (all runs by default). Only the selected runs are decoded."""
    deliveries = read_deliveries(spark, data_dir)
    selected_deliveries = (
        deliveries if runs is None else filter_deliveries(deliveries, runs, "run_id")
    )
    return build_profiles(
        checkpoint(player_rows(selected_deliveries, PAGE_TOTALS).drop("extras")),
        read_overrides(spark, data_dir),
    )
