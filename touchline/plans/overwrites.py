"""Overwrite strategies for replacing a stored run with a newer one.

Each job writes every season's earliest run, overwrites it with the latest run, and returns
the stored table. For live tables, see ``touchline.plans.refresh``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.session import run_concurrently, new_folder
from touchline.sinks.tables import (
    DatabaseStore,
    SeasonTable,
    Store,
    as_store,
    create_embedded_database,
)
from touchline.sources.archive import (
    SCOPE_COLUMNS,
    decode_current_for_season,
    keep_latest_run,
    read_deliveries,
)
from touchline.tables.fantasy import fantasy_sheets, pack_fantasy
from touchline.tables.layouts import FANTASY_PLAYERS, PLAYER_STANDARD, SEASON_PLAYERS
from touchline.tables.pages import pack_page_sheets, read_latest_page_sheets
from touchline.tables.season import explode_season_sheets, season_sheets
from touchline.tables.sheets import latest_sheets, unpack_table, filter_valid_sheets

JDBC_URL_SETTING = "spark.touchline.jdbc.url"

_PLAYER_SUMMARY = ("Player", "Pos", "Min", "Nineties", "Goals", "Assists", "npxGI")
_FANTASY_SUMMARY = (
    "id",
    "player",
    "web_name",
    "position",
    "team_name",
    "points_per_game",
    "now_cost",
    "clean_sheets",
)
_SEASON_SUMMARY = ("id", "player_name", "team_title", "time", "goals", "xG")


def _load_earliest_and_latest(
    spark: SparkSession, load_sheets: Callable[..., DataFrame]
) -> list[DataFrame]:
    return run_concurrently(spark, [partial(load_sheets, earliest=True), load_sheets])


def overwrite_latest_players(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Overwrite the main player table's data and schema with a summary of the latest runs.

    ``target`` is a directory or a store such as ``CatalogStore``.
    """
    store = as_store(spark, target)
    table_name = PLAYER_STANDARD.table_name
    earliest, latest = _load_earliest_and_latest(
        spark, partial(read_latest_page_sheets, spark, data_dir, PLAYER_STANDARD)
    )
    store.overwrite(
        unpack_table(pack_page_sheets(earliest), PLAYER_STANDARD), table_name
    )
    return store.overwrite(
        unpack_table(pack_page_sheets(latest), PLAYER_STANDARD, _PLAYER_SUMMARY),
        table_name,
    )


def overwrite_database_table(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop and recreate the fantasy table in a SQL database, loading a summary of the latest runs.

    The JDBC ``url`` defaults to the session's ``spark.touchline.jdbc.url``, and ``properties`` holds
    the credentials. If no URL is set, a single-process session falls back to a private in-memory database.
    """
    url = (
        url or spark.conf.get(JDBC_URL_SETTING, None) or create_embedded_database(spark)
    )
    store = DatabaseStore(url, properties or {})
    table_name = FANTASY_PLAYERS.table_name
    feeds = read_deliveries(spark, data_dir, "fantasy")
    earliest, latest = _load_earliest_and_latest(
        spark, partial(latest_sheets, feeds, fantasy_sheets)
    )
    store.overwrite(unpack_table(pack_fantasy(earliest), FANTASY_PLAYERS), table_name)
    return store.overwrite(
        unpack_table(pack_fantasy(latest), FANTASY_PLAYERS, _FANTASY_SUMMARY),
        table_name,
    )


def replace_one_season(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    league: str = "EPL",
    season: int = 2021,
) -> DataFrame:
    """Overwrite one league and season partition of the season table, leaving other partitions' files untouched."""
    path = f"{target or new_folder(spark, 'tables')}/{SEASON_PLAYERS.table_name}"
    feeds = read_deliveries(spark, data_dir, "season")

    def select_summary(sheets: DataFrame) -> DataFrame:
        return explode_season_sheets(sheets).select(*SCOPE_COLUMNS, *_SEASON_SUMMARY)

    earliest = select_summary(latest_sheets(feeds, season_sheets, earliest=True))
    table = SeasonTable(spark, path, earliest.schema.toDDL())
    table.overwrite(earliest)
    table.replace_seasons(
        select_summary(
            keep_latest_run(
                filter_valid_sheets(
                    decode_current_for_season(feeds, league, season, season_sheets)
                )
            )
        )
    )
    return table.read()
