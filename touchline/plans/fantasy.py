"""Fantasy football reports: value rankings, squad optimization and club summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    try_element_at,
)

from touchline.functions.arrays import typed_lit
from touchline.functions.cells import normalize_numeric_text
from touchline.functions.knapsack import solve_knapsack
from touchline.functions.measures import scale_price
from touchline.operators.joins import lookup
from touchline.operators.json_tables import explode_records, with_json_array
from touchline.operators.rows import with_columns_computed_once, top_n_per_key
from touchline.sources.archive import (
    SCOPE_COLUMNS,
    SEASON_KEYS,
    decode_current_documents,
    read_deliveries,
)
from touchline.tables.fantasy import (
    explode_fantasy_rows,
    fantasy_sheets,
    deduplicate_by_id,
    read_fantasy_sheets,
)
from touchline.tables.sheets import latest_sheets

# Squad constraints set by the game: players per position, and the budget in tenths of a price unit.
POSITION_QUOTAS = {"GKP": 2, "DEF": 5, "MID": 5, "FWD": 3}
BUDGET_TENTHS = 1000


def _eligible_players(sheets: DataFrame) -> DataFrame:
    """Return players with a position, a positive price and numeric points, adding a castable ``points_text``."""
    players = explode_fantasy_rows(deduplicate_by_id(sheets)).withColumn(
        "points_text", normalize_numeric_text(col("points_per_game"))
    )
    return players.filter(
        "position IS NOT NULL AND cost_tenths > 0 AND points_text IS NOT NULL"
    )


def value_picks(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top players per position by points per game divided by price, using each season's latest run."""
    players = _eligible_players(
        latest_sheets(read_deliveries(spark, data_dir, "fantasy"), fantasy_sheets)
    )
    points = col("points_text").cast("double")
    scored_players = players.withColumns(
        {"points_per_game": points, "value": points / col("now_cost")}
    )
    # Use decimal division: 4.5 / 5.0 and 5.4 / 6.0 differ as doubles but should tie. Ties go to the lower id.
    exact_value = expr(
        "coalesce(double(try_cast(points_text AS decimal(28, 18)) / cost_tenths * 10), value)"
    )
    return top_n_per_key(
        scored_players, [*SEASON_KEYS, "position"], [exact_value.desc(), "id"], top
    ).select(
        *SEASON_KEYS,
        "position",
        "rank",
        "run_id",
        "id",
        "player",
        "team_name",
        "now_cost",
        "points_per_game",
        "value",
    )


def best_fantasy_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's feasible squad with the most points per game, if any, breaking ties by lowest cost.

    A squad cannot exceed a position's quota, so the search is pruned to that many top players per
    position and price, plus any whose points tie with theirs as doubles.
    """
    affordable_players = _eligible_players(read_fantasy_sheets(spark, data_dir)).filter(
        col("cost_tenths") <= BUDGET_TENTHS
    )
    position_quota = try_element_at(
        typed_lit(POSITION_QUOTAS, "map<string, int>"), "position"
    )
    partition_keys = ["run_id", "position", "cost_tenths"]
    order_by = [col("points_text").cast("double").desc()]
    item = expr(
        "struct(id, position AS `group`, points_text AS points, cost_tenths AS cost)"
    )
    candidates = (
        top_n_per_key(
            affordable_players,
            partition_keys,
            order_by,
            max(POSITION_QUOTAS.values()),
            keep_ties=True,
        )
        .filter(col("rank") <= position_quota)
        .groupBy(*SCOPE_COLUMNS)
        .agg(sort_array(collect_list(item)).alias("shortlist"))
    )
    solutions = with_columns_computed_once(
        candidates,
        {"best": solve_knapsack(col("shortlist"), POSITION_QUOTAS, BUDGET_TENTHS)},
    )
    return solutions.filter("best IS NOT NULL").select(
        *SCOPE_COLUMNS,
        col("best.points").alias("total_points"),
        scale_price(
            expr("aggregate(best.indexes, 0L, (cost, at) -> cost + shortlist[at].cost)")
        ).alias("total_cost"),
        expr("sort_array(transform(best.indexes, at -> shortlist[at].id)) AS ids"),
    )


def fantasy_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clubs in each run's feed with their strength rating, squad size and mean player price.

    Squad size is 0 when the feed has no player rows.
    """
    club_schema = (
        "struct<id: bigint, name: string, short_name: string, strength: bigint>"
    )
    feeds = decode_current_documents(
        read_deliveries(spark, data_dir, "fantasy"),
        lambda usable_fetches: with_json_array(
            fantasy_sheets(usable_fetches), "body", "teams", club_schema
        ),
    )
    clubs = explode_records(feeds).select(*SCOPE_COLUMNS, "record.*")
    squad_stats = struct(
        count("*").alias("size"), scale_price(avg("cost_tenths")).alias("mean_cost")
    )
    squads = (
        explode_fantasy_rows(deduplicate_by_id(feeds))
        .groupBy("run_id", "team")
        .agg(squad_stats.alias("squad"))
    )
    return lookup(
        clubs, squads, "id", "team", "squad", "squad", scope=["run_id"]
    ).selectExpr(
        *clubs.columns, "coalesce(squad.size, 0) AS n_players", "squad.mean_cost"
    )
