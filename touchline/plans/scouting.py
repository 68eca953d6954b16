"""Rankings and benchmarks for clubs and players."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    substr,
    try_divide,
    when,
)

from touchline.functions.measures import MIN_MINUTES, primary_position
from touchline.operators.rows import top_n_per_key, append_null_row
from touchline.operators.sequences import cumulative_counts
from touchline.operators.skew import salted_join
from touchline.session import checkpoint
from touchline.sources.archive import SCOPE_COLUMNS, SEASON_KEYS, read_deliveries
from touchline.tables.layouts import (
    CLUB_LAYOUTS,
    OPPONENT_STANDARD,
    PLAYER_LAYOUTS,
    PLAYER_STANDARD,
    TEAM_STANDARD,
)
from touchline.tables.pages import (
    has_named_statistic,
    pack_page_sheets,
    read_latest_page_sheets,
    read_packed_pages,
)
from touchline.tables.season import (
    deduplicate_records_by_id,
    explode_season_sheets,
    season_sheets,
    season_total_columns,
)
from touchline.tables.sheets import (
    matches_layouts,
    field,
    latest_sheets,
    statistic_names,
    statistic_values,
    statistics,
    unpack_table,
)

SCOUTED_RATES = ("G90", "A90", "xG90", "xA90")
QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _read_latest_players(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    """Read the given standard player fields from the latest run per league and season, dropping null player names."""
    layout = PLAYER_STANDARD.only(*field_names)
    sheets = read_latest_page_sheets(spark, data_dir, layout)
    return unpack_table(pack_page_sheets(sheets), layout).filter("Player IS NOT NULL")


def team_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's goals and expected goals for and against, ranked by goal difference within each run."""
    club_rows = read_packed_pages(
        spark,
        data_dir,
        *(replace(layout, one_row_per_name=True) for layout in CLUB_LAYOUTS),
    )
    name = col("name")
    is_team_row = matches_layouts(TEAM_STANDARD)
    club = when(is_team_row, name).when(
        name.startswith("vs "), substr(name, lit(len("vs ") + 1))
    )
    rank = F.rank().over(
        Window.partitionBy("run_id").orderBy(desc_nulls_last("goal_diff"))
    )
    return (
        club_rows.groupBy(*SCOPE_COLUMNS, club.alias("Team"))
        .agg(
            F.max(is_team_row).alias("is_listed"),
            F.max(field(TEAM_STANDARD, "Goals")).alias("goals_for"),
            F.max(field(OPPONENT_STANDARD, "Goals")).alias("goals_against"),
            F.max(field(TEAM_STANDARD, "xG")).alias("xg_for"),
            F.max(field(OPPONENT_STANDARD, "xGc")).alias("xg_against"),
        )
        .filter("is_listed AND Team IS NOT NULL")
        .selectExpr(
            *SCOPE_COLUMNS,
            "Team",
            "goals_for",
            "goals_against",
            "goals_for - goals_against AS goal_diff",
            "xg_for",
            "xg_against",
            "xg_for - xg_against AS xg_diff",
        )
        .withColumn("rank", when(col("goal_diff").isNotNull(), rank))
    )


def stat_leaders(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top players for each statistic in the latest run per league and season, including ties."""
    sheets = read_latest_page_sheets(
        spark, data_dir, *PLAYER_LAYOUTS, counts=has_named_statistic()
    )
    stats = statistics(
        pack_page_sheets(sheets).filter("name IS NOT NULL"), PLAYER_LAYOUTS
    ).filter("value > 0")
    leaders = top_n_per_key(
        stats,
        [*SEASON_KEYS, "table_name", "stat"],
        [desc("value")],
        top,
        keep_ties=True,
    )
    return leaders.selectExpr(
        *SEASON_KEYS, "table_name", "stat", "run_id", "rank", "name AS Player", "value"
    )


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-league per-90 percentiles by season and position for players with at least ``MIN_MINUTES``."""
    group_keys = ["season", "position", "stat"]
    rates = checkpoint(
        _read_latest_players(spark, data_dir, "Pos", "Min", *SCOUTED_RATES)
        .filter(col("Pos").isNotNull() & (col("Min") >= MIN_MINUTES))
        .withColumn("position", primary_position(col("Pos")))
        .unpivot(
            [*SEASON_KEYS, "Player", "position"], list(SCOUTED_RATES), "stat", "value"
        )
        .filter("value IS NOT NULL")
    )
    ranked = salted_join(
        rates,
        cumulative_counts(rates, group_keys, "value"),
        [*group_keys, "value"],
        ["league", "Player"],
    )
    return ranked.selectExpr(
        *rates.columns, "total AS n_peers", "100D * running / total AS percentile"
    )


def finishing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up goals versus expected goals from season, league and position (level 3) to the grand total (level 0)."""
    players = _read_latest_players(
        spark, data_dir, "Pos", "Min", "Goals", "Assists", "xG"
    )
    with_position = players.withColumn(
        "position", coalesce(primary_position(col("Pos")), lit("unknown"))
    )
    return (
        append_null_row(with_position)
        .rollup("season", "league", "position")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            count("Player").alias("n_players"),
            F.sum("Min").alias("minutes"),
            F.sum("Goals").alias("goals"),
            F.sum("Assists").alias("assists"),
            F.sum("xG").alias("xg"),
        )
        .filter("n_players > 0 OR level = 0")
        .selectExpr(
            "level", "* EXCEPT (level)", "try_divide(goals, xg) AS goals_per_xg"
        )
    )


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's latest season totals across all leagues and seasons, and compute goals per expected goal."""
    latest_totals = deduplicate_records_by_id(
        latest_sheets(read_deliveries(spark, data_dir, "season"), season_sheets)
    )
    name_order = when(col("player_name").isNotNull(), struct("snapshot", "run_id"))
    return (
        explode_season_sheets(latest_totals)
        .groupBy("id")
        .agg(
            max_by("player_name", name_order).alias("player_name"),
            count_distinct("season").alias("n_seasons"),
            count_distinct("league").alias("n_leagues"),
            *(
                F.sum(column).alias(name)
                for name, column in season_total_columns().items()
            ),
        )
        .withColumn("goals_per_xg", try_divide("goals", "xg"))
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every player statistic across the archive using mergeable sketches.

    To avoid unpivoting the rows, each table aggregates one sketch per index of its statistics array.
    """
    fractions = ", ".join(f"{percent / 100}D" for percent in QUANTILE_PERCENTS)
    sketch_exprs = ", ".join(
        f"(count(get(numbers, {index})) AS n_values, "
        f"approx_percentile(get(numbers, {index}), array({fractions}), {QUANTILE_ACCURACY}) AS estimates)"
        for index in range(max(len(layout.statistics) for layout in PLAYER_LAYOUTS))
    )
    return (
        read_packed_pages(spark, data_dir, *PLAYER_LAYOUTS)
        .filter("name IS NOT NULL")
        .withColumn("numbers", statistic_values())
        .groupBy("table_name")
        .agg(expr(f"array({sketch_exprs}) AS sketch"))
        .select(
            "table_name",
            inline(arrays_zip(statistic_names(PLAYER_LAYOUTS).alias("stat"), "sketch")),
        )
        .select("*", posexplode("sketch.estimates").alias("at", "estimate"))
        .select(
            "table_name",
            "stat",
            get(lit(list(QUANTILE_PERCENTS)), "at").alias("percent"),
            "sketch.n_values",
            "estimate",
        )
    )
