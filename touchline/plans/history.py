"""Jobs that use the archive to rebuild the history lost to weekly overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    inline,
    struct,
    unix_date,
    when,
)

from touchline.functions.arrays import deduplicate_by_key
from touchline.functions.measures import per90, utc_date
from touchline.operators.graphs import page_rank
from touchline.operators.sequences import running_max, running_sum, with_previous
from touchline.operators.skew import GROUP_SALTS, compute_salt
from touchline.session import checkpoint, checkpoint_and_measure, new_folder
from touchline.sinks.batches import KeyedTable
from touchline.sinks.tables import Store, as_store
from touchline.sources.archive import (
    RUN_ORDER,
    SCOPE_COLUMNS,
    SEASON_KEYS,
    read_deliveries,
    read_table,
    decode_usable_fetches,
)
from touchline.tables.fantasy import (
    explode_fantasy_rows,
    deduplicate_by_id,
    read_fantasy_sheets,
)
from touchline.tables.season import (
    deduplicate_records_by_id,
    read_season_sheets,
    explode_season_sheets,
    season_sheets,
    pair_with_previous_record,
)
from touchline.tables.sheets import filter_valid_sheets

TRACKED_FIELDS = (
    "clean_sheets",
    "now_cost",
    "player",
    "points_per_game",
    "position",
    "team_name",
)
FORM_DAYS = 28
MASTER_FIELDS = ("player_name", "league", "season", "team_title", "position")

_PLAYER_SEASON_KEYS = (*SEASON_KEYS, "id")


def fantasy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fantasy table's change log: players added, removed or changed since the previous run.

    Each run's feed is packed into a single row, paired with the previous feed and diffed within that row.
    """
    tracked_fields_sql = ", ".join(f"row.{name}" for name in TRACKED_FIELDS)
    feeds = deduplicate_by_id(
        filter_valid_sheets(read_fantasy_sheets(spark, data_dir))
    ).selectExpr(
        *SCOPE_COLUMNS,
        f"map_from_entries(transform(`rows`, row -> (row.id, struct({tracked_fields_sql})))) AS players",
    )
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in TRACKED_FIELDS
    )
    return (
        with_previous(
            feeds, SEASON_KEYS, RUN_ORDER, col("snapshot"), ["run_id", "players"]
        )
        .selectExpr(
            *SCOPE_COLUMNS,
            "previous.run_id AS previous_run_id",
            "explode(map_zip_with(previous.players, players, (id, old, new) -> struct(old, new))) AS (id, versions)",
        )
        .select("*", "versions.*")
        .filter("NOT old <=> new")
        .selectExpr(
            *SCOPE_COLUMNS,
            "previous_run_id",
            "id",
            "coalesce(new, old).player AS player",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_fields_sql}))) AS changed_fields",
        )
    )


def price_history(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Write ``price_history``: each fantasy player's price and club as versioned validity intervals (SCD Type 2).

    A player's absence from a run does not close an interval. Reverting to an earlier price opens a new one.
    """
    snapshot_date = col("snapshot")
    rows = explode_fantasy_rows(deduplicate_by_id(read_fantasy_sheets(spark, data_dir)))
    states = rows.selectExpr(
        *SCOPE_COLUMNS, "id", "struct(now_cost, team_name) AS state"
    )
    flagged_states = with_previous(
        states, _PLAYER_SEASON_KEYS, RUN_ORDER, snapshot_date, ["state"]
    ).selectExpr(*states.columns, "NOT state <=> previous.state AS is_start")
    # The first row of each interval is also emitted under the previous version to supply its valid_to.
    history = (
        running_sum(
            flagged_states,
            _PLAYER_SEASON_KEYS,
            RUN_ORDER,
            snapshot_date,
            expr("int(is_start)"),
        )
        .selectExpr(
            "*",
            "explode(sequence(int(running) - int(is_start AND running > 1), int(running))) AS version",
        )
        .groupBy(*_PLAYER_SEASON_KEYS, "version")
        .agg(
            expr("first(state) FILTER (WHERE version = running) AS state"),
            F.min("snapshot").alias("valid_from"),
            expr("min(snapshot) FILTER (WHERE version < running) AS valid_to"),
            expr("count_if(version = running) AS n_runs"),
        )
        .select(
            *_PLAYER_SEASON_KEYS,
            "version",
            "state.*",
            "valid_from",
            "valid_to",
            "n_runs",
        )
    )
    return as_store(spark, target).overwrite(history, "price_history")


def weekly_player_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each player's season totals since the previous run; ``corrected`` flags a decrease."""
    delta_exprs = (
        f"{name} - previous.{name} AS {name}"
        for name in ("minutes", "goals", "assists", "xg")
    )
    return (
        pair_with_previous_record(read_season_sheets(spark, data_dir))
        .selectExpr(*SCOPE_COLUMNS, "id", "player_name", "days", *delta_exprs)
        .selectExpr("*", "least(minutes, goals, assists, 0) < 0 AS corrected")
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rolling four-week totals. Pre-aggregating by day bounds the rows in each window."""
    metric_columns = ("minutes", "goals", "assists")
    daily_totals = (
        weekly_player_deltas(spark, data_dir)
        .groupBy(*_PLAYER_SEASON_KEYS, "snapshot")
        .agg(
            count("*").alias("n_deltas"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
    )
    rolling_window = (
        Window.partitionBy(*_PLAYER_SEASON_KEYS)
        .orderBy(unix_date("snapshot"))
        .rangeBetween(1 - FORM_DAYS, 0)
    )
    involvements = when(
        col("minutes") > 0, per90(col("goals") + col("assists"), col("minutes"))
    )
    rolling_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(rolling_window)
            for name in ("n_deltas", *metric_columns)
        }
    )
    return rolling_totals.withColumn("involvements90", involvements)


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fantasy prices for each logged run, forward-filling from the last valid feed when its own failed."""
    feeds = checkpoint(
        deduplicate_by_id(
            filter_valid_sheets(read_fantasy_sheets(spark, data_dir))
        ).selectExpr(
            "run_id AS price_run_id",
            "transform(`rows`, row -> struct(row.id, row.player, row.now_cost)) AS prices",
        )
    )
    runs = read_table(spark, data_dir, "scrape_runs").select(*SCOPE_COLUMNS)
    flagged_runs = runs.join(
        feeds.selectExpr("price_run_id AS run_id", "true AS has_prices"),
        "run_id",
        "left",
    )
    price_run_key = when(col("has_prices"), struct(*RUN_ORDER))
    priced_runs = checkpoint(
        running_max(
            flagged_runs, SEASON_KEYS, RUN_ORDER, col("snapshot"), price_run_key
        )
        .filter("running IS NOT NULL")
        .selectExpr(
            *SCOPE_COLUMNS,
            "running.run_id AS price_run_id",
            "datediff(snapshot, running.snapshot) AS age_days",
        )
        .withColumn("copy", compute_salt(["run_id"], GROUP_SALTS))
    )
    # Salt the join to avoid skew: after a long outage, many runs map to the same feed.
    salted_feeds = (
        priced_runs.select("price_run_id", "copy")
        .distinct()
        .join(feeds, "price_run_id")
    )
    return priced_runs.join(salted_feeds, ["price_run_id", "copy"]).select(
        *SCOPE_COLUMNS, "price_run_id", "age_days", inline("prices")
    )


def club_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers between clubs and leagues, using the fantasy ``photo`` as the player key across runs."""
    filtered_sheets = read_fantasy_sheets(spark, data_dir).withColumn(
        "rows",
        expr("filter(`rows`, row -> row.photo <> '' AND row.team_name IS NOT NULL)"),
    )
    player_snapshots = explode_fantasy_rows(
        filtered_sheets.withColumn(
            "rows", deduplicate_by_key(col("rows"), lambda row: row["photo"])
        )
    )
    return (
        with_previous(
            player_snapshots,
            ["photo"],
            RUN_ORDER,
            col("snapshot"),
            ["league", "team_name", "snapshot"],
        )
        .filter("league <> previous.league OR team_name <> previous.team_name")
        .selectExpr(
            "photo",
            "run_id",
            "player",
            "previous.league AS from_league",
            "previous.team_name AS from_team",
            "league AS to_league",
            "team_name AS to_team",
            "previous.snapshot AS last_seen",
            "snapshot AS first_seen",
        )
    )


def club_transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank clubs by PageRank over the transfer graph, so signings from highly ranked clubs carry more weight."""
    transfer_edges = club_moves(spark, data_dir).selectExpr(
        "struct(from_league AS league, from_team AS team) AS src",
        "struct(to_league AS league, to_team AS team) AS dst",
    )
    return page_rank(transfer_edges, iterations, damping).selectExpr(
        "node.*", "score", "n_in AS moves_in", "n_out AS moves_out"
    )


def merge_players(master: KeyedTable, records: DataFrame, batch_id: int) -> None:
    """Upsert players that are new, or for whom ``records`` has a newer record or an earlier ``first_snapshot``.

    Only changed rows are written, so replayed or stale records have no effect.
    """
    existing_records = master.read(before=batch_id).join(records, "id", "semi")
    merged_records = _get_latest_records(records.unionByName(existing_records))
    master.upsert(merged_records.subtract(existing_records), batch_id)


def _get_latest_records(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy("id", *keys).agg(
        F.max("newest").alias("newest"), F.min("first_snapshot").alias("first_snapshot")
    )


def player_master_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert all usable season feeds into a master table holding the latest record for each player.

    Feeds are merged in one batch per ``landed_at`` year. The last batch is replayed to simulate crash
    recovery, which has no effect because the merge is idempotent.
    """
    sheets = deduplicate_records_by_id(
        decode_usable_fetches(read_deliveries(spark, data_dir, "season"), season_sheets)
    )
    records = explode_season_sheets(sheets).select(
        "id",
        struct("snapshot", "fetched_at", "doc_id", *MASTER_FIELDS).alias("newest"),
        col("snapshot").alias("first_snapshot"),
        F.year(utc_date(col("landed_at"))).alias("year"),
    )
    latest_by_year, metrics = checkpoint_and_measure(
        _get_latest_records(records, "year"), years=collect_set("year")
    )
    years = sorted(metrics["years"])

    path = target or new_folder(spark, "player-master")
    master = KeyedTable(
        spark, path, latest_by_year.drop("year").schema.toDDL(), keys=["id"]
    )
    for batch_id, year in enumerate(years + years[-1:], start=master.next_batch_id()):
        merge_players(
            master, latest_by_year.filter(col("year") == year).drop("year"), batch_id
        )
    latest_fields = (
        f"newest.{name}" for name in (*MASTER_FIELDS, "doc_id", "snapshot")
    )
    return master.read().select("id", *latest_fields, "first_snapshot")
