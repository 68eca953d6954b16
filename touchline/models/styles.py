"""Playing style features for outfield players, used for similarity search, clustering and position classification."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from touchline.functions.measures import MIN_MINUTES, primary_position, per90
from touchline.models.training import SEED, feature_vector, split_by_season
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.rows import evaluate_until_accepted
from touchline.session import checkpoint, checkpoint_and_measure
from touchline.sinks.tables import Store, as_store
from touchline.sources.archive import (
    RUN_ORDER,
    SCOPE_COLUMNS,
    SEASON_KEYS,
    current,
    filter_deliveries,
    read_deliveries,
)
from touchline.tables import layouts
from touchline.tables.pages import (
    build_current_page_sheets,
    pack_page_sheets,
    filter_pages_for_layouts,
)
from touchline.tables.sheets import matches_layouts, field, filter_valid_sheets

OUTFIELD_POSITIONS = ["DF", "MF", "FW"]
N_STYLES = 6

_MAIN = layouts.PLAYER_STANDARD.only("Pos", "Min")
_SHOOTING = layouts.PLAYER_SHOOTING.only("ShotsTotal")
_PASSING = layouts.PLAYER_PASSING.only("PassesAttempted", "KeyPasses")
_DEFENSE = layouts.PLAYER_DEFENSE.only("TackledPlayers", "Presses", "Clearances")
_POSSESSION = layouts.PLAYER_POSSESSION.only("DribbleAttempt", "TouchesAttPen")
_TABLES = (_MAIN, _SHOOTING, _PASSING, _DEFENSE, _POSSESSION)

# Maps each score to its source table and count column.
SCORES = {
    "shots": (_SHOOTING, "ShotsTotal"),
    "passes": (_PASSING, "PassesAttempted"),
    "key_passes": (_PASSING, "KeyPasses"),
    "tackles": (_DEFENSE, "TackledPlayers"),
    "presses": (_DEFENSE, "Presses"),
    "clearances": (_DEFENSE, "Clearances"),
    "dribbles": (_POSSESSION, "DribbleAttempt"),
    "box_touches": (_POSSESSION, "TouchesAttPen"),
}
_PLAYER = (*SEASON_KEYS, "Player")


def _get_latest_sheets(pages: DataFrame) -> DataFrame:
    """Return the sheets of the latest run that has all five for each league and season, using its main page's scope."""

    def get_complete_run_sheets(runs: DataFrame) -> DataFrame:
        run_window = Window.partitionBy("run_id")
        scope = {
            name: F.max(when(matches_layouts(_MAIN), col(name))).over(run_window)
            for name in (*SEASON_KEYS, "snapshot")
        }
        sheets = filter_valid_sheets(
            build_current_page_sheets(filter_deliveries(pages, runs, "run_id"), _TABLES)
        )
        return sheets.withColumns(
            {**scope, "n_sheets": count("*").over(run_window)}
        ).filter(f"n_sheets = {len(_TABLES)}")

    runs = current(filter_pages_for_layouts(pages, [_MAIN])).select(*SCOPE_COLUMNS)
    return evaluate_until_accepted(
        runs, SEASON_KEYS, [desc(name) for name in RUN_ORDER], get_complete_run_sheets
    )


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight per-90 rates for each outfield player, as z-scores across all leagues and seasons.

    Uses the latest run with all five pages for each league and season. Players below ``MIN_MINUTES`` are excluded.
    """
    player_stats = pack_page_sheets(
        _get_latest_sheets(read_deliveries(spark, data_dir, "pages"))
    ).select(
        *SEASON_KEYS,
        col("name").alias("Player"),
        primary_position(field(_MAIN, "Pos")).alias("position"),
        field(_MAIN, "Min").alias("minutes"),
        *(field(*source).alias(score) for score, source in SCORES.items()),
    )
    aggregations = (
        F.max(name).alias(name) for name in ("position", "minutes", *SCORES)
    )
    rates = (
        player_stats.groupBy(*_PLAYER)
        .agg(count("*").alias("player_tables"), *aggregations)
        .filter(f"player_tables = {len(_TABLES)} AND minutes >= {MIN_MINUTES}")
        .filter(col("position").isin(OUTFIELD_POSITIONS))
        .dropna(subset=["Player", *SCORES])
        .select(
            *_PLAYER,
            "position",
            *(per90(col(score), col("minutes")).alias(score) for score in SCORES),
        )
    )
    checkpointed, metrics = checkpoint_and_measure(
        rates,
        **{f"mean_{score}": avg(score) for score in SCORES},
        **{
            f"spread_{score}": expr(
                f"IF(min({score}) < max({score}), stddev_pop({score}), 0)"
            )
            for score in SCORES
        },
    )

    def standardize(score: str) -> Column:
        stddev = metrics[f"spread_{score}"]
        return (col(score) - metrics[f"mean_{score}"]) / stddev if stddev else lit(0.0)

    return checkpointed.withColumns({score: standardize(score) for score in SCORES})


def _with_features(styles: DataFrame) -> DataFrame:
    return styles.select("*", feature_vector(*map(col, SCORES)))


def similar_players(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by style across all leagues and seasons, excluding same-name players."""
    points = checkpoint(
        style_features(spark, data_dir).select(
            monotonically_increasing_id().alias("id"),
            *SEASON_KEYS,
            col("Player").alias("label"),
            array(*SCORES).alias("vector"),
        )
    )
    neighbour_lookup = points.selectExpr(
        "id AS other_id",
        "league AS other_league",
        "season AS other_season",
        "label AS other_player",
    )
    return (
        nearest_neighbours(points, top)
        .join(points, "id")
        .join(neighbour_lookup, "other_id")
        .selectExpr(
            *SEASON_KEYS,
            "label AS Player",
            "rank",
            "other_league",
            "other_season",
            "other_player",
            "distance",
        )
    )


def playing_style_clusters(
    spark: SparkSession, data_dir: str, target: Store | str | None = None
) -> DataFrame:
    """Return each player's k-means style cluster and distance to its centroid. Writes the ``style_centres`` table."""
    players = _with_features(style_features(spark, data_dir))
    # MLlib's k-means fails with fewer than two distinct points.
    if players.select(*SCORES).distinct().limit(2).count() < 2:
        clustered = players.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            k=N_STYLES, predictionCol="cluster", maxIter=100, tol=0.01, seed=SEED
        )
        clustered = kmeans.fit(players).transform(players)
    means = clustered.groupBy("cluster").agg(
        count("*").alias("n_players"), *(avg(score).alias(score) for score in SCORES)
    )
    centroids = as_store(spark, target).overwrite(means, "style_centres")
    squared_distance = " + ".join(
        f"pow(player.{score} - centre.{score}, 2)" for score in SCORES
    )
    # Safe to broadcast: there are at most N_STYLES centroids.
    return (
        clustered.alias("player")
        .join(broadcast(centroids.alias("centre")), "cluster")
        .selectExpr(
            *_PLAYER, "position", "cluster", f"sqrt({squared_distance}) AS distance"
        )
    )


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's position in the latest season from their style, training on earlier seasons.

    A high-confidence prediction that differs from ``position`` suggests the player is used out of position.
    """
    positions = lit(OUTFIELD_POSITIONS)
    label = (array_position(positions, col("position")) - 1).alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": OUTFIELD_POSITIONS}}
    )
    training, holdout = split_by_season(
        _with_features(style_features(spark, data_dir)).select("*", label)
    )
    if training is None:
        return holdout.selectExpr(
            *_PLAYER,
            "position",
            "string(NULL) AS predicted",
            "double(NULL) AS confidence",
        )
    model = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4).fit(
        training
    )
    return model.transform(holdout).select(
        *_PLAYER,
        "position",
        positions[col("prediction").cast("int")].alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
