"""Regression models for fantasy prices and goal forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, try_divide, when

from touchline.functions.cells import as_integer
from touchline.models.training import feature_vector, predict_newest_season
from touchline.sources.archive import SEASON_KEYS, read_deliveries
from touchline.tables.fantasy import POSITIONS, fantasy_sheets
from touchline.tables.profiles import read_profiles
from touchline.tables.season import read_season_sheets, pair_with_previous_record
from touchline.tables.sheets import latest_sheets

# Shrink rates towards zero, as if the player had played this many extra minutes with no events.
PRIOR_MINUTES = 270


def _shrunk_rate(count: Column, minutes: Column) -> Column:
    return count * 90.0 / (greatest(minutes, lit(0.0)) + PRIOR_MINUTES)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fantasy player's price in the latest season from their position and performance.

    The model is trained on the latest run of each league in each earlier season. A negative
    ``residual`` indicates an underpriced player.
    """
    latest = latest_sheets(read_deliveries(spark, data_dir, "fantasy"), fantasy_sheets)
    players = read_profiles(spark, data_dir, latest).dropna(
        subset=["id", "position", "now_cost", "page_minutes"]
    )

    def coalesce_metric(metric: str) -> Column:
        # Prefer the feed: it covers all of a player's clubs, while the page covers only the first.
        return coalesce(f"feed_{metric}", f"page_{metric}")

    minutes = coalesce_metric("minutes")
    counts = [
        minutes / 90,
        coalesce_metric("goals"),
        coalesce_metric("assists"),
        coalesce_metric("xg"),
    ]
    rates = [_shrunk_rate(count, minutes) for count in counts]
    interactions = [
        when(col("position") == position, value)
        for position in POSITIONS
        for value in (1.0, *rates)
    ]
    examples = players.select(
        *SEASON_KEYS,
        "player",
        "id",
        "position",
        "now_cost",
        feature_vector(*rates, *interactions),
    )
    return predict_newest_season(examples, "now_cost", "predicted_cost").selectExpr(
        "* EXCEPT (features)", "now_cost - predicted_cost AS residual"
    )


def goals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual goals between runs for each player in the latest season.

    A forecast uses only the interval length and the player's record at the start of the interval.
    Every feature is a rate multiplied by the interval length, so the model learns goals per day.
    """
    extra_columns = {
        "shots": as_integer(col("shots")),
        "games": as_integer(col("games")),
        "position": col("position"),
    }
    intervals = pair_with_previous_record(
        read_season_sheets(spark, data_dir), extra_columns
    )
    labelled = intervals.withColumn("goals", expr("goals - previous.goals")).filter(
        "days > 0 AND goals >= 0"
    )
    previous = col("previous")
    minutes_share = try_divide(previous["minutes"], previous["games"] * 90.0)
    rates = [
        lit(1.0),
        *(
            _shrunk_rate(previous[name], previous["minutes"])
            for name in ("goals", "xg", "shots")
        ),
        *(previous["position"].startswith(letter).cast("double") for letter in "DMF"),
    ]
    features = [
        col("days") * rate * weight for rate in rates for weight in (1.0, minutes_share)
    ]
    examples = labelled.select(
        "run_id", "id", *SEASON_KEYS, "days", "goals", feature_vector(*features)
    )
    return predict_newest_season(examples, "goals", "forecast").selectExpr(
        "* EXCEPT (features, forecast)",
        "IF(forecast < 0, 0, forecast) AS expected_goals",
    )
