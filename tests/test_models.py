"""Tests for model accuracy on held-out rows and behaviour with limited training data."""

import json
import math
import os
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import plain_jobs
from tests.support.compare import rows_of
from tests.support.made_up import ArchiveBuilder
from tests.support.plain_archive import select_run_rows
from touchline.models import styles
from touchline.models.forecasts import goals_forecast
from touchline.models.name_matcher import MODEL_NAME, name_match_model, score_pairs
from touchline.models.training import feature_vector


def parametrize_job(job, *archives):
    return pytest.mark.parametrize(
        ("job", "archive"), [(job, archive) for archive in archives or ["sample"]]
    )


def build_style_vectors(archive):
    players = plain_jobs.style_features(archive)
    return {
        (row["league"], row["season"], row["Player"]): [
            row[feature] for feature in plain_jobs.STYLE_FEATURE_COLUMNS
        ]
        for row in players
    }


def mean_squared_error(rows, label, predict):
    return statistics.mean((row[label] - predict(row)) ** 2 for row in rows)


def held_out(examples):
    latest_season = max(row["season"] for row in examples)
    return [row for row in examples if row["season"] < latest_season], [
        row for row in examples if row["season"] == latest_season
    ]


@pytest.mark.parametrize("earlier", [[], ["DF"], ["FW", "FW"], ["DF", "FW"]])
def test_style_models_handle_few_players_with_identical_features(
    spark, monkeypatch, earlier
):
    players = [
        ("EPL", 2020, f"P{i}", position) for i, position in enumerate(earlier)
    ] + [("EPL", 2021, "New", "MF")]
    df = spark.createDataFrame(
        [(*player, *[0.0] * 8) for player in players],
        ["league", "season", "Player", "position", *styles.SCORES],
    )
    monkeypatch.setattr(styles, "style_features", lambda *_: df)
    [row] = styles.position_classifier(spark, "").collect()
    assert (
        (row.predicted in earlier and 0 < row.confidence <= 1)
        if earlier
        else row[-2:] == (None, None)
    )
    assert {row[-2:] for row in styles.playing_style_clusters(spark, "").collect()} == {
        (0, 0.0)
    }


def run_goals_forecast(spark, archive_dir, goals_by_season, xg="1.0"):
    archive = ArchiveBuilder()
    for season, goal_totals in goals_by_season.items():
        for day, goals in enumerate(goal_totals, 1):
            records = [
                {"id": "1", "goals": str(goals), "xG": xg, "time": "0"},
                {"id": "2", "goals": "0"},
            ]
            archive.fetch(
                archive.run(season * 10 + day, "EPL", season, date(season, 9, day)),
                "season",
                json.dumps(records),
            )
    return sorted(
        (row["id"], row["expected_goals"])
        for row in rows_of(goals_forecast(spark, archive.write(archive_dir)))
    )


def test_forecast_has_no_label_leakage(spark, tmp_path):
    baseline, perturbed = (
        run_goals_forecast(
            spark, tmp_path / str(goals), {2020: [0, 1, 3], 2021: [1, goals]}
        )
        for goals in (1, 40)
    )
    assert baseline == perturbed


def test_forecasts_are_null_without_training_data_and_finite_for_extreme_inputs(
    spark, tmp_path
):
    assert run_goals_forecast(spark, tmp_path / "one", {2021: [0, 1]}) == [
        ("1", None),
        ("2", None),
    ]
    forecasts = run_goals_forecast(
        spark, tmp_path / "two", {2020: [0, 0], 2021: [0, 1]}, xg="1e999"
    )
    assert all(math.isfinite(expected_goals) for _, expected_goals in forecasts)


def test_name_matcher_reaches_90_percent_accuracy_with_enough_labels(spark):
    scored = name_match_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows = scored.dropna(subset="same_player").collect()
    assert (
        len(rows) >= 500
        and statistics.mean(row.predicted == row.same_player for row in rows) >= 0.9
    )


def test_feature_vector_preserves_order_of_extremes_and_scale_of_typical_values(spark):
    values = [-math.inf, -1e9, -1e7, -3.0, None, 250.0, 1e7, 1e9, 1e200, math.inf]
    features = list(
        spark.range(1).select(feature_vector(*map(lit, values))).first().features
    )
    assert features == sorted(set(features)) and math.isfinite(
        sum(value * value for value in features)
    )
    assert features[3:6] == pytest.approx([-3, 0, 250], rel=1e-3)


def test_saved_name_matcher_scores_new_pairs(spark, archives, tmp_path):
    name_match_model(spark, archives("sample").folder, str(tmp_path))
    pairs = [
        ("Marta Okonkwo", "Márta Okonkwo da Silva", "pages"),
        ("Marta Okonkwo", "Piet Lindqvist", "pages"),
    ]
    matching, non_matching = score_pairs(
        spark.createDataFrame(pairs, ["raw_name", "candidate_name", "source"]),
        f"{tmp_path}/{MODEL_NAME}",
    ).collect()
    assert non_matching.probability < 0.5 < matching.probability


def test_single_class_training_data_yields_neutral_probability(spark, tmp_path):
    archive = ArchiveBuilder()
    archive.verdict("Al Ek", "Al Ek", True, 2020)
    archive.verdict("Al Ek", "", False, 2022)
    [row] = name_match_model(spark, archive.write(tmp_path)).collect()
    assert (row.review_id, row.probability, row.predicted) == (2, 0.5, True)
