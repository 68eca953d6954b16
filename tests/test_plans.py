"""Tests for physical plan properties that affect scalability, and for session configuration."""

from types import SimpleNamespace

import pytest

from touchline import session
from touchline.plans import documents, extraction, players
from touchline.sinks.tables import overwrite_table, read_parquet
from touchline.sources.archive import read_deliveries
from touchline.tables.fantasy import explode_fantasy_rows, read_fantasy_sheets
from touchline.tables.layouts import PLAYER_MISC
from touchline.tables.pages import read_packed_pages
from touchline.tables.sheets import filter_valid_sheets


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_player_table_pushes_down_page_filter_and_shuffles_once(spark, archives):
    plan = get_physical_plan(
        read_packed_pages(spark, archives("odd").folder, PLAYER_MISC)
    )
    assert "EqualTo(page,misc)" in plan and "EqualTo(status,200)" in plan
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan


def test_all_player_tables_share_one_scan_and_one_parse(spark, archives):
    plan = get_physical_plan(players.player_stats_long(spark, archives("odd").folder))
    assert [
        plan.count(marker)
        for marker in ("FileScan", "Exchange", "ArrowEvalPython", "</td><td>")
    ] == [1, 1, 1, 1]


def test_name_filter_does_not_recompute_line_split(spark, archives):
    assert (
        get_physical_plan(
            players.player_stats_long(spark, archives("odd").folder)
        ).count("split(line#")
        == 1
    )


def test_fantasy_lookups_avoid_joins_and_filters_do_not_reparse_json(spark, archives):
    plan = get_physical_plan(
        explode_fantasy_rows(
            filter_valid_sheets(read_fantasy_sheets(spark, archives("odd").folder))
        ).filter("now_cost > 5")
    )
    assert "Join" not in plan
    assert plan.count("StructField(elements,") == 1


def test_season_filter_is_pushed_down_to_scan(spark, archives):
    scan = get_physical_plan(
        extraction.select_season(spark, archives("odd").folder, "EPL", 2020)
    ).split("FileScan")[1]
    assert "EqualTo(league,EPL)" in scan and "EqualTo(season,2020)" in scan


def test_read_deliveries_defaults_to_small_batches_and_preserves_caller_config(
    spark, archives
):
    parquet_batch_key = "spark.sql.parquet.columnarReaderBatchSize"
    arrow_batch_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    caller_session = spark.newSession()
    caller_session.conf.unset(parquet_batch_key)
    caller_session.conf.set(arrow_batch_key, "77")
    read_deliveries(caller_session, archives("odd").folder)
    assert (
        caller_session.conf.get(parquet_batch_key),
        caller_session.conf.get(arrow_batch_key),
    ) == ("256", "77")


def test_validation_does_not_checkpoint_document_bodies(
    spark, archives, tmp_path, monkeypatch
):
    checkpointed_columns = []

    def checkpoint_spy(df):
        checkpointed_columns.extend(df.columns)
        return session.checkpoint(df)

    monkeypatch.setattr(documents, "checkpoint", checkpoint_spy)
    documents.validate_documents(spark, archives("odd").folder, str(tmp_path))
    assert "verdict" in checkpointed_columns and not [
        name for name in checkpointed_columns if "body" in name
    ]


def test_small_files_share_one_partition_in_caller_session(spark, archives, tmp_path):
    caller_session = spark.newSession()
    caller_session.conf.unset("spark.sql.files.openCostInBytes")
    caller_session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    caller_session.conf.set("spark.sql.files.minPartitionNum", "1")
    read_deliveries(caller_session, archives("odd").folder)
    stored = overwrite_table(
        caller_session.range(24).selectExpr("id", "id AS season"),
        str(tmp_path),
        ["season"],
    )
    assert stored.rdd.getNumPartitions() == 1


def test_partition_discovery_parallelism_is_capped(spark, archives, tmp_path):
    for season in range(400):
        (tmp_path / f"season={season}").mkdir()
    caller_session = spark.newSession()
    sc = spark.sparkContext
    caller_session.conf.unset(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    )
    read_deliveries(caller_session, archives("odd").folder)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        read_parquet(caller_session, str(tmp_path), "id bigint")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    [stage_id] = tracker.getJobInfo(*tracker.getJobIdsForGroup("listing")).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 32


def test_checkpoints_use_shared_directory(spark):
    assert session.new_folder(spark, "x").startswith(session.get_shared_dir(spark))
    assert (
        session.get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
