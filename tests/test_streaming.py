"""Tests for streaming jobs with out-of-order and duplicate input, restarts and crashes."""

import random

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.made_up import (
    ArchiveBuilder,
    build_fantasy_element,
    build_fantasy_feed,
    build_html_table,
    build_player_labels,
    write_table,
)
from tests.support.plain_jobs import EXPECTED
from touchline.catalogue import JOBS
from touchline.sinks.batches import IndexedLog, KeyedTable
from touchline.sources.archive import DOCUMENT_TABLES, read_table, table_path
from touchline.streaming.feeds import FantasyLatest, FeedPairing, PriceChanges
from touchline.streaming.monitors import FetchHealth, NewNames, RunArrivals
from touchline.streaming.player_tables import PlayerTables
from touchline.tables.layouts import PLAYER_MISC

STREAMS = {
    "stream_player_tables": PlayerTables,
    "stream_fantasy_latest": FantasyLatest,
    "stream_price_changes": PriceChanges,
    "stream_feed_pairing": FeedPairing,
    "stream_run_arrivals": RunArrivals,
    "stream_fetch_health": FetchHealth,
    "stream_new_names": NewNames,
}


def write_landing_file(landing_dir, table, rows):
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    write_table(table, rows, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_rerun_processes_newly_landed_files(spark, archives, tmp_path, name):
    archive = archives("odd")
    write_table(
        "name_overrides",
        archive.table("name_overrides"),
        tmp_path / "name_overrides.parquet",
    )
    for new_parts in ([0], [1], [2, 3, 4]):
        for table in DOCUMENT_TABLES.values():
            for part in new_parts:
                write_landing_file(tmp_path, table, archive.table(table)[part::5])
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_rows(rows_of(result_df), EXPECTED[name](archive), result_df.columns)


def test_single_file_is_split_once_and_read_in_multiple_batches(
    spark, archives, tmp_path
):
    stream = RunArrivals(spark, str(tmp_path))
    split_files = []
    for _ in range(2):
        stream.load(archives("odd").folder)
        assert stream.table.next_batch_id() in (2, 3)
        split_files.append(set((tmp_path / "_cut" / "stat_pages").glob("*/*.parquet")))
    assert split_files[0] == split_files[1] and len(split_files[0]) >= 3
    assert (
        stream.table.read(before=1).filter("ready").count()
        < stream.result().filter("ready").count()
    )


def test_source_can_grow_as_single_file_then_become_directory(
    spark, archives, tmp_path
):
    feeds = archives("odd").table("fantasy_feeds")
    path = tmp_path / "fantasy_feeds.parquet"
    stream = PriceChanges(spark, str(tmp_path / "job"))
    for n_landed in (20, 60):
        write_table("fantasy_feeds", feeds[:n_landed], path)
        stream.load(str(tmp_path), min_batches=2)
    path.unlink()
    write_landing_file(tmp_path, "fantasy_feeds", feeds[60:])
    result_df = stream.load(str(tmp_path), min_batches=1)
    assert_same_rows(
        rows_of(result_df),
        EXPECTED["stream_price_changes"](archives("odd")),
        result_df.columns,
    )


def test_fetch_retry_rewrites_only_affected_partition(spark, tmp_path):
    archive = ArchiveBuilder()
    stream = PlayerTables(spark, str(tmp_path / "job"), pages_per_bucket=2)
    labels = build_player_labels(PLAYER_MISC)

    def ingest_and_list_files(run_ids, player):
        row = [player if label == "Player" else 1 for label in labels]
        page = (
            build_html_table(["Squad"], [["A"]]) * 2 + build_html_table(labels, [row])
            if player
            else "<p>Back soon</p>"
        )
        write_landing_file(
            tmp_path,
            "stat_pages",
            [archive.fetch(archive.run(run_id), "misc", page) for run_id in run_ids],
        )
        stream.catch_up(str(tmp_path))
        return set(
            (tmp_path / "job" / PLAYER_MISC.table_name / "batch=0").rglob("*.parquet")
        )

    initial_files = ingest_and_list_files(range(8), "First")
    assert len({path.parent for path in initial_files}) > 2
    assert (
        len(
            {
                path.parent
                for path in initial_files ^ ingest_and_list_files([3], "Second")
            }
        )
        == 1
    )
    ingest_and_list_files([3], None)
    stored_df = stream.table(PLAYER_MISC).select("run_id", "Player")
    assert sorted(stored_df.collect()) == [
        (run_id, "First") for run_id in range(8) if run_id != 3
    ]


def test_indexed_log_reads_only_batches_with_matching_keys(spark, tmp_path):
    log = IndexedLog(spark, str(tmp_path / "log"), "key int", ["key"])
    for batch_id, keys in [
        (0, [1]),
        (1, [2, 3]),
        (2, []),
        (3, [4]),
        (4, [3, 5]),
        (4, [3, 5]),
    ]:
        related_df = log.write(spark.createDataFrame(zip(keys), "key int"), batch_id)
    assert {path.split("/")[-2] for path in related_df.inputFiles()} == {
        "batch=1",
        "batch=4",
    }
    assert sorted(related_df.collect()) == [(2, 1), (3, 1), (3, 4), (5, 4)]


def test_multi_file_archive_is_streamed_in_place(spark, archives, tmp_path):
    for table in DOCUMENT_TABLES.values():
        source_df = read_table(spark, archives("odd").folder, table).repartition(6)
        source_df.write.partitionBy("season").parquet(table_path(str(tmp_path), table))
    for _ in range(2):
        stream = FetchHealth(spark, str(tmp_path / "job"))
        result_df = stream.load(str(tmp_path))
        assert_same_rows(
            rows_of(result_df),
            EXPECTED["stream_fetch_health"](archives("odd")),
            result_df.columns,
        )
    assert stream.table.next_batch_id() >= 3 and not list(
        (tmp_path / "job" / "_cut").glob("*/*")
    )


def test_running_query_processes_new_files(spark, archives, tmp_path):
    stream = FantasyLatest(spark, str(tmp_path / "job"))
    feeds = archives("odd").table("fantasy_feeds")
    query = stream.start(str(tmp_path), every="100 milliseconds")
    try:
        for part in range(2):
            write_landing_file(tmp_path, "fantasy_feeds", feeds[part::2])
            query.processAllAvailable()
    finally:
        query.stop()
    result_df = stream.result()
    assert_same_rows(
        rows_of(result_df),
        EXPECTED["stream_fantasy_latest"](archives("odd")),
        result_df.columns,
    )


def test_price_change_is_reattributed_to_late_arriving_feed(spark, tmp_path):
    archive = ArchiveBuilder()
    stream = PriceChanges(spark, str(tmp_path / "job"))

    def ingest_and_get_changes(minute, cost_tenths, **fields):
        feed = build_fantasy_feed(
            [build_fantasy_element(1, "Al", "Ek", now_cost=cost_tenths)]
        )
        write_landing_file(
            tmp_path,
            "fantasy_feeds",
            [archive.fetch(archive.run(minute), "fantasy", feed, minute, **fields)],
        )
        stream.catch_up(str(tmp_path))
        return stream.result().select("doc_id", "old_cost", "new_cost").collect()

    assert ingest_and_get_changes(10, 50) == []
    assert ingest_and_get_changes(30, 55) == [(2, 5.0, 5.5)]
    assert ingest_and_get_changes(20, 55) == [(3, 5.0, 5.5)]
    assert ingest_and_get_changes(15, 99, status=500) == [(3, 5.0, 5.5)]


def test_keyed_table_skips_batches_before_latest_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    expected = {}
    assert table.read().collect() == []
    for batch_id, keys in [
        (0, [1, 2]),
        (1, [2]),
        (2, []),
        (3, [3]),
        (3, [3]),
        (4, [1]),
    ]:
        expected.update(dict.fromkeys(keys, batch_id))
        table.upsert(
            spark.createDataFrame(
                [(key, batch_id) for key in keys], "key int, value int"
            ),
            batch_id,
        )
        assert dict(table.read().collect()) == expected
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
    assert dict(table.read(before=3).collect()) == {1: 0, 2: 1}
