"""Tests for the tables and files that jobs write to storage."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import plain_jobs
from tests.support.compare import assert_same_rows, rows_of
from tests.support.made_up import ArchiveBuilder, build_html_table, build_player_labels
from tests.support.plain_archive import Archive
from touchline.plans import documents, names, overwrites, players
from touchline.plans.backfill import Backfill, backfill_all
from touchline.sinks import folders
from touchline.sinks.tables import (
    CatalogStore,
    DatabaseStore,
    FolderStore,
    SeasonTable,
    create_embedded_database,
)
from touchline.sources.archive import read_table
from touchline.tables import publishing
from touchline.tables.layouts import (
    ALL_LAYOUTS,
    PLAYER_LAYOUTS,
    PLAYER_MISC,
    SEASON_PLAYERS,
)

SCOPE_COLUMNS = ["run_id", "league", "season", "snapshot"]


def files(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def assert_tables_match(read_output, layouts, expected_rows, run_ids=None):
    """Assert that each table has exactly the expected rows, with names aligned and other compared values unchanged."""
    for layout in layouts:
        table_rows = [
            row
            for row in expected_rows
            if row["table_name"] == layout.table_name
            and (not run_ids or row["run_id"] in run_ids)
        ]
        aligned_rows = [
            {**row, layout.name_field: row["aligned_name"]} for row in table_rows
        ]
        assert_same_rows(
            rows_of(read_output(layout)), aligned_rows, [*SCOPE_COLUMNS, *layout.names]
        )


def assert_folder_matches(folder, archive, run_ids):
    stored = folder.tables()
    assert_tables_match(
        lambda layout: stored[layout.table_name],
        ALL_LAYOUTS,
        plain_jobs.get_published_rows(archive),
        run_ids,
    )


@pytest.fixture(params=["folder", "catalog", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        return DatabaseStore(create_embedded_database(spark))
    return FolderStore(str(tmp_path)) if request.param == "folder" else CatalogStore()


def test_overwrite_replaces_rows_and_schema(spark, store):
    store.overwrite(
        spark.createDataFrame([(1, "old")] * 3, "id bigint, gone string"), "players"
    )
    rows = [
        (2**63 - 1, " Łukasz 😀 ", 0.1),
        (-(2**63), "", None),
        (None, None, 5.5),
        (None, None, 5.5),
    ]
    stored = store.overwrite(
        spark.createDataFrame(rows, "id bigint, `Def 3rd` string, `SoT%` double"),
        "players",
    )
    assert stored.dtypes == [
        ("id", "bigint"),
        ("Def 3rd", "string"),
        ("SoT%", "double"),
    ]
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(rows, key=repr)


def test_overwrite_replaces_table_dropped_from_catalog(spark):
    store = CatalogStore("football")
    store.overwrite(spark.range(5), "Numbers")
    spark.sql("DROP TABLE football.numbers")
    assert store.overwrite(spark.range(2), "Numbers").count() == 2


def test_jdbc_overwrite_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    modes = [["overwrite"], ["overwrite", "append"]]
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, _, options: [
            original_jdbc(writer, url, table, mode, options) for mode in modes.pop()
        ],
    )
    assert (
        DatabaseStore(create_embedded_database(spark))
        .overwrite(spark.range(5), "numbers")
        .count()
        == 5
    )


def test_database_tables_are_written_sequentially(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    active_writes = []

    def jdbc_spy(*args):
        active_writes.append(1)
        time.sleep(0.2)
        assert len(active_writes) == 1
        original_jdbc(*args)
        active_writes.pop()

    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc_spy)
    publishing.overwrite_tables(
        dict.fromkeys("abc", spark.range(3)),
        DatabaseStore(create_embedded_database(spark)),
    )


def test_replace_seasons_leaves_other_partitions_untouched(spark, tmp_path):
    schema = "league string, season int, goals int"
    table = SeasonTable(spark, str(tmp_path), schema)
    table.overwrite(
        spark.createDataFrame(
            [("EPL", 2021, 1), ("EPL", 2020, 2), ("epl", 2021, 3), ("", 2021, 4)],
            schema,
        )
    )
    mtimes_before = files(tmp_path)
    table.replace_seasons(spark.createDataFrame([("EPL", 2021, 9)], schema))
    assert set(table.read().collect()) == {
        ("EPL", 2021, 9),
        ("EPL", 2020, 2),
        ("epl", 2021, 3),
        ("", 2021, 4),
    }
    changed_partitions = {
        path.parent
        for path, _ in mtimes_before.items() ^ files(tmp_path).items()
        if path.suffix == ".parquet"
    }
    assert changed_partitions == {tmp_path / "league_key=EPL" / "season=2021"}


def test_replace_one_season_is_noop_without_rows(spark, archives):
    stored = overwrites.replace_one_season(
        spark, archives("odd").folder, league="Nowhere"
    )
    earliest_run_rows = plain_jobs.select_run_rows(
        archives("odd").tables[SEASON_PLAYERS.table_name], choose=min
    )
    assert_same_rows(rows_of(stored), earliest_run_rows, stored.columns)


@pytest.fixture
def page_with_unknown_columns(tmp_path):
    labels = [
        *build_player_labels(PLAYER_MISC),
        "No. Caps",
        "offsides",
        "",
        "Foo",
        "Foo",
        "Foo1",
    ]
    row = ["Al Ek" if label == "Player" else "1" for label in labels[:-6]] + [
        "1,204",
        "Left",
        "x",
        "a",
        "b",
        "c",
    ]
    archive = ArchiveBuilder()
    archive.fetch(
        archive.run(1),
        "misc",
        build_html_table(["Squad"], [["A"]]) * 2 + build_html_table(labels, [row]),
    )
    archive.fetch(archive.run(2), "misc", "<p>Back soon</p>")
    return archive.write(tmp_path / "archive")


def test_invalid_documents_are_quarantined_with_their_bodies(spark, archives, tmp_path):
    documents.validate_documents(spark, archives("odd").folder, str(tmp_path))
    invalid_docs = [
        doc
        for doc in plain_jobs.validate_documents(archives("odd"))
        if doc["verdict"] not in ("ok", "failed", "superseded")
    ]
    assert_same_rows(
        rows_of(spark.read.parquet(f"{tmp_path}/quarantine")),
        invalid_docs,
        ["source", "doc_id", "verdict", "body"],
    )


def test_wide_table_is_written_with_all_columns(spark, archives, tmp_path):
    players.player_wide_stats(spark, archives("odd").folder, str(tmp_path))
    columns = [
        "run_id",
        "Player",
        *(name for layout in PLAYER_LAYOUTS for name in layout.names[1:]),
    ]
    assert_same_rows(
        rows_of(spark.read.parquet(f"{tmp_path}/player_wide_stats")),
        plain_jobs.player_wide_stats(archives("odd")),
        columns,
    )


def test_align_player_names_changes_only_names(spark, archives, tmp_path):
    names.align_player_names(spark, archives("odd").folder, str(tmp_path))
    assert_tables_match(
        lambda layout: spark.read.parquet(f"{tmp_path}/{layout.table_name}"),
        [SEASON_PLAYERS, *PLAYER_LAYOUTS],
        archives("odd").aligned,
    )


def test_incremental_backfill_loads_new_runs_and_late_documents_once(
    spark, archives, tmp_path
):
    archive = archives("odd")
    partial_archive = ArchiveBuilder()
    output_dir = str(tmp_path / "tables")
    new_run, *_, delayed_run = sorted(archive.complete_runs)
    for name in partial_archive.rows:
        rows = (row for row in archive.table(name) if row.get("run_id") != new_run)
        partial_archive.rows[name] = [
            row
            for row in rows
            if (row.get("run_id"), row.get("page")) != (delayed_run, "misc")
        ]
    assert (
        len(Archive(partial_archive.write(tmp_path / "early")).complete_runs)
        == len(archive.complete_runs) - 2
    )
    assert Backfill(spark, str(tmp_path / "early"), output_dir).run() == 15

    backfill = Backfill(spark, archive.folder, output_dir)
    assert [backfill.run(), backfill.run()] == [30, 0]
    assert_folder_matches(backfill.folder, archive, archive.complete_runs)


def test_sliced_backfill_resumes_after_crash_and_skips_committed_slices(
    spark, archives, tmp_path, monkeypatch
):
    archive = archives("odd")
    output_dir = str(tmp_path)
    backfill = Backfill(spark, archive.folder, output_dir, runs_per_slice=25)
    original_move = folders.move_into_place

    def fail_before_commit(session, staging_dir, destination):
        if destination.endswith("playingtime/slice=0-1"):
            raise OSError("made-up crash")
        original_move(session, staging_dir, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(folders, "move_into_place", fail_before_commit)
        backfill.run()
    assert folders.children(spark, f"{output_dir}/playingtime") == ["slice=0-0"]

    committed_mtimes = {
        path: mtime
        for path, mtime in files(output_dir).items()
        if "playingtime-0-1" not in str(path)
    }
    assert backfill.run() == 1
    final_mtimes = files(output_dir)
    assert committed_mtimes.items() <= final_mtimes.items()
    assert_folder_matches(backfill.folder, archive, archive.complete_runs)

    summary = backfill_all(spark, archive.folder, output_dir)
    assert_same_rows(
        rows_of(summary), plain_jobs.backfill_resume(archive), summary.columns
    )
    assert files(output_dir) == final_mtimes
