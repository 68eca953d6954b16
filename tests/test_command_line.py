"""Tests for the command-line interface."""

import pytest

from touchline import __main__ as command_line
from touchline.catalogue import JOBS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    return lambda *args: command_line.main(list(map(str, args)))


def test_list_prints_all_job_names(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_accepts_options_and_writes_output(run, spark, archives, tmp_path):
    run(
        "value_picks",
        archives("odd").folder,
        "--top",
        2,
        "--output",
        tmp_path / "picks",
    )
    assert {row.rank for row in spark.read.parquet(f"{tmp_path}/picks").collect()} == {
        1,
        2,
    }


def test_job_writes_to_catalog_target(run, spark, archives):
    run("price_history", archives("odd").folder, "--target", "catalog:default")
    assert not spark.table("price_history").isEmpty()
