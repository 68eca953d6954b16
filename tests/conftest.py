import os
from functools import cache
from typing import NamedTuple

import pytest

from tests.support.compare import rows_of
from tests.support.event_log import EventLog, Plan
from tests.support.made_up import ArchiveBuilder, odd_archive
from tests.support.plain_archive import Archive
from touchline.session import build_session, new_folder

MAX_CONCURRENT_JOBS = 4
EXCLUDED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to use as the sample archive",
    )


@pytest.fixture(scope="session")
def events_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, events_folder):
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": events_folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def events(spark, events_folder):
    return EventLog(spark, events_folder)


@pytest.fixture(scope="session")
def archives(tmp_path_factory, pytestconfig):
    """Return a cached loader for the ``sample``, ``odd`` (synthetic edge cases) and ``empty`` archives."""

    @cache
    def load_archive(name):
        if name == "sample":
            return Archive(
                os.path.join(
                    os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample")
                )
            )
        return Archive(
            {"odd": odd_archive, "empty": ArchiveBuilder}[name]().write(
                tmp_path_factory.mktemp(name)
            )
        )

    return load_archive


class JobResult(NamedTuple):
    rows: list[dict]
    columns: list[str]
    schema: str
    plans: list[Plan]
