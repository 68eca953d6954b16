import os

import pyarrow.parquet as pq
import pytest

from touchline.operators.joins import BROADCAST_SETTING


@pytest.fixture(scope="session")
def corpus_dir(pytestconfig):
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    """Return the sample corpus texts keyed by document ID."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled and Arrow batches small enough to split groups."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
