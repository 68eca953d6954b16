"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

# Settings needed to process whole documents, including in externally created sessions.
DOCUMENT_SETTINGS = {
    # Each input row is a document of up to 1 MB, so keep batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Tables have one small file per league and season, so pack many files into each task.
    "spark.sql.files.openCostInBytes": "256k",
    # Tables are partitioned by league and season; listing a few hundred directories is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Launching a task costs far more than listing one directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
SETTINGS = {
    **DOCUMENT_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Compressed markup takes far more processing per shuffled byte than typical tabular data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams must not drop late data, so their state grows with the archive and has to stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for document-sized rows. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_document_settings(spark: SparkSession) -> None:
    """Apply any ``DOCUMENT_SETTINGS`` that are not already set on the session."""
    for key, value in DOCUMENT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(SHARED_DIR_SETTING, None)
        if shared_dir is None and not is_single_process(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="touchline-"))
    return spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, used for job output when no target is given."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint ``df`` and compute global aggregates over the checkpointed rows."""
    # An Observation would avoid this second pass, but in Spark 4.1 it leaves the session unusable for MLlib.
    checkpointed = checkpoint(df)
    return (
        checkpointed,
        checkpointed.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ).first(),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
