"""Common streaming job logic: reading deliveries, checkpointing and backfilling from an archive.

Deliveries arrive at least once, in any order and sometimes weeks late. Jobs must not drop late data,
so they use no watermarks and are designed to tolerate out-of-order and duplicate deliveries.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.rows import union_all
from touchline.session import new_folder
from touchline.sinks import folders
from touchline.sinks.batches import BatchLog, IndexedLog, KeyedTable
from touchline.sources import archive
from touchline.sources.archive import DOCUMENT_TABLES, SCHEMAS, table_path

MIN_BATCHES = 3
# Maximum on-disk input size per source in one micro-batch.
BATCH_BYTES = 64 << 30


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory."""

    sources: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "stream")

    def batch_log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def indexed_log(self, name: str, schema: str, keys: Sequence[str]) -> IndexedLog:
        return IndexedLog(self.spark, f"{self.folder}/{name}", schema, keys)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def transform(self, deliveries: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return deliveries

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, landing_dir: str, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Stream new files from the document tables under ``landing_dir``, resuming from the checkpoint.

        ``every`` is the trigger interval. If omitted, the query processes all available files and stops.
        """
        deliveries = union_all(
            self._read_stream(landing_dir, source, batch_bytes)
            for source in self.sources
        )
        return (
            self.transform(deliveries)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        query = self.start(landing_dir, batch_bytes=batch_bytes)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def load(self, data_dir: str, min_batches: int = MIN_BATCHES) -> DataFrame:
        """Incrementally load an archive into the job's tables and return the ``result``.

        Each batch reads at most ``1 / min_batches`` of the largest table. Call this again
        whenever the archive has grown; only new files are read.
        """
        tables = [DOCUMENT_TABLES[source] for source in self.sources]
        max_table_bytes = max(
            folders.size(self.spark, table_path(data_dir, table)) for table in tables
        )
        batch_bytes = min(BATCH_BYTES, max_table_bytes // min_batches + 1)
        for table in tables:
            self._cut_oversized_files(data_dir, table, batch_bytes)
        self.catch_up(data_dir, batch_bytes)
        return self.result()

    def _cut_oversized_files(self, data_dir: str, table: str, batch_bytes: int) -> None:
        """Copy each file larger than ``batch_bytes`` into smaller splits once, since streams consume whole files."""
        df = archive.read_table(self.spark, data_dir, table)
        oversized = df.filter(
            (col("_metadata.file_size") > batch_bytes) & ~self._is_cut(table)
        )
        for file_key, n_bytes, n_rows in (
            oversized.groupBy(_file_key(), "_metadata.file_size").count().collect()
        ):
            staging_dir = f"{self.folder}/_cutting"
            rows_per_file = math.ceil(n_rows / math.ceil(n_bytes / batch_bytes))
            writer = df.filter(_file_key() == file_key).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(staging_dir, "overwrite", compression="zstd")
            folders.move_into_place(
                self.spark, staging_dir, f"{self._cut_files(table)}/{file_key}"
            )

    def _cut_files(self, table: str) -> str:
        return f"{self.folder}/_cut/{table}"

    def _is_cut(self, table: str) -> Column:
        return _file_key().isin(folders.children(self.spark, self._cut_files(table)))

    def _read_stream(
        self, landing_dir: str, source: str, batch_bytes: int
    ) -> DataFrame:
        """Stream a table's files in place, replacing any oversized files that were split with their splits."""
        table = DOCUMENT_TABLES[source]
        path = table_path(landing_dir, table)
        splits_dir = self._cut_files(table)
        for directory in (path, splits_dir):
            if not folders.exists(self.spark, directory):
                folders.make_directory(self.spark, directory)

        def read_files(input_path: str, **options: object) -> DataFrame:
            # By default, Spark ignores files more than a week older than the latest file it has seen.
            reader = self.spark.readStream.options(
                maxBytesPerTrigger=batch_bytes, maxFileAge="36500d", **options
            )
            return reader.schema(SCHEMAS[table]).parquet(input_path)

        # Use a glob pattern so the path works whether the table is a single file or a directory.
        base_options = (
            {"basePath": path} if folders.is_directory(self.spark, path) else {}
        )
        unsplit = read_files(
            table_path(landing_dir, f"{{{table}}}"), **base_options
        ).filter(~self._is_cut(table))
        return archive.tag_source(
            unsplit.unionByName(read_files(splits_dir, recursiveFileLookup=True)),
            source,
        )


def _file_key() -> Column:
    """Hash the path and size of a row's source file, so a file replaced by a larger one gets a new key."""
    return sha2(concat_ws(" ", "_metadata.file_path", "_metadata.file_size"), 256)
